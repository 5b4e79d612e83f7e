"""Document fingerprints from prefix arrays of polynomial hashes.

Entry ``i`` of a prefix array is the sum of ``(character[j] + 1) * base**j`` over ``j < i``, modulo
a prime. The difference of two entries is the hash of a span, so any two spans are compared in
constant time, and the longest common extension from two positions is found by binary search. Three
primes give 96 bits, which is ample against accidental collisions but not against adversarial input.

All operators add columns in one pass with no shuffle, replacing any with the same names. Positions
are zero-based code point offsets, and null text is treated as empty. Rows are processed
independently, so duplicate rows get identical results and empty input produces empty output.
"""

from collections.abc import Iterator, Mapping
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.arrays import (
    bounded_slices,
    byte_lengths,
    code_points,
    lengths_to_offsets,
    concat_ranges,
)
from feedrecon.llm.columns import sanitize_text
from feedrecon.llm.tasks import Columns, with_computed_columns

# The three largest 32-bit primes, and an arbitrary base for each.
PRIMES = (4_294_967_291, 4_294_967_279, 4_294_967_231)
BASES = (2_654_435_761, 2_246_822_519, 3_266_489_917)

# Minimum length for a passage to count as shared at any position: about four words. Shorter
# matches are common between unrelated texts.
MIN_PASSAGE_LENGTH = 24

_MODULUS = np.array(PRIMES, np.uint64)[:, None]

# Characters summed per step, and bytes of text for which a task holds prefix arrays at once.
_WINDOW = 2**13
_SLICE_BYTES = 2 * 2**20


def _powers(exponents: np.ndarray) -> np.ndarray:
    """Return modular powers of each base, one row per prime. Exponents may be negative."""
    remaining = exponents % (np.array(PRIMES)[:, None] - 1)
    square = np.array(BASES, np.uint64)[:, None]
    result = np.ones(remaining.shape, np.uint64)
    while remaining.any():
        result = np.where(remaining & 1, result * square % _MODULUS, result)
        square = square * square % _MODULUS
        remaining = remaining >> 1
    return result


@cache
def _window_powers(sign: int = 1) -> np.ndarray:
    return _powers(sign * np.arange(_WINDOW + 1))


def _might_contain(keys: np.ndarray, reference_keys: np.ndarray) -> np.ndarray:
    """Test membership in ``reference_keys`` cheaply, with false positives but no false negatives."""
    bitmap = np.zeros(16 << len(reference_keys).bit_length(), bool)
    bitmap[reference_keys & (len(bitmap) - 1)] = True
    return bitmap[keys & (len(bitmap) - 1)]


def _match_one_to_one(left: np.ndarray, right: np.ndarray) -> list[np.ndarray]:
    """Match equal columns one-to-one and return a mask of the matched columns for each side."""
    keys = np.hstack([left, right])
    order = np.lexsort(keys)
    keys = keys.take(order, axis=1)
    is_first = np.ones(len(order), bool)
    is_first[1:] = (keys[:, 1:] != keys[:, :-1]).any(axis=0)
    bounds = np.append(np.flatnonzero(is_first), len(order))
    n_left = np.diff(lengths_to_offsets(order < left.shape[1])[bounds])
    n_pairs = np.minimum(n_left, np.diff(bounds) - n_left)
    is_matched = np.zeros(len(order), bool)
    for starts in (bounds[:-1], bounds[:-1] + n_left):
        is_matched[order[concat_ranges(starts, n_pairs)]] = True
    return np.split(is_matched, [left.shape[1]])


class PrefixHashes:
    """Concatenated prefix hash arrays for a batch of texts. Methods take one position per text."""

    def __init__(self, texts: list[str]):
        self.lengths = np.array([len(text) for text in texts], np.int64)
        self._origins = lengths_to_offsets(self.lengths)[:-1]
        characters = code_points("".join(texts))
        self._prefixes = np.zeros((len(PRIMES), len(characters) + 1), np.uint32)
        powers = _window_powers()
        shift = np.ones_like(_MODULUS)
        for start in range(0, len(characters), _WINDOW):
            window = characters[start : start + _WINDOW] + np.uint64(1)
            sums = (
                np.cumsum(window * powers[:, : len(window)] % _MODULUS, axis=1)
                % _MODULUS
            )
            sums = sums * shift + self._prefixes[:, start, None]
            self._prefixes[:, start + 1 : start + 1 + _WINDOW] = sums % _MODULUS
            shift = shift * powers[:, -1:] % _MODULUS

    def _sums(self, starts: np.ndarray, stops: np.ndarray) -> np.ndarray:
        """Return unnormalized span hashes, still multiplied by ``base**offset``."""
        start_hashes, stop_hashes = (
            self._prefixes[:, self._origins + bounds] for bounds in (starts, stops)
        )
        return (stop_hashes + _MODULUS - start_hashes) % _MODULUS

    def span_hashes(self, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
        """Return position-independent span hashes, one column per text."""
        return (
            self._sums(starts, starts + lengths)
            * _powers(-self._origins - starts)
            % _MODULUS
        )

    def fingerprints(self) -> list[str]:
        """Return the length and hashes of each full text as 32 hexadecimal digits."""
        fields = np.vstack(
            [self.lengths, self.span_hashes(0, self.lengths).astype(np.int64)]
        )
        return [column.tobytes().hex() for column in fields.T.astype(">u4")]

    def extensions(
        self,
        pos: np.ndarray,
        other: "PrefixHashes",
        other_pos: np.ndarray,
        backward: bool = False,
    ) -> np.ndarray:
        """Return longest common extension lengths from the given positions, forward or backward."""
        alignment = _powers(other._origins + other_pos - self._origins - pos)
        max_lengths = (
            (pos, other_pos)
            if backward
            else (self.lengths - pos, other.lengths - other_pos)
        )
        high = np.minimum(*max_lengths)
        low = np.zeros_like(high)
        while (low < high).any():
            mid = (low + high + 1) // 2
            n_before, n_after = (mid, 0) if backward else (0, mid)
            hashes = self._sums(pos - n_before, pos + n_after) * alignment % _MODULUS
            is_equal = (
                hashes == other._sums(other_pos - n_before, other_pos + n_after)
            ).all(axis=0)
            low = np.where(is_equal, mid, low)
            high = np.where(is_equal, high, mid - 1)
        return low

    def shared_ends(self, other: "PrefixHashes") -> tuple[np.ndarray, np.ndarray]:
        """Return the lengths of the common prefix and of the common suffix of the remaining text."""
        prefix = self.extensions(0, other, 0)
        suffix = self.extensions(self.lengths, other, other.lengths, backward=True)
        return prefix, np.minimum(
            suffix, np.minimum(self.lengths, other.lengths) - prefix
        )

    def _passage_hashes(self, positions: np.ndarray, prime_index: int) -> np.ndarray:
        """Hash minimum-length passages at these positions in the concatenated text with one prime."""
        prime = _MODULUS[prime_index, 0]
        prefixes = self._prefixes[prime_index]
        sums = (
            prefixes[MIN_PASSAGE_LENGTH:][positions] + prime - prefixes[positions]
        ) % prime
        shifts = [
            pow(BASES[prime_index], -start, PRIMES[prime_index])
            for start in range(0, len(prefixes), _WINDOW)
        ]
        window = positions // _WINDOW
        sums = sums * np.array(shifts, np.uint64)[window] % prime
        return (
            sums * _window_powers(-1)[prime_index][positions - window * _WINDOW] % prime
        )

    def shared_between(
        self, other: "PrefixHashes", prefix: np.ndarray, suffix: np.ndarray
    ) -> np.ndarray:
        """Count the characters in passages that both texts share between their prefix and suffix.

        Every position is checked, so no passage of :data:`MIN_PASSAGE_LENGTH` characters is missed.
        Repeated passages are matched one-to-one. Returns the smaller of the two texts' counts.
        """
        sides = (self, other)
        positions = []
        text_indices = []
        keys = []
        for side in sides:
            counts = np.maximum(
                side.lengths - prefix - suffix - MIN_PASSAGE_LENGTH + 1, 0
            )
            positions.append(concat_ranges(side._origins + prefix, counts))
            text_indices.append(np.repeat(np.arange(len(counts)), counts))
            hashes = side._passage_hashes(positions[-1], 0).view(np.int64)
            keys.append(text_indices[-1] << 32 | hashes ^ text_indices[-1])

        # Only passages that pass the prefilter are hashed with the other primes and sorted.
        for i, is_candidate in enumerate(
            [_might_contain(*keys), _might_contain(*reversed(keys))]
        ):
            positions[i], text_indices[i] = (
                positions[i][is_candidate],
                text_indices[i][is_candidate],
            )
            second_hash, third_hash = (
                sides[i]._passage_hashes(positions[i], prime_index)
                for prime_index in (1, 2)
            )
            keys[i] = np.vstack(
                [(second_hash << 32 | third_hash).view(np.int64), keys[i][is_candidate]]
            )

        coverage = []
        for starts, text_index, is_matched in zip(
            positions, text_indices, _match_one_to_one(*keys), strict=True
        ):
            new_chars = np.minimum(
                np.diff(starts[is_matched], prepend=-MIN_PASSAGE_LENGTH),
                MIN_PASSAGE_LENGTH,
            )
            coverage.append(
                np.bincount(text_index[is_matched], new_chars, len(self.lengths))
            )
        return np.minimum(*coverage).astype(np.int64)


def _iter_prefix_hashes(
    *columns: pa.Array,
) -> Iterator[tuple[slice, list[PrefixHashes]]]:
    for row_slice in bounded_slices(sum(map(byte_lengths, columns)), _SLICE_BYTES):
        yield row_slice, [
            PrefixHashes(texts[row_slice].to_pylist()) for texts in columns
        ]


def _fill_null_position(column: str) -> Column:
    """Cast a position or length to long, replacing null with an out-of-range sentinel."""
    return F.coalesce(F.col(column).cast("long"), F.lit(-1))


def with_fingerprints(
    df: DataFrame, text: str = "text", others: Mapping[str, str] | None = None
) -> DataFrame:
    """Add the text's ``fingerprint`` and compare the text with other columns in the same row.

    ``others`` maps a name to a text column. Each adds ``<name>_fingerprint``; ``<name>_prefix`` and
    ``<name>_suffix``, the common prefix and suffix lengths; and ``near_<name>``, the fraction of
    the longer text covered by the prefix, the suffix and all shared passages between them. This is
    1 only for identical texts: reordering the same passages counts as a one-character difference.
    """
    names = list(others or {})

    def compare_texts(*columns: pa.Array) -> Iterator[Columns]:
        for _, (hashes, *other_hashes) in _iter_prefix_hashes(*columns):
            result = {"fingerprint": hashes.fingerprints()}
            for name, other in zip(names, other_hashes, strict=True):
                prefix, suffix = hashes.shared_ends(other)
                max_length = np.maximum(hashes.lengths, other.lengths)
                middle_length = max_length - prefix - suffix
                n_unmatched = middle_length - hashes.shared_between(
                    other, prefix, suffix
                )
                n_unmatched = np.maximum(n_unmatched, middle_length > 0)
                result[f"{name}_fingerprint"] = other.fingerprints()
                result[f"{name}_prefix"], result[f"{name}_suffix"] = prefix, suffix
                result[f"near_{name}"] = 1 - n_unmatched / np.maximum(max_length, 1)
            yield result

    schema = "fingerprint string" + "".join(
        f", {name}_fingerprint string, {name}_prefix long, {name}_suffix long, near_{name} double"
        for name in names
    )
    texts = [
        sanitize_text(column) for column in (text, *(others[name] for name in names))
    ]
    return with_computed_columns(df, texts, compare_texts, schema)


def with_span_equality(
    df: DataFrame, left: str, left_start: str, right: str, right_start: str, length: str
) -> DataFrame:
    """Add ``spans_equal``, which is null unless both spans are within bounds."""

    def compare_spans(
        left_texts: pa.Array, right_texts: pa.Array, *span_cols: pa.Array
    ) -> Iterator[Columns]:
        for row_slice, (left_hashes, right_hashes) in _iter_prefix_hashes(
            left_texts, right_texts
        ):
            left_pos, right_pos, size = (
                column[row_slice].to_numpy() for column in span_cols
            )
            valid = (np.minimum(left_pos, right_pos) >= 0) & (size >= 0)
            valid &= (size <= left_hashes.lengths - left_pos) & (
                size <= right_hashes.lengths - right_pos
            )
            left_span_hashes = left_hashes.span_hashes(left_pos * valid, size * valid)
            right_span_hashes = right_hashes.span_hashes(
                right_pos * valid, size * valid
            )
            yield {
                "spans_equal": pa.array(
                    (left_span_hashes == right_span_hashes).all(axis=0), mask=~valid
                )
            }

    inputs = [
        sanitize_text(left),
        sanitize_text(right),
        *map(_fill_null_position, (left_start, right_start, length)),
    ]
    return with_computed_columns(df, inputs, compare_spans, "spans_equal boolean")


def with_common_extension(
    df: DataFrame, left: str, left_start: str, right: str, right_start: str
) -> DataFrame:
    """Add ``common_before`` and ``common_after``, the longest common extensions at two positions.

    Both are null unless each position is between 0 and the length of its text, inclusive.
    """

    def compute_extensions(
        left_texts: pa.Array, right_texts: pa.Array, *position_cols: pa.Array
    ) -> Iterator[Columns]:
        for row_slice, (left_hashes, right_hashes) in _iter_prefix_hashes(
            left_texts, right_texts
        ):
            left_pos, right_pos = (
                column[row_slice].to_numpy() for column in position_cols
            )
            valid = (np.minimum(left_pos, right_pos) >= 0) & (
                left_pos <= left_hashes.lengths
            )
            valid &= right_pos <= right_hashes.lengths
            args = (left_pos * valid, right_hashes, right_pos * valid)
            yield {
                "common_before": pa.array(
                    left_hashes.extensions(*args, backward=True), mask=~valid
                ),
                "common_after": pa.array(left_hashes.extensions(*args), mask=~valid),
            }

    inputs = [
        sanitize_text(left),
        sanitize_text(right),
        _fill_null_position(left_start),
        _fill_null_position(right_start),
    ]
    return with_computed_columns(
        df, inputs, compute_extensions, "common_before long, common_after long"
    )
