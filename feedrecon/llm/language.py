"""Language identification with bit-sliced Bloom filters of character n-grams.

Each language has a Bloom filter of its n-grams. The filters share their hash functions and are
interleaved, one bit per language in each slot, so the AND of an n-gram's slots is the bitmask of
all languages that contain it. A text's hits are counted per language and corrected for each
filter's false positive rate. The language with the highest score is predicted.

The filters have a fixed size and are broadcast. Prediction is a single pass with no shuffle.
"""

import sys
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cache, cached_property

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.llm.arrays import code_points
from feedrecon.llm.columns import sanitize_text
from feedrecon.llm.tasks import Columns, map_partitions, with_computed_columns
from feedrecon.sources.storage import ScratchDirectory, materialize
from feedrecon.sources.tables import create_local_df

UNDETERMINED = "und"
MAX_LANGUAGES = 256
LONGEST_NGRAM = 4

# Odd multipliers: one to mix characters into a hash, and one per Bloom filter hash function.
_MIXER = np.uint64(0x9E3779B97F4A7C15)
_PROBES = np.array([0xBF58476D1CE4E5B9, 0x94D049BB133111EB], np.uint64)

# Batch sizes for hashing characters and for counting n-grams.
_WINDOW = 2**14
_COUNTED_NGRAMS = 2**21

_BITS_OF_BYTE = np.arange(256)[:, None] >> np.arange(8) & 1


@cache
def _build_case_fold_table() -> np.ndarray:
    """Build a code point lookup table that lowercases letters and maps non-letters to a space."""
    codepoints = np.arange(sys.maxunicode + 1, dtype="<u4")
    characters = codepoints.view("<U1")
    is_letter = np.strings.isalpha(characters)
    fold_table = np.where(is_letter, codepoints, ord(" "))
    for codepoint in np.flatnonzero(is_letter & np.strings.isupper(characters)):
        fold_table[codepoint] = ord(chr(codepoint).lower()[0])
    return fold_table


def ngram_hashes(text: str) -> Iterator[np.ndarray]:
    """Yield the hashes of all character n-grams of length 2 to :data:`LONGEST_NGRAM`.

    The text is first normalized to lowercase letters, with a single space around each word.
    """
    letters = _build_case_fold_table().take(code_points(f" {text} "))
    is_letter = letters != ord(" ")
    letters = letters[np.concatenate([[True], is_letter[1:] | is_letter[:-1]])]
    for start in range(0, len(letters) - 1, _WINDOW):
        window = letters[start : start + _WINDOW + LONGEST_NGRAM - 1].astype(np.uint64)
        hashes, hashes_by_length = window * _MIXER, []
        for offset in range(1, LONGEST_NGRAM):
            hashes = (hashes[:-1] ^ window[offset:]) * _MIXER
            hashes ^= hashes >> 32
            hashes_by_length.append(hashes[:_WINDOW])
        yield np.concatenate(hashes_by_length)


def _hash_to_slots(hashes: np.ndarray, slot_bits: int) -> np.ndarray:
    """Map hashes to slot indices, with one row per hash function."""
    return ((_PROBES[:, None] * hashes) >> (64 - slot_bits)).view(np.int64)


@dataclass(frozen=True)
class LanguageFilters:
    """Bit-sliced Bloom filters. ``masks`` has a row per slot, with bit ``i`` for ``languages[i]``."""

    languages: tuple[str, ...]
    masks: np.ndarray

    def _popcounts(self, masks: np.ndarray) -> np.ndarray:
        """Count the masks that have each language's bit set."""
        counts_by_byte = [
            np.bincount(column, minlength=256) @ _BITS_OF_BYTE for column in masks.T
        ]
        return np.concatenate(counts_by_byte)[: len(self.languages)]

    @cached_property
    def false_positive_rates(self) -> np.ndarray:
        """The false positive rate of each language's filter, estimated from its fill ratio."""
        return (self._popcounts(self.masks) / len(self.masks)) ** len(_PROBES)

    def _probed(self, text: str) -> Iterator[np.ndarray]:
        """Yield the bitmask of matching languages for each n-gram in the text, in batches."""
        for hashes in ngram_hashes(text):
            slot_masks = self.masks.take(
                _hash_to_slots(hashes, len(self.masks).bit_length() - 1), axis=0
            )
            yield np.bitwise_and.reduce(slot_masks)

    def coverage(self, text: str) -> np.ndarray | None:
        """Return the fraction of n-grams in each language, or ``None`` if there are no letters."""
        hits, n_ngrams = np.zeros(len(self.languages)), 0
        for masks in self._probed(text):
            hits += self._popcounts(masks)
            n_ngrams += len(masks)
        if not n_ngrams:
            return None
        fp_rates = self.false_positive_rates
        return np.clip(
            (hits / n_ngrams - fp_rates) / np.maximum(1 - fp_rates, 1e-9), 0, 1
        )

    def joint_coverage(self, text: str) -> float:
        """Return the fraction of n-grams in any language, or 0 if there are no letters."""
        hits = n_ngrams = 0
        for masks in self._probed(text):
            hits += masks.any(axis=1).sum()
            n_ngrams += len(masks)
        fp_rate = 1 - np.prod(1 - self.false_positive_rates)
        return float(
            np.clip((hits / max(n_ngrams, 1) - fp_rate) / max(1 - fp_rate, 1e-9), 0, 1)
        )

    def identify(self, text: str) -> tuple[str, float]:
        """Return the language with the highest :meth:`coverage`, along with that coverage."""
        coverage = self.coverage(text) if self.languages else None
        if coverage is None:
            return UNDETERMINED, 0.0
        return self.languages[coverage.argmax()], float(coverage.max())


def _iter_hash_batches(texts: pa.Array) -> Iterator[np.ndarray]:
    """Yield the n-gram hashes of ``texts`` in batches of bounded size."""
    buffer, n_buffered = [], 0
    for text in texts:
        for hashes in ngram_hashes(text.as_py()):
            buffer.append(hashes)
            n_buffered += len(hashes)
            if n_buffered >= _COUNTED_NGRAMS:
                yield np.concatenate(buffer)
                buffer, n_buffered = [], 0
    if buffer:
        yield np.concatenate(buffer)


def _count_ngrams(examples_df: DataFrame) -> DataFrame:
    def compute_partial_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for bit in batch["bit"].unique().to_pylist():
                for hashes in _iter_hash_batches(
                    batch["text"].filter(pc.equal(batch["bit"], bit))
                ):
                    ngrams, counts = np.unique(
                        hashes.view(np.int64), return_counts=True
                    )
                    yield {
                        "bit": np.full(len(ngrams), bit),
                        "ngram": ngrams,
                        "n": counts,
                    }

    partial_df = map_partitions(
        examples_df, compute_partial_counts, "bit int, ngram long, n long"
    )
    return partial_df.groupBy("bit", "ngram").agg(F.sum("n").alias("n"))


def _select_typical_ngrams(
    counts_df: DataFrame, n_languages: int, min_ratio: float
) -> DataFrame:
    totals = dict(counts_df.groupBy("bit").sum("n").collect())
    language_total = F.lit([totals.get(bit, 1) for bit in range(n_languages)])[
        F.col("bit")
    ]
    max_share = F.max("share").over(Window.partitionBy("ngram"))
    return (
        counts_df.withColumn("share", F.col("n") / language_total)
        .withColumn("highest", max_share)
        .filter(F.col("share") >= min_ratio * F.col("highest"))
        .select("bit", "ngram")
    )


def _build_masks(ngrams_df: DataFrame, mask_bytes: int, slot_bits: int) -> np.ndarray:
    """Set the filter bits for each n-gram, aggregated in Spark into a fixed number of words."""

    def compute_bit_positions(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            slots = _hash_to_slots(batch["ngram"].to_numpy().view(np.uint64), slot_bits)
            bit_offsets = (slots * 8 * mask_bytes + batch["bit"].to_numpy()).ravel()
            yield {"word": bit_offsets >> 6, "bits": 1 << (bit_offsets & 63)}

    bits_df = map_partitions(ngrams_df, compute_bit_positions, "word long, bits long")
    merged = bits_df.groupBy("word").agg(F.bit_or("bits").alias("bits")).toArrow()
    words = np.zeros(2**slot_bits * mask_bytes // 8, "<i8")
    words[merged["word"].to_numpy()] = merged["bits"].to_numpy()
    return words.view(np.uint8).reshape(-1, mask_bytes)


def fit_language_filters(
    docs_df: DataFrame,
    label: str = "lang",
    text: str = "text",
    texts_per_language: int = 5_000,
    min_ratio: float = 0.2,
    slot_bits: int = 21,
) -> LanguageFilters:
    """Fit Bloom filters with ``2**slot_bits`` slots on texts labelled with their language.

    Languages with more than ``texts_per_language`` distinct texts are downsampled by hash to about
    that many. An n-gram is added to a language's filter only if its relative frequency there is at
    least ``min_ratio`` times its maximum across languages. This keeps quoted foreign text from
    contaminating the filter. Rows with no label or text contribute no n-grams, and texts are
    deduplicated, so neither missing values nor duplicates shrink the sample.
    """
    labelled_df = docs_df.select(
        F.col(label).cast("string").alias("lang"), sanitize_text(text).alias("text")
    ).filter(F.col("lang").isNotNull())
    lang_counts = (
        labelled_df.groupBy("lang")
        .agg(
            F.count("*").alias("n_rows"),
            F.approx_count_distinct("text").alias("n_texts"),
        )
        .orderBy(F.desc("n_rows"), "lang")
        .select("lang", "n_texts")
        .take(MAX_LANGUAGES + 1)
    )
    if len(lang_counts) > MAX_LANGUAGES:
        raise ValueError(f"Column {label} names more than {MAX_LANGUAGES} languages")
    if not lang_counts:
        return LanguageFilters((), np.zeros((2**slot_bits, 1), np.uint8))

    sampling_plan = [
        (lang, bit, texts_per_language / n) for bit, (lang, n) in enumerate(lang_counts)
    ]
    languages_df = create_local_df(
        docs_df.sparkSession, sampling_plan, "lang string, bit int, chance double"
    )
    examples_df = (
        labelled_df.join(F.broadcast(languages_df), "lang")
        .filter(F.pmod(F.xxhash64("text"), F.lit(2**52)) < F.col("chance") * 2**52)
        .select("bit", "text")
        .distinct()
    )
    with ScratchDirectory(docs_df.sparkSession, "ngrams") as scratch:
        counts_df = materialize(_count_ngrams(examples_df), scratch)
        ngrams_df = _select_typical_ngrams(counts_df, len(lang_counts), min_ratio)
        masks = _build_masks(ngrams_df, -(-len(lang_counts) // 8), slot_bits)
    return LanguageFilters(tuple(lang for lang, _ in lang_counts), masks)


def with_language(
    docs_df: DataFrame, filters: LanguageFilters, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred`` and its ``score`` from 0 to 1, replacing any columns with those names.

    Predictions depend only on the full text, so duplicate rows get the same result. The result is
    ``und`` with score 0 if the text is null or has no letters, or if ``filters`` has no languages.
    Ties go to the language with more labelled rows. Empty input produces empty output.
    """
    filters_bc = docs_df.sparkSession.sparkContext.broadcast(filters)

    def predict_batch(texts: pa.Array) -> Iterator[Columns]:
        results = [filters_bc.value.identify(text.as_py()) for text in texts]
        yield {
            "lang_pred": [lang for lang, _ in results],
            "score": [score for _, score in results],
        }

    return with_computed_columns(
        docs_df, [sanitize_text(text)], predict_batch, "lang_pred string, score double"
    )


def with_known_language(
    docs_df: DataFrame,
    filters: LanguageFilters,
    min_score: float,
    min_joint_score: float,
    text: str = "text",
) -> DataFrame:
    """Add the boolean ``known_language``, replacing any column with that name.

    It is true if one language's n-gram coverage is at least ``min_score``, or if the joint coverage
    of all languages is at least ``min_joint_score``, which allows for mixed-language text. Both
    scores are 0 for a text with no letters.
    """
    filters_bc = docs_df.sparkSession.sparkContext.broadcast(filters)

    def is_known_language(content: str) -> bool:
        _, score = filters_bc.value.identify(content)
        return (
            score >= min_score
            or filters_bc.value.joint_coverage(content) >= min_joint_score
        )

    def classify_batch(texts: pa.Array) -> Iterator[Columns]:
        yield {"known_language": [is_known_language(text.as_py()) for text in texts]}

    return with_computed_columns(
        docs_df, [sanitize_text(text)], classify_batch, "known_language boolean"
    )
