"""A static range asymmetric numeral system (rANS) coder (Duda, 2013) with interleaved states.

Symbol ``i`` of a block belongs to state ``i mod lanes``, and all states share one stream of 32-bit
words (Giesen, "Interleaved entropy coders", 2014), so each step codes a whole row of symbols. A
checkpoint stores the states and the stream offset at the start of a segment of rows, plus the
checksum of its symbols, so each segment can be decoded and verified independently.
"""

import zlib
from collections.abc import Mapping

import numpy as np

from feedrecon.llm.arrays import lengths_to_offsets

PRECISION = 20
MAX_LANES = 1024
CHECKPOINT_ROWS = 512

CHECKPOINT_TYPE = (
    "struct<first: long, n_symbols: long, word: long, states: binary, crc32: long>"
)

# Between symbols, each state is in the range [2**31, 2**63).
_STATE_LOWER_BOUND = np.uint64(2**31)


class CorruptBlock(ValueError):
    """Raised when a block does not decode to its original symbols."""


def scale_frequencies(counts: np.ndarray) -> np.ndarray:
    """Scale counts proportionally to frequencies that sum to ``2**PRECISION``.

    Every symbol with a nonzero count gets at least 1. If all counts are 0, so are all frequencies.
    """
    is_present = counts > 0
    free_slots = 2**PRECISION - int(is_present.sum())
    if free_slots < 0:
        raise ValueError(f"At most {2**PRECISION} different symbols can be coded")
    frequencies = is_present + (counts / max(counts.sum(), 1) * free_slots).astype(
        np.int64
    )
    if is_present.any():
        frequencies[counts.argmax()] += 2**PRECISION - frequencies.sum()
    return frequencies


def _checksum(symbols: np.ndarray) -> int:
    return zlib.crc32(symbols.astype("<u4"))


class RansCoder:
    """Encodes and decodes blocks using one frequency table from :func:`scale_frequencies`."""

    def __init__(self, frequencies: np.ndarray):
        self._frequency = frequencies.astype(np.uint64)
        self._first_slot = lengths_to_offsets(frequencies).astype(np.uint64)
        self._symbol = np.repeat(np.arange(len(frequencies), dtype="<u4"), frequencies)

    def encode(self, symbols: np.ndarray) -> tuple[bytes, list[dict]]:
        """Encode a non-empty block of symbols and return its word stream and checkpoints."""
        if not self._frequency[symbols].all():
            raise ValueError("A symbol is missing from the frequency table")
        lanes = min(MAX_LANES, -(-len(symbols) // CHECKPOINT_ROWS))
        grid = np.pad(symbols, (0, -len(symbols) % lanes), "edge").reshape(-1, lanes)
        states = np.full(lanes, _STATE_LOWER_BOUND)
        words, checkpoint_states = [], {}
        for row in reversed(range(len(grid))):
            frequency = self._frequency.take(grid[row])
            renorm_lanes = np.flatnonzero(states >= frequency << (63 - PRECISION))
            words.append(states[renorm_lanes].astype("<u4"))
            states[renorm_lanes] >>= 32
            quotient, remainder = np.divmod(states, frequency)
            states = (
                (quotient << PRECISION) + remainder + self._first_slot.take(grid[row])
            )
            if row % CHECKPOINT_ROWS == 0:
                checkpoint_states[row] = states.astype("<u8").tobytes()

        words.reverse()
        word_offsets = lengths_to_offsets([len(row_words) for row_words in words])
        checkpoints = []
        for row in sorted(checkpoint_states):
            segment = symbols[row * lanes : (row + CHECKPOINT_ROWS) * lanes]
            checkpoints.append(
                {
                    "first": row * lanes,
                    "n_symbols": len(segment),
                    "word": int(word_offsets[row]),
                    "states": checkpoint_states[row],
                    "crc32": _checksum(segment),
                }
            )
        return np.concatenate(words).tobytes(), checkpoints

    def decode(self, stream: bytes, checkpoint: Mapping) -> np.ndarray:
        """Decode and verify a block's symbols from the given checkpoint to the next."""
        words = np.frombuffer(stream, "<u4", len(stream) // 4)[checkpoint["word"] :]
        states = np.frombuffer(checkpoint["states"], "<u8")
        grid = np.empty(
            (-(-checkpoint["n_symbols"] // len(states)), len(states)), "<u4"
        )
        for row in grid:
            slot = states & (2**PRECISION - 1)
            row[:] = self._symbol.take(slot.view(np.int64))
            slot -= self._first_slot.take(row)
            states = self._frequency.take(row) * (states >> PRECISION) + slot
            renorm_lanes = np.flatnonzero(states < _STATE_LOWER_BOUND)
            if len(renorm_lanes) > len(words):
                raise CorruptBlock("The stream of a block ends too early")
            states[renorm_lanes] = (states[renorm_lanes] << 32) | words[
                : len(renorm_lanes)
            ]
            words = words[len(renorm_lanes) :]
        symbols = grid.ravel()[: checkpoint["n_symbols"]]
        if _checksum(symbols) != checkpoint["crc32"]:
            raise CorruptBlock("The symbols of a block do not have their checksum")
        return symbols
