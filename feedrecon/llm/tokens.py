"""Cached tokenization using a vocabulary file from the ``tokenizers`` library.

Most words in a corpus are repeats. Texts are therefore split at boundaries where the tokenizer is
guaranteed to split, and only uncached words are passed to it. The ids are identical to those from
encoding the whole text. Tokenizers with unrecognized rules fall back to whole-text encoding.
"""

import json
import os
import re
import string
from array import array
from collections.abc import Iterator
from functools import cached_property, lru_cache
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import SparkSession
from tokenizers import Tokenizer

from feedrecon.llm.arrays import (
    to_binary_column,
    bounded_slices,
    byte_lengths,
    flatten_bytes,
    lengths_to_offsets,
    concat_ranges,
)

FOLDER_VARIABLE = "TOKENIZER_DIR"

# Per-worker memory limits: the text encoded per chunk, and the size of the word cache.
_SLICE_BYTES = 4 * 2**20
_REMEMBERED_BYTES = 8 * 2**20

# Normalizer and pre-tokenizer steps that never look across the word boundaries used here.
_WORDS = r"'s|'t|'re|'ve|'m|'ll|'d|[\p{L}]+|[\p{N}]|[^\s\p{L}\p{N}]+"
_LOCAL_NORMALIZERS = (
    {"type": "NFC"},
    {"type": "Lowercase"},
    {"type": "Replace", "pattern": {"Regex": r"\s+"}, "content": " "},
)
_BYTE_LEVEL = {"type": "ByteLevel", "add_prefix_space": False, "trim_offsets": True}
_LOCAL_SPLITTERS = (
    [_BYTE_LEVEL | {"use_regex": True}],
    [
        {
            "type": "Split",
            "pattern": {"Regex": _WORDS},
            "behavior": "Removed",
            "invert": True,
        },
        _BYTE_LEVEL | {"use_regex": False},
    ],
)

# Byte classes as bit flags. Punctuation excludes characters used in contractions and in special
# tokens like <|name|>. In UTF-8, non-ASCII whitespace starts with C2, E1, E2 or E3.
_LETTER = 1
_PUNCTUATION = 2
_DIGIT = 4
_STARTS_OTHER_PRINTED = 8
_CLASS_OF_BYTE = bytes(
    _LETTER * (chr(byte) in string.ascii_letters)
    + _PUNCTUATION * (chr(byte) in string.punctuation and chr(byte) not in "'<|>_")
    + _DIGIT * (chr(byte) in string.digits)
    + _STARTS_OTHER_PRINTED * (byte >= 0xC3 and byte not in (0xE1, 0xE2, 0xE3))
    for byte in range(256)
)

# The steps above never split a run of Latin letters after a space, and map each letter separately.
# İ is excluded because its lowercase form ends in a combining mark.
_PLAIN_WORD = re.compile(" ?[A-Za-zÀ-ÖØ-öø-įı-ž]+")


def resolve_vocabulary_path(name: str, folder: str | None = None) -> str:
    """Return the path of a vocabulary file in ``folder``, which defaults to ``$TOKENIZER_DIR``."""
    folder = folder or os.environ.get(FOLDER_VARIABLE)
    if not folder:
        raise ValueError(f"Name the folder that holds {name}, or set {FOLDER_VARIABLE}")
    return os.path.join(folder, name)


def _supports_per_word_encoding(config: dict) -> bool:
    def get_steps(section: str, sequence_key: str) -> list[dict]:
        step = config.get(section)
        return step.get(sequence_key, [step]) if step else []

    return (
        all(
            step in _LOCAL_NORMALIZERS
            for step in get_steps("normalizer", "normalizers")
        )
        and get_steps("pre_tokenizer", "pretokenizers") in _LOCAL_SPLITTERS
        and not config["model"].get("dropout")
        and all(
            re.fullmatch(r"<\|\w+\|>", token["content"])
            and not (token["lstrip"] or token["rstrip"] or token["single_word"])
            for token in config["added_tokens"]
        )
    )


def _find_word_boundaries(data: np.ndarray, text_bounds: np.ndarray) -> np.ndarray:
    """Find splits before a word's leading space or trailing punctuation, and after a lone newline."""
    classes = np.frombuffer(data.tobytes().translate(_CLASS_OF_BYTE), np.uint8)
    next_is_printable = classes[1:] != 0
    is_boundary = np.zeros(len(data) + 1, bool)
    is_boundary[:-2] = (data[:-1] == ord(" ")) & next_is_printable
    is_boundary[2:-1] |= (
        (classes[:-2] != 0) & (data[1:-1] == ord("\n")) & next_is_printable[1:]
    )
    is_boundary[1:-1] |= (classes[:-1] == _LETTER) & (classes[1:] == _PUNCTUATION)
    is_boundary[text_bounds] = True
    return np.flatnonzero(is_boundary)


class Encoder:
    """A tokenizer with a size-limited cache of encoded words."""

    def __init__(self, tokenizer_json: str, remembered_bytes: int = _REMEMBERED_BYTES):
        self._tokenizer = Tokenizer.from_str(tokenizer_json)
        self._tokenizer.no_truncation()
        self._tokenizer.no_padding()
        self._word_by_word = _supports_per_word_encoding(json.loads(tokenizer_json))
        self._remembered_bytes = remembered_bytes
        self._words = pa.array([], pa.binary())
        self._ids = np.zeros(0, np.uint32)
        self._lengths = np.zeros(0, np.int32)

    def encode(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return the token ids of all texts as a flat array, and each text's offset into it."""
        data, text_bounds = flatten_bytes(texts)
        bounds = (
            _find_word_boundaries(data, text_bounds)
            if self._word_by_word
            else np.unique(text_bounds)
        )
        ids = [self._ids[:0]]
        lengths = [self._lengths[:0]]
        for chunk in bounded_slices(np.diff(bounds), _SLICE_BYTES):
            cache_indices = self._look_up(
                to_binary_column(data, bounds[chunk.start : chunk.stop + 1])
            )
            lengths.append(self._lengths[cache_indices])
            ids.append(
                self._ids[
                    concat_ranges(
                        lengths_to_offsets(self._lengths)[cache_indices], lengths[-1]
                    )
                ]
            )
            self._forget_latest()
            pa.default_memory_pool().release_unused()
        word_offsets = lengths_to_offsets(np.concatenate(lengths))
        return np.concatenate(ids), word_offsets[np.searchsorted(bounds, text_bounds)]

    def _look_up(self, words: pa.Array) -> np.ndarray:
        """Return each word's cache index, encoding and caching any missing words."""
        encoded = words.dictionary_encode()
        hits = pc.index_in(self._words, encoded.dictionary).fill_null(-1).to_numpy()
        cache_indices = np.full(len(encoded.dictionary), -1, np.int32)
        cache_indices[hits[hits >= 0]] = np.flatnonzero(hits >= 0)
        misses = np.flatnonzero(cache_indices < 0)
        cache_indices[misses] = len(self._words) + np.arange(len(misses))
        self._learn(encoded.dictionary.take(misses))
        return cache_indices[encoded.indices.to_numpy()]

    def _spelled(self, word: str) -> str:
        """Normalize and pre-tokenize a plain word into the form the tokenizer's model expects."""
        normalizer = self._tokenizer.normalizer
        normalized = normalizer.normalize_str(word) if normalizer else word
        return self._tokenizer.pre_tokenizer.pre_tokenize_str(normalized)[0][0]

    @cached_property
    def _spelling(self) -> dict[int, str]:
        letters = filter(_PLAIN_WORD.fullmatch, map(chr, range(ord("ž") + 1)))
        translation_table = {ord(letter): self._spelled(letter) for letter in letters}
        return translation_table | {ord(" "): self._spelled(" a")[:-1]}

    def _learn(self, words: pa.Array) -> None:
        """Encode and cache new words. Plain words go directly to the model, several times faster."""
        model = self._tokenizer.model
        ids = array("I")
        lengths = array("i")
        for word in words.cast(pa.string()).to_numpy(zero_copy_only=False):
            if self._word_by_word and _PLAIN_WORD.fullmatch(word):
                token_ids = [
                    token.id for token in model.tokenize(word.translate(self._spelling))
                ]
            else:
                token_ids = self._tokenizer.encode(word, add_special_tokens=False).ids
            ids.extend(token_ids)
            lengths.append(len(token_ids))
        self._words = pa.concat_arrays([self._words, words])
        self._ids = np.concatenate([self._ids, ids])
        self._lengths = np.concatenate([self._lengths, lengths])

    def _forget_latest(self) -> None:
        """Evict the newest entries if the cache is full, since common words tend to appear early."""
        if self._words.nbytes > self._remembered_bytes:
            cumulative_bytes = np.cumsum(byte_lengths(self._words) + 4)
            n_retained = int(
                np.searchsorted(cumulative_bytes, self._remembered_bytes * 3 // 4)
            )
            self._words, self._lengths = (
                self._words[:n_retained],
                self._lengths[:n_retained],
            )
            self._ids = self._ids[: self._lengths.sum()]


@lru_cache(maxsize=1)
def _get_worker_encoder(tokenizer_json: str) -> Encoder:
    return Encoder(tokenizer_json)


class Vocabulary:
    """A vocabulary file broadcast to the executors, with its end-of-document token id."""

    def __init__(self, spark: SparkSession, path: str, end_id: int):
        tokenizer_json = Path(path).read_text(encoding="utf-8")
        self.end_id = end_id
        self.size = (
            max(end_id, *Tokenizer.from_str(tokenizer_json).get_vocab().values()) + 1
        )
        self._definition = spark.sparkContext.broadcast(tokenizer_json)

    def encode(self, texts: pa.Array) -> Iterator[tuple[slice, np.ndarray, np.ndarray]]:
        """Yield the row slice, token ids (including end ids) and offsets for each chunk of texts."""
        encoder = _get_worker_encoder(self._definition.value)
        for rows in bounded_slices(byte_lengths(texts), _SLICE_BYTES):
            ids, offsets = encoder.encode(texts[rows])
            yield rows, np.insert(ids, offsets[1:], self.end_id), offsets + np.arange(
                len(offsets)
            )
