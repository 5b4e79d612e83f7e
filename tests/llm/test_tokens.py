"""Tests that word-by-word encoding matches the reference tokenizer's output on full texts."""

import json
from functools import cache
from itertools import pairwise
from pathlib import Path

import pyarrow as pa
import pytest
from hypothesis import given, settings
from hypothesis import strategies as st
from tokenizers import Tokenizer

from feedrecon.llm import tokens
from feedrecon.llm.tokens import Encoder, resolve_vocabulary_path
from tests.llm.corpus import EDGE_CASE_TEXTS, generate_text

VOCABULARIES = ["byte_bpe_50k.json", "word_bpe_49k.json"]

# Synthetic fragments that, when concatenated, cover every kind of split boundary.
FRAGMENTS = [
    *" \n\t\r\x0b\x1c\x85\xa0   　​'.,!<|>_=\"#7éİßſŉ×ǅΣя漢😀̸́",
    *(
        "  ",
        "\n\n",
        "s",
        "t",
        "ll",
        "re",
        "word",
        "The",
        "<|endoftext|>",
        "<|startoftext|>",
    ),
]


def read_tokenizer_json(name):
    return Path(resolve_vocabulary_path(name)).read_text(encoding="utf-8")


@cache
def both(name):
    return Encoder(
        read_tokenizer_json(name), remembered_bytes=4_000
    ), Tokenizer.from_str(read_tokenizer_json(name))


def assert_same_ids(encoder, tokenizer, texts):
    ids, offsets = encoder.encode(pa.array(["skipped", *texts])[1:])
    expected = [tokenizer.encode(text, add_special_tokens=False).ids for text in texts]
    assert [ids[start:stop].tolist() for start, stop in pairwise(offsets)] == expected


@pytest.mark.parametrize("name", VOCABULARIES)
@settings(max_examples=400, deadline=None, database=None)
@given(
    st.lists(st.lists(st.sampled_from(FRAGMENTS), max_size=30).map("".join) | st.text())
)
def test_encoder_matches_tokenizer_on_arbitrary_text(name, texts):
    assert_same_ids(*both(name), texts)


@pytest.mark.parametrize("name", VOCABULARIES)
def test_encoder_matches_tokenizer_on_long_texts_and_latin_letters(name, monkeypatch):
    monkeypatch.setattr(tokens, "_SLICE_BYTES", 30_000)
    latin_text = " ".join(
        f"{chr(code_point)}a{chr(code_point)}" for code_point in range(0x41, 0x250)
    )
    for texts in (
        [text or "" for text in EDGE_CASE_TEXTS],
        [latin_text, generate_text(7, 3_000, "bb")],
    ):
        assert_same_ids(*both(name), texts)


def test_cross_word_normalizer_falls_back_to_full_text_encoding():
    normalizer = {"type": "Replace", "pattern": {"String": "a b"}, "content": "c"}
    tokenizer_json = json.dumps(
        json.loads(read_tokenizer_json(VOCABULARIES[0])) | {"normalizer": normalizer}
    )
    assert_same_ids(
        Encoder(tokenizer_json),
        Tokenizer.from_str(tokenizer_json),
        ["a b a b", "", "b a", "a b"],
    )


def test_vocabulary_path_requires_folder_argument_or_env_var(monkeypatch):
    monkeypatch.delenv("TOKENIZER_DIR")
    assert resolve_vocabulary_path("v.json", "/some/folder") == "/some/folder/v.json"
    with pytest.raises(ValueError, match="TOKENIZER_DIR"):
        resolve_vocabulary_path("v.json")
