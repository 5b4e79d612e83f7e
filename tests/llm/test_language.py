"""Test language identification on unseen texts and compare the filters with exact n-gram sets."""

from itertools import product

import numpy as np
import pytest
from pyspark.sql import functions as F

from feedrecon.llm import language
from feedrecon.llm.language import fit_language_filters, ngram_hashes, with_language
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    sort_rows,
    generate_text,
)


def ngrams(text):
    return np.concatenate(list(ngram_hashes(text)))


@pytest.fixture(scope="module")
def filters(spark):
    """Fit language filters on texts that each include a few words of the first language."""
    pairs = product(range(20), SYLLABLES)
    rows = [
        (n, f"{generate_text(n, 200, lang)} {generate_text(n, 4)}", lang)
        for n, lang in pairs
    ]
    return fit_language_filters(documents(spark, rows))


@pytest.mark.parametrize("lang", SYLLABLES)
def test_identifies_language_of_short_unseen_texts(filters, lang):
    for seed in range(100, 130):
        predicted_lang, score = filters.identify(generate_text(seed, seed - 98, lang))
        assert predicted_lang == lang and score > 0.8


def test_unknown_language_scores_low(filters):
    assert filters.identify("Αυτό το κείμενο είναι σε άλλη γλώσσα")[1] < 0.05


def test_prediction_uses_full_text(filters):
    assert (
        filters.identify(f"{generate_text(1, 4_000)} {generate_text(1, 9_000, 'cc')}")[
            0
        ]
        == "cc"
    )


def test_ngrams_are_invariant_to_case_punctuation_and_window_size(monkeypatch):
    text = generate_text(3, 300, "bb")
    expected = np.sort(ngrams(text))
    monkeypatch.setattr(language, "_WINDOW", 7)
    assert np.array_equal(np.sort(ngrams(text.upper().replace(" ", " -4- "))), expected)


def test_coverage_corrects_for_high_false_positive_rate(spark):
    rng = np.random.default_rng(0)
    known, unknown = (
        "".join(map(chr, rng.integers(0x4E00, 0x9000, 3_000))) for _ in range(2)
    )
    model = fit_language_filters(documents(spark, [(1, known, "zz")]), slot_bits=14)
    assert model.false_positive_rates[0] > 0.3
    for text in (known, unknown, known + unknown):
        exact_coverage = np.isin(ngrams(text), ngrams(known)).mean()
        assert model.coverage(text)[0] == pytest.approx(exact_coverage, abs=0.03)


def test_supports_multibyte_language_masks(spark):
    texts = {
        f"l{n:02d}": "".join(chr(0x4E00 + 9 * n + i) for i in range(9))
        for n in range(70)
    }
    model = fit_language_filters(
        documents(spark, [(1, text, lang) for lang, text in texts.items()])
    )
    assert all(model.identify(text) == (lang, 1.0) for lang, text in texts.items())


def test_duplicate_and_null_texts_do_not_reduce_sample_size(spark):
    texts = [generate_text(n, 20, "cc") for n in range(5)]
    text = F.get(F.lit(texts), (F.col("id") % 8).cast("int"))
    duplicates_df = spark.range(40_000).select(
        F.lit("cc").alias("lang"), text.alias("text")
    )
    model = fit_language_filters(duplicates_df, texts_per_language=10)
    assert [model.identify(text) for text in texts] == [("cc", 1.0)] * len(texts)


def test_sample_size_per_language_is_bounded(spark):
    texts = ["".join(chr(0x4E00 + 9 * n + i) for i in range(9)) for n in range(1_000)]
    docs_df = documents(spark, [(1, text, "zz") for text in texts])
    model = fit_language_filters(docs_df, texts_per_language=100)
    assert 70 < sum(model.identify(text)[1] == 1 for text in texts) < 130


def test_rejects_too_many_languages(spark):
    docs_df = spark.range(language.MAX_LANGUAGES + 1).select(
        "id", F.lit("a").alias("text")
    )
    with pytest.raises(ValueError, match="languages"):
        fit_language_filters(docs_df, label="id")


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    model = fit_language_filters(odd_docs)
    assert model.languages == ("aa", "bb")
    actual = collect_sorted(
        with_language(odd_docs, model), "doc_id", "text", "lang_pred", "score"
    )
    expected = [
        (doc_id, text, *model.identify(text or ""))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert actual == sort_rows(expected)
    for _, text, lang, score in actual:
        assert (lang == "und") == (
            not any(map(str.isalpha, text or ""))
        ) and 0 <= score <= 1
    undetermined_df = with_language(odd_docs, fit_language_filters(no_docs))
    assert set(collect_sorted(undetermined_df, "lang_pred", "score")) == {("und", 0.0)}
    assert with_language(no_docs, model).isEmpty()
