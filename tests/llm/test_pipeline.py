"""Test the corpus pipeline stages on a synthetic corpus with injected data quality issues."""

from collections import Counter

import pytest

import corpus_pipeline
from feedrecon.sources.storage import materialize
from tests.comparison import get_data_folder, collect_sorted
from tests.llm.corpus import documents, generate_text, with_conflicting_columns
from tests.llm.test_packing import get_sequence_sizes
from tests.llm.test_quality import make_labeled_example, labels

BASE_DOCUMENTS = [
    (
        n,
        make_labeled_example(n)[0],
        ("aa", "bb", "cc")[n // 12 % 3],
        "web" if n % 10 else "books",
    )
    for n in range(144)
]
JUNK_IDS = {n for n in range(144) if make_labeled_example(n)[1] == 0}
UNKNOWN_LANGUAGE_TEXTS = {
    200: None,
    201: "",
    202: "12 + 34",
    203: "Αυτό είναι μια άλλη γλώσσα",
}
LONG_TEXT = generate_text(300, 30_000)
DUPLICATE_TEXTS = {
    301: LONG_TEXT,
    302: f"{LONG_TEXT} kamo",
    303: make_labeled_example(1)[0],
}
INJECTED_DOCUMENTS = [
    *UNKNOWN_LANGUAGE_TEXTS.items(),
    (300, LONG_TEXT),
    *DUPLICATE_TEXTS.items(),
    (None, generate_text(9, 80)),
    BASE_DOCUMENTS[2],
]


def write_corpus(spark, data_dir, doc_rows, label_rows):
    documents(spark, doc_rows).write.parquet(f"{data_dir}/documents.parquet")
    labels(spark, label_rows).write.parquet(f"{data_dir}/labels.parquet")
    return str(data_dir)


@pytest.fixture(scope="module")
def after(spark, tmp_path_factory):
    """Return the input and each stage's output. Every stage also receives conflicting columns."""
    label_rows = [(n, make_labeled_example(n)[1]) for n in range(108)]
    data_dir = write_corpus(
        spark,
        tmp_path_factory.mktemp("corpus"),
        BASE_DOCUMENTS + INJECTED_DOCUMENTS,
        label_rows,
    )
    results = [spark.read.parquet(f"{data_dir}/documents.parquet")]
    for _, stage in corpus_pipeline.STAGES:
        results.append(
            materialize(stage(spark, with_conflicting_columns(results[-1]), data_dir))
        )
    return results


def ids(docs_df):
    return Counter(doc_id for (doc_id,) in collect_sorted(docs_df, "doc_id"))


def test_stages_before_packing_preserve_schema_and_values(after):
    for input_df, output_df in zip(after, after[1:-1], strict=False):
        assert output_df.dtypes == after[0].dtypes
        assert set(collect_sorted(output_df)) <= set(collect_sorted(input_df))


def test_each_filter_drops_only_expected_documents(after):
    assert ids(after[0]) - ids(after[1]) == Counter(list(UNKNOWN_LANGUAGE_TEXTS))
    assert ids(after[1]) - ids(after[2]) == Counter(JUNK_IDS)
    assert ids(after[2]) - ids(after[3]) == Counter([*DUPLICATE_TEXTS, 2])


def test_drops_unknown_languages_in_same_script_and_keeps_mixed_known_languages(spark):
    data_dir = get_data_folder("sf0.01")
    docs_df = spark.read.parquet(f"{data_dir}/documents.parquet")
    # Synthetic test data: Italian, Finnish, Dutch, Portuguese, and concatenated document excerpts.
    unknown_texts = [
        "Domani mattina andiamo al mercato per comprare il pane e la frutta",
        "Huomenna aamulla menemme torille ostamaan leipää ja hedelmiä",
        "Morgenochtend gaan we naar de markt om brood en fruit te kopen",
        "Amanhã de manhã vamos ao mercado comprar pão e fruta",
    ]
    text_by_language = dict(
        collect_sorted(docs_df.filter("n_chars > 300"), "lang", "text")
    )
    multilingual_text = " ".join(text[:300] for text in text_by_language.values())
    injected_df = documents(
        spark, [(-1, multilingual_text), *((-2, text) for text in unknown_texts)]
    )
    filtered_df = corpus_pipeline.keep_known_languages(
        spark, docs_df.unionByName(injected_df), data_dir
    )
    assert ids(filtered_df) == ids(docs_df) + Counter([-1])


def test_packs_every_copy_of_upsampled_documents(after):
    assert max(ids(after[4]).values()) > 1
    assert ids(after[5].filter("piece = 0")) == ids(after[4])
    assert max(get_sequence_sizes(after[5])) <= 2048


def test_filters_keep_readable_documents_without_training_labels(spark, tmp_path):
    docs_df = documents(spark, [(1, "kamo"), (2, "42"), (3, None)])
    data_dir = write_corpus(spark, tmp_path, [], [])
    assert ids(corpus_pipeline.keep_known_languages(spark, docs_df, data_dir)) == {1: 1}
    assert ids(corpus_pipeline.keep_good_quality(spark, docs_df, data_dir)) == ids(
        docs_df
    )


def test_empty_corpus_produces_empty_output(spark, tmp_path):
    assert corpus_pipeline.run(spark, write_corpus(spark, tmp_path, [], [])).isEmpty()
