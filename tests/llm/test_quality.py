"""Test the byte-level quality classifier's gradient and its accuracy on unseen synthetic text."""

import numpy as np
import pytest

from feedrecon.llm.byte_network import (
    FILTER_WIDTH,
    PADDING,
    ByteNetwork,
    split_into_chunks,
)
from feedrecon.llm.quality import fit_quality_classifier, with_quality
from feedrecon.sources.tables import create_local_df
from tests.comparison import collect_sorted
from tests.llm.corpus import (
    EDGE_CASE_DOCUMENTS,
    SYLLABLES,
    documents,
    sort_rows,
    generate_text,
)


def make_labeled_example(seed):
    """Return a (text, label) pair. Every fourth seed yields one of three low-quality variants."""
    text = generate_text(seed, 40 + seed % 90, list(SYLLABLES)[seed // 12 % 3])
    words = text.split()
    low_quality_variants = {
        0: " | ".join(words),
        4: "!! ".join(words).upper(),
        8: "".join(f"{word} " * 30 for word in words[:5]),
    }
    return low_quality_variants.get(seed % 12, text), int(
        seed % 12 not in low_quality_variants
    )


def labels(spark, rows):
    return create_local_df(spark, rows, "doc_id long, quality int")


@pytest.fixture(scope="module")
def training(spark):
    docs_df = documents(
        spark, [(seed, make_labeled_example(seed)[0]) for seed in range(240)]
    )
    return docs_df, labels(
        spark, [(seed, make_labeled_example(seed)[1]) for seed in range(240)]
    )


@pytest.fixture(scope="module")
def network(training):
    return fit_quality_classifier(*training, steps=150)


@pytest.mark.parametrize("size", [0, 3, 66, 67, 68, 131, 132, 255])
def test_chunks_cover_every_convolution_window(size):
    data = bytes(range(size))
    chunks = [
        bytes(chunk[chunk != PADDING].tolist()) for chunk in split_into_chunks(data)
    ]
    assert chunks and all(chunk in data for chunk in chunks)
    for start in range(size):
        assert any(data[start : start + FILTER_WIDTH] in chunk for chunk in chunks)


def test_gradient_matches_finite_differences():
    rng = np.random.default_rng(0)
    model = ByteNetwork(
        *(rng.normal(0, 0.1, w.shape) for w in ByteNetwork.untrained(rng))
    )
    data = rng.bytes(300)
    gradients = model.gradient(split_into_chunks(data)[None], np.ones(1))
    for name, gradient in gradients._asdict().items():
        perturbation = rng.normal(0, 1e-7, gradient.shape)
        perturbed_model = model._replace(**{name: getattr(model, name) + perturbation})
        loss_delta = np.log(model.probability(data) / perturbed_model.probability(data))
        assert loss_delta == pytest.approx((gradient * perturbation).sum(), rel=1e-3)


def test_classification_accuracy_on_unseen_texts(network):
    examples = [make_labeled_example(seed) for seed in range(1_000, 1_240)]
    is_correct = [
        (network.probability(text.encode()) >= 0.7) == label for text, label in examples
    ]
    assert np.mean(is_correct) >= 0.98


def test_detects_low_quality_text_after_long_clean_prefix(network):
    clean = generate_text(5, 5_000)
    corrupted = f"{clean} {' | '.join(generate_text(6, 15_000).split())}"
    assert (
        network.probability(corrupted.encode())
        < 0.3
        < 0.9
        < network.probability(clean.encode())
    )


def test_training_sample_is_independent_of_partitioning(training):
    docs_df, labels_df = training
    baseline_model, repartitioned_model = (
        fit_quality_classifier(df, labels_df, max_documents=30, max_chunks=2, steps=3)
        for df in (docs_df, docs_df.union(docs_df).repartition(4))
    )
    assert baseline_model.is_trained and all(
        map(np.array_equal, baseline_model, repartitioned_model)
    )


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs, network):
    actual = collect_sorted(with_quality(odd_docs, network), "doc_id", "score")
    expected = [
        (doc_id, network.probability((text or "").encode()))
        for doc_id, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert actual == [pytest.approx(row, abs=1e-6) for row in sort_rows(expected)]
    assert all(0 <= score <= 1 for _, score in actual)
    assert with_quality(no_docs, network).isEmpty()


@pytest.mark.parametrize(
    ("marks", "score"),
    [
        ([], 0.5),
        ([(-20, 1), (None, 0), (501, None), (999, 0)], 0.75),
        ([(500, 1), (500, 0)], 0.25),
    ],
)
def test_score_is_constant_when_a_label_class_is_missing(spark, odd_docs, marks, score):
    untrained = fit_quality_classifier(odd_docs, labels(spark, marks))
    assert not untrained.is_trained
    assert (
        untrained.probability(b"")
        == untrained.probability(b"any")
        == pytest.approx(score)
    )
