"""Test Poisson sampling against its CDF and source mixtures against their target weights."""

import math
from collections import Counter

import pytest
from pyspark.sql import functions as F

from feedrecon.llm.mixing import (
    Mixture,
    mix_sources,
    poisson_count,
    compute_repetition_rates,
)
from feedrecon.operators import sizes
from tests.comparison import physical_plan, collect_sorted
from tests.llm.corpus import documents


@pytest.fixture(scope="module")
def skewed(spark):
    """Create 9,000 web documents, 900 books, and 100 double-length documents with a null source."""
    doc_id = F.col("id")
    return spark.range(10_000, numPartitions=4).select(
        doc_id.alias("doc_id"),
        F.when(doc_id < 9900, "x").otherwise("xx").alias("text"),
        F.when(doc_id < 9000, "web").when(doc_id < 9900, "books").alias("source"),
    )


@pytest.mark.parametrize("rate", [0.05, 1.0, 6.5, 900.0])
def test_counts_follow_poisson_distribution(spark, rate):
    n_draws = 4_000
    counts_df = spark.range(n_draws).select(poisson_count(F.lit(rate), F.col("id")))
    histogram = Counter(count for (count,) in counts_df.collect())
    cdf_error = 0.0
    for count in range(max(histogram) + 1):
        probability = math.exp(count * math.log(rate) - rate - math.lgamma(count + 1))
        cdf_error += histogram[count] / n_draws - probability
        assert abs(cdf_error) < 1.7 / math.sqrt(n_draws)


def test_repetition_rates_match_expected_values(skewed):
    weighted_mixture = Mixture({"web": 1, None: 3, "absent": 4}, epochs=2)
    assert collect_sorted(compute_repetition_rates(skewed, weighted_mixture)) == [
        (None, 200, 0.75, 75.75),
        ("books", 900, 0.0, 0.0),
        ("web", 9000, 0.25, pytest.approx(5050 / 9000)),
    ]
    rates_df = compute_repetition_rates(skewed, Mixture(temperature=1))
    assert [rate for (rate,) in collect_sorted(rates_df, "rate")] == pytest.approx(
        [1, 1, 1]
    )


def test_mixture_matches_target_weights_and_is_shuffled(skewed):
    mixed_df = mix_sources(skewed, Mixture({"web": 2, "books": 1, None: 1}))
    assert not any(
        node in physical_plan(mixed_df) for node in ("Python", "Arrow", "RDD")
    )
    rows = mixed_df.collect()
    chars_by_source = Counter()
    for row in rows:
        chars_by_source[row.source] += len(row.text)
    assert chars_by_source == pytest.approx(
        {"web": 5050, "books": 2525, None: 2525}, rel=0.08
    )
    copy_counts = Counter(row.doc_id for row in rows)
    expected = [
        (doc_id, copy)
        for doc_id in sorted(copy_counts)
        for copy in range(copy_counts[doc_id])
    ]
    assert sorted((row.doc_id, row.copy) for row in rows) == expected
    assert [row.shuffle_key for row in rows] == sorted(row.shuffle_key for row in rows)
    assert {row.source for row in rows[:100]} == {"web", "books", None}


@pytest.mark.usefixtures("as_if_large")
def test_mixture_depends_on_seed_but_not_partitioning_or_join_strategy(
    skewed, monkeypatch
):
    baseline = mix_sources(skewed, Mixture()).collect()
    assert mix_sources(skewed, Mixture(seed=1)).collect() != baseline
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    assert mix_sources(skewed.repartition(5), Mixture()).collect() == baseline


def test_supports_high_repetition_rates(spark):
    mixed_df = mix_sources(documents(spark, [(1, "x")]), Mixture(epochs=10_000))
    copy_indices = [copy for (copy,) in collect_sorted(mixed_df, "copy")]
    assert (
        copy_indices == list(range(len(copy_indices)))
        and 9_600 < len(copy_indices) < 10_400
    )


@pytest.mark.usefixtures("as_if_large")
def test_rows_with_duplicate_ids_are_sampled_and_shuffled_independently(
    spark, monkeypatch
):
    """Cover three sources: duplicate rows, distinct rows with null IDs, and unique IDs."""
    source_index = F.col("id") % 3
    docs_df = spark.range(15_000, numPartitions=4).select(
        F.when(source_index == 0, -1)
        .when(source_index == 2, F.col("id"))
        .alias("doc_id"),
        F.lit("x").alias("text"),
        F.lit(["repeated", "no id", "unique"])[source_index.cast("int")].alias(
            "source"
        ),
        F.when(source_index == 1, F.create_map(F.lit("page"), "id")).alias("notes"),
        F.lit("extra").alias("_salt"),
    )
    mixed_df = mix_sources(docs_df, Mixture())
    assert not any(
        node in physical_plan(mixed_df) for node in ("Python", "Arrow", "RDD")
    )
    assert mixed_df.columns[:5] == docs_df.columns
    rows = mixed_df.collect()
    sources = ("repeated", "no id", "unique")
    output_counts = Counter(row.source for row in rows)
    assert output_counts == pytest.approx(dict.fromkeys(sources, 5_000), rel=0.05)
    sampled_input_counts = Counter(row.source for row in rows if row.copy == 0)
    assert sampled_input_counts == pytest.approx(
        dict.fromkeys(sources, 5_000 * (1 - 1 / math.e)), rel=0.05
    )
    assert len({row.shuffle_key for row in rows}) == len(rows)

    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    assert mix_sources(docs_df.repartition(5), Mixture()).collect() == rows


def test_handles_edge_cases_and_empty_input(odd_docs, no_docs):
    mixed_df = mix_sources(odd_docs, Mixture(temperature=1, epochs=12))
    input_columns = ("doc_id", "text", "source", "source_key")
    assert set(collect_sorted(mixed_df, *input_columns)) == set(
        collect_sorted(odd_docs, *input_columns)
    )
    assert len(set(mixed_df.columns)) == len(mixed_df.columns)
    assert mix_sources(odd_docs, Mixture({})).isEmpty()
    assert mix_sources(no_docs, Mixture()).isEmpty()


@pytest.mark.parametrize(
    "settings", [{"weights": {"a": -1}}, {"temperature": 0}, {"epochs": -1}]
)
def test_rejects_invalid_mixture_settings(settings):
    with pytest.raises(ValueError):
        Mixture(**settings)
