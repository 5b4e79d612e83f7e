"""Test that approximate results stay within their error bounds of the exact values."""

from bisect import bisect_left, bisect_right
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedrecon.models import sketches
from feedrecon.queries import estimates, estimates_sql
from feedrecon.sources.tables import create_local_df, read_tables
from tests.comparison import get_data_folder, collect_sorted, run_sql


@pytest.fixture(params=["sf0.1", "invented"])
def folder(request, odd_folder):
    return odd_folder if request.param == "invented" else get_data_folder(request.param)


def by_key(rows):
    return {tuple(row[:-1]): row[-1] for row in rows}


def compute_exact_results(statement, folder):
    return by_key(run_sql(statement, folder).fetchall())


def test_distinct_person_counts_are_within_five_percent(spark, folder):
    actual = by_key(estimates.approx_distinct_persons(spark, folder).collect())
    assert actual == pytest.approx(
        compute_exact_results(estimates_sql.TRUE_DISTINCT_PERSONS, folder), 0.05, 2
    )


def test_distinct_count_ignores_duplicates_and_row_order(spark, home):
    reports_df, files_df = read_tables(
        spark, get_data_folder("sf0.1"), "audit_rows", "audit_files"
    )
    duplicated_df = reports_df.union(reports_df).repartition(5)
    expected_df = sketches.estimate_distinct_persons(
        reports_df, files_df, home / "once"
    ).drop("n_rows")
    actual_df = sketches.estimate_distinct_persons(
        duplicated_df, files_df, home / "twice"
    ).drop("n_rows")
    assert collect_sorted(expected_df) == collect_sorted(actual_df)


def test_lag_percentile_rank_error_is_within_half_a_percent(spark, folder):
    exact_lags = compute_exact_results(estimates_sql.TRUE_REPORTING_LAGS, folder)
    actual = collect_sorted(estimates.approx_reporting_lag(spark, folder))
    expected_keys = [
        (source, percentile)
        for (source,) in sorted(exact_lags)
        for percentile in (50, 90, 99)
    ]
    assert [row[:2] for row in actual] == expected_keys
    for source, percentile, n_rows, lag in actual:
        lags = exact_lags[(source,)]
        ranks = range(bisect_left(lags, lag) + 1, bisect_right(lags, lag) + 1)
        assert n_rows == len(lags)
        assert (
            min(abs(rank - n_rows * percentile / 100) for rank in ranks)
            <= 1 + 0.005 * n_rows
        )


def test_heavy_hitters_include_all_keys_above_two_percent_and_none_below_one(
    spark, folder
):
    exact_counts = compute_exact_results(estimates_sql.TRUE_KEY_COUNTS, folder)
    actual = by_key(estimates.approx_flooding_keys(spark, folder).collect())
    assert (
        actual.keys()
        >= {key for key, count in exact_counts.items() if count > 0.02 * key[-1]}
        != set()
    )
    for key, estimate in actual.items():
        assert exact_counts[key] >= 0.01 * key[-1] >= abs(estimate - exact_counts[key])


def test_membership_filter_is_compact_and_has_no_false_negatives(spark, home, folder):
    reports_df, master_df = read_tables(spark, folder, "audit_rows", "person_records")
    is_entered = compute_exact_results(estimates_sql.TRUE_ENTERED_KEYS, folder)
    actual = by_key(sketches.screen_entered_keys(reports_df, master_df, home).collect())
    false_positive_flags = [actual[key] for key in is_entered if not is_entered[key]]
    assert actual.keys() == is_entered.keys()
    assert all(actual[key] for key in is_entered if is_entered[key])
    assert sum(false_positive_flags) <= 0.01 * len(false_positive_flags) + 3

    n_entered = (
        master_df.dropna(subset=["ssn", "entered_date"])
        .select("ssn")
        .distinct()
        .count()
    )
    stored_bytes = sum(
        path.stat().st_size for path in Path(home.path).rglob("*") if path.is_file()
    )
    assert stored_bytes <= 4 * n_entered + 4096


def test_file_overlap_is_within_tolerance_and_exact_for_duplicates(spark, folder):
    expected = compute_exact_results(estimates_sql.TRUE_FILE_OVERLAP, folder)
    actual = by_key(estimates.approx_file_overlap(spark, folder).collect())
    assert actual == pytest.approx(expected, abs=0.05)
    assert {
        actual[pair] for pair, similarity in expected.items() if similarity == 1
    } == {1}


def test_file_overlap_when_cardinality_far_exceeds_sketch_size(spark):
    def make_file_df(file_id, start_id, n_partitions):
        ids_df = spark.range(
            start_id, start_id + 200_000, numPartitions=n_partitions
        ).repartition(n_partitions)
        return ids_df.select(
            F.lit(file_id).alias("file_id"),
            F.col("id").alias("row_id"),
            F.col("id").cast("string").alias("ss"),
            F.lit("90").alias("q_factor"),
        )

    reports_df = (
        make_file_df(1, 0, 1)
        .union(make_file_df(2, 0, 5))
        .union(make_file_df(3, 100_000, 3))
    )
    file_rows = [(file_id, "death_audit.csv") for file_id in (1, 2, 3)]
    files_df = create_local_df(spark, file_rows, "file_id bigint, filename string")
    actual = by_key(sketches.estimate_file_overlap(reports_df, files_df).collect())
    assert actual[1, 2] == 1
    assert actual == pytest.approx({(1, 2): 1, (1, 3): 1 / 3, (2, 3): 1 / 3}, abs=0.02)
