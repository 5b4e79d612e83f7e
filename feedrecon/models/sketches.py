"""Approximate statistics from bounded-size sketches that are built per task and merged by Spark."""

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.fields import compute_once, parse_day, normalize_source
from feedrecon.functions.periods import calendar_days, month_of
from feedrecon.operators.bloom import build_filter, probe_filter
from feedrecon.operators.summaries import aggregate_with_subtotals
from feedrecon.plans.deliveries import (
    get_delivered_reports,
    deliveries,
    get_reports_for_files,
)
from feedrecon.plans.feed import get_keyed_reports
from feedrecon.plans.master import get_entered_records
from feedrecon.sources.storage import Location, materialize
from feedrecon.sources.versions import SnapshotTable

# 2**14 registers give a standard error of 0.8%.
_HLL_PRECISION = 14

# Retaining at least 2**13 hashes gives a standard error under 0.006 for a proportion.
_THETA_PRECISION = 13

# The relative rank error is at most 1 / accuracy.
_PERCENTILE_ACCURACY = 1000

# The count error is at most 0.2% of the rows.
_MAX_ITEMS_TRACKED = 1500


def estimate_distinct_persons(
    reports: DataFrame, listing: DataFrame, sketch_dir: Location
) -> DataFrame:
    """Count reports and estimate distinct persons per source and arrival month, with subtotals.

    One HyperLogLog sketch per source and month is written to ``sketch_dir``. All totals are unions
    of these sketches.
    """
    files = deliveries(listing).withColumn("arrival_month", month_of("arrived_at"))
    sketches = SnapshotTable(sketch_dir).write(
        get_reports_for_files(get_keyed_reports(reports), files, "arrival_month")
        .groupBy(normalize_source("src").alias("source"), "arrival_month")
        .agg(
            F.count("*").alias("n_rows"),
            F.hll_sketch_agg("ss", _HLL_PRECISION).alias("keys"),
        )
    )
    # A sketch's estimate depends on row order until it has been merged with a large sketch.
    merged_sketch = F.hll_union_agg("keys")
    measures = [
        F.sum("n_rows").alias("n_rows"),
        F.hll_sketch_estimate(F.hll_union(merged_sketch, merged_sketch)).alias(
            "approx_keys"
        ),
    ]
    return aggregate_with_subtotals(
        sketches, {"source": "source", "month": "arrival_month"}, measures
    )


def estimate_reporting_lag(
    reports: DataFrame, listing: DataFrame, percentiles: Sequence[int] = (50, 90, 99)
) -> DataFrame:
    """Estimate per-source percentiles of the calendar days from death to report arrival."""
    lag = compute_once(calendar_days(parse_day("f_dod"), "arrived_at"))
    quantiles = [percentile / 100 for percentile in percentiles]
    return (
        get_delivered_reports(reports, listing)
        .withColumn("lag", lag)
        .groupBy(normalize_source("src").alias("source"))
        .agg(
            F.count("lag").alias("n_rows"),
            F.percentile_approx("lag", quantiles, _PERCENTILE_ACCURACY).alias("lags"),
        )
        .select("*", F.posexplode("lags").alias("place", "lag_days"))
        .withColumn("percent", F.lit(list(percentiles))[F.col("place")])
        .select("source", "percent", "n_rows", "lag_days")
    )


def find_frequent_keys(reports: DataFrame, min_share: float = 0.015) -> DataFrame:
    """Find the keys above ``min_share`` of each file's keyed rows using a frequent-items sketch."""
    k = F.lit(int(2 / min_share))
    top_keys = F.call_function(
        "approx_top_k", F.col("ss"), k, F.lit(_MAX_ITEMS_TRACKED)
    )
    return (
        get_keyed_reports(reports)
        .groupBy("file_id")
        .agg(F.count("*").alias("n_rows"), top_keys.alias("commonest"))
        .select("file_id", "n_rows", F.inline("commonest").alias("ss", "approx_count"))
        .filter(F.col("approx_count") > F.col("n_rows") * min_share)
        .select("file_id", "ss", "n_rows", "approx_count")
    )


def screen_entered_keys(
    reports: DataFrame, master: DataFrame, filter_dir: Location
) -> DataFrame:
    """Return ``maybe_entered`` for each reported person; if false, no master lookup is needed.

    The flag comes from a Bloom filter of the entered keys, which is written to ``filter_dir``.
    """
    blocks = SnapshotTable(filter_dir).write(
        build_filter(get_entered_records(master), "ss")
    )
    return probe_filter(
        get_keyed_reports(reports).select("ss").distinct(),
        "ss",
        blocks,
        "maybe_entered",
    )


def estimate_file_overlap(reports: DataFrame, listing: DataFrame) -> DataFrame:
    """Estimate the Jaccard similarity of the persons in each pair of deliveries.

    Each delivery is reduced to one theta sketch, and only the sketches are joined. The intersection
    and both differences come from the same sample, so identical sets give exactly 1.
    """
    sketches = materialize(
        get_reports_for_files(get_keyed_reports(reports), deliveries(listing))
        .groupBy("file_id")
        .agg(F.theta_sketch_agg("ss", _THETA_PRECISION).alias("sketch"))
    )
    following_window = Window.orderBy("file_id").rowsBetween(
        1, Window.unboundedFollowing
    )
    pairs = sketches.select(
        F.col("file_id").alias("file_a"),
        F.collect_list("file_id").over(following_window).alias("later"),
    ).select("file_a", F.explode("later").alias("file_b"))
    shared = F.theta_sketch_estimate(F.theta_intersection("a", "b"))
    only_a = F.theta_sketch_estimate(F.theta_difference("a", "b"))
    only_b = F.theta_sketch_estimate(F.theta_difference("b", "a"))
    return (
        pairs.repartition(
            reports.sparkSession.sparkContext.defaultParallelism, "file_a"
        )
        .join(sketches.toDF("file_a", "a"), "file_a")
        .join(sketches.toDF("file_b", "b"), "file_b")
        .select(
            "file_a",
            "file_b",
            (shared / (shared + only_a + only_b)).alias("approx_jaccard"),
        )
    )
