"""Check the generic operators against plain joins, windows and brute force on skewed data."""

import random
from itertools import product

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from feedrecon.operators import joins, sizes
from feedrecon.operators.bloom import build_filter, probe_filter
from feedrecon.operators.components import connected_components
from feedrecon.operators.near_match import one_edit_candidates
from feedrecon.operators.ordering import (
    forward_fill,
    first_per_group,
    with_position,
    with_run_number,
)
from feedrecon.operators.summaries import exact_percentiles
from feedrecon.sources.tables import create_local_df
from tests.comparison import physical_plan, collect_sorted

pytestmark = pytest.mark.usefixtures("as_if_large")


def make_skewed_df(spark, n_rows):
    """Build a DataFrame where a third of the rows share a hot key and a third have a null key."""
    row_id = F.col("id")
    key = F.when(row_id % 3 == 0, "7").when(
        row_id % 3 == 1, (row_id % 500).cast("string")
    )
    return spark.range(n_rows).select("id", key.alias("key"))


def max_partition_fraction(df):
    partition_sizes = [
        size for _, size in df.groupBy(F.spark_partition_id()).count().collect()
    ]
    return max(partition_sizes) / sum(partition_sizes)


@pytest.fixture
def lookup(spark):
    return spark.range(250).select(
        F.col("id").cast("string").alias("key"), F.col("id").alias("v")
    )


@pytest.mark.parametrize("how", ["inner", "left", "left_semi", "left_anti"])
def test_skew_join_matches_plain_join(spark, lookup, how):
    df = make_skewed_df(spark, 18_000)
    assert len(joins.heavy_keys(df, ["key"])) == 2
    joined_df = joins.skew_join(df, lookup, ["key"], how, "id")
    assert collect_sorted(joined_df) == collect_sorted(df.join(lookup, "key", how))


def test_skew_join_balances_hot_and_null_keys(spark, lookup):
    df = make_skewed_df(spark, 60_000)
    assert (
        max_partition_fraction(df.join(lookup, "key", "left").filter("id > 0 OR v > 0"))
        > 0.33
    )
    joined_df = joins.skew_join(df, lookup, ["key"], "left", "id")
    assert max_partition_fraction(joined_df.filter("id > 0 OR v > 0")) < 0.2


def test_skew_join_rejects_join_types_that_duplicate_lookup_rows(spark, lookup):
    with pytest.raises(ValueError, match="full"):
        joins.skew_join(make_skewed_df(spark, 10), lookup, ["key"], "full", "id")


def test_dimension_join_broadcasts_only_small_tables(spark, lookup, monkeypatch):
    df = make_skewed_df(spark, 900)
    broadcast_df = joins.dimension_join(df, lookup, ["key"], "inner", "id")
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 10_000)
    shuffled_df = joins.dimension_join(df, lookup, ["key"], "inner", "id")
    assert "Broadcast" in physical_plan(broadcast_df)
    assert "Broadcast" not in physical_plan(shuffled_df)
    assert collect_sorted(broadcast_df) == collect_sorted(shuffled_df)


@pytest.mark.parametrize("how", ["left_semi", "left_anti"])
def test_filter_join_salts_hot_key_with_identical_rows(spark, lookup, monkeypatch, how):
    monkeypatch.setattr(sizes, "MAX_BROADCAST_BYTES", 0)
    df = (
        make_skewed_df(spark, 18_000)
        .repartition(32)
        .select(F.lit("own").alias("_salt"), "key")
    )
    filtered_df = joins.filter_join(df, lookup.select("key"), how)
    assert filtered_df.columns == df.columns
    assert collect_sorted(filtered_df) == collect_sorted(
        df.join(lookup, "key", how), *df.columns
    )
    assert max_partition_fraction(filtered_df) < 0.3


def test_is_broadcastable_accounts_for_row_size(spark):
    df = spark.range(20).select(F.repeat(F.lit("x"), 2**20).alias("text"))
    assert not sizes.is_broadcastable(df)
    assert sizes.is_broadcastable(df.limit(2)) and sizes.is_broadcastable(df.limit(0))


def test_many_to_many_join_handles_skew_on_both_sides(spark, monkeypatch):
    monkeypatch.setattr(joins, "PROBE_SHARE", 1.0)
    left = make_skewed_df(spark, 600)
    right = make_skewed_df(spark, 300).toDF("other", "key")
    pairs = joins.many_to_many_join(left, right, ["key"], "id", "other")
    assert collect_sorted(pairs) == collect_sorted(left.join(right, "key"))
    assert max_partition_fraction(pairs) < 0.2


def test_first_per_group_applies_limit_before_shuffle(spark):
    result_df = first_per_group(make_skewed_df(spark, 900), ["key"], [F.desc("id")])
    after_shuffle, before_shuffle = physical_plan(result_df).split("Exchange")
    assert "WindowGroupLimit" in before_shuffle and "WindowGroupLimit" in after_shuffle
    assert collect_sorted(result_df, "key", "id") == collect_sorted(
        make_skewed_df(spark, 900).groupBy("key").max("id")
    )


def test_with_position_matches_global_row_number(spark):
    df = make_skewed_df(spark, 2000)
    order = [F.desc_nulls_last("key"), "id"]
    expected_df = df.withColumn("position", F.row_number().over(Window.orderBy(*order)))
    assert collect_sorted(with_position(df, order)) == collect_sorted(expected_df)


@pytest.mark.parametrize("every", [2, 97, 1201])
def test_forward_fill_crosses_partitions_but_not_groups(spark, every):
    df = make_skewed_df(spark, 2000).withColumn(
        "v", F.when(F.col("id") % every == 0, F.col("id"))
    )
    expected_df = df.withColumn(
        "v", F.last("v", True).over(Window.partitionBy("key").orderBy("id"))
    )
    assert collect_sorted(forward_fill(df, ["key"], ["id"], ["v"])) == collect_sorted(
        expected_df
    )


@pytest.mark.parametrize("length", [1, 3, 40, 5000])
def test_run_numbers_continue_across_partitions(spark, length):
    value = F.nullif(F.floor(F.col("id") / length) % 2, F.lit(1))
    df = make_skewed_df(spark, 2000).withColumn("v", value)
    window = Window.partitionBy("key").orderBy("id")
    is_run_start = (F.row_number().over(window) == 1) | ~F.lag("v").over(
        window
    ).eqNullSafe(df.v)
    expected_df = df.withColumn("run", is_run_start).withColumn(
        "run", F.count_if("run").over(window)
    )
    assert collect_sorted(with_run_number(df, ["key"], ["id"], "v")) == collect_sorted(
        expected_df
    )


def test_connected_components_handles_long_chains_hubs_and_cycles(spark):
    shuffled = random.Random(0).sample(range(100, 160), 60)
    groups = [list(range(40)), shuffled, [300, 301, 302, 300]]
    edges = [edge for group in groups for edge in zip(group, group[1:])]
    edges += [(250, leaf) for leaf in range(200, 280)] + [(999, 999), (5, None), (1, 0)]
    expected = {
        (node, min(group))
        for group in (*groups, range(200, 280))
        for node in group
        if node != min(group)
    }
    components = connected_components(
        create_local_df(spark, edges, "a bigint, b bigint"), "a", "b"
    )
    assert collect_sorted(components) == sorted(expected)


@pytest.mark.parametrize("broadcast", [False, True])
@pytest.mark.parametrize("windows", [1, 4])
def test_candidates_include_all_pairs_within_one_edit(
    spark, monkeypatch, windows, broadcast
):
    monkeypatch.setattr(
        sizes, "MAX_BROADCAST_BYTES", sizes.MAX_BROADCAST_BYTES * broadcast
    )
    texts = {
        "".join(chars) for size in range(1, 8) for chars in product("a😀", repeat=size)
    }

    def generate_edits(text):
        for pos in range(len(text) + 1):
            head, tail = text[:pos], text[pos:]
            yield from (head + tail[1:], head + tail[:2][::-1] + tail[2:])
            yield from (
                head + char + rest for char in "a😀" for rest in (tail, tail[1:])
            )

    probes = create_local_df(
        spark, [(0, text) for text in texts], "block int, a string"
    )
    candidates = one_edit_candidates(
        probes, probes.toDF("block", "b"), ["block"], ("a", "b"), ("a", "b"), windows
    )
    expected = {
        (text, other)
        for text in texts
        for other in generate_edits(text)
        if other in texts
    }
    assert expected <= set(collect_sorted(candidates, "a", "b"))
    plan = physical_plan(candidates)
    assert ("Broadcast" in plan, "hashpartitioning" in plan) == (
        broadcast,
        not broadcast,
    )


def test_bloom_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys = spark.range(200_000).select("id", F.col("id").cast("string").alias("key"))
    bloom_filter = build_filter(keys.filter("id < 50000"), "key")
    probed_df = probe_filter(keys, "key", bloom_filter, "maybe")
    hit_rates = dict(
        probed_df.groupBy(F.col("id") < 50_000)
        .agg(F.avg(F.expr("int(maybe)")))
        .collect()
    )
    assert hit_rates[True] == 1
    assert hit_rates[False] < 0.005


def test_exact_percentiles_are_not_interpolated(spark):
    rows = [("a", value) for value in (-3, 1, 1, 8)] + [("b", 5)]
    result_df = exact_percentiles(
        create_local_df(spark, rows, "g string, v int"), "g", "v", (25, 26, 76)
    )
    assert collect_sorted(result_df) == [("a", 4, -3, 1, 8), ("b", 1, 5, 5, 5)]
