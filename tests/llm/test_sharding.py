"""Tests for the shard lookup table and row-to-shard assignment."""

from collections import Counter

import pytest
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from feedrecon.llm.sharding import build_lookup_table, with_shard, write_shards
from tests.comparison import physical_plan, collect_sorted
from tests.llm.corpus import EDGE_CASE_DOCUMENTS, sort_rows


@pytest.mark.parametrize(
    ("n_shards", "size"), [(1, 2), (7, 7), (7, 701), (256, 65_537)]
)
def test_slots_are_evenly_distributed_across_shards(n_shards, size):
    slot_counts = Counter(build_lookup_table(n_shards, size))
    assert slot_counts.keys() == set(range(n_shards)) and slot_counts.total() == size
    assert max(slot_counts.values()) - min(slot_counts.values()) <= 1


def test_resharding_moves_few_slots_between_retained_shards():
    original_table = build_lookup_table(50, 10_007)
    for shards in (range(51), set(range(50)) - {17}):
        assignments = zip(
            original_table, build_lookup_table(shards, 10_007), strict=True
        )
        assert (
            sum(old != new and old in shards and new < 50 for old, new in assignments)
            < 300
        )


@pytest.mark.parametrize(
    ("shards", "size"), [(3, 100), (3, 1), (0, 7), (8, 7), (3, 2**31 - 1)]
)
def test_rejects_invalid_lookup_table_parameters(shards, size):
    with pytest.raises(ValueError):
        build_lookup_table(shards, size)


def test_assigns_rows_to_shards_by_hash_slot(odd_docs, no_docs):
    def compute_slot(doc_id):
        hash_value = 42 if doc_id is None else xxh64_intdigest(str(doc_id).encode(), 42)
        return int.from_bytes(hash_value.to_bytes(8), signed=True) % 101

    lookup_table = build_lookup_table(5, 101)
    sharded_df = with_shard(odd_docs, 5, table_size=101)
    expected = [
        (n, text, compute_slot(n), lookup_table[compute_slot(n)])
        for n, text, *_ in EDGE_CASE_DOCUMENTS
    ]
    assert collect_sorted(sharded_df, "doc_id", "text", "slot", "shard") == sort_rows(
        expected
    )
    assert len(sharded_df.columns) == len(odd_docs.columns)
    assert with_shard(no_docs, 5, table_size=101).isEmpty()


@pytest.mark.usefixtures("as_if_large")
def test_sharding_is_balanced_without_shuffle_or_python_udfs(spark, home):
    sharded_df = with_shard(spark.range(40_000).toDF("doc_id"), 4, table_size=1009)
    plan = physical_plan(sharded_df)
    assert "BroadcastHashJoin" in plan
    assert not any(
        operator in plan for operator in ("partitioning", "Python", "Arrow", "RDD")
    )
    write_shards(sharded_df, f"{home}/shards")
    counts_df = spark.read.parquet(f"{home}/shards").groupBy("shard").agg(F.count("*"))
    assert dict(collect_sorted(counts_df)) == pytest.approx(
        dict.fromkeys(range(4), 10_000), rel=0.04
    )
