"""Multi-key matching within groups, without shuffling a row once per key.

Each row is shuffled once, to its group's block. Its keys are then derived and matched locally.
"""

from collections.abc import Callable, Iterator, Mapping

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.fields import compute_once

# Groups are hashed into blocks of about this many rows. If skew gives one side of a block more than
# twice as many, that side is split into parts and the other side is replicated to each part.
BLOCK_ROWS = 50_000

# Probe batches are sized so that one key per probe yields at most about this many matches in total.
_MATCHES_PER_BATCH = 32_768

_PAIRS_SCHEMA = "probe string, member string, id bigint, mark boolean, stands_for bigint, crowd bigint"


def _make_block_search() -> Callable:
    """Build the per-block search as a closure, so executors do not need this package installed."""

    def find_matching_indices(
        sorted_values: np.ndarray, queries: np.ndarray
    ) -> tuple[np.ndarray, np.ndarray]:
        first_idx = np.searchsorted(sorted_values, queries)
        counts = np.searchsorted(sorted_values, queries, "right") - first_idx
        query_idx = np.repeat(np.arange(len(queries)), counts)
        return (
            query_idx,
            np.arange(len(query_idx))
            + (first_idx + counts - np.cumsum(counts))[query_idx],
        )

    def flatten_and_sort_keys(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
        key_lists = table["keys"].combine_chunks()
        keys = key_lists.flatten().to_numpy()
        order = np.argsort(keys)
        return (
            keys[order],
            np.repeat(np.arange(len(table)), key_lists.value_lengths())[order],
        )

    def search_block(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = pa.Table.from_batches(list(batches))
        probes = table.filter(table["id"].is_null())
        members = table.filter(table["id"].is_valid())
        if not (n_members := len(members)):
            return
        if not (count_unmatched := "kind" in table.column_names):
            members = members.append_column("kind", members["group"])
        members = members.sort_by(
            [(name, "ascending") for name in ("group", "kind", "id")]
        )
        member_keys, key_to_member = flatten_and_sort_keys(members)
        groups = members["group"].to_numpy()
        kinds = members["kind"].to_numpy()
        boundaries = (
            np.flatnonzero((groups[1:] != groups[:-1]) | (kinds[1:] != kinds[:-1])) + 1
        )
        kind_starts = np.r_[0, boundaries]
        kind_ends = np.r_[boundaries, n_members]
        is_unsplit = members["member_parts"][0].as_py() == 1

        batch_size = (
            _MATCHES_PER_BATCH
            // np.unique(member_keys, return_counts=True)[1].max(initial=1)
            + 1
        )
        for offset in range(0, len(probes), batch_size):
            probe_batch = probes.slice(offset, batch_size)
            probe_keys, key_to_probe = flatten_and_sort_keys(probe_batch)
            probe_key_idx, member_key_idx = find_matching_indices(
                member_keys, probe_keys
            )
            # Encode each pair as one integer so that a probe's matches within a kind are contiguous.
            matches = np.unique(
                key_to_probe[probe_key_idx] * n_members + key_to_member[member_key_idx]
            )

            probe_idx, kind_idx = find_matching_indices(
                groups[kind_starts], probe_batch["group"].to_numpy()
            )
            start = probe_idx * n_members + kind_starts[kind_idx]
            end = probe_idx * n_members + kind_ends[kind_idx]
            low = np.searchsorted(matches, start)
            high = np.searchsorted(matches, end)
            n_unmatched = ((end - start) - (high - low)) * count_unmatched
            # An encoded pair minus its index is constant up to the first unmatched member.
            gap_offset = (
                np.searchsorted(matches - np.arange(len(matches)), start - low, "right")
                - low
            )

            probe_idx, member_idx = np.divmod(
                np.r_[matches, (start + gap_offset)[n_unmatched > 0]], n_members
            )
            is_final = (np.arange(len(member_idx)) < len(matches)) | is_unsplit
            pairs = {
                "probe": probe_batch["text"].take(probe_idx),
                "member": members["text"].take(member_idx),
                "id": members["id"].take(member_idx),
                "mark": members["mark"].take(member_idx),
                "stands_for": np.r_[
                    np.ones_like(matches), n_unmatched[n_unmatched > 0]
                ],
                "crowd": pa.array(kinds[member_idx], mask=is_final),
            }
            yield from pa.table(pairs).to_batches()

    return search_block


def search_groups(
    probes: DataFrame,
    members: DataFrame,
    n_rows: int,
    group: Column,
    with_keys: Callable[[DataFrame], DataFrame],
) -> DataFrame:
    """Pair each probe with the members of its group that share a key, and count the unmatched.

    Both inputs should be materialized and total about ``n_rows`` rows. Each has a ``text`` column
    from which the ``group`` hash is computed; rows with a null group are dropped. After the
    shuffle, ``with_keys`` adds an array of hashed ``keys``, which must differ between groups.
    Members also have a unique ``id`` and a boolean ``mark``, which are returned alongside the
    ``probe`` and ``member`` texts.

    Unmatched members are counted only if ``with_keys`` also adds a hashed ``kind``. For each probe
    and kind, the unmatched member with the smallest id is returned as a representative, with the
    count in ``stands_for``. If the block's members were split, each part returns a partial count
    with ``crowd`` set to the kind, and the caller must sum them. Otherwise ``crowd`` is null.
    """
    n_blocks = n_rows // BLOCK_ROWS + 1
    combined = (
        members.select("text", "id", "mark")
        .unionByName(probes.select("text"), allowMissingColumns=True)
        .withColumn("block", compute_once(F.pmod(group, n_blocks)))
        .dropna(subset="block")
    )
    side_filters = {"probe": F.isnull("id"), "member": F.isnotnull("id")}
    part_counts = combined.groupBy("block").agg(
        *(
            (F.floor(F.count_if(is_on_side) / (2 * BLOCK_ROWS)) + 1).alias(
                f"{side}_parts"
            )
            for side, is_on_side in side_filters.items()
        )
    )
    combined = combined.join(F.broadcast(part_counts), "block")
    for side, is_on_side in side_filters.items():
        n_parts = F.col(f"{side}_parts")
        assigned_part = F.when(is_on_side, F.array(F.pmod(F.xxhash64("text"), n_parts)))
        combined = combined.withColumn(
            f"{side}_part",
            F.explode(assigned_part.otherwise(F.sequence(F.lit(0), n_parts - 1))),
        )
    partition_cols = ["block", "probe_part", "member_part"]
    return (
        combined.drop("probe_parts")
        .repartition(n_blocks, *partition_cols)
        .withColumn("group", group)
        .transform(with_keys)
        .groupBy(*partition_cols)
        .applyInArrow(_make_block_search(), _PAIRS_SCHEMA)
    )


def pre_aggregate(df: DataFrame, measures: Mapping[str, str]) -> DataFrame:
    """Partially aggregate ``measures`` by all other columns, without a shuffle.

    ``measures`` maps columns of type long to ``min``, ``max`` or ``sum``. Rows are combined only
    within an Arrow batch, so the caller must still run a final aggregation. The output is small
    when rows with equal keys are adjacent, as a probe's pairs are after :func:`search_groups`.
    """
    group_cols = [name for name in df.columns if name not in measures]
    aggregations = list(measures.items())
    output_cols = [*group_cols, *measures]

    def aggregate_batches(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            grouped = pa.Table.from_batches([batch]).group_by(
                group_cols, use_threads=False
            )
            yield from grouped.aggregate(aggregations).rename_columns(
                output_cols
            ).to_batches()

    return df.mapInArrow(aggregate_batches, df.select(output_cols).schema.toNullable())
