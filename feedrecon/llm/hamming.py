"""Link all 64-bit fingerprints within a Hamming distance without enumerating every pair.

In each partition of a :mod:`pigeonhole` plan, the low bits of the key identify a *cell* (a bucket).
For every partition, a fingerprint is indexed as an entry in its own cell and replicated as a probe
to the cells within its threshold. Each task then looks up the keys within the remaining threshold
and verifies the candidates. Skewed cells are split into tiles by salting both sides, with one tile
per combination of probe salt and entry salt.
"""

import math
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.arrays import bounded_slices, concat_ranges
from feedrecon.llm.pigeonhole import (
    BITS,
    SearchPlan,
    flip_masks,
    extract_key,
    plan_search,
)
from feedrecon.llm.tasks import Columns, map_groups, map_partitions
from feedrecon.operators.joins import dimension_join
from feedrecon.sources.storage import materialize

TILE_ROWS = 16_384

# Sentinel radius that marks a row as an index entry rather than a probe.
_ENTRY = -1

# Number of keys looked up, or candidates verified, per batch.
_BATCH_SIZE = 2**19

_CELL_KEYS = ["partition", "cell"]


def _route_to_cells(
    fingerprint_df: DataFrame, plan: SearchPlan, cell_bits: int
) -> DataFrame:
    """Return the entries and probes per cell. A probe's ``radius`` is its remaining threshold."""
    plan_bc = fingerprint_df.sparkSession.sparkContext.broadcast(plan)

    def route_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            nodes = batch["node"].to_numpy()
            fingerprints = batch["fingerprint"].to_numpy()
            for partition, thresholds in enumerate(
                plan_bc.value.thresholds(fingerprints)
            ):
                cells = (
                    extract_key(fingerprints, plan_bc.value.partitions[partition])
                    % 2**cell_bits
                )
                routes = [(np.arange(len(nodes)), 0, np.full(len(nodes), _ENTRY))]
                for mask in flip_masks(cell_bits, int(thresholds.max())).tolist():
                    radius = thresholds - mask.bit_count()
                    routes.append((np.flatnonzero(radius >= 0), mask, radius))
                for rows, mask, radius in routes:
                    yield {
                        "partition": np.full(len(rows), partition),
                        "cell": cells[rows] ^ mask,
                        "radius": radius[rows],
                        "node": nodes[rows],
                        "fingerprint": fingerprints[rows],
                    }

    schema = "partition int, cell long, radius int, node long, fingerprint long"
    return map_partitions(fingerprint_df, route_batches, schema)


def _assign_tiles(routed_df: DataFrame, tile_rows: int) -> DataFrame:
    """Add the salt columns ``entry_part`` and ``probe_part`` to split skewed cells.

    Each row is hashed to one salt on its own side and replicated to every salt on the other side.
    """
    is_entry = F.col("radius") == _ENTRY
    skewed_cells_df = materialize(
        routed_df.groupBy(*_CELL_KEYS)
        .agg(
            F.ceil(F.count_if(is_entry) / tile_rows).alias("entry_parts"),
            F.ceil(F.count_if(~is_entry) / tile_rows).alias("probe_parts"),
        )
        .filter(F.greatest("entry_parts", "probe_parts") > 1)
    )

    def explode_salts(is_own_side: Column, count_col: str) -> Column:
        n_salts = F.greatest(count_col, F.lit(1))
        hashed_salt = F.array(F.pmod(F.xxhash64("fingerprint"), n_salts))
        return F.explode(
            F.when(is_own_side, hashed_salt).otherwise(
                F.sequence(F.lit(0), n_salts - 1)
            )
        )

    return (
        dimension_join(routed_df, skewed_cells_df, _CELL_KEYS, "left", "fingerprint")
        .withColumn("entry_part", explode_salts(is_entry, "entry_parts"))
        .withColumn("probe_part", explode_salts(~is_entry, "probe_parts"))
        .drop("entry_parts", "probe_parts")
    )


def _find_candidates(
    keys: np.ndarray, radii: np.ndarray, key_width: int
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the row indices of (probe, entry) pairs whose keys are within the probe's radius."""
    entries = np.flatnonzero(radii == _ENTRY)
    entries = entries[np.argsort(keys[entries])]
    entry_keys = keys[entries]
    for radius in np.unique(radii[radii != _ENTRY]).tolist():
        probes = np.flatnonzero(radii == radius)
        masks = flip_masks(key_width, radius)
        for batch in np.array_split(
            probes, math.ceil(len(probes) * len(masks) / _BATCH_SIZE)
        ):
            lookup_keys = (keys[batch, None] ^ masks).ravel()
            starts = np.searchsorted(entry_keys, lookup_keys)
            counts = np.searchsorted(entry_keys, lookup_keys, "right") - starts
            probe_rows = np.repeat(batch, len(masks))
            for chunk in bounded_slices(counts, _BATCH_SIZE):
                yield np.repeat(probe_rows[chunk], counts[chunk]), entries[
                    concat_ranges(starts[chunk], counts[chunk])
                ]


def _union_sets(roots: np.ndarray, a: np.ndarray, b: np.ndarray) -> None:
    """Merge the sets of each pair in place (vectorized union-find).

    Before and after the call, ``roots`` maps every element to the minimum of its set.
    """
    while (disjoint := roots[a] != roots[b]).any():
        a, b = roots[a[disjoint]], roots[b[disjoint]]
        np.minimum.at(roots, np.maximum(a, b), np.minimum(a, b))
        while not np.array_equal(grandparents := roots[roots], roots):
            roots[:] = grandparents


def _link_tile(tile: pa.Table, key_bits: list[int], max_distance: int) -> Columns:
    """Link each non-root node to the root of its connected component within the tile."""
    fingerprints = tile["fingerprint"].to_numpy()
    nodes, node_indices = np.unique(tile["node"].to_numpy(), return_inverse=True)
    keys = np.zeros_like(fingerprints) + extract_key(fingerprints, key_bits)
    roots = np.arange(len(nodes))
    for probes, entries in _find_candidates(
        keys, tile["radius"].to_numpy(), len(key_bits)
    ):
        diff_bits = (fingerprints[probes] ^ fingerprints[entries]).view(np.uint64)
        is_match = np.bitwise_count(diff_bits) <= max_distance
        _union_sets(
            roots, node_indices[probes[is_match]], node_indices[entries[is_match]]
        )
    is_non_root = roots != np.arange(len(nodes))
    return {"a": nodes[is_non_root], "b": nodes[roots[is_non_root]]}


def find_hamming_links(
    fingerprint_df: DataFrame,
    max_distance: int,
    n_partitions: int | None = None,
    tile_rows: int = TILE_ROWS,
) -> DataFrame:
    """Return edges ``a``, ``b`` that connect fingerprints within ``max_distance`` bits.

    The edges form the same connected components as the full set of matching pairs.

    ``fingerprint_df`` must be materialized, with non-null long columns ``node`` and ``fingerprint``
    and no duplicate fingerprints. ``n_partitions`` is the number of pigeonhole partitions, chosen
    from the input size by default. A task holds at most about ``tile_rows`` entries and as many
    probes. Neither setting affects the connected components.
    """
    if not 0 <= max_distance < BITS or not 2 <= (n_partitions or 2) <= BITS:
        raise ValueError(
            f"The distance must be below {BITS}, with 2 to {BITS} partitions"
        )
    plan = plan_search(fingerprint_df, max_distance, n_partitions)
    min_width = min(map(len, plan.partitions))
    cell_bits = min(min_width, (4 * plan.n_fingerprints // tile_rows).bit_length())
    key_bits = [bits[cell_bits:] for bits in plan.partitions]

    def find_tile_links(tile: pa.Table) -> Columns:
        return _link_tile(tile, key_bits[tile["partition"][0].as_py()], max_distance)

    tiles_df = _assign_tiles(
        _route_to_cells(fingerprint_df, plan, cell_bits), tile_rows
    )
    return map_groups(
        tiles_df,
        [*_CELL_KEYS, "entry_part", "probe_part"],
        find_tile_links,
        "a long, b long",
    )
