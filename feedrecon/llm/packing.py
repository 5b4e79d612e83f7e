"""Pack documents into training sequences with bulk-synchronous best-fit bin packing.

A piece longer than half the capacity opens a sequence, whose remaining capacity is a *gap*. The
other pieces are placed in supersteps, each of which processes all waiting pieces and gaps at once:

1. **Sort.** Range-sort pieces and gaps together by descending size.
2. **Sweep.** In that order, each gap is pushed onto a stack and each piece pops its successor: the
   smallest gap that fits and that no higher-ranked piece has taken. The stack is implicit. Its
   height is a running sum, offset in each partition by the totals of the preceding partitions, and
   a piece's successor is the previous row at the same height.
3. **Open.** Group the longest unmatched pieces by rank and open a new sequence for each group.
4. **Update.** Subtract the placed pieces from their gaps and write the state to shared storage.

The maximum waiting piece length decreases geometrically, so the number of supersteps depends on the
capacity and not on the number of documents. No task processes a group of more than about twice the
capacity in rows, regardless of how many pieces have the same length.
"""

from bisect import bisect_right
from collections.abc import Iterator
from functools import reduce
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.llm.arrays import to_binary_column, lengths_to_offsets, concat_ranges
from feedrecon.llm.columns import create_integer_table, sanitize_text
from feedrecon.llm.tasks import Columns, map_partitions
from feedrecon.llm.tokens import Vocabulary
from feedrecon.operators.names import unique_column_name
from feedrecon.sources.storage import materialize

# State row kinds. Gaps sort before pieces of the same size so that exact fits are matched.
_GAP, _WAITING, _PLACED = 0, 1, 2

# Minimum length, as a fraction of the longest unmatched piece, to open a sequence in a superstep.
# Shorter pieces wait for the gaps that those sequences leave.
_OPENING_BAND = 2 / 3


def split_documents(
    docs: DataFrame,
    vocabulary: Vocabulary,
    capacity: int,
    key: str = "doc_id",
    text: str = "text",
) -> DataFrame:
    """Tokenize documents and split them into pieces of at most ``capacity`` tokens.

    Only a document's first piece can be shorter than ``capacity``.

    Returns ``doc_id``, ``piece`` (zero-based), ``start`` (token offset in the document), ``length``
    and ``ids`` (little-endian uint32). Every row is treated as a document, even with a null or
    duplicate id. Null or empty text yields only the end token. Other columns are ignored.
    """
    if capacity < 1:
        raise ValueError("A sequence must hold at least one token")

    def tokenize_and_split(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        for batch in batches:
            for row_slice, ids, offsets in vocabulary.encode(batch["text"]):
                full_pieces, remainder = np.divmod(np.diff(offsets) - 1, capacity)
                doc_index = np.repeat(np.arange(len(remainder)), full_pieces + 1)
                piece = concat_ranges(0, full_pieces + 1)
                length = np.where(piece == 0, remainder[doc_index] + 1, capacity)
                bounds = lengths_to_offsets(length)
                yield {
                    "doc_id": batch["doc_id"][row_slice].take(doc_index),
                    "piece": piece,
                    "start": bounds[:-1] - offsets[doc_index],
                    "length": length,
                    "ids": to_binary_column(ids.astype("<u4", copy=False), bounds),
                }

    texts = docs.select(
        F.col(key).cast("long").alias("doc_id"), sanitize_text(text).alias("text")
    )
    return map_partitions(
        texts,
        tokenize_and_split,
        "doc_id long, piece int, start long, length long, ids binary",
    )


class _RowGroup(NamedTuple):
    """A run of consecutive rows with the same kind and size within one range partition."""

    first_place: int
    part: int
    kind: int
    size: int
    n_rows: int


class _SweepPlan:
    """Cross-partition sweep state, built from at most two counts per size plus one per partition.

    A gap that fits several of the longest waiting pieces is pushed onto the stack that many times.
    """

    def __init__(self, runs: list[_RowGroup]):
        sizes = [run.size for run in runs if run.kind == _WAITING]
        self.runs = runs
        self.longest = max(sizes)
        self.shortest = min(sizes)
        self.steps = [
            max(1, run.size // self.longest) if run.kind == _GAP else -1 for run in runs
        ]
        self.heights = lengths_to_offsets(
            np.multiply(self.steps, [run.n_rows for run in runs])
        ).tolist()

    def carries(self) -> list[tuple[int, ...]]:
        """Return each run's start position, join key, initial stack height and delta per row."""
        rows = zip(self.runs, self.heights[:-1], self.steps, strict=True)
        return [(*run[:4], height, step) for run, height, step in rows]

    def _heights_after_pieces(self) -> Iterator[tuple[int, int]]:
        for run, height in zip(self.runs, self.heights[1:], strict=True):
            if run.kind == _WAITING:
                yield run.size, height

    def lowest_level(self) -> int:
        """Return the lowest stack level that any piece reaches."""
        return min(height for _, height in self._heights_after_pieces()) + 1

    def opening_groups(self, capacity: int) -> list[range]:
        """Return the ranks at which new sequences start, with unmatched pieces ranked longest first.

        Each unmatched piece lowers the stack height to a new minimum, which gives its rank. Enough
        pieces are reserved to fill any capacity that the gaps may have left after this superstep.
        """
        sizes, ends = [], []
        for size, height in self._heights_after_pieces():
            if -height > (ends[-1] if ends else 0):
                sizes.append(size)
                ends.append(-height)
        if not sizes:
            return []
        last_eligible = sum(size >= _OPENING_BAND * sizes[0] for size in sizes) - 1
        n_reserved = sum(
            run.n_rows * max(0, run.size // sizes[last_eligible] - step)
            for run, step in zip(self.runs, self.steps, strict=True)
            if run.kind == _GAP
        )
        end_by_group_size = {
            capacity // size: end for size, end in zip(sizes, ends, strict=True)
        }
        groups = []
        rank = 0
        limit = ends[last_eligible] - n_reserved
        while rank < limit:
            group_size = capacity // sizes[bisect_right(ends, rank)]
            groups.append(
                range(rank, min(end_by_group_size[group_size], limit), group_size)
            )
            rank = groups[-1][-1] + group_size
        return groups


def _build_state_row(
    kind: int,
    size: Column,
    row_id: Column,
    sequence_id: Column | None,
    offset: Column | None,
) -> Column:
    values = {"size": size, "id": row_id, "sequence_id": sequence_id, "offset": offset}
    fields = (F.lit(value).cast("long").alias(name) for name, value in values.items())
    return F.struct(F.lit(kind).alias("kind"), *fields)


def _range_sort_state(state: DataFrame) -> tuple[DataFrame, list[_RowGroup]]:
    """Sort and materialize the state with partition ids and row positions, and collect its runs."""
    position_cols = {
        "part": F.spark_partition_id(),
        "place": F.monotonically_increasing_id(),
    }
    materialized = materialize(
        state.orderBy(F.desc("size"), "kind", "id").withColumns(position_cols)
    )
    runs = (
        materialized.filter(F.col("kind") != _PLACED)
        .groupBy("part", "kind", "size")
        .agg(F.min("place").alias("first_place"), F.count("*").alias("n_rows"))
    )
    return materialized, sorted(_RowGroup(**run.asDict()) for run in runs.collect())


def _with_targets(state: DataFrame, sweep: _SweepPlan, capacity: int) -> DataFrame:
    """Add each piece's ``target``: its successor's id, a negative new-sequence id, or its own id."""
    column_names = ("first_place", "part", "kind", "size", "height_before", "step")
    run_offsets = create_integer_table(
        state.sparkSession, sweep.carries(), *column_names
    )
    is_gap = F.col("kind") == _GAP
    step = F.col("step")
    level = F.col("level")
    height = F.col("height_before") + step * (F.col("place") - F.col("first_place") + 1)
    top = F.when(is_gap, height).otherwise(height + 1)
    bottom = F.least(
        top, F.greatest(top - F.abs(step) + 1, F.lit(sweep.lowest_level()))
    )

    rank = -level
    new_sequence_ids = (
        F.when(
            rank.between(start_ranks.start, start_ranks[-1] + start_ranks.step - 1),
            (rank - start_ranks.start) % start_ranks.step - rank - 1,
        )
        for start_ranks in sweep.opening_groups(capacity)
    )
    successor = F.lag("id").over(Window.partitionBy("level").orderBy("place"))
    target = F.coalesce(
        F.when(is_gap, F.col("id")), successor, *new_sequence_ids, F.col("id")
    )
    return (
        state.join(F.broadcast(run_offsets), ["part", "kind", "size"])
        .withColumn("level", F.explode(F.sequence(bottom, top)))
        .select("kind", "size", "id", "place", "level", (level == top).alias("is_top"))
        .withColumn("target", target)
        .filter("is_top")
        .select("kind", "size", "id", "target")
    )


def _advance_state(
    assignments: DataFrame, capacity: int, min_piece_size: int
) -> DataFrame:
    """Return the next state: placed pieces, waiting pieces, and gaps that can still fit a piece."""
    size = F.col("size")
    row_id = F.col("id")
    is_gap = F.col("kind") == _GAP
    target_window = Window.partitionBy("target").orderBy("kind", F.desc("size"), "id")
    running_window = target_window.rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    filled = assignments.withColumns(
        {
            "sequence": F.first("id").over(running_window),
            "end": F.sum(F.when(is_gap, capacity - size).otherwise(size)).over(
                running_window
            ),
            "is_last": F.lead("id").over(target_window).isNull(),
        }
    )
    sequence = F.col("sequence")
    remaining_capacity = capacity - F.col("end")
    is_waiting = ~is_gap & (F.col("target") == row_id)
    leaves_gap = ~is_waiting & F.col("is_last") & (remaining_capacity >= min_piece_size)
    rows = F.array(
        F.when(is_waiting, _build_state_row(_WAITING, size, row_id, None, None)),
        F.when(
            ~is_waiting & ~is_gap,
            _build_state_row(_PLACED, size, row_id, sequence, F.col("end") - size),
        ),
        F.when(
            leaves_gap, _build_state_row(_GAP, remaining_capacity, sequence, None, None)
        ),
    )
    return filled.select(F.inline(F.array_compact(rows)))


def _compute_placements(sizes: DataFrame, capacity: int) -> DataFrame:
    """Return ``id``, ``sequence_id`` and ``offset`` for pieces of at most half the capacity."""
    size, row_id = F.col("size"), F.col("id")
    gap = _build_state_row(_GAP, capacity - size, row_id, None, None)
    row = F.when(2 * size > capacity, gap).otherwise(
        _build_state_row(_WAITING, size, row_id, None, None)
    )
    state = (
        sizes.filter(size.between(1, capacity - 1))
        .select(row.alias("row"))
        .select("row.*")
    )
    placements = []
    while True:
        state, runs = _range_sort_state(state)
        placements.append(
            state.filter(F.col("kind") == _PLACED).select("id", "sequence_id", "offset")
        )
        if all(run.kind != _WAITING for run in runs):
            return reduce(DataFrame.union, placements)
        sweep = _SweepPlan(runs)
        state = _advance_state(
            _with_targets(state, sweep, capacity), capacity, sweep.shortest
        )


def pack_pieces(pieces: DataFrame, capacity: int, length: str = "length") -> DataFrame:
    """Add ``sequence_id`` and ``offset``, replacing any existing columns with those names.

    Every row, including duplicates, is placed once, and sequences are filled contiguously from 0.
    Pieces of equal length are assigned in input order. A row whose length is null, non-positive or
    over the capacity gets its own sequence at offset 0. Empty input produces empty output.
    """
    row_id = unique_column_name("row_id", pieces)
    indexed = pieces.drop("sequence_id", "offset").withColumn(
        row_id, F.monotonically_increasing_id()
    )
    materialized = materialize(indexed)
    sizes = materialized.select(
        F.col(row_id).alias("id"), F.col(length).cast("long").alias("size")
    )
    placements = _compute_placements(sizes, capacity).withColumnRenamed("id", row_id)
    defaults = {"sequence_id": F.col(row_id), "offset": F.lit(0)}
    return (
        materialized.join(placements, row_id, "left")
        .withColumns(
            {name: F.coalesce(name, value) for name, value in defaults.items()}
        )
        .drop(row_id)
    )


def pack_documents(
    docs: DataFrame, vocabulary: Vocabulary, capacity: int, keep_ids: bool = True
) -> DataFrame:
    """Split with :func:`split_documents`, add ``ids_crc32``, and pack with :func:`pack_pieces`.

    If ``keep_ids`` is false, only the layout is returned and no token ids are stored or shuffled.
    """
    pieces = split_documents(docs, vocabulary, capacity).withColumn(
        "ids_crc32", F.crc32("ids")
    )
    return pack_pieces(pieces if keep_ids else pieces.drop("ids"), capacity)


def assemble_sequences(packed: DataFrame) -> DataFrame:
    """Group :func:`pack_documents` output by sequence into ``ids``, ``doc_ids`` and ``offsets``."""
    pieces = F.sort_array(F.collect_list(F.struct("offset", "doc_id", "ids")))
    concatenated_ids = F.aggregate(
        "pieces.ids", F.lit(b""), lambda acc, ids: F.concat(acc, ids)
    )
    return (
        packed.groupBy("sequence_id")
        .agg(pieces.alias("pieces"))
        .select(
            "sequence_id",
            concatenated_ids.alias("ids"),
            F.col("pieces.doc_id").alias("doc_ids"),
            F.col("pieces.offset").alias("offsets"),
        )
    )
