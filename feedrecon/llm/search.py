"""Exact top-k inner product search with term-at-a-time score accumulation.

Candidates are partitioned into shards and queries into blocks, both of bounded size, and each task
scores one block against one shard (a tile). It builds an inverted index of the shard and, for each
term, adds the weighted postings to the dense score arrays of the queries containing that term. A
partial sort selects each query's top k within the shard, and Spark merges the per-shard results.
No vectors are broadcast or collected.
"""

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.llm.tasks import Columns, map_groups
from feedrecon.operators.ordering import first_per_group
from feedrecon.sources.storage import materialize_all

# Number of scores accumulated per batch, small enough to fit in the CPU cache.
_ACCUMULATORS = 2**17

# Posting lists covering at least this fraction of a shard are stored densely for faster addition.
_DENSE_SHARE = 1 / 8

# Shards are split further to use all partitions, but not below this many entries.
_MIN_SHARD_ENTRIES = 2**16

_HITS_SCHEMA = "query_id long, id long, score long"
_INT64_LIMITS = np.iinfo(np.int64)


def quantize_vectors(
    df: DataFrame, scale: float, id_col: str = "vec_id", vector_col: str = "embedding"
) -> DataFrame:
    """Quantize dense vectors into sparse rows of ``id``, ``terms`` and ``weights``.

    Component ``x`` at index ``i`` becomes term ``i`` with weight ``floor(scale * x)``; zero weights
    are omitted. Vectors that are null or contain a null or non-finite component are dropped.
    """
    values = F.col(vector_col).cast("array<double>")
    is_finite = F.forall(values, lambda x: F.abs(x) < float("inf"))
    entries = F.transform(
        values,
        lambda x, i: F.struct(
            i.cast("long").alias("term"), F.floor(x * scale).alias("n")
        ),
    )
    return (
        df.filter(is_finite)
        .select(
            F.col(id_col).alias("id"),
            F.filter(entries, lambda e: e["n"] != 0).alias("entries"),
        )
        .select(
            "id",
            F.col("entries.term").alias("terms"),
            F.col("entries.n").alias("weights"),
        )
    )


def _iter_posting_lists(
    vectors: pa.Table, kind: type
) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Yield each term with its row indices and weights, summing duplicate terms within a row."""
    terms = pc.list_flatten(vectors["terms"]).to_numpy()
    if not len(terms):
        return
    order = np.argsort(terms, kind="stable")
    terms = terms[order]
    rows = np.repeat(np.arange(len(vectors)), pc.list_value_length(vectors["terms"]))[
        order
    ]
    weights = pc.list_flatten(vectors["weights"]).to_numpy()[order].astype(kind)
    is_new_term = np.concatenate([[True], terms[1:] != terms[:-1]])
    entries = np.flatnonzero(is_new_term | (np.diff(rows, prepend=-1) != 0))
    terms = terms[entries]
    rows = rows[entries]
    weights = np.add.reduceat(weights, entries, 0, kind)
    bounds = [*np.flatnonzero(is_new_term[entries]), len(entries)]
    for start, stop in zip(bounds, bounds[1:], strict=False):
        yield terms[start], rows[start:stop], weights[start:stop]


def _choose_score_type(*tables: pa.Table) -> type:
    """Return the narrowest dtype in which no inner product between the two tables can overflow."""
    bound = 1.0
    for vectors in tables:
        weights = vectors["weights"].combine_chunks()
        magnitudes = np.abs(weights.flatten().to_numpy().astype(float))
        bound *= np.bincount(pc.list_parent_indices(weights), magnitudes).max(initial=1)
    return np.int32 if bound < 2**30 else np.int64 if bound < 2**62 else object


class _Shard:
    """An inverted index over one shard of candidates."""

    def __init__(self, candidates: pa.Table, kind: type):
        self._size, self._kind = len(candidates), kind
        self._postings: dict[int, tuple[np.ndarray | None, np.ndarray]] = {}
        for term, rows, weights in _iter_posting_lists(candidates, kind):
            if len(rows) >= _DENSE_SHARE * self._size:
                dense_weights = np.zeros(self._size, kind)
                dense_weights[rows] = weights
                self._postings[term] = None, dense_weights
            else:
                self._postings[term] = rows, weights

    def scores(self, queries: pa.Table) -> np.ndarray:
        """Return the inner product matrix, with one row per query and one column per candidate."""
        scores = np.zeros((len(queries), self._size), self._kind)
        for term, query_rows, query_weights in _iter_posting_lists(queries, self._kind):
            if term in self._postings:
                rows, weights = self._postings[term]
                indices = query_rows if rows is None else np.ix_(query_rows, rows)
                scores[indices] += query_weights[:, None] * weights
        if self._kind is object:
            return scores.clip(_INT64_LIMITS.min, _INT64_LIMITS.max).astype(np.int64)
        return scores


def _top_k_indices(scores: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """Return row and column indices of each row's top ``k`` scores. Ties go to earlier columns."""
    k = min(k, scores.shape[1])
    threshold = np.partition(scores, -k, axis=1)[:, -k, None]
    is_above = scores > threshold
    is_tied = scores == threshold
    remaining = k - is_above.sum(axis=1, keepdims=True)
    return np.nonzero(is_above | (is_tied & (is_tied.cumsum(axis=1) <= remaining)))


def _search_tile(tile: pa.Table, k: int) -> Columns:
    queries = tile.filter(tile["is_query"])
    candidates = tile.filter(pc.invert(tile["is_query"])).sort_by("id")
    hits = [np.zeros((3, 0), np.int64)]
    if len(queries) and len(candidates):
        shard = _Shard(candidates, _choose_score_type(queries, candidates))
        ids = candidates["id"].to_numpy()
        batch_size = max(1, _ACCUMULATORS // len(candidates))
        for start in range(0, len(queries), batch_size):
            batch = queries.slice(start, batch_size)
            scores = shard.scores(batch)
            rows, columns = _top_k_indices(scores, k)
            hits.append(
                [batch["id"].to_numpy()[rows], ids[columns], scores[rows, columns]]
            )
    return dict(
        zip(("query_id", "id", "score"), np.concatenate(hits, axis=1), strict=True)
    )


def _clean_vectors(vectors: DataFrame) -> DataFrame:
    schema = "struct<id: long, terms: array<long>, weights: array<long>>"
    row = F.struct("id", "terms", "weights").cast(schema)
    # Using a generator stops Spark from recomputing the arrays for each filter predicate.
    valid_df = vectors.select(F.inline(F.array(row))).filter(
        F.col("id").isNotNull()
        & (F.size("terms") == F.size("weights"))
        & F.forall(F.concat("terms", "weights"), lambda value: value.isNotNull())
    )
    return first_per_group(valid_df, ["id"], ["terms", "weights"])


def _compute_grid_shape(
    queries: DataFrame, candidates: DataFrame, tile_entries: int
) -> tuple[int, int]:
    """Return the number of query blocks and candidate shards."""
    entry_count = F.coalesce(F.sum(F.size("terms") + 1), F.lit(0))
    query_entries, candidate_entries = (
        df.agg(entry_count).first()[0] for df in (queries, candidates)
    )
    n_blocks = query_entries // tile_entries + 1
    n_partitions = int(queries.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    min_shards = min(n_partitions // n_blocks, candidate_entries // _MIN_SHARD_ENTRIES)
    return n_blocks, max(candidate_entries // tile_entries + 1, min_shards)


def find_top_matches(
    queries: DataFrame,
    candidates: DataFrame,
    k: int,
    skip_own_id: bool = True,
    tile_entries: int = 2**21,
) -> DataFrame:
    """Return ``query_id``, 1-based ``rank``, ``id`` and ``score`` for each query's top ``k`` hits.

    Both inputs need ``id`` and parallel integer arrays ``terms`` and ``weights``; other columns are
    ignored. Every candidate is ranked, even with a zero or negative score, and ties go to the
    smaller id. Scores are clamped to the range of a long. Rows containing nulls or arrays of
    unequal length are dropped, and duplicate ids keep the first row by ``terms`` and ``weights``.
    The result is empty if either input is empty.

    A task holds at most about ``tile_entries`` query terms and as many candidate terms. Queries are
    replicated per shard and candidates per block, so use the largest tiles that fit in memory.
    """
    if k < 1:
        raise ValueError("k must be at least 1")
    queries, candidates = materialize_all(
        _clean_vectors(queries), _clean_vectors(candidates)
    )
    n_blocks, n_shards = _compute_grid_shape(queries, candidates, tile_entries)

    def hash_to_bucket(n_buckets: int) -> Column:
        return F.pmod(F.xxhash64("id"), F.lit(n_buckets)).cast("int")

    def explode_buckets(n_buckets: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1)))

    query_blocks = queries.withColumns(
        {"is_query": F.lit(True), "block": hash_to_bucket(n_blocks)}
    )
    candidate_shards = candidates.withColumns(
        {"is_query": F.lit(False), "shard": hash_to_bucket(n_shards)}
    )
    tiles = query_blocks.withColumn("shard", explode_buckets(n_shards)).unionByName(
        candidate_shards.withColumn("block", explode_buckets(n_blocks))
    )
    tile_k = k + skip_own_id
    hits = map_groups(
        tiles, ["block", "shard"], lambda tile: _search_tile(tile, tile_k), _HITS_SCHEMA
    )
    if skip_own_id:
        hits = hits.filter(F.col("id") != F.col("query_id"))
    rank = F.row_number().over(
        Window.partitionBy("query_id").orderBy(F.desc("score"), "id")
    )
    return hits.select("query_id", rank.alias("rank"), "id", "score").filter(
        F.col("rank") <= k
    )
