"""Joins that handle skewed keys, including the null key, by salting.

The join columns are sampled to detect hot keys. Their rows are distributed over several salt
values, and matching rows on the other side are replicated once per salt. Sampling only affects
partitioning: the result equals that of the plain join, whichever keys are detected.
"""

from collections.abc import Callable, Sequence
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.operators.names import unique_column_name
from feedrecon.operators.sizes import is_broadcastable
from feedrecon.session import run_concurrently

# A key is salted if it occurs at least MIN_PROBE_HITS times in a PROBE_SHARE sample of the rows.
PROBE_SHARE = 0.01
MIN_PROBE_HITS = 16

# Keys beyond this limit hold under 0.5% of the rows each and are left to adaptive query execution.
MAX_SPLIT_KEYS = 200


def make_key_filter(
    keys_df: DataFrame, key: str
) -> Callable[[DataFrame, str], DataFrame]:
    """Return a function that prefilters a DataFrame to rows whose column is in ``keys_df[key]``.

    If the keys can be broadcast, other rows are dropped at the scan, which avoids shuffling a large
    table for a few keys. Otherwise the input is left unfiltered. ``keys_df`` should be materialized.
    """
    if not is_broadcastable(keys_df, [key]):
        return lambda df, column: df
    broadcast_keys = F.broadcast(keys_df.select(F.col(key).alias("_wanted")))
    return lambda df, column: df.join(
        broadcast_keys, F.col(column) == F.col("_wanted"), "left_semi"
    )


def heavy_keys(df: DataFrame, on: Sequence[str]) -> dict[int, int]:
    """Detect hot keys by sampling and map each key's hash to its number of salt values."""
    max_salts = 4 * int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    hot_key_counts = (
        df.select(*on)
        .sample(fraction=PROBE_SHARE, seed=0)
        .groupBy(F.xxhash64(*on))
        .count()
        .filter(F.col("count") >= MIN_PROBE_HITS)
        .orderBy(F.desc("count"))
        .take(MAX_SPLIT_KEYS)
    )
    return {key_hash: min(count, max_salts) for key_hash, count in hot_key_counts}


def _salt_keys(
    skewed_df: DataFrame,
    other_df: DataFrame,
    on: Sequence[str],
    hot_keys: dict[int, int],
    id_col: str,
    salt_col: str,
) -> tuple[DataFrame, DataFrame]:
    """Salt ``skewed_df`` by row id, for deterministic retries, and replicate ``other_df`` per salt."""
    key_hash = F.xxhash64(*on)
    salt_counts = F.map_from_arrays(
        F.lit(list(hot_keys)).cast("array<long>"), F.lit(list(hot_keys.values()))
    )
    n_salts = F.when(key_hash.isin(list(hot_keys)), salt_counts[key_hash]).otherwise(1)
    return (
        skewed_df.withColumn(salt_col, F.pmod(F.xxhash64(id_col), n_salts).cast("int")),
        other_df.withColumn(salt_col, F.explode(F.sequence(F.lit(0), n_salts - 1))),
    )


def skew_join(
    df: DataFrame, lookup: DataFrame, on: Sequence[str], how: str, id_col: str
) -> DataFrame:
    """Join ``df`` to a lookup table that has few rows per key, salting any hot keys in ``df``.

    ``how`` is ``inner``, ``left``, ``left_semi`` or ``left_anti``. ``id_col`` names a column that
    distinguishes rows with the same join key.
    """
    if how not in ("inner", "left", "left_semi", "left_anti"):
        raise ValueError(f"A {how} join would return the repeated lookup rows")
    hot_keys = heavy_keys(df, on)
    if not hot_keys:
        return df.join(lookup, list(on), how)
    salt_col = unique_column_name("_salt", df, lookup)
    df, lookup = _salt_keys(df, lookup, on, hot_keys, id_col, salt_col)
    return df.join(lookup, [*on, salt_col], how).drop(salt_col)


def dimension_join(
    df: DataFrame,
    dimension: DataFrame,
    on: Sequence[str],
    how: str,
    id_col: str,
    size_proxy: DataFrame | None = None,
) -> DataFrame:
    """Join ``df`` to a dimension table that is expected to be small, such as one row per delivery.

    Broadcast the dimension if :func:`is_broadcastable` allows, else fall back to :func:`skew_join`.
    If it only rearranges the columns of a materialized table, pass that table as ``size_proxy``.
    """
    if is_broadcastable(dimension if size_proxy is None else size_proxy):
        return df.join(F.broadcast(dimension), list(on), how)
    return skew_join(df, dimension, on, how, id_col)


def filter_join(df: DataFrame, keys: DataFrame, how: str) -> DataFrame:
    """Return rows whose key is (``left_semi``) or is not (``left_anti``) in materialized ``keys``.

    No row id is needed: hot keys are salted by input partition id, which is stable across task
    retries. Column order is preserved.
    """
    partition_col = unique_column_name("_origin", df)
    tagged = df.withColumn(partition_col, F.spark_partition_id())
    return dimension_join(tagged, keys, keys.columns, how, partition_col).to(df.schema)


def many_to_many_join(
    left: DataFrame,
    right: DataFrame,
    on: Sequence[str],
    left_id_col: str,
    right_id_col: str,
    hint: str | None = None,
) -> DataFrame:
    """Inner join two DataFrames, salting hot keys on either side. ``hint`` is a Spark join hint."""
    sampling_tasks = [partial(heavy_keys, side, on) for side in (left, right)]
    left_hot_keys, right_hot_keys = run_concurrently(left.sparkSession, sampling_tasks)
    salt_cols = []
    if left_hot_keys:
        left, right = _salt_keys(
            left, right, on, left_hot_keys, left_id_col, "_left_salt"
        )
        salt_cols.append("_left_salt")
    if right_hot_keys:
        right, left = _salt_keys(
            right, left, on, right_hot_keys, right_id_col, "_right_salt"
        )
        salt_cols.append("_right_salt")
    return left.join(right.hint(hint) if hint else right, [*on, *salt_cols]).drop(
        *salt_cols
    )
