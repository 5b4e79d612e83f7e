"""Compare two DataFrames by key only. Null keys never match."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.operators.joins import skew_join


def key_diff(left: DataFrame, right: DataFrame, key: str) -> DataFrame:
    """Return one row per key with its ``side`` and row counts (``n_left``, ``n_right``).

    ``side`` is ``left_only``, ``right_only`` or ``both``. Counting over a union takes one
    pre-aggregated shuffle, whereas an outer join would fan out on duplicate keys.
    """
    tagged = left.select(key, F.lit(True).alias("is_left")).unionByName(
        right.select(key, F.lit(False).alias("is_left"))
    )
    side = (
        F.when(F.col("n_right") == 0, "left_only")
        .when(F.col("n_left") == 0, "right_only")
        .otherwise("both")
    )
    return (
        tagged.filter(F.col(key).isNotNull())
        .groupBy(key)
        .agg(
            F.count_if("is_left").alias("n_left"),
            F.count_if(~F.col("is_left")).alias("n_right"),
        )
        .select(key, side.alias("side"), "n_left", "n_right")
    )


def semi_join(df: DataFrame, other: DataFrame, key: str, id_col: str) -> DataFrame:
    """Return the rows whose key is in ``other``, without fanning out on its duplicate keys."""
    return skew_join(df, other.select(key).distinct(), [key], "left_semi", id_col)


def anti_join(df: DataFrame, other: DataFrame, key: str) -> DataFrame:
    """Return the rows whose key is not in ``other``. Assumes ``df`` has few rows per key."""
    return df.join(other.select(key).distinct(), key, "left_anti")
