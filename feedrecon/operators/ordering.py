"""Order-dependent operators that avoid moving a whole table or group into a single task.

Except for :func:`first_per_group`, they range-partition and sort the rows, process each partition
independently, and then propagate a small summary across partition boundaries.
"""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.operators.names import unique_column_name
from feedrecon.sources.storage import ScratchDirectory, materialize

_PARTITION_COL = "_slice"
_SEQUENCE_COL = "_sequence"


def first_per_group(
    df: DataFrame, by: Sequence[Column | str], order: Sequence[Column | str]
) -> DataFrame:
    """Return the first row of each group in the given order.

    Spark plans this pattern as a window group limit before the shuffle, so each task emits one row
    per group regardless of skew. Unlike aggregating whole rows, it lets unused columns be pruned
    from the scan.
    """
    row_number_col = unique_column_name("_place", df)
    row_number = F.row_number().over(Window.partitionBy(*by).orderBy(*order))
    return (
        df.withColumn(row_number_col, row_number)
        .filter(F.col(row_number_col) == 1)
        .drop(row_number_col)
    )


def _range_partition_and_sort(
    df: DataFrame,
    order: Sequence[Column | str],
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Sort the rows, adding a partition id and an increasing id that is consecutive per partition.

    The result is materialized because Spark would resample the range boundaries on each evaluation.
    """
    index_cols = {
        _PARTITION_COL: F.spark_partition_id(),
        _SEQUENCE_COL: F.monotonically_increasing_id(),
    }
    return materialize(df.orderBy(*order).withColumns(index_cols), scratch)


def _preceding_partitions_window() -> Window:
    """Return a global window over preceding partitions, for small tables of one row per partition."""
    return Window.orderBy(_PARTITION_COL).rowsBetween(Window.unboundedPreceding, -1)


def with_position(df: DataFrame, order: Sequence[Column | str]) -> DataFrame:
    """Add ``position``, a global 1-based row number in the given order."""
    sorted_df = _range_partition_and_sort(df, order)
    n_preceding_rows = F.coalesce(
        F.sum("size").over(_preceding_partitions_window()), F.lit(0)
    )
    partition_offsets = (
        sorted_df.groupBy(_PARTITION_COL)
        .agg(F.count("*").alias("size"), F.min(_SEQUENCE_COL).alias("start"))
        .select(_PARTITION_COL, (n_preceding_rows - F.col("start") + 1).alias("_shift"))
    )
    return sorted_df.join(F.broadcast(partition_offsets), _PARTITION_COL).select(
        *df.columns, (F.col(_SEQUENCE_COL) + F.col("_shift")).alias("position")
    )


def forward_fill(
    df: DataFrame,
    by: Sequence[str],
    order: Sequence[Column | str],
    columns: Sequence[str],
    scratch: ScratchDirectory | None = None,
) -> DataFrame:
    """Fill nulls in ``columns`` with the last preceding non-null value in the same group.

    Applied to a union of event and query rows, this acts as an as-of join without any fan-out.
    """
    sorted_df = _range_partition_and_sort(df, [*by, *order], scratch)
    group_key = F.struct(*by)
    running_window = (
        Window.partitionBy(_PARTITION_COL, *by)
        .orderBy(_SEQUENCE_COL)
        .rowsBetween(Window.unboundedPreceding, Window.currentRow)
    )
    last_in_partition = []
    last_before_partition = []
    filled_cols = {}
    for name in columns:
        carry_col = f"_carry_{name}"
        keyed_value = F.struct(group_key.alias("group"), F.col(name).alias("value"))
        non_null_sequence = F.when(F.col(name).isNotNull(), F.col(_SEQUENCE_COL))
        last_in_partition.append(
            F.max_by(keyed_value, non_null_sequence).alias(carry_col)
        )
        last_before_partition.append(
            F.last(carry_col, True)
            .over(_preceding_partitions_window())
            .alias(carry_col)
        )
        filled_cols[name] = F.coalesce(
            F.last(name, True).over(running_window),
            F.when(F.col(carry_col)["group"] == group_key, F.col(carry_col)["value"]),
        )
    carry_per_partition = (
        sorted_df.groupBy(_PARTITION_COL)
        .agg(*last_in_partition)
        .select(_PARTITION_COL, *last_before_partition)
    )
    return (
        sorted_df.join(F.broadcast(carry_per_partition), _PARTITION_COL)
        .withColumns(filled_cols)
        .select(*df.columns)
    )


def with_run_number(
    df: DataFrame, by: Sequence[str], order: Sequence[Column | str], value_col: str
) -> DataFrame:
    """Add ``run``, which starts at 1 in each group and increments whenever ``value_col`` changes.

    The comparison is null-safe.
    """
    sorted_df = _range_partition_and_sort(df, [*by, *order])
    local_window = Window.partitionBy(_PARTITION_COL, *by).orderBy(_SEQUENCE_COL)
    keyed_df = sorted_df.withColumns(
        {"_group": F.struct(*by), "_value": F.struct(value_col)}
    )
    changes_df = keyed_df.withColumn(
        "_changed", F.lag("_value").over(local_window) != F.col("_value")
    ).withColumn("_changes", F.count_if("_changed").over(local_window))

    # Only a partition's last group can continue into the next partition, as its first group.
    boundary_row = F.struct("_group", "_value", "_changes")
    boundaries = (
        changes_df.groupBy(_PARTITION_COL)
        .agg(
            F.min_by(boundary_row, _SEQUENCE_COL).alias("head"),
            F.max_by(boundary_row, _SEQUENCE_COL).alias("tail"),
        )
        .withColumn("previous", F.lag("tail").over(Window.orderBy(_PARTITION_COL)))
    )
    continues_group = F.col("previous._group") == F.col("head._group")
    boundary_change = F.when(
        continues_group & (F.col("previous._value") != F.col("head._value")), 1
    )
    is_single_group = F.col("head._group") == F.col("tail._group")
    tail_changes = F.col("tail._changes") + F.coalesce(
        F.when(is_single_group, boundary_change), F.lit(0)
    )
    tail_group_window = Window.partitionBy("tail._group").orderBy(_PARTITION_COL)
    carry_per_partition = (
        boundaries.withColumn("so_far", F.sum(tail_changes).over(tail_group_window))
        .withColumn(
            "_carry",
            F.lag("so_far").over(Window.orderBy(_PARTITION_COL))
            + boundary_change.otherwise(0),
        )
        .filter(continues_group)
        .select(_PARTITION_COL, "head._group", "_carry")
    )
    run_number = 1 + F.col("_changes") + F.coalesce("_carry", F.lit(0))
    return changes_df.join(
        F.broadcast(carry_per_partition), [_PARTITION_COL, "_group"], "left"
    ).select(*df.columns, run_number.alias("run"))
