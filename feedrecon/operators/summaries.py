"""Exact percentiles, and subtotals over two dimensions."""

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

ALL = "ALL"


def exact_percentiles(
    df: DataFrame, by: str, value_col: str, percents: Sequence[int]
) -> DataFrame:
    """Return each group's row count ``n`` and its nearest-rank percentiles as ``p<percent>``.

    Intended for low-cardinality values, such as whole days. Values are counted first, so only
    each group's histogram is sorted.
    """
    group_window = Window.partitionBy(by)
    histogram = (
        df.groupBy(by, value_col)
        .count()
        .withColumn("covered", F.sum("count").over(group_window.orderBy(value_col)))
        .withColumn("total", F.sum("count").over(group_window))
    )

    def percentile(percent: int) -> Column:
        reaches_rank = F.col("covered") * 100 >= F.col("total") * percent
        return F.min(F.when(reaches_rank, F.col(value_col))).alias(f"p{percent}")

    return histogram.groupBy(by).agg(
        F.sum("count").alias("n"), *map(percentile, percents)
    )


def aggregate_with_subtotals(
    df: DataFrame,
    dimensions: dict[str, str],
    measures: Sequence[Column],
    by: Sequence[str] = (),
) -> DataFrame:
    """Aggregate ``measures`` over the cube of two dimensions, with ``by`` in every grouping set.

    ``dimensions`` maps each dimension's label to its column. ``level`` concatenates the labels of
    the dimensions that a row is grouped by, or is ``total``. Rolled-up columns hold ``ALL``.
    """
    (first_label, first_col), (second_label, second_col) = dimensions.items()
    grouping_sets = [
        [*cols, *by]
        for cols in ([first_col, second_col], [first_col], [second_col], [])
    ]
    levels = F.lit(
        [f"{first_label}_{second_label}", first_label, second_label, "total"]
    )
    level = levels[F.grouping(first_col) * 2 + F.grouping(second_col)]
    totals = df.groupingSets(grouping_sets, first_col, second_col, *by).agg(
        level.alias("level"), *measures
    )
    other_cols = [name for name in totals.columns if name != "level"]
    return totals.select("level", *other_cols).fillna(ALL, [first_col, second_col])
