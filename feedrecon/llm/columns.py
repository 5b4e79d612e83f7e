"""Helpers shared by the operators, implemented with built-in Spark functions."""

import json
from collections.abc import Iterable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def sanitize_text(column: str) -> Column:
    """Cast a column to string, replacing null with an empty string and bad UTF-8 with U+FFFD."""
    return F.coalesce(F.make_valid_utf8(F.col(column).cast("string")), F.lit(""))


def create_integer_table(
    spark: SparkSession, rows: Iterable[Sequence[int]], *names: str
) -> DataFrame:
    """Create a DataFrame of long columns from a plan literal, so tasks need no Python worker."""
    values = F.from_json(F.lit(json.dumps(list(rows))), "array<array<long>>")
    exploded = spark.range(1, numPartitions=1).select(F.explode(values).alias("row"))
    return exploded.select(
        [F.col("row")[index].alias(name) for index, name in enumerate(names)]
    )
