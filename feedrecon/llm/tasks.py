"""Helpers for running this package's NumPy code inside Spark tasks."""

import io
import zipfile
from collections.abc import Callable, Iterable, Iterator
from importlib import resources
from importlib.resources.abc import Traversable
from weakref import WeakSet

import numpy as np
import pyarrow as pa
from pyspark import SparkContext
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from feedrecon.sources.storage import ScratchDirectory, generate_unique_name

# Results keyed by column name. Each value must be convertible to an Arrow array.
Columns = dict[str, object]

_PACKAGE_NAME = __name__.partition(".")[0]
_shipped_contexts: WeakSet[SparkContext] = WeakSet()


def _iter_source_files(folder: Traversable, path: str) -> Iterator[tuple[str, bytes]]:
    for entry in folder.iterdir():
        if entry.is_dir():
            yield from _iter_source_files(entry, f"{path}/{entry.name}")
        elif entry.name.endswith(".py"):
            yield f"{path}/{entry.name}", entry.read_bytes()


def ship_library(spark: SparkSession) -> None:
    """Distribute this library to the executors so they only need its dependencies installed."""
    if spark.sparkContext in _shipped_contexts:
        return
    buffer = io.BytesIO()
    with zipfile.ZipFile(buffer, "w") as archive:
        for path, source in _iter_source_files(
            resources.files(_PACKAGE_NAME), _PACKAGE_NAME
        ):
            archive.writestr(path, source)
    zip_path = (
        ScratchDirectory(spark, "code").folder
        / f"{generate_unique_name(_PACKAGE_NAME)}.zip"
    )
    zip_path.create(buffer.getvalue())
    spark.sparkContext.addPyFile(zip_path.uri)
    _shipped_contexts.add(spark.sparkContext)


def map_partitions(
    df: DataFrame,
    func: Callable[[Iterator[pa.RecordBatch]], Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each partition's Arrow batches and return the rows it yields."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_partition(
        batches: Iterator[pa.RecordBatch],
    ) -> Iterator[pa.RecordBatch]:
        for columns in func(batches):
            yield pa.RecordBatch.from_pydict(columns, arrow_schema)

    return df.mapInArrow(process_partition, schema)


def map_groups(
    df: DataFrame,
    group_cols: list[str],
    func: Callable[[pa.Table], Columns],
    schema: str,
) -> DataFrame:
    """Apply ``func`` to each group as an Arrow table. The caller must bound the group size."""
    ship_library(df.sparkSession)
    arrow_schema = to_arrow_schema(StructType.fromDDL(schema))

    def process_group(group: pa.Table) -> pa.Table:
        return pa.Table.from_pydict(func(group), arrow_schema)

    # An explicit count stops Spark from coalescing partitions that are small but slow to compute.
    n_partitions = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    return (
        df.repartition(n_partitions, *group_cols)
        .groupBy(*group_cols)
        .applyInArrow(process_group, schema)
    )


def with_computed_columns(
    df: DataFrame,
    input_cols: list[Column],
    func: Callable[..., Iterable[Columns]],
    schema: str,
) -> DataFrame:
    """Add the columns in ``schema``, replacing any existing columns with the same names.

    ``func`` takes one Arrow array per input column and yields the results in row order, in any
    number of chunks. Only the input columns are serialized to Python.
    """
    ship_library(df.sparkSession)
    spark_schema = StructType.fromDDL(schema)
    arrow_schema = to_arrow_schema(spark_schema)

    def process_batch(*columns: pa.Array) -> pa.Array:
        batches = [
            pa.RecordBatch.from_pydict(chunk, arrow_schema) for chunk in func(*columns)
        ]
        return pa.concat_batches(batches).to_struct_array()

    result = F.arrow_udf(process_batch, spark_schema)(*input_cols)
    return df.withColumns({name: result[name] for name in spark_schema.names})


def sum_batch_counts(
    df: DataFrame, count_batch: Callable[[pa.RecordBatch], np.ndarray], size: int
) -> np.ndarray:
    """Compute a vector of ``size`` counts for each batch and return their element-wise sum."""

    def count_partition(batches: Iterator[pa.RecordBatch]) -> Iterator[Columns]:
        counts = sum(map(count_batch, batches), np.zeros(size, np.int64))
        yield {"place": np.flatnonzero(counts), "n": counts[counts != 0]}

    partial_counts = map_partitions(df, count_partition, "place long, n long")
    sums = partial_counts.groupBy("place").agg(F.sum("n").alias("n")).toArrow()
    totals = np.zeros(size, np.int64)
    totals[sums["place"].to_numpy()] = sums["n"].to_numpy()
    return totals
