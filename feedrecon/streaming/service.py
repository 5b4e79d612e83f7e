"""Shared helpers for reading input streams and starting the streaming services.

Spark replays a micro-batch if the service stopped before the batch was committed. The services
therefore write each table under the batch ID and read their state only from earlier batches,
so a replayed batch sees the same input and takes effect exactly once.
"""

from collections.abc import Callable, Iterator
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.streaming import StreamingQuery

from feedrecon.sources.storage import Location
from feedrecon.sources.tables import SCHEMAS

# Returns a table's current snapshot. A service calls it for each batch to pick up new rows.
SnapshotProvider = Callable[[], DataFrame]

# By default a stream skips files over a week older than the newest, which can drop moved-in files.
UNLIMITED_FILE_AGE = "36500d"

# Use RocksDB to keep per-call state on disk instead of on the executor heap.
STATE_STORE_CONFIG = {
    "spark.sql.streaming.stateStore.providerClass": (
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
    ),
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def read_table_stream(input_dir: Location, table: str) -> DataFrame:
    """Stream Parquet files from anywhere under ``input_dir``, using the named table's schema."""
    reader = input_dir.spark.readStream.schema(SCHEMAS[table]).option(
        "maxFileAge", UNLIMITED_FILE_AGE
    )
    return reader.parquet(input_dir.pattern, recursiveFileLookup=True)


@contextmanager
def state_on_disk(spark: SparkSession) -> Iterator[None]:
    """Apply :data:`STATE_STORE_CONFIG` to streams started in the block, except keys already set."""
    unset_keys = [
        key for key in STATE_STORE_CONFIG if spark.conf.get(key, None) is None
    ]
    for key in unset_keys:
        spark.conf.set(key, STATE_STORE_CONFIG[key])
    try:
        yield
    finally:
        for key in unset_keys:
            spark.conf.unset(key)


def start(
    stream: DataFrame,
    on_batch: Callable[[DataFrame, int], object],
    base_dir: Location,
    trigger_interval: str | None,
    output_mode: str = "append",
) -> StreamingQuery:
    """Start a ``foreachBatch`` query that is checkpointed under ``base_dir``.

    The query polls for input every ``trigger_interval``, such as ``"10 minutes"``. With None, it
    processes all available input and then stops.
    """
    trigger = (
        {"processingTime": trigger_interval}
        if trigger_interval
        else {"availableNow": True}
    )
    return (
        stream.writeStream.outputMode(output_mode)
        .option("checkpointLocation", (base_dir / "checkpoint").path)
        .trigger(**trigger)
        .foreachBatch(on_batch)
        .start()
    )
