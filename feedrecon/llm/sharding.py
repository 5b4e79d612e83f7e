"""Stable, balanced shard assignment using Maglev consistent hashing.

Each shard has its own preference order over the slots of a prime-sized lookup table, and shards
claim their next free slot in round-robin order (Eisenbud et al., "Maglev", 2016). Slot counts
therefore differ by at most one, and most slots keep their shard when a shard is added or removed.
Each row is assigned to the shard that owns the slot its key hashes to.

The table size is a parameter and does not grow with the data. Assignment uses only built-in
functions and a broadcast join, so it needs no shuffle.
"""

import hashlib
import math
from collections.abc import Iterable, Iterator
from itertools import cycle, islice

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.llm.columns import create_integer_table

TABLE_SIZE = 65_537
MAX_TABLE_SIZE = 2**21


def _iter_preferred_slots(shard: int, size: int) -> Iterator[int]:
    """Iterate over slots in the shard's preference order. With a prime size, any stride hits all."""
    digest = hashlib.sha256(str(shard).encode()).digest()
    offset = int.from_bytes(digest[:8]) % size
    stride = int.from_bytes(digest[8:16]) % (size - 1) + 1
    return ((offset + i * stride) % size for i in range(size))


def build_lookup_table(
    shards: int | Iterable[int], size: int = TABLE_SIZE
) -> list[int]:
    """Return the shard id for each slot. ``shards`` is a shard count or the active shard ids.

    With at least 100 slots per shard, slot counts stay within 1% of each other.
    """
    shard_ids = sorted(range(shards) if isinstance(shards, int) else set(shards))
    if not 2 <= size <= MAX_TABLE_SIZE or any(
        size % factor == 0 for factor in range(2, math.isqrt(size) + 1)
    ):
        raise ValueError(
            f"The table size must be a prime below {MAX_TABLE_SIZE}, not {size}"
        )
    if not 1 <= len(shard_ids) <= size:
        raise ValueError(
            f"A table of {size} slots cannot serve {len(shard_ids)} shards"
        )

    preferences = {shard: _iter_preferred_slots(shard, size) for shard in shard_ids}
    slot_to_shard: dict[int, int] = {}
    for shard in islice(cycle(shard_ids), size):
        slot_to_shard[
            next(slot for slot in preferences[shard] if slot not in slot_to_shard)
        ] = shard
    return [slot_to_shard[slot] for slot in range(size)]


def with_shard(
    df: DataFrame,
    shards: int | Iterable[int],
    key_col: str = "doc_id",
    table_size: int = TABLE_SIZE,
) -> DataFrame:
    """Add ``slot`` and ``shard`` columns, replacing any existing columns with those names.

    Assignment depends only on the key's string value, not on its type, other columns or other rows.
    No rows are dropped. Rows with the same key share a shard, as do all rows with a null key, so
    choose a high-cardinality key. Empty input produces empty output.
    """
    assignments = enumerate(build_lookup_table(shards, table_size))
    lookup_df = create_integer_table(df.sparkSession, assignments, "slot", "shard")
    slot = F.pmod(F.xxhash64(F.col(key_col).cast("string")), F.lit(table_size))
    hashed_df = df.withColumn("slot", slot).drop("shard")
    return hashed_df.join(
        F.broadcast(lookup_df), hashed_df["slot"] == lookup_df["slot"]
    ).drop(lookup_df["slot"])


def write_shards(sharded_df: DataFrame, path: str) -> None:
    """Write the result of :func:`with_shard` as a new Parquet table partitioned by shard.

    The rebalance hint lets Spark split a large shard across several tasks and files.
    """
    sharded_df.hint("rebalance", "shard").write.partitionBy("shard").parquet(path)
