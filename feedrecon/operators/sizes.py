"""Size estimates and broadcast checks for DataFrames of string and fixed-width columns."""

from collections.abc import Mapping, Sequence
from weakref import WeakKeyDictionary

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

MAX_BROADCAST_BYTES = 16 * 2**20

# Per-field overhead in a broadcast table, excluding string contents.
_FIELD_BYTES = 32

_ROWS = "_rows"

_size_cache: WeakKeyDictionary[DataFrame, Mapping[str, int]] = WeakKeyDictionary()


def size_metrics(df: DataFrame) -> list[Column]:
    """Return aggregate expressions for the row count and the total bytes in each string column."""
    string_cols = (name for name, dtype in df.dtypes if dtype == "string")
    byte_count_exprs = (
        f"coalesce(sum(octet_length(`{name}`)), 0) AS `{name}`" for name in string_cols
    )
    return list(map(F.expr, [f"count(1) AS {_ROWS}", *byte_count_exprs]))


def cache_size(df: DataFrame, size: Mapping[str, int]) -> None:
    """Cache the :func:`size_metrics` collected when this DataFrame instance was materialized."""
    _size_cache[df] = size


def row_count(df: DataFrame) -> int:
    """Return the row count, avoiding a scan if the size is cached."""
    return _size_cache[df][_ROWS] if df in _size_cache else df.count()


def is_broadcastable(df: DataFrame, columns: Sequence[str] | None = None) -> bool:
    """Return whether ``df``, or just the given ``columns``, is small enough to broadcast.

    This scans ``df`` unless its size is cached, so it should be cheap to read.
    """
    selected_cols = columns or df.columns
    size = _size_cache.get(df)
    if size is None:
        size = df.agg(*size_metrics(df.select(*selected_cols))).first().asDict()
    string_bytes = sum(size.get(name, 0) for name in selected_cols)
    return (
        _FIELD_BYTES * len(selected_cols) * size[_ROWS] + string_bytes
        <= MAX_BROADCAST_BYTES
    )
