"""Temporary column names for operators that accept arbitrary schemas."""

from pyspark.sql import DataFrame


def unique_column_name(name: str, *dfs: DataFrame) -> str:
    """Append underscores to ``name`` until it collides with no column in ``dfs``, ignoring case."""
    existing_names = {column.lower() for df in dfs for column in df.columns}
    while name.lower() in existing_names:
        name += "_"
    return name
