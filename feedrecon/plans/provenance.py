"""Writes to the master and their provenance: who made each one and through which channel.

A *writes* table has a person's ``ssn`` and a ``write`` struct holding the ``died``,
``entered_date`` and ``provenance`` values to apply to that person's records.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

# Flag columns for the channels a death was reported through, and the related comment columns.
CHANNELS = ("ssdi", "website", "emails", "other", "dmf_matching", "com_serv")
COMMENTS = ("website_comment", "emails_comment", "other_comment", "entry_comment")

PROVENANCE_TYPES = {
    "usr_name": "string",
    **dict.fromkeys(CHANNELS, "int"),
    **dict.fromkeys(COMMENTS, "string"),
    "filename": "string",
    "file_id": "bigint",
    "entry_id": "bigint",
}


def _as_writes(
    df: DataFrame, ssn_col: str, died_col: str, entered_col: str
) -> DataFrame:
    """Convert ``df`` to the writes schema, filling missing provenance fields with null."""
    columns = df.columns
    provenance_sql = ", ".join(
        f"CAST({name if name in columns else 'NULL'} AS {data_type}) AS {name}"
        for name, data_type in PROVENANCE_TYPES.items()
    )
    write_sql = f"struct({died_col} AS died, {entered_col} AS entered_date, struct({provenance_sql}) AS provenance)"
    return df.selectExpr(f"{ssn_col} AS ssn", f"{write_sql} AS write")


def entries_as_writes(entries: DataFrame) -> DataFrame:
    """Convert work list entries to writes."""
    return _as_writes(entries, "ss", "f_dod", "as_of")


def calls_as_writes(calls: DataFrame) -> DataFrame:
    """Convert clerk calls with a non-null ``ssn`` to writes."""
    return _as_writes(
        calls.filter(F.col("ssn").isNotNull()), "ssn", "died", "called_at"
    )


def write_order(write: Column) -> Column:
    """Return the sort key for writes: time, then deliveries before calls, then ascending id."""
    provenance = write["provenance"]
    return F.struct(
        write["entered_date"].alias("at"),
        provenance["entry_id"].alias("entry_id"),
        provenance["file_id"].alias("file_id"),
    )
