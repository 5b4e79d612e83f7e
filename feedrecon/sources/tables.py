"""Read tables stored as ``<folder>/<name>.parquet`` and build small in-memory DataFrames."""

from collections.abc import Iterable, Sequence
from datetime import datetime

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

# Snapshot time of the tables, which queries use as their default run time.
EXTRACT_TIME = datetime(2021, 6, 15)

_DEATH_RECORD_SCHEMA = (
    "rec_no bigint, ssn string, died timestamp_ntz, entered_date timestamp_ntz,"
    " inactive_file_date timestamp_ntz"
)

SCHEMAS = {
    "audit_rows": (
        "row_id bigint, file_id bigint, ss string, ln string, fn string, db string, g string,"
        " f_dod string, src string, q_factor string, remark string"
    ),
    "audit_files": (
        "file_id bigint, folder string, filename string, arrived_at timestamp_ntz,"
        " modified_at timestamp_ntz"
    ),
    "csv_lines": "filename string, line_no bigint, line_text string",
    "person_records": (
        f"{_DEATH_RECORD_SCHEMA}, last_name string, first_name string, born timestamp_ntz, gender string"
    ),
    "person_records_prior": _DEATH_RECORD_SCHEMA,
    "clerk_entries": (
        "entry_id bigint, ssn string, died timestamp_ntz, called_at timestamp_ntz,"
        " received_at timestamp_ntz, usr_name string, ssdi int, website int, emails int,"
        " other int, dmf_matching int, com_serv int, website_comment string,"
        " emails_comment string, other_comment string, entry_comment string"
    ),
    "review_verdicts": "row_id bigint, decided_at timestamp_ntz, confirmed int",
    "file_ledger": "filename string",
    "reprocess_requests": "request_id bigint, requested_at timestamp_ntz, month_text string",
}


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """Read a table from ``folder`` using its declared schema."""
    return spark.read.schema(SCHEMAS[name]).parquet(f"{folder}/{name}.parquet")


def read_tables(spark: SparkSession, folder: str, *names: str) -> list[DataFrame]:
    """Read the named tables from ``folder``, in the order given."""
    return [read_table(spark, folder, name) for name in names]


def create_local_df(
    spark: SparkSession, rows: Iterable[Sequence], schema: str
) -> DataFrame:
    """Build a small DataFrame, such as a folder listing, whose exact size the planner knows."""
    spark_schema = StructType.fromDDL(schema)
    records = [dict(zip(spark_schema.names, row, strict=True)) for row in rows]
    return spark.createDataFrame(
        pa.Table.from_pylist(records, to_arrow_schema(spark_schema)), spark_schema
    )
