"""Queries for the processed-file ledger and unprocessed deliveries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.functions.periods import month_folder
from feedrecon.jobs.folder import reset_months
from feedrecon.plans.deliveries import (
    deliveries,
    check_file_placement,
    summarize_unprocessed_deliveries,
)
from feedrecon.plans.ledger import (
    get_latest_filenames,
    get_filenames_to_reset,
    times_listed,
)
from feedrecon.sources.ledger_store import Ledger
from feedrecon.sources.storage import ScratchDirectory
from feedrecon.sources.tables import EXTRACT_TIME, read_table, read_tables


def unprocessed_files(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """List unprocessed deliveries across all folders, in arrival order."""
    tables = read_tables(spark, folder, "audit_files", "file_ledger", "audit_rows")
    return summarize_unprocessed_deliveries(*tables, month_folder(as_of))


def file_period_labels(spark: SparkSession, folder: str) -> DataFrame:
    """Derive each delivery's expected folder, report name and notice date; flag misfiled ones."""
    return check_file_placement(read_table(spark, folder, "audit_files"))


def append_ledger(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Record the current month's deliveries twice to simulate a retry, then read the ledger."""
    file_listing, initial_ledger = read_tables(
        spark, folder, "audit_files", "file_ledger"
    )
    files = deliveries(file_listing).filter(F.col("folder") == month_folder(as_of))
    ledger = Ledger(ScratchDirectory(spark, "ledger").folder, initial_ledger)
    ledger.record(files)
    ledger.record(files)
    existing_files = initial_ledger.distinct().withColumn("added", F.lit(False))
    return (
        times_listed(ledger.read())
        .join(existing_files, "filename", "left")
        .fillna(True, "added")
    )


def ledger_month_lookup(spark: SparkSession, folder: str) -> DataFrame:
    """List the processed files that each reprocessing request would affect."""
    return get_filenames_to_reset(
        *read_tables(spark, folder, "file_ledger", "reprocess_requests")
    )


def reset_ledger_months(spark: SparkSession, folder: str) -> DataFrame:
    """Delete the ledger entries for all requested months and return the updated ledger."""
    initial_ledger, requests = read_tables(
        spark, folder, "file_ledger", "reprocess_requests"
    )
    output_dir = ScratchDirectory(spark, "reset").folder
    ledger = Ledger(output_dir / "ledger", initial_ledger)
    reset_months(ledger, requests, output_dir)
    return times_listed(ledger.read())


def ledger_latest_names(
    spark: SparkSession, folder: str, limit: int = 200
) -> DataFrame:
    """Return the top ledger filenames in descending order, as a proxy for recent deliveries."""
    return get_latest_filenames(read_table(spark, folder, "file_ledger"), limit)
