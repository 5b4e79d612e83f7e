"""Data quality queries for incoming supplier files."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.jobs.intake import preview_files, quarantine_reports
from feedrecon.plans.quality import profile_columns
from feedrecon.sources.raw_csv import (
    parse_file_layouts,
    first_lines,
    build_validation_report,
)
from feedrecon.sources.storage import ScratchDirectory, materialize
from feedrecon.sources.tables import EXTRACT_TIME, read_table, read_tables


def validate_csv_files(spark: SparkSession, folder: str) -> DataFrame:
    """For each raw CSV file: missing columns, broken lines, missing keys and unreadable values."""
    lines = read_table(spark, folder, "csv_lines")
    return build_validation_report(
        lines, materialize(parse_file_layouts(first_lines(lines)))
    )


def dry_run_csv_files(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Preview each raw CSV file's effect on the master without writing anything."""
    lines, master = read_tables(spark, folder, "csv_lines", "person_records")
    return preview_files(
        lines, materialize(parse_file_layouts(first_lines(lines))), master, as_of
    )


def quarantine_feed_rows(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Write valid and invalid reports separately and return one row per stored rejection reason."""
    reports = read_table(spark, folder, "audit_rows")
    _, quarantined = quarantine_reports(
        reports, ScratchDirectory(spark, "quarantine").folder, as_of
    )
    return quarantined.select("row_id", F.explode("reasons").alias("reason"), "file_id")


def feed_quality_profile(spark: SparkSession, folder: str) -> DataFrame:
    """Profile every column of each file to help detect drift in the supplier's data."""
    return profile_columns(read_table(spark, folder, "audit_rows"))
