"""Ingestion and validation of supplier files before they are applied to the master."""

from dataclasses import dataclass
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.plans.feed import FEED_COLUMNS, get_routed_reports, cast_reports
from feedrecon.plans.quality import with_validation_errors
from feedrecon.plans.reconcile import compare, predict_outcomes
from feedrecon.rules import DEFAULT_RULES, Rules
from feedrecon.sources.raw_csv import (
    parse_file_layouts,
    parse_lines,
    read_headers,
    read_lines,
    to_raw_reports,
)
from feedrecon.sources.storage import Location
from feedrecon.sources.versions import SnapshotTable

SOUND, QUARANTINE = "sound", "quarantine"


@dataclass(frozen=True)
class IngestResult:
    """The stored results of an ingest: typed reports, malformed lines and rejected files."""

    feed: DataFrame
    quarantine: DataFrame
    refused: DataFrame


def _write_valid_and_invalid(
    df: DataFrame, is_invalid: Column, folder: Location
) -> list[DataFrame]:
    """Write valid and invalid rows to separate partitions, and read both back.

    A single write produces both, so the input is read once and each row lands in exactly one.
    """
    snapshot = SnapshotTable(folder, partition_by=["status"]).write(
        df.withColumn("status", F.when(is_invalid, QUARANTINE).otherwise(SOUND))
    )
    return [
        snapshot.filter(F.col("status") == status).drop("status")
        for status in (SOUND, QUARANTINE)
    ]


def ingest_files(
    folder: Location, output: Location, rules: Rules = DEFAULT_RULES
) -> IngestResult:
    """Load a folder's CSV files into one typed table, parsing each file by its own header."""
    lines = read_lines(folder)
    layouts = SnapshotTable(output / "files").write(
        parse_file_layouts(read_headers(folder))
    )
    is_malformed = F.col("malformed")
    parsed = cast_reports(parse_lines(lines, layouts), rules).select(
        "filename",
        *FEED_COLUMNS,
        F.when(is_malformed, F.col("line_text")).alias("line_text")
    )
    feed, quarantine = _write_valid_and_invalid(
        parsed, F.col("line_text").isNotNull(), output / "feed"
    )
    return IngestResult(
        feed.drop("line_text"),
        quarantine.select("filename", "line_text"),
        layouts.filter(~F.col("accepted")).select("filename", "missing_columns"),
    )


def preview_files(
    lines: DataFrame,
    layouts: DataFrame,
    master: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Dry-run each file independently and count its predicted outcomes. Nothing is written."""
    reports = to_raw_reports(parse_lines(lines, layouts))
    cases = compare(get_routed_reports(reports, as_of, ["filename"], rules), master)
    return (
        predict_outcomes(cases)
        .groupBy("filename", "outcome")
        .agg(F.count("*").alias("n_keys"))
    )


def quarantine_reports(
    reports: DataFrame, output: Location, as_of: datetime
) -> tuple[DataFrame, DataFrame]:
    """Write the valid reports, and quarantine the invalid ones with their ``reasons``."""
    valid, invalid = _write_valid_and_invalid(
        with_validation_errors(reports, as_of), F.size("reasons") > 0, output
    )
    return valid.drop("reasons"), invalid
