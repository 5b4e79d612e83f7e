"""Queries over the delivery history."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.functions.periods import as_timestamp_ntz
from feedrecon.jobs.history import BestReports, FeedArchive, rebuild_master
from feedrecon.plans import delivery_history
from feedrecon.sources.ledger_store import Ledger
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.storage import ScratchDirectory
from feedrecon.sources.tables import read_tables


def _read_deliveries(
    spark: SparkSession, folder: str, *extra_tables: str
) -> list[DataFrame]:
    return read_tables(spark, folder, "audit_rows", "audit_files", *extra_tables)


def unfinished_ledger_files(spark: SparkSession, folder: str) -> DataFrame:
    """Check files marked as processed for deaths that were never entered in the master."""
    return delivery_history.count_missing_entries(
        *_read_deliveries(spark, folder, "file_ledger", "person_records")
    )


def redelivered_files(spark: SparkSession, folder: str) -> DataFrame:
    """Flag deliveries with duplicate content or a reused filename."""
    return delivery_history.find_redeliveries(*_read_deliveries(spark, folder))


def consecutive_file_delta(spark: SparkSession, folder: str) -> DataFrame:
    """Count the persons added, dropped and changed between consecutive deliveries."""
    return delivery_history.diff_consecutive_deliveries(
        *_read_deliveries(spark, folder)
    )


def route_transitions(spark: SparkSession, folder: str) -> DataFrame:
    """Count route transitions between successive deliveries that report the same person."""
    return delivery_history.count_route_transitions(*_read_deliveries(spark, folder))


def file_outcome_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return outcome counts for each past delivery and whether a report was due."""
    return delivery_history.compute_outcome_history(
        *_read_deliveries(spark, folder, "person_records_prior")
    )


def delivery_withdrawal_effects(spark: SparkSession, folder: str) -> DataFrame:
    """Find deaths that would be lost, delayed or redated if the supplier withdrew a delivery."""
    return delivery_history.compute_withdrawal_effects(
        *_read_deliveries(spark, folder, "person_records_prior")
    )


def rebuild_master_from_files(spark: SparkSession, folder: str) -> DataFrame:
    """Rebuild the master and ledger from the prior snapshot and the full delivery history."""
    output_dir = ScratchDirectory(spark, "rebuild").folder
    rebuilt = rebuild_master(
        *_read_deliveries(spark, folder, "person_records_prior"),
        ParquetMasterTable(output_dir / "master"),
        Ledger(output_dir / "ledger"),
    )
    return rebuilt.select("rec_no", "ssn", "died", "entered_date", "file_id")


def archive_feed_by_month(
    spark: SparkSession,
    folder: str,
    first_load_until: datetime = datetime(2021, 6, 8),
    second_load_from: datetime = datetime(2021, 6, 1),
) -> DataFrame:
    """Archive all deliveries in two possibly overlapping loads and summarize each stored month."""
    reports, file_listing = _read_deliveries(spark, folder)
    archive = FeedArchive(ScratchDirectory(spark, "archive").folder / "reports")
    archive.load(
        reports,
        file_listing.filter(F.col("arrived_at") < as_timestamp_ntz(first_load_until)),
    )
    archive.load(
        reports,
        file_listing.filter(F.col("arrived_at") >= as_timestamp_ntz(second_load_from)),
    )
    return archive.months()


def upsert_best_reports(
    spark: SparkSession, folder: str, first_load_until: datetime = datetime(2021, 6, 1)
) -> DataFrame:
    """Load each person's best report, then upsert later deliveries twice to simulate a retry."""
    reports, file_listing = _read_deliveries(spark, folder)
    in_first_load = F.col("arrived_at") < as_timestamp_ntz(first_load_until)
    best_reports = BestReports(ScratchDirectory(spark, "best").folder)
    for load_filter in (in_first_load, ~in_first_load, ~in_first_load):
        best_reports.merge(reports, file_listing.filter(load_filter))
    return best_reports.read().select(
        "ss", "row_id", "f_dod", "q_factor", "first_seen", "last_seen", "n_files"
    )
