"""Queries over clerk entries and manual reviews."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedrecon.jobs.entry import merge_clerk_calls, settle_reviews, write_history
from feedrecon.plans import clerks
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.storage import ScratchDirectory
from feedrecon.sources.tables import EXTRACT_TIME, read_table, read_tables


def merge_clerk_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Merge the latest clerk calls into the master and read back the result."""
    calls, records = read_tables(spark, folder, "clerk_entries", "person_records")
    output_dir = ScratchDirectory(spark, "merge").folder
    merged = merge_clerk_calls(
        calls, ParquetMasterTable(output_dir / "master", records), output_dir
    )
    return merged.select("rec_no", "ssn", "died", "entered_date", "entry_id")


def master_with_provenance(spark: SparkSession, folder: str) -> DataFrame:
    """Replay deliveries and calls onto the prior extract in time order; return it with provenance."""
    table_names = ("audit_rows", "audit_files", "clerk_entries", "person_records_prior")
    *history_tables, prior_extract = read_tables(spark, folder, *table_names)
    output_dir = ScratchDirectory(spark, "history").folder
    master = ParquetMasterTable(output_dir / "master", prior_extract)
    write_history(*history_tables, master, output_dir)
    columns = ("rec_no", "ssn", "died", "entered_date", "provenance.*", "n_writes")
    return master.read_marked().select(*columns).drop("filename")


def settle_review_cases(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Enter confirmed deaths, dismiss rejected reports and flag contested entries."""
    table_names = ("audit_rows", "review_verdicts", "person_records")
    reports, verdicts, records = read_tables(spark, folder, *table_names)
    output_dir = ScratchDirectory(spark, "settle").folder
    master = ParquetMasterTable(output_dir / "master", records)
    return settle_reviews(reports, verdicts, master, output_dir, as_of)


def verify_clerk_entries(spark: SparkSession, folder: str) -> DataFrame:
    """Check whether calls are confirmed by the master, lost, partially written or overwritten."""
    return clerks.check_calls(
        *read_tables(spark, folder, "clerk_entries", "person_records")
    )


def death_date_history(spark: SparkSession, folder: str) -> DataFrame:
    """Return each person's death date history with validity intervals (SCD Type 2)."""
    return clerks.build_date_history(read_table(spark, folder, "clerk_entries"))


def trace_entered_deaths(spark: SparkSession, folder: str) -> DataFrame:
    """Trace each death in the master to its originating call or certain-match report, if any."""
    table_names = ("person_records", "clerk_entries", "audit_rows", "audit_files")
    return clerks.trace_origins(*read_tables(spark, folder, *table_names))


def clerk_channel_summary(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize clerk entries by channel, including how many preceded the feed."""
    table_names = ("clerk_entries", "audit_rows", "audit_files")
    return clerks.summarize_channels(*read_tables(spark, folder, *table_names))


def clerk_correction_rates(spark: SparkSession, folder: str) -> DataFrame:
    """Compute how often each clerk's dates were later corrected, overall and by other clerks."""
    return clerks.count_overruled_calls(read_table(spark, folder, "clerk_entries"))
