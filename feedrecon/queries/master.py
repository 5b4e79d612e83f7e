"""Master table queries: feed comparisons, snapshot diffs and integrity audits."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedrecon.plans import comparison, master_audit
from feedrecon.sources.tables import EXTRACT_TIME, read_table, read_tables


def lookup_entered_for_feed(spark: SparkSession, folder: str) -> DataFrame:
    """Look up the master's death entries for persons in the feed."""
    master, reports = read_tables(spark, folder, "person_records", "audit_rows")
    return comparison.get_reported_entries(master, reports)


def feed_master_key_diff(spark: SparkSession, folder: str) -> DataFrame:
    """Classify person keys as master-only, feed-only or present in both."""
    return comparison.diff_person_keys(
        *read_tables(spark, folder, "person_records", "audit_rows")
    )


def feed_master_matches(spark: SparkSession, folder: str) -> DataFrame:
    """Join each report to all master records with the same key."""
    reports, master = read_tables(spark, folder, "audit_rows", "person_records")
    return comparison.join_reports_to_records(reports, master)


def death_date_conflicts(spark: SparkSession, folder: str) -> DataFrame:
    """Find entered deaths whose feed and master dates differ, which key-only matching misses."""
    return comparison.find_date_conflicts(
        *read_tables(spark, folder, "audit_rows", "person_records")
    )


def newly_entered_since_snapshot(spark: SparkSession, folder: str) -> DataFrame:
    """Find reported persons whose death has been entered since the prior snapshot."""
    tables = read_tables(
        spark, folder, "audit_rows", "person_records_prior", "person_records"
    )
    return comparison.find_newly_entered(*tables)


def master_snapshot_changes(spark: SparkSession, folder: str) -> DataFrame:
    """Return the records changed since the prior snapshot, with their change type."""
    prior_master, current_master = read_tables(
        spark, folder, "person_records_prior", "person_records"
    )
    return comparison.diff_snapshots(prior_master, current_master)


def master_duplicate_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find duplicate keys in the master and flag those with conflicting death data."""
    return master_audit.find_duplicate_keys(read_table(spark, folder, "person_records"))


def master_integrity_audit(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Find master records with missing or malformed SSNs or invalid dates."""
    return master_audit.find_integrity_violations(
        read_table(spark, folder, "person_records"), as_of
    )


def entry_delay_percentiles(spark: SparkSession, folder: str) -> DataFrame:
    """Compute exact percentiles of the delay from death to master entry, per entry month."""
    return master_audit.compute_entry_delays(
        read_table(spark, folder, "person_records")
    )
