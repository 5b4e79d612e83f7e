"""Identity resolution and record linkage queries."""

from datetime import datetime

from pyspark.sql import DataFrame, SparkSession

from feedrecon.models.linkage import RecordLinkage
from feedrecon.plans import identity
from feedrecon.plans.feed import get_eligible_reports
from feedrecon.plans.reconcile import exclude_entered
from feedrecon.sources.tables import EXTRACT_TIME, read_table, read_tables


def _read_feed_and_master(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "audit_rows", "person_records")


def identity_check_before_entry(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Compare each pending death's name and birth date with the master records it would update."""
    reports, master = _read_feed_and_master(spark, folder)
    pending = exclude_entered(get_eligible_reports(reports, as_of), master)
    return identity.check_identities(pending, master)


def near_key_candidates(spark: SparkSession, folder: str) -> DataFrame:
    """Find candidate master records whose SSN is one typo away from an unmatched feed SSN."""
    return identity.find_near_key_matches(*_read_feed_and_master(spark, folder))


def link_keyless_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Link reports without a usable SSN to the master by birth date and fuzzy name match."""
    return identity.match_keyless_reports(*_read_feed_and_master(spark, folder))


def deaths_under_other_numbers(spark: SparkSession, folder: str) -> DataFrame:
    """Find master records with no death entry whose likely duplicate has one under another SSN."""
    return identity.find_unentered_duplicates(
        read_table(spark, folder, "person_records")
    )


def report_clusters(spark: SparkSession, folder: str) -> DataFrame:
    """Cluster reports connected by a shared SSN or a shared name and birth date."""
    return identity.cluster_reports(read_table(spark, folder, "audit_rows"))


def learned_record_linkage(spark: SparkSession, folder: str) -> DataFrame:
    """Return each report's best master match and its probability, using unsupervised linkage."""
    return RecordLinkage(*_read_feed_and_master(spark, folder)).links()


def linkage_weights(spark: SparkSession, folder: str) -> DataFrame:
    """Return the learned match weights for SSN, names, birth date and gender."""
    return RecordLinkage(
        *_read_feed_and_master(spark, folder), weights_only=True
    ).weight_table()
