"""Monitoring queries for routing rules, the review process and source quality."""

from collections.abc import Sequence
from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedrecon.plans import monitoring, source_quality
from feedrecon.plans.feed import get_routed_reports
from feedrecon.plans.reconcile import compare, predict_outcomes
from feedrecon.sources.tables import EXTRACT_TIME, read_table, read_tables


def _read_deliveries_and_master(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "audit_rows", "audit_files", "person_records")


def outcome_rollup(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Aggregate a run's outcomes by source and month of death, with subtotals."""
    reports, master = read_tables(spark, folder, "audit_rows", "person_records")
    return monitoring.summarize_outcomes(
        predict_outcomes(compare(get_routed_reports(reports, as_of), master))
    )


def rule_sensitivity(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXTRACT_TIME,
    min_scores: Sequence[int] = (80, 90, 95, 99, 100),
    max_days: Sequence[int] = (30, 90, 180, 365, 730),
) -> DataFrame:
    """Simulate score and age thresholds, counting entries and date conflicts with the master."""
    reports, master = read_tables(spark, folder, "audit_rows", "person_records")
    return monitoring.simulate_thresholds(reports, master, as_of, min_scores, max_days)


def review_queue_aging(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Rank open review cases across all deliveries by time in the queue."""
    return monitoring.rank_review_queue_by_age(
        *_read_deliveries_and_master(spark, folder), as_of
    )


def backlog_by_day(
    spark: SparkSession,
    folder: str,
    start_date: date = date(2020, 11, 1),
    end_date: date = date(2021, 6, 14),
) -> DataFrame:
    """Compute the daily backlog of reported deaths awaiting entry."""
    return monitoring.compute_daily_backlog(
        *_read_deliveries_and_master(spark, folder), start_date, end_date
    )


def time_to_entry(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Estimate Kaplan-Meier time-to-entry curves per route, treating open cases as censored."""
    return monitoring.estimate_entry_curves(
        *_read_deliveries_and_master(spark, folder), as_of
    )


def feed_coverage_by_month(spark: SparkSession, folder: str) -> DataFrame:
    """Measure the feed's monthly coverage and timeliness against the deaths in the master."""
    return monitoring.coverage(*_read_deliveries_and_master(spark, folder))


def death_date_consensus(spark: SparkSession, folder: str) -> DataFrame:
    """Select each person's date of death by plurality vote across sources."""
    return source_quality.compute_date_consensus(
        read_table(spark, folder, "audit_rows")
    )


def source_scorecard(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each source's volume, confidence, unique coverage and agreement with the master."""
    return source_quality.build_scorecard(
        *read_tables(spark, folder, "audit_rows", "person_records")
    )


def source_date_errors(spark: SparkSession, folder: str) -> DataFrame:
    """Summarize each source's date errors by type, such as a wrong year or a placeholder day."""
    return source_quality.summarize_date_errors(
        *read_tables(spark, folder, "audit_rows", "person_records")
    )


def source_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Count the persons shared by each pair of sources and how often each source reports first."""
    return source_quality.compute_source_overlap(
        *read_tables(spark, folder, "audit_rows", "audit_files")
    )
