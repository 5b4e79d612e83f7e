"""Queries based on sketches, forecasts and trained models."""

from datetime import date, datetime

from pyspark.sql import DataFrame, SparkSession

from feedrecon.models import confirmation, delivery_norms, sketches
from feedrecon.models.late_reports import estimate_expected_deaths
from feedrecon.models.reliability import estimate_source_weights
from feedrecon.models.verdicts import calibrate_scores, compute_safe_thresholds
from feedrecon.plans.deliveries import deliveries
from feedrecon.sources.storage import ScratchDirectory
from feedrecon.sources.tables import EXTRACT_TIME, read_table, read_tables


def _read_deliveries(
    spark: SparkSession, folder: str, *extra_tables: str
) -> list[DataFrame]:
    return read_tables(spark, folder, "audit_rows", "audit_files", *extra_tables)


def approx_distinct_persons(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate distinct persons per source and month, and in total, from stored sketches."""
    return sketches.estimate_distinct_persons(
        *_read_deliveries(spark, folder), ScratchDirectory(spark, "sketches").folder
    )


def approx_reporting_lag(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the median and tail percentiles of each source's reporting lag, in days."""
    return sketches.estimate_reporting_lag(*_read_deliveries(spark, folder))


def approx_flooding_keys(spark: SparkSession, folder: str) -> DataFrame:
    """Find each file's heavy-hitter keys: all above 2% of its keyed rows, and none below 1%."""
    return sketches.find_frequent_keys(read_table(spark, folder, "audit_rows"))


def approx_entered_screen(spark: SparkSession, folder: str) -> DataFrame:
    """Check each reported person against a stored Bloom filter of the entered deaths."""
    reports, master = read_tables(spark, folder, "audit_rows", "person_records")
    return sketches.screen_entered_keys(
        reports, master, ScratchDirectory(spark, "filter").folder
    )


def approx_file_overlap(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the overlap in persons between each pair of deliveries to detect partial resends."""
    return sketches.estimate_file_overlap(*_read_deliveries(spark, folder))


def source_reliability(spark: SparkSession, folder: str) -> DataFrame:
    """Estimate the reliability of each source's dates by iterative weighted voting."""
    return estimate_source_weights(read_table(spark, folder, "audit_rows"))


def score_calibration(spark: SparkSession, folder: str) -> DataFrame:
    """Calibrate each match score to the probability that the death is confirmed."""
    return calibrate_scores(
        *read_tables(spark, folder, "audit_rows", "review_verdicts")
    )


def safe_score_limits(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXTRACT_TIME,
    target: float = 0.9,
) -> DataFrame:
    """Compute each source's score threshold for skipping review, and the reviews it would save."""
    tables = read_tables(
        spark, folder, "audit_rows", "review_verdicts", "person_records"
    )
    return compute_safe_thresholds(*tables, as_of, target)


def review_confirmation_model(
    spark: SparkSession, folder: str, cutoff: datetime = datetime(2021, 4, 1)
) -> DataFrame:
    """Train on pre-cutoff verdicts and predict confirmation probability for later uncertain reports."""
    tables = _read_deliveries(spark, folder, "review_verdicts", "person_records")
    predictions, _ = confirmation.backtest(
        *tables, cutoff, ScratchDirectory(spark, "model").folder
    )
    return predictions.select("row_id", "ss", "probability")


def unreported_deaths_estimate(
    spark: SparkSession,
    folder: str,
    first_month: date = date(2020, 11, 1),
    n_months: int = 7,
) -> DataFrame:
    """Estimate how many deaths the supplier will eventually report for recent months."""
    return estimate_expected_deaths(
        *_read_deliveries(spark, folder), first_month, n_months
    )


def unusual_delivery_detection(spark: SparkSession, folder: str) -> DataFrame:
    """Score each delivery's deviation from earlier ones and flag anomalies for quarantine."""
    reports, listing = _read_deliveries(spark, folder)
    return delivery_norms.detect_anomalies(
        delivery_norms.profiles(reports, deliveries(listing))
    )
