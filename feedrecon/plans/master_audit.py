"""Data quality checks that need only the master table."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.fields import (
    has_key,
    holds,
    is_wellformed_key,
    matching_condition_names,
)
from feedrecon.functions.periods import calendar_days, as_timestamp_ntz, month_of
from feedrecon.operators.summaries import exact_percentiles
from feedrecon.plans.master import is_entered


def find_integrity_violations(master: DataFrame, as_of: datetime) -> DataFrame:
    """Return one row per record and violation: missing or malformed keys and inconsistent dates."""
    death_date = F.col("died")
    checks = {
        "missing_key": ~holds(has_key("ssn")),
        "malformed_key": has_key("ssn") & ~is_wellformed_key("ssn"),
        "date_without_entry": death_date.isNotNull() & ~is_entered(),
        "entry_without_date": death_date.isNull() & is_entered(),
        "entered_before_death": F.col("entered_date") < death_date,
        "died_before_birth": death_date < F.col("born"),
        "future_death": death_date > as_timestamp_ntz(as_of),
    }
    return master.select(
        "rec_no", F.explode(matching_condition_names(checks)).alias("finding"), "ssn"
    )


def find_duplicate_keys(master: DataFrame) -> DataFrame:
    """Return the SSNs with multiple records, flagging a ``conflict`` if they disagree on the death."""
    is_partially_entered = (F.col("n_entered") > 0) & (
        F.col("n_entered") < F.col("n_records")
    )
    return (
        master.filter(F.col("ssn").isNotNull())
        .groupBy("ssn")
        .agg(
            F.count("*").alias("n_records"),
            F.count("entered_date").alias("n_entered"),
            F.count_distinct("died").alias("n_dates"),
            F.min("rec_no").alias("first_rec_no"),
        )
        .filter(F.col("n_records") > 1)
        .withColumn("conflict", (F.col("n_dates") > 1) | is_partially_entered)
    )


def compute_entry_delays(master: DataFrame) -> DataFrame:
    """Compute exact percentiles of the calendar days from death to entry, by entry month."""
    delays = master.dropna(subset=["died", "entered_date"]).select(
        month_of("entered_date").alias("entry_month"),
        calendar_days("died", "entered_date").alias("delay"),
    )
    return exact_percentiles(
        delays, "entry_month", "delay", (50, 90, 99, 100)
    ).withColumnsRenamed({"n": "n_records", "p100": "max_delay"})
