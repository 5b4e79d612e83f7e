"""Resolve manual review cases by mapping clerk verdicts to actions on the master."""

from dataclasses import replace
from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.fields import normalize_person_key
from feedrecon.functions.periods import as_timestamp_ntz
from feedrecon.operators.ordering import first_per_group
from feedrecon.plans.feed import parse_death_date
from feedrecon.plans.master import get_entered_status
from feedrecon.plans.reconcile import work_list
from feedrecon.rules import ALREADY_ENTERED, DEFAULT_RULES, FAILED, Rules

CONTESTED = "contested"
DISMISSED = "dismissed"
NO_DATE = "no_date"
WRITTEN = "written"


def get_latest_verdicts(
    reports: DataFrame, verdicts: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return each person's latest decided verdict, with its report's ``row_id`` and ``f_dod``.

    Ties prefer a confirmation, then the earliest report. The placeholder key is excluded.
    """
    report_verdicts = (
        verdicts.filter(F.col("confirmed").isin(0, 1))
        .groupBy("row_id")
        .agg(F.max(F.struct("decided_at", "confirmed")).alias("verdict"))
    )
    keyed_reports = reports.select(
        "row_id", normalize_person_key("ss").alias("ss"), "f_dod"
    ).dropna(subset="ss")
    reviewed_reports = keyed_reports.join(report_verdicts, "row_id")
    latest = first_per_group(reviewed_reports, ["ss"], [F.desc("verdict"), "row_id"])
    return latest.select(
        "ss", "row_id", "verdict.confirmed", parse_death_date(rules).alias("f_dod")
    )


def with_action(cases: DataFrame) -> DataFrame:
    """Add an ``action`` to the latest verdicts, which must already be compared with the master."""
    is_rejected = F.col("confirmed") == 0
    was_entered = F.col("was_entered")
    action = (
        F.when(is_rejected & was_entered, CONTESTED)
        .when(is_rejected, DISMISSED)
        .when(was_entered, ALREADY_ENTERED)
        .when(F.col("f_dod").isNull(), NO_DATE)
        .when(F.col("n_records") == 0, FAILED)
        .otherwise(WRITTEN)
    )
    return cases.select("ss", "row_id", "confirmed", "f_dod", action.alias("action"))


def build_confirmed_entries(
    cases: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Build the work list of confirmed deaths, regardless of score or age."""
    pending_cases = cases.filter(F.col("action") == WRITTEN).withColumn(
        "as_of", as_timestamp_ntz(as_of)
    )
    return work_list(
        pending_cases,
        replace(rules, feed_name=f"{rules.feed_name}, confirmed in review"),
    )


def filter_unresolved_cases(cases: DataFrame) -> DataFrame:
    """Return the cases that a verdict alone could not resolve."""
    return cases.filter(F.col("action").isin(CONTESTED, NO_DATE, FAILED))


def with_write_results(cases: DataFrame, master_after: DataFrame) -> DataFrame:
    """Add the post-write ``master_dod`` and the number of records written to each case."""
    n_written = F.when(F.col("action") == WRITTEN, F.col("n_entered"))
    return cases.join(get_entered_status(master_after), "ss", "left").select(
        *cases.columns, "master_dod", F.coalesce(n_written, F.lit(0)).alias("n_written")
    )
