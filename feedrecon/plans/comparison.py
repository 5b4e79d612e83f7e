"""Compare a feed with the master, or two master snapshots with each other."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.fields import compute_once, normalize_source
from feedrecon.functions.periods import calendar_days
from feedrecon.operators.diff import key_diff, semi_join
from feedrecon.operators.joins import many_to_many_join
from feedrecon.plans.feed import get_best_reports, parse_death_date, get_keyed_reports
from feedrecon.plans.master import (
    with_feed_key,
    get_entered_records,
    get_entered_status,
    get_master_death_dates,
)
from feedrecon.plans.reconcile import exclude_entered

COMPARED_COLUMNS = ("ssn", "died", "entered_date", "inactive_file_date")


def diff_person_keys(master: DataFrame, reports: DataFrame) -> DataFrame:
    """Return each key in the master (left) or the feed (right), with its row count on each side."""
    return key_diff(
        with_feed_key(master), get_keyed_reports(reports), "ss"
    ).withColumnsRenamed({"n_left": "n_records", "n_right": "n_reports"})


def join_reports_to_records(reports: DataFrame, master: DataFrame) -> DataFrame:
    """Join each report to every master record with the same key."""
    parsed_fields = F.struct(
        parse_death_date().alias("f_dod"), F.col("score").alias("q_factor")
    )
    parsed_reports = get_keyed_reports(reports).withColumn(
        "facts", compute_once(parsed_fields)
    )
    pairs = many_to_many_join(
        parsed_reports, with_feed_key(master), ["ss"], "row_id", "rec_no"
    )
    return pairs.select("row_id", "rec_no", "ss", "facts.*", "died", "entered_date")


def get_reported_entries(master: DataFrame, reports: DataFrame) -> DataFrame:
    """Return the distinct master death entries for the persons in the feed."""
    return (
        semi_join(
            get_entered_records(master), get_keyed_reports(reports), "ss", "rec_no"
        )
        .select("ss", "entered_date", F.col("died").alias("master_dod"))
        .distinct()
    )


def find_newly_entered(
    reports: DataFrame, before: DataFrame, after: DataFrame
) -> DataFrame:
    """Return the reported persons whose death is entered in ``after`` but not in ``before``."""
    top_scores = (
        get_keyed_reports(reports).groupBy("ss").agg(F.max("score").alias("q_factor"))
    )
    return (
        exclude_entered(get_entered_status(after), before)
        .join(top_scores, "ss")
        .select("ss", "master_dod", "entered_date", "q_factor")
    )


def find_date_conflicts(reports: DataFrame, master: DataFrame) -> DataFrame:
    """Return the entered deaths where the best report and the master disagree on the day."""
    return (
        get_best_reports(reports)
        .join(get_master_death_dates(master), "ss")
        .select(
            "ss",
            "master_dod",
            "f_dod",
            calendar_days("master_dod", "f_dod").alias("days_apart"),
            normalize_source("src").alias("source"),
            "q_factor",
        )
        .filter(F.col("days_apart") != 0)
    )


def diff_snapshots(before: DataFrame, after: DataFrame) -> DataFrame:
    """Return the added, removed and updated records, with the change type in ``change``."""
    old, new = F.col("old"), F.col("new")
    changed_columns = (
        F.when(~old[name].eqNullSafe(new[name]), name) for name in COMPARED_COLUMNS
    )
    was_entered = old["entered_date"].isNotNull()
    is_entered = new["entered_date"].isNotNull()
    change_type = (
        F.when(old.isNull(), "added")
        .when(new.isNull(), "removed")
        .when(is_entered & ~was_entered, "death_entered")
        .when(was_entered & ~is_entered, "death_withdrawn")
        .when(~old["died"].eqNullSafe(new["died"]), "date_changed")
        .otherwise("other")
    )
    in_both_snapshots = old.isNotNull() & new.isNotNull()
    return (
        before.select("rec_no", F.struct(*COMPARED_COLUMNS).alias("old"))
        .join(
            after.select("rec_no", F.struct(*COMPARED_COLUMNS).alias("new")),
            "rec_no",
            "full",
        )
        .filter(~old.eqNullSafe(new))
        .select(
            "rec_no",
            change_type.alias("change"),
            F.when(in_both_snapshots, F.concat_ws(",", *changed_columns)).alias(
                "changed_columns"
            ),
            old["died"].alias("old_died"),
            new["died"].alias("new_died"),
        )
    )
