"""Build the six sections of a run's report, its counts and its notification."""

from datetime import datetime
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.periods import lookback_cutoff, period_labels
from feedrecon.plans.master import is_entered, get_master_death_dates
from feedrecon.plans.reconcile import exclude_entered
from feedrecon.rules import (
    ALREADY_ENTERED,
    AUTO_ENTERED,
    DEFAULT_RULES,
    FAILED,
    NOT_ENTERED,
    REVIEW,
    UNROUTED,
    Rules,
)

DOD_PRIOR = "dod_prior"
MISMATCHES = "mismatches"

# User-facing section titles, in report order.
SECTION_TITLES = {
    NOT_ENTERED: "Not Entered",
    AUTO_ENTERED: "Auto Entered",
    FAILED: "Auto Enter Failed",
    ALREADY_ENTERED: "Already Entered",
    DOD_PRIOR: "DOD Prior to Completed",
    MISMATCHES: "Death Mismatches",
}

# Output columns of each outcome section.
OUTCOME_COLUMNS = {
    NOT_ENTERED: ("ss", "ln", "fn", "db", "g", "f_dod", "src", "q_factor"),
    AUTO_ENTERED: ("ss", "master_dod", "q_factor"),
    FAILED: ("ss", "f_dod"),
    ALREADY_ENTERED: ("ss", "master_dod", "f_dod"),
}

# Notification text: the subject prefix (followed by the date) and the label for each count.
NOTICE_SUBJECT = "Death audit "
NOTICE_LABELS = {
    AUTO_ENTERED: "Automatically entered",
    ALREADY_ENTERED: "Already entered",
    NOT_ENTERED: "Not entered",
    FAILED: "Failed to automatically enter",
}


def build_outcome_section(
    outcomes: DataFrame, outcome: str, *extra_cols: str
) -> DataFrame:
    """Build the section listing the persons with the given outcome."""
    return outcomes.filter(F.col("outcome") == outcome).select(
        *OUTCOME_COLUMNS[outcome], *extra_cols
    )


def build_review_queue(routed_reports: DataFrame, master: DataFrame) -> DataFrame:
    """Build the manual review section without a full run; only the entered records are needed."""
    pending_review = exclude_entered(
        routed_reports.filter(F.col("route") == REVIEW), master
    )
    return pending_review.select(*OUTCOME_COLUMNS[NOT_ENTERED])


def build_already_entered_section(
    routed_reports: DataFrame, master: DataFrame
) -> DataFrame:
    """Build the "Already Entered" section without a full run."""
    matched = routed_reports.filter(F.col("route") != UNROUTED).join(
        get_master_death_dates(master), "ss"
    )
    return matched.select(*OUTCOME_COLUMNS[ALREADY_ENTERED])


def is_dod_prior(as_of: datetime | Column, rules: Rules = DEFAULT_RULES) -> Column:
    """Check whether a record was recently entered with a death date before its file was completed."""
    recently_entered = F.col("entered_date") > lookback_cutoff(
        as_of, rules.audit_lookback
    )
    return recently_entered & (F.col("died") < F.col("inactive_file_date"))


def _is_mismatch() -> Column:
    return is_entered() & F.col("died").isNull()


def get_audit_candidates(
    master: DataFrame, since: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Return all records that either audit could list for a run at or after ``since``."""
    return master.filter(is_dod_prior(since, rules) | _is_mismatch()).select(
        "rec_no", "ssn", "died", "entered_date", "inactive_file_date"
    )


def dod_prior(
    master: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES, *extra_cols: str
) -> DataFrame:
    """Return recently entered records whose death date precedes their file completion date."""
    return master.filter(is_dod_prior(as_of, rules)).select(
        "rec_no", "ssn", *extra_cols
    )


def mismatches(master: DataFrame, *extra_cols: str) -> DataFrame:
    """Return each SSN with a record entered without a death date, and its earliest such entry."""
    return (
        master.filter(_is_mismatch())
        .groupBy(
            F.col("ssn").alias("ss"), F.col("died").alias("master_dod"), *extra_cols
        )
        .agg(F.min("entered_date").alias("entered_date"))
    )


def sections(
    outcomes: DataFrame,
    master_after: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> dict[str, DataFrame]:
    """Build the six sections for all feeds; :func:`get_feed_sections` filters them to one feed.

    Both audits cover the whole master, regardless of who is in a feed. Rather than being duplicated
    for each ``turn``, their rows carry the ``first_turn`` from which that SSN's records are listed.
    """
    return {
        **{
            outcome: build_outcome_section(outcomes, outcome, "turn")
            for outcome in OUTCOME_COLUMNS
        },
        DOD_PRIOR: dod_prior(master_after, as_of, rules, "first_turn"),
        MISMATCHES: mismatches(master_after, "first_turn"),
    }


def get_feed_sections(
    all_sections: dict[str, DataFrame], turn: int
) -> dict[str, DataFrame]:
    """Filter the output of :func:`sections` to the rows for one feed."""

    def filter_section(name: str) -> DataFrame:
        if name in OUTCOME_COLUMNS:
            return all_sections[name].filter(F.col("turn") == turn).drop("turn")
        return all_sections[name].filter(F.col("first_turn") <= turn).drop("first_turn")

    return {name: filter_section(name) for name in all_sections}


def with_notice(counts: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Add the ``send`` flag and notification text, derived from a feed's ``as_of`` and counts."""
    body_template = "".join(f"{label}: %d\n" for label in NOTICE_LABELS.values())
    return counts.withColumns(
        {
            "send": (F.col(AUTO_ENTERED) > 0) | F.lit(rules.always_publish),
            "subject": F.concat(
                F.lit(NOTICE_SUBJECT), period_labels("as_of")["subject_date"]
            ),
            "body": F.format_string(body_template, *NOTICE_LABELS),
        }
    )


def index(report: dict[str, DataFrame]) -> DataFrame:
    """Return the ``section`` title, SSN and ``rec_no`` (if any) of every row in the report."""

    def index_section(name: str) -> DataFrame:
        key_cols = (
            ("ssn", "rec_no") if name == DOD_PRIOR else ("ss", F.lit(None).cast("long"))
        )
        return report[name].select(F.lit(SECTION_TITLES[name]), *key_cols)

    return reduce(DataFrame.union, map(index_section, report)).toDF(
        "section", "ss", "rec_no"
    )
