"""Reconcile routed reports against the master and classify their outcomes.

A *case* is a routed report joined with the master's state before the run: ``n_records``,
``was_entered`` and ``master_dod``. Persons are matched by key alone; dates are never compared.

Multiple deliveries are processed without a loop. Only a person's first eligible report can enter
the death, so it is enough to know whether a case ``follows`` one from an earlier delivery.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.fields import holds
from feedrecon.operators.diff import anti_join
from feedrecon.plans.master import (
    get_entered_records,
    get_entered_status,
    is_entered,
    get_key_status,
)
from feedrecon.rules import (
    ALREADY_ENTERED,
    AUTO_ENTERED,
    DEFAULT_RULES,
    ELIGIBLE,
    ENTERED_NO_DATE,
    FAILED,
    NOT_ENTERED,
    REVIEW,
    UNROUTED,
    Rules,
)


def exclude_entered(best_reports: DataFrame, master: DataFrame) -> DataFrame:
    """Return the best reports for persons not yet entered, including those not in the master."""
    return anti_join(best_reports, get_entered_records(master), "ss")


def compare(routed_reports: DataFrame, master: DataFrame) -> DataFrame:
    """Build cases by comparing each feed independently with the same master snapshot."""
    return routed_reports.join(get_key_status(master), "ss", "left").select(
        *routed_reports.columns,
        F.coalesce("n_records", F.lit(0)).alias("n_records"),
        is_entered().alias("was_entered"),
        "master_dod",
        F.lit(False).alias("follows"),
    )


def compare_in_turn(routed_reports: DataFrame, master: DataFrame) -> DataFrame:
    """Build cases for feeds applied in ``turn`` order, accounting for earlier feeds' writes.

    Each window partition has at most one row per delivery, and the join's partitioning is reused.
    """
    eligible_turn = F.when(F.col("route") == ELIGIBLE, F.col("turn"))
    first_eligible_turn = F.min(eligible_turn).over(Window.partitionBy("ss"))
    return compare(routed_reports, master).withColumn(
        "follows", holds(first_eligible_turn < F.col("turn"))
    )


def filter_pending(cases: DataFrame) -> DataFrame:
    """Return the cases pending automatic entry, at most one per person."""
    return cases.filter(
        (F.col("route") == ELIGIBLE) & ~F.col("was_entered") & ~F.col("follows")
    )


def work_list(
    pending_cases: DataFrame, rules: Rules = DEFAULT_RULES, *lineage_cols: str
) -> DataFrame:
    """Build the input to the death-entry procedure for each pending person.

    ``lineage_cols`` names the columns that identify the delivery a case came from.
    """
    # Automatic entries use the "other" channel, with the feed name as the comment.
    provenance = {
        "ssdi": 0,
        "website": 0,
        "website_comment": " ",
        "emails": 0,
        "emails_comment": " ",
        "other": 1,
        "other_comment": rules.feed_name,
        "usr_name": rules.user_name,
        "dmf_matching": 0,
        "entry_comment": " ",
        "com_serv": 0,
    }
    literal_cols = (F.lit(value).alias(name) for name, value in provenance.items())
    return pending_cases.select("ss", "f_dod", "as_of", *literal_cols, *lineage_cols)


def _classify_outcome(entered_after: Column) -> Column:
    return (
        F.when(F.col("route") == UNROUTED, UNROUTED)
        .when(F.col("master_dod").isNotNull(), ALREADY_ENTERED)
        .when(F.col("was_entered"), ENTERED_NO_DATE)
        .when(F.col("follows") & entered_after, ALREADY_ENTERED)
        .when(F.col("route") == REVIEW, NOT_ENTERED)
        .when(entered_after, AUTO_ENTERED)
        .otherwise(FAILED)
    )


def predict_outcomes(cases: DataFrame) -> DataFrame:
    """Add the expected ``outcome``, assuming a write fails only when there is no master record."""
    return cases.withColumn("outcome", _classify_outcome(F.col("n_records") > 0))


def verify_outcomes(cases: DataFrame, master_after: DataFrame) -> DataFrame:
    """Add the actual ``outcome``, based on the master as read back after the write.

    ``n_entered_after`` counts the person's entered records, and ``master_dod`` is replaced with
    the date that was read back.
    """
    status_after = get_entered_status(master_after).select(
        "ss",
        F.col("n_entered").alias("n_entered_after"),
        F.col("master_dod").alias("dod_after"),
    )
    return (
        cases.join(status_after, "ss", "left")
        .fillna(0, "n_entered_after")
        .withColumn("outcome", _classify_outcome(F.col("n_entered_after") > 0))
        .withColumn("master_dod", F.col("dod_after"))
        .drop("dod_after")
    )


def build_write_audit(verified_cases: DataFrame) -> DataFrame:
    """Return each case's entry status before and after the write, and its count of written records."""
    return verified_cases.select(
        "ss",
        "f_dod",
        F.col("was_entered").alias("entered_before"),
        (F.col("n_entered_after") > 0).alias("entered_after"),
        "master_dod",
        F.when(F.col("was_entered"), 0)
        .otherwise(F.col("n_entered_after"))
        .alias("n_written"),
    )


def count_outcomes(*outcomes: str) -> list[Column]:
    """Return one count aggregate per outcome, aliased to the outcome name."""
    return [
        F.expr(f"count_if(outcome = '{outcome}') AS {outcome}") for outcome in outcomes
    ]
