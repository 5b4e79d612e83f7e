"""Operational metrics for the reconciliation: outcomes, the review queue and the backlog."""

from collections.abc import Sequence
from datetime import date, datetime, timedelta

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.fields import holds, normalize_source
from feedrecon.functions.periods import (
    calendar_days,
    day_of,
    event_age,
    as_timestamp_ntz,
    month_of,
    span,
)
from feedrecon.functions.routing import route
from feedrecon.operators.ordering import first_per_group, with_position
from feedrecon.operators.summaries import aggregate_with_subtotals
from feedrecon.plans.deliveries import (
    ARRIVAL_ORDER,
    get_delivered_reports,
    get_first_arrivals,
)
from feedrecon.plans.feed import (
    best_report_order,
    best_report_agg,
    get_best_reports,
    cast_scored_reports,
    get_keyed_reports,
)
from feedrecon.plans.master import (
    get_entered_status,
    get_key_status,
    get_unentered_keys,
)
from feedrecon.plans.reconcile import compare
from feedrecon.rules import DEFAULT_RULES, REVIEW, Rules
from feedrecon.sources.tables import create_local_df


def summarize_outcomes(outcomes: DataFrame) -> DataFrame:
    """Count persons per outcome by source and month of death, with subtotals."""
    counts = outcomes.groupBy(
        normalize_source("src").alias("source"),
        F.coalesce(month_of("f_dod"), F.lit("NONE")).alias("death_month"),
        "outcome",
    ).count()
    dimensions = {"source": "source", "month": "death_month"}
    return aggregate_with_subtotals(
        counts, dimensions, [F.sum("count").alias("n_keys")], by=["outcome"]
    )


def simulate_thresholds(
    reports: DataFrame,
    master: DataFrame,
    as_of: datetime,
    min_scores: Sequence[int],
    max_days: Sequence[int],
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Simulate automatic entry for each combination of score and age thresholds.

    Each person is counted once, under the strictest thresholds met. Cumulative sums over that
    small grid then give the counts for the looser thresholds.
    """
    score, age = F.col("q_factor"), F.col("age")
    score_buckets = (
        F.when(score >= threshold, threshold)
        for threshold in sorted(min_scores, reverse=True)
    )
    age_buckets = (
        F.when(age <= span(timedelta(days=threshold)), threshold)
        for threshold in sorted(max_days)
    )
    in_master = F.col("n_records") > 0
    conditions = {
        "n_entered": F.col("was_entered"),
        "n_would_enter": in_master & ~F.col("was_entered"),
        "n_would_fail": ~in_master,
        "n_conflicts": calendar_days("master_dod", "f_dod") != 0,
    }
    best_reports = get_best_reports(reports, rules=rules, min_score=min(min_scores))
    bucket_counts = (
        compare(best_reports.filter(score <= rules.certain_score), master)
        .withColumn("age", event_age("f_dod", as_of))
        .groupBy(
            F.coalesce(*score_buckets).alias("min_score"),
            F.coalesce(*age_buckets).alias("max_days"),
        )
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in conditions.items()
            )
        )
    )
    threshold_grid = [
        (min_score, max_age) for min_score in min_scores for max_age in max_days
    ]
    score_window = Window.partitionBy("max_days").orderBy(F.desc("min_score"))
    age_window = Window.partitionBy("min_score").orderBy("max_days")
    return (
        create_local_df(
            reports.sparkSession, threshold_grid, "min_score int, max_days int"
        )
        .join(bucket_counts, ["min_score", "max_days"], "left")
        .fillna(0)
        .withColumns({name: F.sum(name).over(score_window) for name in conditions})
        .withColumns({name: F.sum(name).over(age_window) for name in conditions})
    )


def rank_review_queue_by_age(
    reports: DataFrame,
    listing: DataFrame,
    master: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rank the open review cases for persons in the master, oldest first."""
    persons = (
        get_delivered_reports(get_keyed_reports(reports), listing)
        .groupBy("ss")
        .agg(
            best_report_agg("f_dod").alias("best"),
            F.min("arrived_at").alias("first_seen"),
            F.count_distinct("file_id").alias("n_files"),
        )
        .select("ss", "best.score", "best.f_dod", "first_seen", "n_files")
    )
    queue = (
        cast_scored_reports(persons, rules)
        .filter(route(as_of, rules) == REVIEW)
        .join(get_unentered_keys(master), "ss")
        .withColumn("days_open", calendar_days("first_seen", as_timestamp_ntz(as_of)))
        .select("ss", "q_factor", "first_seen", "days_open", "n_files")
    )
    return with_position(queue, ["first_seen", F.desc_nulls_last("q_factor"), "ss"])


def _build_cases(first_reported: DataFrame, master: DataFrame) -> DataFrame:
    """Return persons in the master not entered before ``first_seen``, with any later entry."""
    entered_earlier = holds(F.col("entered_date") < F.col("first_seen"))
    return first_reported.join(get_key_status(master), "ss").filter(~entered_earlier)


def compute_daily_backlog(
    reports: DataFrame,
    listing: DataFrame,
    master: DataFrame,
    start_date: date,
    end_date: date,
) -> DataFrame:
    """Count the cases opened, closed and still open at the end of each day.

    A case opens when a person who is in the master but not yet entered is first reported, and
    closes on entry.
    """
    cases = _build_cases(get_first_arrivals(reports, listing), master)
    day = F.col("backlog_day")
    events = cases.select(
        day_of("first_seen").alias("opened"), day_of("entered_date").alias("closed")
    ).unpivot([], ["opened", "closed"], "event", "backlog_day")
    date_spine = reports.sparkSession.range(1).select(
        F.explode(F.sequence(F.lit(start_date), F.lit(end_date))).alias("backlog_day")
    )
    cumulative_window = Window.orderBy(day)
    return (
        events.filter(day <= end_date)
        .unionByName(date_spine, allowMissingColumns=True)
        .groupBy(day)
        .agg(
            F.count_if(F.col("event") == "opened").alias("n_opened"),
            F.count_if(F.col("event") == "closed").alias("n_closed"),
        )
        .withColumn(
            "n_open",
            F.sum(F.col("n_opened") - F.col("n_closed")).over(cumulative_window),
        )
        .filter(day >= start_date)
    )


def estimate_entry_curves(
    reports: DataFrame,
    listing: DataFrame,
    master: DataFrame,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Estimate the share of cases entered within N days, by the route of their first delivery.

    Uses the Kaplan-Meier estimator: cases still open at ``as_of`` are right-censored. Dropping
    them would underestimate the time to entry.
    """
    first_reports = first_per_group(
        get_delivered_reports(
            get_keyed_reports(reports),
            listing.filter(F.col("arrived_at") <= as_timestamp_ntz(as_of)),
        ),
        ["ss"],
        [*ARRIVAL_ORDER, *best_report_order()],
    ).withColumnRenamed("arrived_at", "first_seen")
    days_waited = calendar_days(
        "first_seen", F.least("entered_date", as_timestamp_ntz(as_of))
    )
    route_window = Window.partitionBy("route")
    survival = F.product(1 - F.col("n_entered") / F.col("n_waiting"))
    return (
        cast_scored_reports(_build_cases(first_reports, master), rules)
        .groupBy(
            route(F.col("first_seen"), rules).alias("route"),
            days_waited.alias("days_waited"),
        )
        .agg(
            F.count("*").alias("n_ending"),
            F.count_if(F.col("entered_date") <= as_timestamp_ntz(as_of)).alias(
                "n_entered"
            ),
        )
        .withColumn(
            "n_waiting",
            F.sum("n_ending").over(route_window.orderBy(F.desc("days_waited"))),
        )
        .filter(F.col("n_entered") > 0)
        .withColumn(
            "share_entered", 1 - survival.over(route_window.orderBy("days_waited"))
        )
        .select("route", "days_waited", "n_waiting", "n_entered", "share_entered")
    )


def coverage(reports: DataFrame, listing: DataFrame, master: DataFrame) -> DataFrame:
    """Count the master's deaths per month, and how many the supplier reported at all and in time."""
    return (
        get_entered_status(master)
        .filter(F.col("master_dod").isNotNull())
        .join(get_first_arrivals(reports, listing), "ss", "left")
        .groupBy(month_of("master_dod").alias("death_month"))
        .agg(
            F.count("*").alias("n_deaths"),
            F.count("first_seen").alias("n_reported"),
            F.count_if(F.col("first_seen") <= F.col("entered_date")).alias("n_in_time"),
        )
        .withColumn("coverage", F.col("n_reported") / F.col("n_deaths"))
    )
