"""Parse, deduplicate and route raw reports, producing one report per person.

Raw reports have ``row_id`` and the string columns in :data:`FEED_COLUMNS`; other columns pass
through. ``group_columns`` distinguishes feeds when several are processed together.
"""

from collections.abc import Sequence
from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.fields import (
    compute_once,
    has_key,
    pad_key,
    parse_date,
    parse_score,
)
from feedrecon.functions.periods import event_age, as_timestamp_ntz
from feedrecon.functions.routing import is_eligible, needs_review, route
from feedrecon.operators.ordering import first_per_group
from feedrecon.rules import DEFAULT_RULES, ELIGIBLE, Rules

# Required columns for every delivery. They are uppercase in CSV headers.
FEED_COLUMNS = ("ss", "ln", "fn", "db", "g", "f_dod", "src", "q_factor")


def best_report_order() -> list[Column]:
    """Return the ranking order: ``score`` descending with nulls last, then ``row_id`` ascending."""
    return [F.desc_nulls_last("score"), F.col("row_id")]


def best_report_agg(*columns: str) -> Column:
    """Aggregate a group to the ``score`` and ``columns`` of its top row by :func:`best_report_order`."""
    return F.max(F.struct("score", F.bitwise_not("row_id").alias("earlier"), *columns))


def parse_death_date(rules: Rules = DEFAULT_RULES) -> Column:
    """Parse the death date of a raw report."""
    return parse_date("f_dod", rules.extra_date_formats, rules.strict_dates)


def cast_reports(reports: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """Pad the ``ss`` key, and parse ``f_dod`` as a timestamp and ``q_factor`` as a number."""
    return reports.withColumns(
        {
            "ss": pad_key("ss"),
            "f_dod": parse_death_date(rules),
            "q_factor": parse_score("q_factor"),
        }
    )


def with_key_and_score(reports: DataFrame) -> DataFrame:
    """Pad the key and add a numeric ``score``, leaving the other columns unparsed."""
    return reports.withColumns({"ss": pad_key("ss"), "score": parse_score("q_factor")})


def get_keyed_reports(reports: DataFrame) -> DataFrame:
    """Filter to the reports that have a key and apply :func:`with_key_and_score`."""
    return with_key_and_score(reports.filter(has_key("ss")))


def select_best_per_key(
    scored_reports: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Select each person's best report from the output of :func:`get_keyed_reports`."""
    return first_per_group(scored_reports, ["ss", *group_columns], best_report_order())


def get_best_and_keyless_reports(
    reports: DataFrame, group_columns: Sequence[str] = ()
) -> DataFrame:
    """Return each person's best report and all keyless reports in a single scan.

    Applies :func:`with_key_and_score`. ``n_lines`` counts the reports aggregated into each row.
    """
    value_columns = [
        name for name in reports.columns if name not in ("ss", *group_columns)
    ]
    return (
        with_key_and_score(reports)
        .groupBy("ss", *group_columns, F.when(F.col("ss").isNull(), F.col("row_id")))
        .agg(
            best_report_agg(*value_columns).alias("best"), F.count("*").alias("n_lines")
        )
        .selectExpr(
            "ss",
            *group_columns,
            *(f"best.{name}" for name in (*value_columns, "score")),
            "n_lines",
        )
    )


def cast_scored_reports(
    scored_reports: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cast scored reports to their final types. Date parsing is the costliest step, so it runs last."""
    return (
        scored_reports.withColumn("q_factor", F.col("score"))
        .drop("score")
        .withColumn("f_dod", compute_once(parse_death_date(rules)))
    )


def get_best_reports(
    reports: DataFrame,
    group_columns: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
    min_score: float | None = None,
) -> DataFrame:
    """Return each person's best report with typed columns.

    ``min_score`` keeps only the persons whose best report meets that threshold. A lower-scoring
    report cannot be their best, so it is filtered out before the shuffle.
    """
    candidates = get_keyed_reports(reports)
    if min_score is not None:
        candidates = candidates.filter(F.col("score") >= min_score)
    return cast_scored_reports(select_best_per_key(candidates, group_columns), rules)


def with_route(
    typed_reports: DataFrame, as_of: datetime | Column, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Add the run timestamp ``as_of`` and each typed report's ``route`` at that time."""
    return typed_reports.withColumns(
        {"as_of": as_timestamp_ntz(as_of), "route": route(as_of, rules)}
    )


def get_routed_reports(
    reports: DataFrame,
    as_of: datetime | Column,
    group_columns: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each person's best report with its route. Deduplication runs before the date rule."""
    return with_route(get_best_reports(reports, group_columns, rules), as_of, rules)


def get_eligible_reports(
    reports: DataFrame,
    as_of: datetime | Column,
    group_columns: Sequence[str] = (),
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the subset of :func:`get_routed_reports` that is eligible for automatic entry."""
    return (
        get_best_reports(reports, group_columns, rules, min_score=rules.certain_score)
        .filter(is_eligible(as_of, rules))
        .withColumns({"as_of": as_timestamp_ntz(as_of), "route": F.lit(ELIGIBLE)})
    )


def with_routing_checks(
    reports: DataFrame, as_of: datetime, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Cast every report and add its age and the ``is_eligible`` and ``needs_review`` flags."""
    return cast_reports(reports, rules).select(
        "row_id",
        "ss",
        "f_dod",
        "q_factor",
        event_age("f_dod", as_of).cast("long").alias("age_seconds"),
        is_eligible(as_of, rules).alias("is_eligible"),
        needs_review(as_of, rules).alias("needs_review"),
    )
