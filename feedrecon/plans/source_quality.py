"""Compare the quality of the supplier's upstream sources of death reports.

Reports with the placeholder key are excluded because many persons share it. Source codes have low
cardinality, so the data collected per person is bounded by the number of distinct sources and
dates, not by the number of reports.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.fields import (
    PLACEHOLDER_KEY,
    compute_once,
    parse_day,
    normalize_source,
)
from feedrecon.functions.periods import calendar_days, day_of
from feedrecon.functions.routing import is_certain_match
from feedrecon.plans.deliveries import get_delivered_reports
from feedrecon.plans.feed import best_report_agg, cast_scored_reports, get_keyed_reports
from feedrecon.plans.master import get_master_death_dates

# Days of the month that sources default to when only the month is known.
PLACEHOLDER_DAYS = (1, 15)


def _with_source(reports: DataFrame) -> DataFrame:
    keyed_reports = get_keyed_reports(reports.filter(F.col("ss") != PLACEHOLDER_KEY))
    return keyed_reports.withColumn("source", normalize_source("src"))


def group_date_claims(reports: DataFrame) -> DataFrame:
    """Collect the distinct ``sources`` for each person and reported ``day`` of death."""
    return (
        _with_source(reports)
        .withColumn("day", compute_once(parse_day("f_dod")))
        .filter(F.col("day").isNotNull())
        .groupBy("ss", "day")
        .agg(F.collect_set("source").alias("sources"))
    )


def compute_date_consensus(reports: DataFrame) -> DataFrame:
    """Return each person's death date with the most sources (earliest on ties) and vote metrics."""
    votes = F.size("sources").cast("long")
    all_sources = F.array_distinct(F.flatten(F.collect_list("sources")))
    return (
        group_date_claims(reports)
        .groupBy("ss")
        .agg(
            F.min_by("day", F.struct(-votes, "day")).alias("death_day"),
            F.max(votes).alias("n_votes"),
            F.size(all_sources).cast("long").alias("n_sources"),
            F.count("*").alias("n_days"),
            F.max_by("day", F.struct(votes, "day")).alias("latest_winner"),
        )
        .withColumn("tied", F.col("latest_winner") != F.col("death_day"))
        .drop("latest_winner")
    )


def build_scorecard(reports: DataFrame, master: DataFrame) -> DataFrame:
    """Summarize each source's volume, certain matches, exclusive persons and date agreement."""
    best_reports = (
        _with_source(reports)
        .groupBy("ss", "source")
        .agg(F.count("*").alias("n_rows"), best_report_agg("f_dod").alias("best"))
        .select("ss", "source", "n_rows", "best.score", "best.f_dod")
    )
    dates_match = (calendar_days("master_dod", "f_dod") == 0).cast("int")
    return (
        cast_scored_reports(best_reports)
        .join(get_master_death_dates(master), "ss", "left")
        .withColumn("n_sources", F.count("*").over(Window.partitionBy("ss")))
        .groupBy("source")
        .agg(
            F.sum("n_rows").alias("n_rows"),
            F.count("*").alias("n_keys"),
            F.count_if(is_certain_match()).alias("n_certain"),
            F.count_if(F.col("n_sources") == 1).alias("n_sole"),
            F.count(dates_match).alias("n_checked"),
            F.avg(dates_match).alias("agreement"),
        )
    )


def _classify_date_error(reported: Column, expected: Column) -> Column:
    """Classify the difference between two dates using the first matching error type."""
    diff_days = F.abs(F.datediff(reported, expected))
    same_year, same_month, same_day = (
        date_part(reported) == date_part(expected)
        for date_part in (F.year, F.month, F.day)
    )
    swapped = (F.day(reported) == F.month(expected)) & (
        F.month(reported) == F.day(expected)
    )
    return (
        F.when(diff_days == 0, "none")
        .when(diff_days == 1, "off_by_one")
        .when(same_month & same_day, "wrong_year")
        .when(same_year & swapped, "day_month_swapped")
        .when(
            same_year & same_month & F.day(reported).isin(*PLACEHOLDER_DAYS),
            "filler_day",
        )
        .when(diff_days <= 7, "within_a_week")
        .otherwise("other")
    )


def summarize_date_errors(reports: DataFrame, master: DataFrame) -> DataFrame:
    """Compare reported death dates with the master and count claims by source and error type.

    A claim is a distinct (person, source, day); ``share`` is relative to the source's checked claims.
    """
    error = _classify_date_error(F.col("day"), day_of("master_dod"))
    n_checked = F.sum("n_claims").over(Window.partitionBy("source"))
    return (
        group_date_claims(reports)
        .join(get_master_death_dates(master), "ss")
        .select(F.explode("sources").alias("source"), error.alias("error"))
        .groupBy("source", "error")
        .agg(F.count("*").alias("n_claims"))
        .withColumn("share", F.col("n_claims") / n_checked)
    )


def compute_source_overlap(reports: DataFrame, listing: DataFrame) -> DataFrame:
    """Count the persons shared by each pair of sources and how often each source reported first.

    Pairs are generated and partially aggregated in the same task, so individual pairs are never
    shuffled. Self-pairs give each source's total in the same pass.
    """
    first_arrivals = (
        get_delivered_reports(_with_source(reports), listing)
        .groupBy("ss", "source")
        .agg(F.min("arrived_at").alias("at"))
        .groupBy("ss")
        .agg(F.sort_array(F.collect_list(F.struct("source", "at"))).alias("firsts"))
    )
    remaining_sources = F.slice("firsts", F.col("place") + 1, F.size("firsts"))
    pairs = (
        first_arrivals.select("firsts", F.posexplode("firsts").alias("place", "a"))
        .select("a", F.explode(remaining_sources).alias("b"))
        .groupBy(
            F.col("a.source").alias("source_a"), F.col("b.source").alias("source_b")
        )
        .agg(
            F.count("*").alias("n_shared"),
            F.count_if(F.col("a.at") < F.col("b.at")).alias("n_a_first"),
            F.count_if(F.col("b.at") < F.col("a.at")).alias("n_b_first"),
        )
    )
    n_a, n_b = (
        F.max("n_shared").over(Window.partitionBy(s)) for s in ("source_a", "source_b")
    )
    return (
        pairs.withColumn("jaccard", F.col("n_shared") / (n_a + n_b - F.col("n_shared")))
        .filter(F.col("source_a") != F.col("source_b"))
        .select("source_a", "source_b", "n_shared", "jaccard", "n_a_first", "n_b_first")
    )
