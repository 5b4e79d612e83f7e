"""Derive labels from clerk verdicts and use them to calibrate the supplier's match score."""

from datetime import datetime

from pyspark.ml.regression import IsotonicRegression
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.fields import PLACEHOLDER_KEY, parse_score, normalize_source
from feedrecon.functions.periods import event_age, span
from feedrecon.operators.ordering import first_per_group
from feedrecon.plans.feed import get_keyed_reports, get_routed_reports
from feedrecon.plans.quality import SCORE_RANGE
from feedrecon.plans.report import build_review_queue
from feedrecon.rules import DEFAULT_RULES, Rules
from feedrecon.sources.storage import materialize

# Standard normal quantile for a one-sided 95% confidence bound.
_Z_SCORE = 1.645

# Number of consecutive scores whose verdicts are pooled to evaluate the lowest of them.
BAND_WIDTH = 10


def labels(verdicts: DataFrame) -> DataFrame:
    """Return each report's latest non-null verdict as ``label``, preferring confirmed on ties."""
    return (
        verdicts.filter(F.col("confirmed").isNotNull())
        .groupBy("row_id")
        .agg(F.max(F.struct("decided_at", "confirmed"))["confirmed"].alias("label"))
    )


def calibrate_scores(reports: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Estimate the probability that a death is confirmed at each score by isotonic regression.

    The model is fitted on one weighted point per distinct score instead of one per report.
    """
    score_stats = materialize(
        reports.join(labels(verdicts), "row_id")
        .groupBy(parse_score("q_factor").alias("q_factor"))
        .agg(
            F.count("*").alias("n_labelled"),
            F.count_if(F.col("label") == 1).alias("n_confirmed"),
        )
        .withColumn("share", F.col("n_confirmed") / F.col("n_labelled"))
    ).filter(F.col("q_factor").between(*SCORE_RANGE))
    isotonic = IsotonicRegression(
        featuresCol="q_factor", labelCol="share", weightCol="n_labelled"
    )
    return (
        isotonic.fit(score_stats)
        .setPredictionCol("probability")
        .transform(score_stats)
        .drop("share")
    )


def _wilson_lower_bound(successes: Column, trials: Column) -> Column:
    """Return the Wilson lower bound of a rate: conservative for few trials, null for none."""
    margin = _Z_SCORE * F.sqrt(
        successes * F.try_divide(trials - successes, trials) + _Z_SCORE**2 / 4
    )
    return (successes + _Z_SCORE**2 / 2 - margin) / (trials + _Z_SCORE**2)


def _count_by_source_and_score(
    reports: DataFrame,
    verdicts: DataFrame,
    master: DataFrame,
    as_of: datetime,
    rules: Rules,
) -> DataFrame:
    """Count verdicts, and open review cases blocked only by their score, per source and score."""
    non_placeholder_reports = reports.filter(F.col("ss") != PLACEHOLDER_KEY)
    labelled = (
        get_keyed_reports(non_placeholder_reports)
        .join(labels(verdicts), "row_id")
        .select("src", "score", "label")
    )
    open_cases = (
        build_review_queue(
            get_routed_reports(non_placeholder_reports, as_of, rules=rules), master
        )
        .filter(event_age("f_dod", as_of) <= span(rules.max_age))
        .select("src", F.col("q_factor").alias("score"))
    )
    score, label = F.col("score"), F.col("label")
    return (
        labelled.unionByName(open_cases, allowMissingColumns=True)
        .filter((score >= SCORE_RANGE[0]) & (score < rules.certain_score))
        .groupBy(
            normalize_source("src").alias("source"),
            F.floor(score).cast("int").alias("min_score"),
        )
        .agg(
            F.count_if(label.isNull()).alias("cases"),
            F.count(label).alias("labelled"),
            F.count_if(label == 1).alias("confirmed"),
        )
    )


def compute_safe_thresholds(
    reports: DataFrame,
    verdicts: DataFrame,
    master: DataFrame,
    as_of: datetime,
    target: float,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each source's lowest integer score with a confirmation rate of at least ``target``.

    High scores cannot compensate for low ones. The band of :data:`BAND_WIDTH` scores starting at
    the threshold must meet the target with 95% confidence; ``least_rate`` is that lower bound,
    computed from the band's ``n_labelled`` and ``n_confirmed``. The observed rate must also meet
    the target in every score range starting at the threshold and in every higher band. Sources
    with no qualifying threshold are omitted.

    ``n_cases_saved`` counts the cases the threshold would remove from the current review queue.
    """
    score_window = Window.partitionBy("source").orderBy("min_score")
    band_window = score_window.rangeBetween(0, BAND_WIDTH - 1)
    at_or_above_window = score_window.rowsBetween(0, Window.unboundedFollowing)
    # Scale to integer millionths so that the sums are exact.
    surplus = 10**6 * F.col("confirmed") - round(10**6 * target) * F.col("labelled")
    thresholds = (
        _count_by_source_and_score(reports, verdicts, master, as_of, rules)
        .withColumns(
            {
                "n_cases_saved": F.sum("cases").over(at_or_above_window),
                "n_labelled": F.sum("labelled").over(band_window),
                "n_confirmed": F.sum("confirmed").over(band_window),
                "band_surplus": F.sum(surplus).over(band_window),
                "surplus": F.sum(surplus).over(at_or_above_window),
            }
        )
        .withColumns(
            {
                "least_rate": _wilson_lower_bound(
                    F.col("n_confirmed"), F.col("n_labelled")
                ),
                "bands_reach": F.min("band_surplus").over(at_or_above_window) >= 0,
                "spans_reach": F.col("surplus")
                >= F.max("surplus").over(at_or_above_window),
            }
        )
        .filter("labelled > 0 AND bands_reach AND spans_reach")
        .filter(F.col("least_rate") >= target)
        .select(
            "source",
            "min_score",
            "n_cases_saved",
            "n_labelled",
            "n_confirmed",
            "least_rate",
        )
    )
    return first_per_group(thresholds, ["source"], ["min_score"])
