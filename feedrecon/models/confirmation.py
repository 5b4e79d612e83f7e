"""Predict the probability that clerks confirm an uncertain report, to rank the review queue.

Features come from the report and from the master identity with the same SSN. The master's death
and entry dates are excluded because they result from the review and would leak the label.
"""

import logging
from datetime import datetime

from pyspark.ml.classification import LogisticRegression, LogisticRegressionModel
from pyspark.ml.feature import FeatureHasher
from pyspark.ml.functions import vector_to_array
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.agreement import (
    FIELDS,
    agreement,
    build_master_identity,
    build_report_identity,
)
from feedrecon.functions.fields import compute_once, parse_day, normalize_source
from feedrecon.functions.periods import calendar_days, as_timestamp_ntz
from feedrecon.models.verdicts import labels
from feedrecon.operators.joins import skew_join
from feedrecon.plans.deliveries import get_delivered_reports
from feedrecon.plans.feed import FEED_COLUMNS, get_keyed_reports
from feedrecon.plans.quality import SCORE_RANGE
from feedrecon.rules import DEFAULT_RULES, Rules
from feedrecon.sources.storage import Location, materialize
from feedrecon.sources.tables import create_local_df
from feedrecon.sources.versions import SnapshotTable

log = logging.getLogger(__name__)

FEATURES = ("strength", "score_band", "source", "age_band", *FIELDS)

_AGE_BANDS_IN_DAYS = (0, 60, 180, 366)
_N_HASHED_FEATURES = 2**13
_REG_PARAM = 0.01
_MAX_ITER = 100


def _features(uncertain_reports: DataFrame, master: DataFrame) -> DataFrame:
    """Add the :data:`FEATURES` columns, comparing each report to its SSN's oldest master record."""
    identities = (
        master.dropna(subset="ssn")
        .groupBy(F.col("ssn").alias("ss"))
        .agg(F.min_by(build_master_identity(), "rec_no").alias("recorded"))
    )
    score = F.when(F.col("score").between(*SCORE_RANGE), F.floor("score"))
    age_band = sum((F.col("age") >= days).cast("int") for days in _AGE_BANDS_IN_DAYS)
    return (
        skew_join(uncertain_reports, identities, ["ss"], "left", "row_id")
        .withColumn("reported", compute_once(build_report_identity()))
        .withColumn("age", calendar_days(parse_day("f_dod"), "arrived_at"))
        .withColumns(
            {
                "strength": F.coalesce((score - 80) / 10, F.lit(0.0)),
                "score_band": F.floor(score / 10).cast("string"),
                "source": normalize_source("src"),
                "age_band": age_band.cast("string"),
                **agreement("reported", "recorded"),
            }
        )
    )


def _hash_features(features: DataFrame) -> DataFrame:
    """Hash the features into a vector. No vocabulary is needed, so unseen sources do not fail."""
    hasher = FeatureHasher(
        inputCols=list(FEATURES), outputCol="features", numFeatures=_N_HASHED_FEATURES
    )
    return hasher.transform(features)


def _select_uncertain_reports(
    reports: DataFrame, listing: DataFrame, rules: Rules
) -> DataFrame:
    uncertain_reports = get_keyed_reports(reports).filter(
        ~F.col("score").eqNullSafe(rules.certain_score)
    )
    return get_delivered_reports(uncertain_reports, listing).select(
        "row_id", "arrived_at", "score", *FEED_COLUMNS
    )


def train(
    reports: DataFrame,
    listing: DataFrame,
    verdicts: DataFrame,
    master: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> LogisticRegressionModel:
    """Fit a logistic regression on the labeled uncertain reports in the listed deliveries.

    Reports with identical features are aggregated into one weighted row per label. One featureless
    example per class is added so that the fit succeeds even with few labels or a single class.
    """
    labeled_reports = materialize(
        _select_uncertain_reports(reports, listing, rules).join(
            labels(verdicts), "row_id"
        )
    )
    prior = create_local_df(
        reports.sparkSession,
        [(0.0, 0, 1), (0.0, 1, 1)],
        "strength double, label int, count bigint",
    )
    examples = (
        _features(labeled_reports, master)
        .groupBy(*FEATURES, (F.col("label") == 1).cast("int").alias("label"))
        .count()
        .unionByName(prior, allowMissingColumns=True)
    )
    regression = LogisticRegression(
        weightCol="count", regParam=_REG_PARAM, maxIter=_MAX_ITER
    )
    model = regression.fit(_hash_features(materialize(examples)))
    if model.summary.totalIterations >= _MAX_ITER:
        log.warning(
            "The confirmation model has not converged after %d steps", _MAX_ITER
        )
    return model


def predict(
    model: LogisticRegressionModel,
    reports: DataFrame,
    listing: DataFrame,
    master: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Predict the confirmation ``probability`` of each uncertain report in the listed deliveries."""
    features = _features(_select_uncertain_reports(reports, listing, rules), master)
    probability = vector_to_array(F.col("probability"))[1].alias("probability")
    return model.transform(_hash_features(features)).select(
        "row_id", "ss", "score", probability
    )


def evaluate(predictions: DataFrame, verdicts: DataFrame) -> DataFrame:
    """Compute ROC AUC on the labeled reports, for both the model and the raw score.

    Values are rounded to four decimals so that only a small histogram has to be sorted.
    """
    confirmed = F.col("confirmed")
    refuted = F.col("refuted")
    n_pairs = F.sum(confirmed).cast("double") * F.sum(refuted)
    rank_window = Window.partitionBy("ranked_by").orderBy(F.asc_nulls_first("level"))
    return (
        predictions.join(labels(verdicts), "row_id")
        .unpivot("label", ["probability", "score"], "ranked_by", "value")
        .groupBy("ranked_by", F.bround("value", 4).alias("level"))
        .agg(
            F.count_if(F.col("label") == 1).alias("confirmed"),
            F.count_if(F.col("label") != 1).alias("refuted"),
        )
        .withColumn("outranked", F.sum(refuted).over(rank_window) - refuted / 2)
        .groupBy("ranked_by")
        .agg(
            F.sum(confirmed).alias("n_confirmed"),
            F.sum(refuted).alias("n_refuted"),
            F.try_divide(F.sum(confirmed * F.col("outranked")), n_pairs).alias(
                "area_under_roc"
            ),
        )
    )


def backtest(
    reports: DataFrame,
    listing: DataFrame,
    verdicts: DataFrame,
    master: DataFrame,
    cutoff: datetime,
    output_dir: Location,
) -> tuple[DataFrame, DataFrame]:
    """Train on the deliveries before ``cutoff``, then predict and evaluate on the rest.

    Writes ``model``, ``predictions`` and ``quality`` to the new directory ``output_dir`` and
    returns the last two. Predictions are made with the model reloaded from storage.
    """
    before_cutoff = F.col("arrived_at") < as_timestamp_ntz(cutoff)
    model_path = (output_dir / "model").path
    train(reports, listing.filter(before_cutoff), verdicts, master).save(model_path)
    predictions = SnapshotTable(output_dir / "predictions").write(
        predict(
            LogisticRegressionModel.load(model_path),
            reports,
            listing.filter(~before_cutoff),
            master,
        )
    )
    return predictions, SnapshotTable(output_dir / "quality").write(
        evaluate(predictions, verdicts)
    )
