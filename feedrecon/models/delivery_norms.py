"""Profile deliveries and detect anomalous ones that should be held back.

A profile's metrics are the delivery size and the share of reports in each category of source,
score, age and SSN. The baseline is the median over all earlier deliveries, and the spread is their
median absolute deviation (MAD). Both are robust to a few outliers.
"""

from datetime import datetime

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.fields import (
    PLACEHOLDER_KEY,
    is_wellformed_key,
    normalize_source,
)
from feedrecon.functions.periods import calendar_days
from feedrecon.functions.routing import is_certain_match
from feedrecon.plans.deliveries import ARRIVAL_ORDER, deliveries, get_reports_for_files
from feedrecon.plans.feed import cast_reports
from feedrecon.sources.storage import Location, ScratchDirectory, materialize
from feedrecon.sources.tables import create_local_df
from feedrecon.sources.versions import AppendTable

SIZE = "size"

# A delivery always passes if fewer than this many non-empty deliveries precede it.
MIN_HISTORY = 5

# A delivery is held back if any metric's absolute robust z-score exceeds this threshold.
HOLD_THRESHOLD = 5.0

# Lower bounds on the spread of the log row count and of a share, so that slow drift or a
# supplemental delivery does not trigger an alert.
_MIN_SIZE_SPREAD = 0.35
_MIN_SHARE_SPREAD = 0.02

# Categories below this share are merged, which bounds the profile size even if the source column
# contains garbage.
_RARE_CATEGORY_THRESHOLD = 0.001
OTHER_CATEGORY = "other"

_DEVIATION_TO_SIGMA = 1.4826

_FILE_SCHEMA = "file_id bigint, filename string, arrived_at timestamp_ntz"


def _category_columns() -> dict[str, Column]:
    key = F.col("ss")
    score = F.col("q_factor")
    age = F.col("age")
    return {
        "source": normalize_source("src"),
        "score": F.when(is_certain_match(), "certain")
        .when(score >= 80, "high")
        .when(score < 80, "low")
        .otherwise("missing"),
        "date": F.when(age < 0, "future")
        .when(age <= 90, "recent")
        .when(age <= 365, "this year")
        .when(age > 365, "stale")
        .otherwise("missing"),
        "number": F.when(key.isNull(), "missing")
        .when(key.isin(PLACEHOLDER_KEY, "0" * len(PLACEHOLDER_KEY)), "filler")
        .when(is_wellformed_key(key), "sound")
        .otherwise("malformed"),
    }


def profiles(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Return ``n_rows`` and the ``traits`` metric map for each file, including empty files.

    Category shares sum to 1 within each dimension.
    """
    categories = _category_columns()
    category_map = F.create_map(
        *(expr for dim in categories for expr in (F.lit(dim), F.col(dim)))
    )
    n_rows = F.sum("n").over(Window.partitionBy("file_id", "aspect"))
    category = F.when(
        F.col("n") < _RARE_CATEGORY_THRESHOLD * F.col("n_rows"), OTHER_CATEGORY
    ).otherwise(F.col("class"))
    shares = (
        cast_reports(get_reports_for_files(reports, files, "arrived_at"))
        .withColumn("age", calendar_days("f_dod", "arrived_at"))
        .groupBy("file_id", *(value.alias(dim) for dim, value in categories.items()))
        .count()
        .select("file_id", "count", F.explode(category_map).alias("aspect", "class"))
        .groupBy("file_id", "aspect", "class")
        .agg(F.sum("count").alias("n"))
        .withColumn("n_rows", n_rows)
        .groupBy(
            "file_id",
            "n_rows",
            "aspect",
            F.concat_ws(" ", "aspect", category).alias("trait"),
        )
        .agg((F.sum("n") / F.col("n_rows")).alias("share"))
        .groupBy("file_id", "n_rows")
        .agg(
            F.map_from_entries(F.collect_list(F.struct("trait", "share"))).alias(
                "shares"
            )
        )
    )
    size = F.create_map(F.lit(SIZE), F.log1p("n_rows"))
    return (
        files.select("file_id", "filename", "arrived_at")
        .join(shares, "file_id", "left")
        .fillna(0, "n_rows")
        .withColumn("traits", F.coalesce(F.map_concat("shares", size), size))
        .drop("shares")
    )


def _median(values: Column) -> Column:
    """Return the upper median of an array, or null if it is empty."""
    return F.get(F.sort_array(values), F.floor(F.size(values) / 2).cast("int"))


def _with_baselines(delivery_profiles: DataFrame, lookback: int | None) -> DataFrame:
    """Return the ``value``, baseline (``usual``) and ``spread`` for each delivery and metric."""
    frame_start = Window.unboundedPreceding if lookback is None else -lookback
    history_window = Window.orderBy(*ARRIVAL_ORDER).rowsBetween(frame_start, -1)
    past_metrics = F.collect_list(F.when(F.col("n_rows") > 0, F.col("traits"))).over(
        history_window
    )
    metric_names = F.array_union(
        F.map_keys("traits"), F.flatten(F.transform("past", F.map_keys))
    )

    def get_metric_value(metrics: Column) -> Column:
        return F.coalesce(metrics[F.col("trait")], F.lit(0.0))

    past_values = F.when(
        F.size("past") >= MIN_HISTORY, F.transform("past", get_metric_value)
    )
    abs_deviations = F.transform(
        "past_values", lambda value: F.abs(value - F.col("usual"))
    )
    return (
        delivery_profiles.withColumn("past", past_metrics)
        .withColumn("trait", F.explode(metric_names))
        .withColumns(
            {"value": get_metric_value(F.col("traits")), "past_values": past_values}
        )
        .withColumn("usual", _median(F.col("past_values")))
        .withColumn("spread", _DEVIATION_TO_SIGMA * _median(abs_deviations))
    )


def detect_anomalies(
    delivery_profiles: DataFrame, lookback: int | None = None
) -> DataFrame:
    """Score each row from :func:`profiles` against its baseline and decide whether to ``hold`` it.

    ``deviation`` is the absolute robust z-score of the most anomalous metric, ``oddest_trait``;
    both are null until there is enough history. ``reasons`` lists every metric over the threshold.
    The spread includes sampling noise, which gives small files more tolerance. Only earlier
    deliveries are used, so a result never changes. To adapt to supplier drift, set ``lookback`` to
    limit the baseline to that many preceding deliveries.
    """
    value, baseline = F.col("value"), F.col("usual")
    midpoint = (value + baseline) / 2
    sampling_error = F.sqrt(F.try_divide(midpoint * (1 - midpoint), "n_rows"))
    size_spread = F.greatest("spread", F.lit(_MIN_SIZE_SPREAD))
    share_spread = F.hypot(
        F.greatest("spread", F.lit(_MIN_SHARE_SPREAD)), sampling_error
    )
    spread = F.when(F.col("trait") == SIZE, size_spread).otherwise(share_spread)
    direction = F.when(value < baseline, " too low").otherwise(" too high")
    reason = F.when(F.col("deviation") > HOLD_THRESHOLD, F.concat("trait", direction))
    return (
        _with_baselines(delivery_profiles, lookback)
        .withColumn("deviation", F.abs(value - baseline) / spread)
        .groupBy("file_id", "filename", "n_rows")
        .agg(
            F.max(
                F.when(F.isnotnull("deviation"), F.struct("deviation", "trait"))
            ).alias("oddest"),
            F.array_join(F.sort_array(F.collect_list(reason)), "; ").alias("reasons"),
        )
        .select(
            "file_id",
            "filename",
            "n_rows",
            F.col("oddest.trait").alias("oddest_trait"),
            "oddest.deviation",
            (F.col("reasons") != "").alias("hold"),
            "reasons",
        )
    )


class DeliveryAnomalyDetector:
    """Flags anomalous deliveries by comparing them to the stored profiles of accepted ones."""

    def __init__(self, history_dir: Location):
        schema = f"{_FILE_SCHEMA}, n_rows bigint, traits map<string, double>"
        self._passed = AppendTable(history_dir, schema)

    def learn(self, reports: DataFrame, listing: DataFrame) -> None:
        """Seed the history with past deliveries so that the next one can be checked right away."""
        self._passed.append(profiles(reports, deliveries(listing)))

    def objection(
        self, reports: DataFrame, filename: str, as_of: datetime
    ) -> str | None:
        """Return the reason to hold back a raw delivery, or None after adding it to the history."""
        spark = reports.sparkSession
        history = self._passed.read().filter(F.col("filename") != filename)
        file_id = (history.agg(F.max("file_id")).first()[0] or 0) + 1
        file_df = create_local_df(spark, [(file_id, filename, as_of)], _FILE_SCHEMA)
        file_reports = reports.withColumn("file_id", F.lit(file_id))
        with ScratchDirectory(spark) as scratch:
            profile = materialize(profiles(file_reports, file_df), scratch)
            result = (
                detect_anomalies(history.unionByName(profile))
                .filter(F.col("file_id") == file_id)
                .first()
            )
            if result.hold:
                return f"unusual: {result.reasons}"
            self._passed.append(profile)
        return None
