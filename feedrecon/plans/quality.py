"""Data quality checks for raw reports: row-level validation and column profiling per file."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.fields import (
    PLACEHOLDER_KEY,
    is_blank,
    is_wellformed_key,
    matching_condition_names,
    pad_key,
    parse_date,
    parse_score,
)
from feedrecon.functions.periods import as_timestamp_ntz
from feedrecon.plans.feed import FEED_COLUMNS

SCORE_RANGE = (0, 100)


def with_validation_errors(reports: DataFrame, as_of: datetime) -> DataFrame:
    """Add a ``reasons`` array of the checks each raw report fails; empty for valid reports."""
    key = F.col("_key")
    death_date = F.col("_died")
    score = F.col("_score")
    error_conditions = {
        "missing_key": key.isNull(),
        "malformed_key": ~is_wellformed_key(key),
        "placeholder_key": key == PLACEHOLDER_KEY,
        "missing_date": is_blank("f_dod"),
        "unreadable_date": ~is_blank("f_dod") & death_date.isNull(),
        "future_date": death_date > as_timestamp_ntz(as_of),
        "death_before_birth": death_date < parse_date("db"),
        "missing_score": is_blank("q_factor"),
        "unreadable_score": ~is_blank("q_factor") & score.isNull(),
        "score_out_of_range": ~score.between(*SCORE_RANGE),
    }
    return reports.withColumns(
        {
            "_key": pad_key("ss"),
            "_died": parse_date("f_dod"),
            "_score": parse_score("q_factor"),
        }
    ).select(
        *reports.columns, matching_condition_names(error_conditions).alias("reasons")
    )


def profile_columns(reports: DataFrame) -> DataFrame:
    """Profile each feed column per file: blank count, distinct count, max length and mode."""
    is_populated = ~is_blank("value")
    sort_key = F.struct((-F.col("count")).alias("fewer"), "value")
    return (
        reports.unpivot("file_id", list(FEED_COLUMNS), "column_name", "value")
        .groupBy("file_id", "column_name", "value")
        .count()
        .groupBy("file_id", "column_name")
        .agg(
            F.sum("count").alias("n_rows"),
            F.sum(F.when(is_populated, 0).otherwise(F.col("count"))).alias("n_blank"),
            F.count_if(is_populated).alias("n_distinct"),
            F.max(F.when(is_populated, F.length("value"))).alias("max_length"),
            F.min(F.when(is_populated, sort_key)).alias("top"),
        )
        .withColumns(
            {"top_value": F.col("top.value"), "top_count": -F.col("top.fewer")}
        )
        .drop("top")
    )
