"""Query the ledger, a table that records the ``filename`` of each processed delivery."""

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.periods import month_token

_MONTH_TOKEN_PATTERN = "(?=([0-9]{6}))"


def times_listed(ledger: DataFrame) -> DataFrame:
    """Count the ledger rows for each filename."""
    return ledger.groupBy("filename").agg(F.count("*").alias("times_listed"))


def get_unprocessed_filenames(files: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the distinct filenames that are not in the ledger."""
    return files.select("filename").subtract(ledger)


def with_month_token(requests: DataFrame) -> DataFrame:
    """Add ``month_token`` to reprocessing requests; it is null if ``month_text`` is invalid."""
    return requests.withColumn("month_token", month_token("month_text"))


def explode_month_tokens(ledger: DataFrame) -> DataFrame:
    """Explode :func:`times_listed` to one row per ``month_token`` in each filename.

    Extracting every six-digit substring turns the substring search into an equi-join.
    """
    tokens = F.array_distinct(
        F.regexp_extract_all("filename", F.lit(_MONTH_TOKEN_PATTERN), 1)
    )
    return times_listed(ledger).withColumn("month_token", F.explode(tokens))


def get_filenames_to_reset(ledger: DataFrame, requests: DataFrame) -> DataFrame:
    """For each valid request, return the filenames that resetting its month would remove."""
    return (
        with_month_token(requests)
        .join(explode_month_tokens(ledger), "month_token")
        .select("request_id", "filename", "month_token", "times_listed")
    )


def exclude_months(ledger: DataFrame, months: DataFrame) -> DataFrame:
    """Filter out the ledger rows whose filename contains a ``month_token`` from ``months``."""
    excluded_files = explode_month_tokens(ledger).join(
        months, "month_token", "left_semi"
    )
    return ledger.join(excluded_files, "filename", "left_anti")


def get_latest_filenames(ledger: DataFrame, limit: int) -> DataFrame:
    """Return the top ``limit`` filenames in descending order, numbered from 1.

    Filenames contain dates, so these are the most recent deliveries.
    """
    sort_order = F.desc("filename")
    return (
        ledger.orderBy(sort_order)
        .limit(limit)
        .select(
            F.row_number().over(Window.orderBy(sort_order)).alias("position"),
            "filename",
        )
    )
