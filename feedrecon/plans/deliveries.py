"""Identify deliveries in a file listing, order them by arrival and look up their reports.

A listing has one row per file: ``file_id``, ``folder``, ``filename`` and ``arrived_at``. It scales
with file count rather than file size, so it is small enough to sort globally.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.fields import as_column, has_key, pad_key
from feedrecon.functions.periods import period_labels
from feedrecon.operators.joins import dimension_join
from feedrecon.operators.ordering import first_per_group

# A delivery's filename contains the marker and ends with the suffix (case-sensitive).
FILENAME_MARKER = "death_audit"
FILENAME_SUFFIX = ".csv"

ARRIVAL_ORDER = ("arrived_at", "file_id")


def is_delivery(filename: Column | str) -> Column:
    """Check whether a base filename matches the delivery naming pattern."""
    return as_column(filename).contains(FILENAME_MARKER) & as_column(filename).endswith(
        FILENAME_SUFFIX
    )


def deliveries(listing: DataFrame) -> DataFrame:
    """Filter the listing to delivery files."""
    return listing.filter(is_delivery("filename"))


def deduplicate_by_filename(files: DataFrame) -> DataFrame:
    """Keep the earliest arrival per filename, since the base filename identifies a delivery."""
    return first_per_group(files, ["filename"], ARRIVAL_ORDER)


def with_arrival_order(files: DataFrame) -> DataFrame:
    """Add ``turn``, a 1-based sequence number in arrival order."""
    return files.withColumn("turn", F.row_number().over(Window.orderBy(*ARRIVAL_ORDER)))


def waiting(listing: DataFrame, ledger: DataFrame) -> DataFrame:
    """Return the deliveries that are not in the ledger, deduplicated by filename."""
    return deduplicate_by_filename(
        deliveries(listing).join(ledger, "filename", "left_anti")
    )


def get_reports_for_files(
    reports: DataFrame, files: DataFrame, *file_columns: str
) -> DataFrame:
    """Return the reports from the given files, enriched with ``file_columns``."""
    lookup = files.select("file_id", *file_columns)
    return dimension_join(reports, lookup, ["file_id"], "inner", "row_id")


def get_delivered_reports(reports: DataFrame, listing: DataFrame) -> DataFrame:
    """Return the reports from delivery files, with ``arrived_at``."""
    return get_reports_for_files(reports, deliveries(listing), "arrived_at")


def get_first_arrivals(reports: DataFrame, listing: DataFrame) -> DataFrame:
    """Return each delivered key (``ss``) with its earliest arrival time (``first_seen``)."""
    return (
        get_delivered_reports(reports.filter(has_key("ss")), listing)
        .groupBy(pad_key("ss").alias("ss"))
        .agg(F.min("arrived_at").alias("first_seen"))
    )


def summarize_unprocessed_deliveries(
    listing: DataFrame, ledger: DataFrame, reports: DataFrame, current_folder: str
) -> DataFrame:
    """Return the unprocessed deliveries with their row counts.

    ``stranded`` flags the files outside ``current_folder``.
    """
    row_counts = reports.groupBy("file_id").agg(F.count("*").alias("n_rows"))
    return (
        with_arrival_order(waiting(listing, ledger))
        .join(row_counts, "file_id", "left")
        .select(
            "file_id",
            "folder",
            "filename",
            F.col("turn").cast("long").alias("position"),
            F.coalesce("n_rows", F.lit(0)).alias("n_rows"),
            (F.col("folder") != current_folder).alias("stranded"),
        )
    )


def check_file_placement(listing: DataFrame) -> DataFrame:
    """Return each delivery's period labels and whether its folder and filename match them.

    A ``misfiled`` delivery is missed when its month's folder is scanned. A delivery whose filename
    lacks the month token is missed when that month is reset.
    """
    labels = period_labels("arrived_at")
    return deliveries(listing).select(
        "file_id",
        *(label.alias(name) for name, label in labels.items()),
        (F.col("folder") != labels["due_folder"]).alias("misfiled"),
        F.col("filename").contains(labels["month_token"]).alias("name_has_token"),
    )
