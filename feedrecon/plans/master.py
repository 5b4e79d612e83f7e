"""Query each person's status in the master and apply death entries to it.

The master has one row per record: ``rec_no``, ``ssn``, ``died``, ``entered_date`` and
``inactive_file_date``. A person may have several records. The person's death counts as entered
once any of them has an ``entered_date``.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.fields import holds
from feedrecon.operators.joins import dimension_join


def is_entered() -> Column:
    """Check whether a master record, or a row of :func:`get_key_status`, has an ``entered_date``."""
    return F.col("entered_date").isNotNull()


def with_feed_key(master: DataFrame) -> DataFrame:
    """Drop records with a null ``ssn`` and rename the column to ``ss``, the feed's join key."""
    return master.filter(F.col("ssn").isNotNull()).withColumnRenamed("ssn", "ss")


def get_entered_records(master: DataFrame) -> DataFrame:
    """Filter to entered records and apply :func:`with_feed_key`."""
    return with_feed_key(master.filter(is_entered()))


def get_key_status(master: DataFrame) -> DataFrame:
    """Aggregate the master to one row per key ``ss`` to avoid fan-out when joining to a feed.

    ``n_records`` and ``n_entered`` count all records and entered records. ``entered_date`` is the
    earliest entry time, and ``master_dod`` is the earliest death date among the entered records.
    """
    return (
        with_feed_key(master)
        .groupBy("ss")
        .agg(
            F.count("*").alias("n_records"),
            F.count("entered_date").alias("n_entered"),
            F.min("entered_date").alias("entered_date"),
            F.min(F.when(is_entered(), F.col("died"))).alias("master_dod"),
        )
    )


def get_entered_status(master: DataFrame) -> DataFrame:
    """Compute :func:`get_key_status` over entered records only."""
    return get_key_status(master.filter(is_entered())).drop("n_records")


def get_unentered_keys(master: DataFrame) -> DataFrame:
    """Return the master keys (``ss``) that have no entered records."""
    return get_key_status(master).filter(~is_entered()).select("ss")


def get_master_death_dates(master: DataFrame) -> DataFrame:
    """Return ``ss`` and ``master_dod`` for the persons whose entry has a death date."""
    return get_entered_status(master.filter(F.col("died").isNotNull())).select(
        "ss", "master_dod"
    )


def apply_entries(master: DataFrame, entries: DataFrame) -> DataFrame:
    """Return the master with death entries applied and updated records flagged as ``changed``.

    ``entries`` is a materialized table with one row per ``ss``, holding the death date ``f_dod``
    and entry time ``as_of``. No records are inserted and entered records are never modified, so
    the update is idempotent.
    """
    lookup = entries.select(F.col("ss").alias("ssn"), "f_dod", "as_of")
    should_update = holds(F.col("as_of").isNotNull() & ~is_entered())
    return (
        dimension_join(master, lookup, ["ssn"], "left", "rec_no")
        .withColumns(
            {
                "died": F.when(should_update, F.col("f_dod")).otherwise(F.col("died")),
                "entered_date": F.coalesce("entered_date", "as_of"),
                "changed": should_update,
            }
        )
        .select(*master.columns, "changed")
    )
