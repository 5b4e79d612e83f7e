"""Process the calls that clerks use to enter and correct deaths, and reconcile them with the master.

Each call has an ``entry_id``, the person's ``ssn``, the death date ``died`` and the timestamp
``called_at``. Resent calls are exact duplicates. A later call supersedes an earlier one.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.fields import (
    UNKNOWN,
    clean_name,
    compute_once,
    holds,
    matching_condition_names,
)
from feedrecon.functions.periods import month_of
from feedrecon.operators.joins import many_to_many_join, skew_join
from feedrecon.operators.ordering import forward_fill, with_run_number
from feedrecon.plans.deliveries import get_delivered_reports, get_first_arrivals
from feedrecon.plans.feed import parse_death_date, get_keyed_reports
from feedrecon.plans.master import is_entered
from feedrecon.plans.provenance import CHANNELS, calls_as_writes, write_order
from feedrecon.rules import DEFAULT_RULES, Rules
from feedrecon.sources.storage import materialize

CALL_ORDER = ("called_at", "entry_id")


def filter_calls_with_ssn(calls: DataFrame) -> DataFrame:
    """Return the calls with a non-null ``ssn``."""
    return calls.filter(F.col("ssn").isNotNull())


def latest_call() -> Column:
    """Aggregate a group to the ``called_at``, ``entry_id`` and ``died`` of its latest call."""
    return F.max(F.struct(*CALL_ORDER, "died"))


def _get_latest_calls(calls: DataFrame) -> DataFrame:
    return filter_calls_with_ssn(calls).groupBy("ssn").agg(latest_call().alias("call"))


def get_latest_call_writes(master: DataFrame, calls: DataFrame) -> DataFrame:
    """Return the master records that each person's latest call updates, with the call as ``write``.

    Records entered at or after the time of the call are excluded.
    """
    write = F.col("write")
    latest_write = F.max_by(write, write_order(write)).alias("write")
    writes = calls_as_writes(calls).groupBy("ssn").agg(latest_write)
    return skew_join(master, writes, ["ssn"], "inner", "rec_no").filter(
        ~holds(F.col("entered_date") >= write["entered_date"])
    )


def find_unmatched_calls(calls: DataFrame, master: DataFrame) -> DataFrame:
    """Return the distinct calls whose SSN is null or not in the master."""
    master_keys = master.select("ssn").distinct()
    return skew_join(calls, master_keys, ["ssn"], "left_anti", "entry_id").distinct()


def check_calls(calls: DataFrame, master: DataFrame) -> DataFrame:
    """Reconcile each person's latest call with their master records and assign a ``status``.

    The master is pre-aggregated by SSN, and by SSN and date, so both joins are one-to-one.
    """
    record_stats = master.groupBy("ssn").agg(
        F.count("*").alias("n_records"), F.max("entered_date").alias("last_entered")
    )
    # Wrap the date in a struct to make the join null-safe.
    entered_date_counts = (
        master.filter(is_entered())
        .groupBy("ssn", F.struct("died").alias("date"))
        .agg(F.count("*").alias("n_agreeing"))
    )
    status = (
        F.when(F.col("n_records") == 0, "unknown_key")
        .when(F.col("n_agreeing") == F.col("n_records"), "confirmed")
        .when(F.col("n_agreeing") > 0, "partial")
        .when(F.col("last_entered") >= F.col("call.called_at"), "overwritten")
        .otherwise("lost")
    )
    return (
        _get_latest_calls(calls)
        .join(record_stats, "ssn", "left")
        .withColumn("date", F.struct("call.died"))
        .join(entered_date_counts, ["ssn", "date"], "left")
        .fillna(0, ["n_records", "n_agreeing"])
        .select(
            "ssn", "call.entry_id", "n_records", "n_agreeing", status.alias("status")
        )
    )


def build_date_history(calls: DataFrame) -> DataFrame:
    """Build each person's death date history, with one row and validity interval per ``version``."""
    distinct_calls = (
        filter_calls_with_ssn(calls).select("ssn", *CALL_ORDER, "died").distinct()
    )
    # Each call belongs to its own version and may also close the previous one.
    affected_versions = F.explode(F.array("run", F.col("run") - 1))
    is_own_version = F.col("run") == F.col("version")
    return (
        with_run_number(distinct_calls, ["ssn"], CALL_ORDER, "died")
        .withColumn("version", affected_versions)
        .filter(F.col("version") > 0)
        .groupBy("ssn", "version")
        .agg(
            F.min(F.when(is_own_version, F.col("died"))).alias("died"),
            F.min(F.when(is_own_version, F.col("called_at"))).alias("valid_from"),
            F.min(F.when(~is_own_version, F.col("called_at"))).alias("valid_to"),
            F.count_if(is_own_version).alias("n_entries"),
        )
    )


def _get_certain_arrivals(
    reports: DataFrame, listing: DataFrame, rules: Rules
) -> DataFrame:
    """Collect the first report with ``certain_score`` at each arrival time, per SSN and death date.

    Each array has at most one element per delivery.
    """
    return (
        get_delivered_reports(
            get_keyed_reports(reports).filter(F.col("score") == rules.certain_score),
            listing,
        )
        .withColumn("died", compute_once(parse_death_date(rules)))
        .groupBy(F.col("ss").alias("ssn"), "died", "arrived_at")
        .agg(F.min("row_id").alias("row_id"))
        .groupBy("ssn", "died")
        .agg(F.collect_list(F.struct("arrived_at", "row_id")).alias("arrivals"))
    )


def trace_origins(
    master: DataFrame,
    calls: DataFrame,
    reports: DataFrame,
    listing: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Trace each entered death to the latest prior call and report with the same death date.

    Only reports with ``certain_score`` are considered.
    """
    deaths = master.dropna(subset=["died", "entered_date"]).select(
        "ssn", "died", F.col("entered_date").alias("at"), "rec_no"
    )
    dated_calls = calls.dropna(subset=["ssn", "died"]).select(
        "ssn", "died", F.col("called_at").alias("at"), "entry_id"
    )
    call_matches = forward_fill(
        deaths.unionByName(dated_calls, allowMissingColumns=True),
        by=["ssn", "died"],
        order=["at", F.asc_nulls_first("rec_no"), "entry_id"],
        columns=["entry_id"],
    ).select("rec_no", "entry_id")

    prior_arrivals = F.filter(
        "arrivals", lambda report: report["arrived_at"] <= F.col("at")
    )
    report_matches = skew_join(
        deaths,
        _get_certain_arrivals(reports, listing, rules),
        ["ssn", "died"],
        "left",
        "rec_no",
    ).select("rec_no", F.array_max(prior_arrivals)["row_id"].alias("row_id"))

    origin = (
        F.when(F.col("entry_id").isNotNull(), "clerk")
        .when(F.col("row_id").isNotNull(), "feed")
        .otherwise("unexplained")
    )
    return call_matches.join(report_matches, "rec_no").select(
        "rec_no", origin.alias("origin"), "entry_id", "row_id"
    )


def summarize_channels(
    calls: DataFrame, reports: DataFrame, listing: DataFrame
) -> DataFrame:
    """Count calls by month and channel.

    ``n_ahead`` counts the calls made before the person appeared in any delivery.
    """
    flagged_channels = matching_condition_names(
        {channel: F.col(channel) == 1 for channel in CHANNELS}
    )
    projected_calls = calls.select(
        "entry_id",
        F.col("ssn").alias("ss"),
        "called_at",
        clean_name("usr_name").alias("clerk"),
        flagged_channels.alias("channels"),
    )
    precedes_feed = F.col("ss").isNotNull() & ~holds(
        F.col("first_seen") <= F.col("called_at")
    )
    return (
        skew_join(
            projected_calls,
            get_first_arrivals(reports, listing),
            ["ss"],
            "left",
            "entry_id",
        )
        .distinct()
        .withColumn("channel", F.explode_outer("channels"))
        .fillna("none", "channel")
        .groupBy(month_of("called_at").alias("entry_month"), "channel")
        .agg(
            F.count("*").alias("n_entries"),
            F.count_distinct("ss").alias("n_keys"),
            F.count_distinct("clerk").alias("n_clerks"),
            F.count_if(precedes_feed).alias("n_ahead"),
        )
    )


def count_overruled_calls(calls: DataFrame) -> DataFrame:
    """Count each clerk's undated calls and calls whose date was later overruled.

    A date is overruled by the person's next call with a different or null date. ``n_by_others``
    counts the cases where another clerk made that call. ``share_overruled`` is the fraction of
    dated calls that were overruled.
    """
    clerk = F.coalesce(clean_name("usr_name"), F.lit(UNKNOWN))
    clerk_calls = (
        filter_calls_with_ssn(calls)
        .select("ssn", *CALL_ORDER, "died", clerk.alias("clerk"))
        .distinct()
    )
    version_stats = materialize(
        with_run_number(clerk_calls, ["ssn"], CALL_ORDER, "died")
        .groupBy("ssn", "run", "clerk")
        .agg(
            F.count("*").alias("n_calls"),
            F.count("died").alias("n_dated"),
            F.min(F.struct(*CALL_ORDER)).alias("first_call"),
        )
    )
    correctors = version_stats.groupBy("ssn", (F.col("run") - 1).alias("run")).agg(
        F.min_by("clerk", "first_call").alias("corrector")
    )

    def count_dated_calls(condition: Column) -> Column:
        return F.sum(F.when(condition, F.col("n_dated")).otherwise(0))

    n_overruled = count_dated_calls(F.col("corrector").isNotNull())
    return (
        skew_join(version_stats, correctors, ["ssn", "run"], "left", "clerk")
        .groupBy("clerk")
        .agg(
            F.sum("n_calls").alias("n_calls"),
            F.sum(F.col("n_calls") - F.col("n_dated")).alias("n_undated"),
            n_overruled.alias("n_overruled"),
            count_dated_calls(F.col("corrector") != F.col("clerk")).alias(
                "n_by_others"
            ),
            F.try_divide(n_overruled, F.sum("n_dated")).alias("share_overruled"),
        )
    )


def find_audit_alerts(calls: DataFrame, master: DataFrame) -> DataFrame:
    """Run the report's two audit checks on each distinct call and each matching master record.

    An alert is returned when the call's death date is null or precedes ``inactive_file_date``.
    """
    alert = (
        F.when(F.col("died").isNull(), "no_date")
        .when(F.col("died") < F.col("inactive_file_date"), "before_completion")
        .alias("alert")
    )
    pairs = many_to_many_join(
        filter_calls_with_ssn(calls).select("ssn", "entry_id", "died"),
        filter_calls_with_ssn(master).select("ssn", "rec_no", "inactive_file_date"),
        ["ssn"],
        "entry_id",
        "rec_no",
    )
    return pairs.select("entry_id", "rec_no", "ssn", alert).dropna(subset="alert")
