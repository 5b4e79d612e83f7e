"""Analyze the full delivery history in a single batch.

Reports are first deduplicated to one per person and delivery, so a window partitioned by person
has at most one row per delivery.
"""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.fields import holds
from feedrecon.functions.periods import calendar_days
from feedrecon.operators.ordering import first_per_group
from feedrecon.plans.deliveries import (
    ARRIVAL_ORDER,
    get_delivered_reports,
    deliveries,
    deduplicate_by_filename,
    get_reports_for_files,
    with_arrival_order,
)
from feedrecon.plans.feed import (
    FEED_COLUMNS,
    get_best_reports,
    get_eligible_reports,
    get_routed_reports,
)
from feedrecon.plans.master import get_unentered_keys
from feedrecon.plans.reconcile import (
    compare,
    compare_in_turn,
    count_outcomes,
    predict_outcomes,
    exclude_entered,
)
from feedrecon.rules import AUTO_ENTERED, DEFAULT_RULES, OUTCOMES, Rules


def _eligible_on_arrival(
    reports: DataFrame, files: DataFrame, rules: Rules
) -> DataFrame:
    """Return each file's best reports that were eligible at its arrival time."""
    file_reports = get_reports_for_files(reports, files, "arrived_at", "filename")
    return get_eligible_reports(file_reports, F.col("arrived_at"), ["file_id"], rules)


def get_deciding_reports(
    reports: DataFrame,
    files: DataFrame,
    extract: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return the report that triggers each person's death entry.

    Assumes all ``files`` are processed on arrival, starting from the master ``extract``.
    """
    eligible = _eligible_on_arrival(reports, files, rules)
    return exclude_entered(first_per_group(eligible, ["ss"], ARRIVAL_ORDER), extract)


def get_pending_with_calls(
    reports: DataFrame,
    files: DataFrame,
    calls: DataFrame,
    master: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Return each file's pending cases at arrival time, accounting for clerk writes to the master.

    A person's first call or eligible report enters the death permanently; the report wins ties.
    A person with no master records is never entered, and so stays pending in every file.
    """
    first_calls = calls.groupBy(F.col("ssn").alias("ss")).agg(
        F.min("called_at").alias("called_at")
    )
    is_first = (
        F.row_number().over(Window.partitionBy("ss").orderBy(*ARRIVAL_ORDER)) == 1
    )
    is_unentered = ~F.col("was_entered") & ~holds(
        F.col("called_at") < F.col("arrived_at")
    )
    return (
        compare(_eligible_on_arrival(reports, files, rules), master)
        .join(first_calls, "ss", "left")
        .withColumn("is_due", (F.col("n_records") == 0) | (is_first & is_unentered))
        .filter("is_due")
    )


def compute_outcome_history(
    reports: DataFrame,
    listing: DataFrame,
    extract: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count each delivery's outcomes when processed on arrival, starting from ``extract``."""
    files = with_arrival_order(deduplicate_by_filename(deliveries(listing)))
    routed = get_routed_reports(
        get_reports_for_files(reports, files, "arrived_at", "turn"),
        F.col("arrived_at"),
        ["turn"],
        rules,
    )
    outcomes = predict_outcomes(compare_in_turn(routed, extract))
    return (
        files.join(
            outcomes.groupBy("turn").agg(*count_outcomes(*OUTCOMES)), "turn", "left"
        )
        .select("file_id", *OUTCOMES)
        .fillna(0)
        .withColumn(
            "report_due", (F.col(AUTO_ENTERED) > 0) | F.lit(rules.always_publish)
        )
    )


def compute_withdrawal_effects(
    reports: DataFrame,
    listing: DataFrame,
    extract: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Compute how each death entry would change if its source delivery had never arrived.

    The person's next eligible report would apply instead, so one pass covers all deliveries.
    ``effect`` is ``lost`` without such a report, ``redated`` if its day differs, else ``delayed``.
    """
    eligible = _eligible_on_arrival(
        reports, deduplicate_by_filename(deliveries(listing)), rules
    )
    person_window = Window.partitionBy("ss").orderBy(*ARRIVAL_ORDER)
    effect = (
        F.when(F.col("next_file_id").isNull(), "lost")
        .when(calendar_days("f_dod", "next_dod") == 0, "delayed")
        .otherwise("redated")
    )
    return (
        eligible.join(get_unentered_keys(extract), "ss")
        .withColumns(
            {
                "next_file_id": F.lead("file_id").over(person_window),
                "next_dod": F.lead("f_dod").over(person_window),
                "place": F.row_number().over(person_window),
            }
        )
        .filter(F.col("place") == 1)
        .select(
            "file_id", "ss", "f_dod", "next_file_id", "next_dod", effect.alias("effect")
        )
    )


def count_missing_entries(
    reports: DataFrame,
    listing: DataFrame,
    ledger: DataFrame,
    master: DataFrame,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Count the eligible deaths still missing from the master for each delivery in the ledger."""
    files = deduplicate_by_filename(
        deliveries(listing).join(ledger, "filename", "left_semi")
    )
    eligible = _eligible_on_arrival(reports, files, rules)
    in_master = F.col("n_records") > 0
    counts = (
        compare(eligible, master)
        .groupBy("file_id")
        .agg(
            F.count("*").alias("n_eligible"),
            F.count_if(~in_master).alias("n_unknown"),
            F.count_if(in_master & ~F.col("was_entered")).alias("n_open"),
        )
    )
    return (
        files.select("file_id", "filename")
        .join(counts, "file_id", "left")
        .fillna(0)
        .withColumn("needs_replay", F.col("n_open") > 0)
    )


def _content_fingerprint() -> list[Column]:
    """Build an order-independent fingerprint from two sums of independent 64-bit row hashes.

    ``xxhash64`` skips nulls, so each column's null flag is hashed as well.
    """
    hash_inputs = [*FEED_COLUMNS, *(F.isnull(name) for name in FEED_COLUMNS)]
    return [
        F.sum(F.xxhash64(F.lit(name), *hash_inputs).cast("decimal(28,0)")).alias(name)
        for name in ("first_sum", "second_sum")
    ]


def find_redeliveries(reports: DataFrame, listing: DataFrame) -> DataFrame:
    """Map each non-empty delivery to the first with the same content, and flag reused filenames."""
    fingerprints = reports.groupBy("file_id").agg(
        F.count("*").alias("n_rows"), *_content_fingerprint()
    )
    filename_window = Window.partitionBy("filename").orderBy(*ARRIVAL_ORDER)
    content_window = Window.partitionBy("n_rows", "first_sum", "second_sum").orderBy(
        *ARRIVAL_ORDER
    )
    return (
        deliveries(listing)
        .withColumn("name_reused", F.row_number().over(filename_window) > 1)
        .join(fingerprints, "file_id")
        .withColumn("original_file_id", F.first("file_id").over(content_window))
        .withColumn("is_copy", F.col("original_file_id") != F.col("file_id"))
        .select("file_id", "n_rows", "original_file_id", "is_copy", "name_reused")
    )


def diff_consecutive_deliveries(reports: DataFrame, listing: DataFrame) -> DataFrame:
    """Count each delivery's added, dropped, changed and unchanged keys relative to the previous one."""
    files = with_arrival_order(deliveries(listing))
    report = F.struct("turn", F.struct("f_dod", "q_factor").alias("facts"))
    in_previous_delivery = F.col("last.turn") == F.col("turn") - 1
    counts = (
        get_best_reports(get_reports_for_files(reports, files, "turn"), ["turn"])
        .withColumn(
            "last", F.lag(report).over(Window.partitionBy("ss").orderBy("turn"))
        )
        .groupBy("turn")
        .agg(
            F.count("*").alias("n_keys"),
            F.count_if(in_previous_delivery).alias("n_stayed"),
            F.count_if(
                in_previous_delivery & (F.col("last.facts") == report["facts"])
            ).alias("n_same"),
            F.count_if(F.col("last").isNull()).alias("n_new"),
        )
    )
    arrival_window = Window.orderBy("turn")
    return (
        files.join(counts, "turn", "left")
        .fillna(0)
        .select(
            "file_id",
            F.lag("file_id").over(arrival_window).alias("previous_file_id"),
            (F.col("n_keys") - F.col("n_stayed")).alias("n_added"),
            (F.lag("n_keys", default=0).over(arrival_window) - F.col("n_stayed")).alias(
                "n_dropped"
            ),
            (F.col("n_stayed") - F.col("n_same")).alias("n_changed"),
            "n_same",
            "n_new",
        )
    )


def count_route_transitions(
    reports: DataFrame, listing: DataFrame, rules: Rules = DEFAULT_RULES
) -> DataFrame:
    """Count the transitions between each pair of routes, with the mean number of days elapsed."""
    routed = get_routed_reports(
        get_delivered_reports(reports, listing), F.col("arrived_at"), ["file_id"], rules
    )
    person_window = Window.partitionBy("ss").orderBy(*ARRIVAL_ORDER)
    return (
        routed.select(
            "ss",
            F.lag("route").over(person_window).alias("from_route"),
            F.col("route").alias("to_route"),
            calendar_days(F.lag("arrived_at").over(person_window), "arrived_at").alias(
                "days"
            ),
        )
        .filter(F.col("from_route").isNotNull())
        .groupBy("from_route", "to_route")
        .agg(
            F.count("*").alias("n_moves"),
            F.count_distinct("ss").alias("n_keys"),
            F.avg("days").alias("mean_days"),
        )
    )
