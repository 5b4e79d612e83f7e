"""Streaming services that consume raw reports.

A delivery must be in the listing before its reports arrive. Services that evaluate a delivery by
its best reports need the whole delivery in one micro-batch, and deliveries in arrival order. None
uses a watermark: an old date is a reason to review a report, never to drop it.
"""

from functools import partial

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedrecon.functions.fields import PLACEHOLDER_KEY, normalize_source
from feedrecon.functions.periods import day_of
from feedrecon.functions.routing import route
from feedrecon.operators.diff import anti_join
from feedrecon.operators.joins import make_key_filter
from feedrecon.operators.ordering import first_per_group
from feedrecon.operators.sizes import is_broadcastable
from feedrecon.plans.deliveries import ARRIVAL_ORDER, get_delivered_reports, deliveries
from feedrecon.plans.feed import get_best_reports, get_routed_reports, cast_reports
from feedrecon.plans.reconcile import exclude_entered
from feedrecon.rules import DEFAULT_RULES, REJECTED, REVIEW, Rules
from feedrecon.session import run_concurrently
from feedrecon.sources.storage import Location, ScratchDirectory, materialize
from feedrecon.sources.versions import AppendTable, UpsertTable
from feedrecon.streaming.service import SnapshotProvider, start

# A listing too large to broadcast is replicated once per salt to reduce skew from large files.
_SALTS = 64


def _join_file_metadata(reports: DataFrame, files: DataFrame) -> DataFrame:
    """Join streaming reports to file metadata using a broadcast join or a salted join.

    A stream cannot be sampled for skewed keys, so the salted join salts every key.
    """
    if is_broadcastable(files):
        return reports.join(F.broadcast(files), "file_id")
    salted_reports = reports.withColumn("salt", F.pmod(F.hash("row_id"), F.lit(_SALTS)))
    replicated_files = files.withColumn(
        "salt", F.explode(F.sequence(F.lit(0), F.lit(_SALTS - 1)))
    )
    return salted_reports.join(replicated_files, ["file_id", "salt"])


class WeeklyRouteCounts:
    """Running report counts by arrival week, source and route, independent of row order."""

    SCHEMA = "week_start timestamp_ntz, source string, route string, n_rows bigint"

    def __init__(
        self, home: Location, listing: SnapshotProvider, rules: Rules = DEFAULT_RULES
    ):
        self._home = home
        self._listing = listing
        self._rules = rules
        self._counts = UpsertTable(
            home / "counts", self.SCHEMA, ["week_start", "source", "route"]
        )

    def start(self, reports: DataFrame) -> StreamingQuery:
        """Start a query that counts the reports received since the last run, then stops.

        The listing is part of the streaming query plan, so it is read once per run.
        """
        files = deliveries(self._listing()).select("file_id", "arrived_at")
        arrival = F.col("arrived_at")
        week_start = F.date_sub(day_of(arrival), F.weekday(day_of(arrival))).cast(
            "timestamp_ntz"
        )
        route_col = F.when(F.col("ss").isNull(), REJECTED).otherwise(
            route(arrival, self._rules)
        )
        counts = (
            _join_file_metadata(cast_reports(reports, self._rules), files)
            .groupBy(
                week_start.alias("week_start"),
                normalize_source("src").alias("source"),
                route_col.alias("route"),
            )
            .agg(F.count("*").alias("n_rows"))
        )
        return start(counts, self._counts.upsert, self._home, None, "update")

    def read(self) -> DataFrame:
        """Return the current counts."""
        return self._counts.read()


class ReviewCaseQueue:
    """Queues each person once, when a delivery first routes them to review.

    People already entered in the master table are excluded.
    """

    SCHEMA = (
        "ss string, file_id bigint, row_id bigint, f_dod timestamp_ntz, q_factor double"
    )

    def __init__(
        self,
        home: Location,
        listing: SnapshotProvider,
        master: SnapshotProvider,
        rules: Rules = DEFAULT_RULES,
    ):
        self._home = home
        self._listing = listing
        self._master = master
        self._rules = rules
        self._queue = AppendTable(home / "queue", self.SCHEMA)

    def start(self, reports: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start queueing review cases, deduplicating against the existing queue."""
        projected_reports = reports.select(
            "row_id", "file_id", "ss", "f_dod", "q_factor"
        )
        return start(projected_reports, self._on_batch, self._home, every)

    def read(self) -> DataFrame:
        """Return the cases queued so far."""
        return self._queue.read()

    def _on_batch(self, batch: DataFrame, number: int) -> None:
        routed = get_routed_reports(
            get_delivered_reports(batch, self._listing()),
            F.col("arrived_at"),
            ["file_id"],
            self._rules,
        )
        first_reports = first_per_group(
            routed.filter(F.col("route") == REVIEW), ["ss"], ARRIVAL_ORDER
        )
        with ScratchDirectory(batch.sparkSession) as scratch:
            candidates = materialize(first_reports, scratch)
            key_filter = make_key_filter(candidates, "ss")
            cases = exclude_entered(candidates, key_filter(self._master(), "ssn"))
            queued = key_filter(self._queue.read(before=number), "ss")
            self._queue.append(anti_join(cases, queued, "ss"), number)


class DateRevisions:
    """Emits an alert when a delivery changes a person's last reported date of death."""

    SCHEMA = (
        "ss string, file_id bigint, previous_file_id bigint, old_day date, new_day date"
    )
    STATE = "ss string, file_id bigint, new_day date"

    def __init__(
        self, home: Location, listing: SnapshotProvider, rules: Rules = DEFAULT_RULES
    ):
        self._home = home
        self._listing = listing
        self._rules = rules
        self._alerts = AppendTable(home / "alerts", self.SCHEMA)
        self._last_dates = UpsertTable(home / "last_dates", self.STATE, ["ss"])

    def start(self, reports: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start the alert query, resuming from the dates stored by previous runs."""
        identified_reports = reports.filter(F.col("ss") != PLACEHOLDER_KEY)
        projected_reports = identified_reports.select(
            "row_id", "file_id", "ss", "f_dod", "q_factor"
        )
        return start(projected_reports, self._on_batch, self._home, every)

    def read(self) -> DataFrame:
        """Return the alerts emitted so far."""
        return self._alerts.read()

    def _with_previous(self, days: DataFrame, number: int) -> DataFrame:
        window = Window.partitionBy("ss").orderBy(*ARRIVAL_ORDER)
        previous_state = self._last_dates.read(before=number, keys=days)
        return (
            days.join(
                previous_state.toDF("ss", "stored_file", "stored_day"), "ss", "left"
            )
            .withColumns(
                {
                    "previous_file_id": F.coalesce(
                        F.lag("file_id").over(window), "stored_file"
                    ),
                    "old_day": F.coalesce(F.lag("new_day").over(window), "stored_day"),
                    "is_last": F.lead("file_id").over(window).isNull(),
                }
            )
            .select(
                "ss", "file_id", "previous_file_id", "old_day", "new_day", "is_last"
            )
        )

    def _on_batch(self, batch: DataFrame, number: int) -> None:
        best_reports = get_best_reports(
            get_delivered_reports(batch, self._listing()), ["file_id"], self._rules
        )
        days = best_reports.select(
            "ss", *ARRIVAL_ORDER, day_of("f_dod").alias("new_day")
        )
        with ScratchDirectory(batch.sparkSession) as scratch:
            days = materialize(days.dropna(subset="new_day"), scratch)
            date_history = materialize(self._with_previous(days, number), scratch)
            revisions = date_history.filter(F.col("old_day") != F.col("new_day"))
            run_concurrently(
                batch.sparkSession,
                [
                    partial(self._alerts.append, revisions, number),
                    partial(
                        self._last_dates.upsert, date_history.filter("is_last"), number
                    ),
                ],
            )
