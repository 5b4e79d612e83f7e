"""Streaming services for clerks' calls, which may arrive late, duplicated or out of order.

A duplicate can arrive arbitrarily late, so deduplication state is kept without a watermark.
"""

from datetime import datetime, timedelta
from functools import partial

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedrecon.functions.fields import PLACEHOLDER_KEY
from feedrecon.functions.periods import as_timestamp_ntz, span
from feedrecon.operators.joins import make_key_filter, skew_join
from feedrecon.operators.ordering import forward_fill
from feedrecon.plans.clerks import (
    CALL_ORDER,
    find_audit_alerts,
    latest_call,
    filter_calls_with_ssn,
)
from feedrecon.plans.deliveries import get_delivered_reports
from feedrecon.plans.feed import get_keyed_reports
from feedrecon.rules import DEFAULT_RULES, Rules
from feedrecon.session import run_concurrently
from feedrecon.sources.storage import Location, ScratchDirectory, materialize
from feedrecon.sources.versions import AppendTable, UpsertTable
from feedrecon.streaming.service import SnapshotProvider, start, state_on_disk


def _deduplicate_calls(calls: DataFrame) -> DataFrame:
    """Deduplicate calls. In update mode, each is emitted once, in the batch where it first appears.

    Unlike ``dropDuplicates``, an aggregation combines any number of duplicates before the shuffle.
    In a stream, ``current_timestamp`` is the batch timestamp, even when the batch is replayed.
    """
    return (
        filter_calls_with_ssn(calls)
        .withColumn("seen_at", F.current_timestamp())
        .groupBy("ssn", *CALL_ORDER, "died")
        .agg((F.min("seen_at") == F.max("seen_at")).alias("is_new"))
        .filter("is_new")
        .drop("is_new")
    )


class LatestEntries:
    """Maintains each person's latest call and call count.

    A late-arriving older call is counted but never replaces the latest one.
    """

    SCHEMA = "ssn string, entry_id bigint, called_at timestamp_ntz, died timestamp_ntz, n_entries bigint"

    def __init__(self, home: Location):
        self._home = home
        self._table = UpsertTable(home / "latest", self.SCHEMA, ["ssn"])

    def start(self, calls: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start updating the table, resuming from the checkpoint if there is one."""
        with state_on_disk(calls.sparkSession):
            return start(
                _deduplicate_calls(calls), self._on_batch, self._home, every, "update"
            )

    def read(self) -> DataFrame:
        """Return one row per person."""
        return self._table.read()

    @staticmethod
    def _per_person(calls: DataFrame) -> DataFrame:
        return (
            calls.groupBy("ssn")
            .agg(latest_call().alias("call"), F.sum("n_entries").alias("n_entries"))
            .select("ssn", "call.*", "n_entries")
        )

    def _on_batch(self, batch_df: DataFrame, number: int) -> None:
        with ScratchDirectory(batch_df.sparkSession) as scratch:
            counted_df = batch_df.withColumn("n_entries", F.lit(1))
            updates = materialize(self._per_person(counted_df), scratch)
            existing_df = self._table.read(before=number, keys=updates).join(
                updates, "ssn", "semi"
            )
            self._table.upsert(
                self._per_person(updates.unionByName(existing_df)), number
            )


class EntryAlerts:
    """Audits each incoming call against the master. Later corrections do not retract alerts."""

    SCHEMA = "entry_id bigint, rec_no bigint, ssn string, alert string"

    def __init__(self, home: Location, master: SnapshotProvider):
        self._home = home
        self._master = master
        self._alerts = AppendTable(home / "alerts", self.SCHEMA)

    def start(self, calls: DataFrame, every: str | None = None) -> StreamingQuery:
        """Start auditing, resuming from the checkpoint if there is one."""
        with state_on_disk(calls.sparkSession):
            return start(
                _deduplicate_calls(calls), self._on_batch, self._home, every, "update"
            )

    def read(self) -> DataFrame:
        """Return the alerts raised so far."""
        return self._alerts.read()

    def _on_batch(self, batch_df: DataFrame, number: int) -> None:
        with ScratchDirectory(batch_df.sparkSession) as scratch:
            self._alerts.append(
                find_audit_alerts(materialize(batch_df, scratch), self._master()),
                number,
            )


class ReviewFollowUp:
    """Matches each uncertain report with the first call that answers it within ``timeout``.

    A stream-stream join would pair every report of a person with every call, and would need a
    watermark that could drop late calls. Instead, both streams are stored, and each batch reruns an
    as-of join for only its own keys, over the time range that its rows can affect. Only new matches
    are appended. A new match can only be earlier, so the earliest one stored is the correct one.
    """

    def __init__(
        self,
        home: Location,
        listing: SnapshotProvider,
        timeout: timedelta = timedelta(days=14),
        rules: Rules = DEFAULT_RULES,
    ):
        self._home = home
        self._listing = listing
        self._patience = timeout
        self._rules = rules
        event_schema = "ss string, at timestamp_ntz"
        self._reports = AppendTable(home / "reports", f"{event_schema}, row_id bigint")
        self._calls = AppendTable(home / "calls", f"{event_schema}, entry_id bigint")
        self._answers = AppendTable(
            home / "answers",
            f"{event_schema}, answer struct<at: timestamp_ntz, entry_id: bigint>",
        )

    def start(
        self, reports: DataFrame, calls: DataFrame, every: str | None = None
    ) -> StreamingQuery:
        """Start matching. Either stream may run ahead of the other."""
        uncertain_reports = get_keyed_reports(
            reports.filter(F.col("ss") != PLACEHOLDER_KEY)
        ).filter(~F.col("score").eqNullSafe(self._rules.certain_score))
        events = uncertain_reports.select("ss", "row_id", "file_id").unionByName(
            filter_calls_with_ssn(calls).select(F.col("ssn").alias("ss"), *CALL_ORDER),
            allowMissingColumns=True,
        )
        return start(events, self._on_batch, self._home, every)

    def read(self, as_of: datetime | None = None) -> DataFrame:
        """Return each uncertain report with its call and status: answered, overdue or waiting."""
        now = as_timestamp_ntz(as_of or datetime.now())
        answers = (
            self._answers.read()
            .groupBy("ss", "at")
            .agg(F.min("answer")["entry_id"].alias("entry_id"))
        )
        status = (
            F.when(F.col("entry_id").isNotNull(), "answered")
            .when(F.col("at") + span(self._patience) < now, "overdue")
            .otherwise("waiting")
        )
        return skew_join(
            self._reports.read(), answers, ["ss", "at"], "left", "row_id"
        ).select("row_id", "ss", "entry_id", status.alias("status"))

    def _on_batch(self, batch_df: DataFrame, number: int) -> None:
        delivered_reports = get_delivered_reports(
            batch_df.dropna(subset="row_id"), self._listing()
        )
        reports = delivered_reports.withColumnRenamed("arrived_at", "at")
        calls = batch_df.dropna(subset="entry_id").withColumnRenamed("called_at", "at")
        new_reports, new_calls = run_concurrently(
            batch_df.sparkSession,
            [
                partial(self._reports.append, reports, number),
                partial(self._calls.append, calls, number),
            ],
        )
        ts, timeout = F.col("at"), span(self._patience)
        affected_keys = new_reports.select("ss", ts).union(
            new_calls.select("ss", ts - timeout)
        )
        min_ts = affected_keys.agg(F.min(ts)).first()[0]
        if min_ts is None:
            return
        key_filter = make_key_filter(affected_keys, "ss")

        def filter_affected(df: DataFrame) -> DataFrame:
            return key_filter(df.filter(ts >= as_timestamp_ntz(min_ts)), "ss")

        report_events = (
            filter_affected(self._reports.read()).select("ss", "at").distinct()
        )
        call_events = filter_affected(self._calls.read()).withColumn(
            "answer", F.struct("at", "entry_id")
        )
        events = call_events.distinct().unionByName(
            report_events, allowMissingColumns=True
        )
        latest_first = [ts.desc(), F.desc_nulls_last("entry_id")]
        existing_df = filter_affected(self._answers.read(before=number))
        with ScratchDirectory(batch_df.sparkSession) as scratch:
            matches = forward_fill(events, ["ss"], latest_first, ["answer"], scratch)
            is_answered = F.col("entry_id").isNull() & (
                F.col("answer.at") <= ts + timeout
            )
            answers = matches.filter(is_answered).join(
                existing_df, ["ss", "at", "answer"], "left_anti"
            )
            self._answers.append(answers, number)
