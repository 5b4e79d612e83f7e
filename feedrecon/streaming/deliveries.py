"""Streaming services for CSV deliveries that arrive in any month of the watched folder.

The stream carries file arrivals. A micro-batch reads each file once, using its own header and the
same strict reader as the batch jobs, so that a bad file does not fail the others. Deliveries are
deduplicated by filename: neither a rewritten file nor the same name in another folder is reloaded.
"""

import time
from collections.abc import Callable, Sequence
from datetime import datetime
from threading import Thread

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from feedrecon.jobs.failures import (
    READ_FEED,
    FailureNotices,
    before_any_write,
    process_deliveries,
)
from feedrecon.jobs.reconciler import Reconciler
from feedrecon.jobs.retention import Retention, clean_up
from feedrecon.jobs.run import Feed
from feedrecon.plans.feed import cast_reports
from feedrecon.rules import DEFAULT_RULES, REFUSED, Rules
from feedrecon.sources.feed_csv import REQUIRED_HEADER, Delivery, count_data_lines
from feedrecon.sources.storage import FileStatus, Location
from feedrecon.sources.tables import SCHEMAS, create_local_df
from feedrecon.sources.versions import AppendTable, CommitLog
from feedrecon.sources.watched_folder import WatchedFolder
from feedrecon.streaming.service import UNLIMITED_FILE_AGE, start

_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

# How often a long-running service polls for corrections to rejected files.
_CORRECTION_CHECK_SECONDS = 5


class _ArrivalTracker:
    """Streams file arrivals and selects the deliveries that each batch processes.

    Spark's file source emits a file only once, so discovered files are logged, and each batch
    processes all that are still pending: new, cleared by a reset, corrected, or failed for a reason
    unrelated to the file. Pending files and new commits in ``trigger_logs`` also trigger a batch.
    """

    def __init__(
        self,
        folder: WatchedFolder,
        home: Location,
        layout: Sequence[str] | None,
        notices: FailureNotices,
        clock: Callable[[], datetime],
        trigger_logs: Sequence[CommitLog] = (),
    ):
        if layout is not None and not set(REQUIRED_HEADER) <= set(layout):
            raise ValueError(f"A layout must name {', '.join(REQUIRED_HEADER)}")
        self._folder = folder
        self._home = home
        self._layout = layout and tuple(layout)
        self._notices = notices
        self._clock = clock
        self._announced = CommitLog(home / "announced")
        self._retries = CommitLog(home / "retries")
        self._signals = [*trigger_logs, self._retries]
        self._refusals = CommitLog(home / "refused")

    def start(
        self, on_batch: Callable[[DataFrame, int], None], every: str | None
    ) -> StreamingQuery:
        """Start the stream. Previously rejected deliveries are retried immediately."""
        if self.refused():
            self._retries.add({})
            self._refusals.add({})
        spark = self._home.spark
        root_depth = self._folder.root.uri.count("/")

        def read_file_stream(pattern: str) -> DataFrame:
            reader = spark.readStream.options(
                maxFileAge=UNLIMITED_FILE_AGE, recursiveFileLookup=True
            )
            return reader.load(pattern, "binaryFile", _FILE_SCHEMA)

        delivery_uri = F.substring_index("_metadata.file_path", "/", root_depth + 4)
        stream = read_file_stream(self._folder.pattern).select(
            delivery_uri.alias("delivery")
        )
        for log in self._signals:
            stream = stream.union(
                read_file_stream(log.pattern).select(F.lit(None).cast("string"))
            )
        query = start(stream, on_batch, self._home, every)
        if every:
            Thread(target=self._signal_corrections, args=[query], daemon=True).start()
        return query

    def take(
        self,
        batch_df: DataFrame,
        number: int,
        ledger_df: DataFrame,
        handler: Callable[[DataFrame, Sequence[Feed]], object],
    ) -> None:
        """Pass pending deliveries to ``handler``. ``ledger_df`` lists those already processed."""
        statuses = self._folder.find()
        new_uris, known_uris = self._announce(batch_df, number, statuses)
        discovered_files = [
            status for status in statuses if status.location.uri in known_uris
        ]
        prior_rejections = self._refusals.latest() or {}
        now = self._clock()
        pending_files = []
        file_states = {}
        rejections = {}
        for file, logged_at in self._folder.waiting(discovered_files, ledger_df):
            file_states[file.path] = file.state()
            if (
                file.path in prior_rejections
                and prior_rejections[file.path]["state"] == file_states[file.path]
            ):
                rejections[file.path] = prior_rejections[file.path]
            else:
                as_of = logged_at if logged_at and file.uri in new_uris else now
                pending_files.append((file, Feed(file.name, as_of)))
        failures = process_deliveries(
            pending_files, handler, self._notices, self._folder.multiline, self._misfit
        )
        for failure in failures:
            # Storing the batch ID as the file's state makes it look changed, which forces a retry.
            state = file_states[failure.path] if failure.at_fault else number
            rejections[failure.path] = {"reason": failure.reason, "state": state}
        if rejections != prior_rejections:
            self._refusals.add(rejections)

    def _announce(
        self, batch_df: DataFrame, number: int, statuses: Sequence[FileStatus]
    ) -> tuple[set[str], set[str]]:
        """Log newly discovered deliveries, and return the new URIs and all known URIs.

        Spark skips empty files, so those are taken from ``statuses``.
        """
        known_uris = {
            uri
            for commit in self._announced.all(before=number)
            for uri in commit["deliveries"]
        }
        empty_uris = {
            status.location.uri for status in statuses if status.is_empty_file
        }
        if (
            new_uris := ({uri for (uri,) in batch_df.collect() if uri} | empty_uris)
            - known_uris
        ):
            self._announced.add({"deliveries": sorted(new_uris)}, number)
        return new_uris, known_uris | new_uris

    def refused(self) -> dict[str, str]:
        """Return the rejection reason, by path, for each delivery that the last batch skipped."""
        return {
            path: entry["reason"]
            for path, entry in (self._refusals.latest() or {}).items()
        }

    def _misfit(self, delivery: Delivery, feed: Feed) -> str | None:
        header_matches = self._layout in (None, delivery.names)
        return (
            None if header_matches else f"unexpected header {','.join(delivery.names)}"
        )

    def _signal_corrections(self, query: StreamingQuery) -> None:
        while query.isActive:
            changes = {
                path: [rejection["state"], state]
                for path, rejection in (self._refusals.latest() or {}).items()
                if (state := Location(self._home.spark, path).state())
                != rejection["state"]
            }
            if changes and changes != self._retries.latest():
                self._retries.add(changes)
            time.sleep(_CORRECTION_CHECK_SECONDS)


class FolderWatcher:
    """Reconciles each arriving delivery once, against the master as updated by earlier ones.

    It also reprocesses deliveries that a reset has removed from the ledger, and rejected ones once
    they are corrected. A delivery is evaluated as of its logged arrival time. If none is logged, or
    if it is processed in a later batch, it is evaluated as of ``clock()``.

    Args:
        layout: The exact header that deliveries must have. By default any column order is accepted.
        retention: If given, expired data is cleaned up after each batch.
    """

    def __init__(
        self,
        folder: WatchedFolder,
        reconciler: Reconciler,
        layout: Sequence[str] | None = None,
        clock: Callable[[], datetime] = datetime.now,
        retention: Retention | None = None,
    ):
        self._reconciler = reconciler
        self._clock = clock
        self._retention = retention
        home = reconciler.home / "watcher"
        trigger_logs = [reconciler.ledger.notes]
        self._arrivals = _ArrivalTracker(
            folder, home, layout, reconciler.failures, clock, trigger_logs
        )

    def start(self, every: str | None = None) -> StreamingQuery:
        """Resume any interrupted run, then start watching."""
        self._reconciler.resume()
        return self._arrivals.start(self._on_batch, every)

    def refused(self) -> dict[str, str]:
        """Return the rejection reason, by path, for each currently rejected delivery."""
        return self._arrivals.refused()

    def line_accounts(self) -> DataFrame:
        """Return :meth:`Reconciler.line_accounts` plus one line-count row per rejected delivery."""
        counts_df = self._reconciler.line_accounts()
        if paths := [Location(counts_df.sparkSession, path) for path in self.refused()]:
            rejected_df = count_data_lines(paths).withColumn("outcome", F.lit(REFUSED))
            counts_df = counts_df.unionByName(rejected_df, allowMissingColumns=True)
        return counts_df

    def _on_batch(self, batch_df: DataFrame, number: int) -> None:
        reconciler = self._reconciler
        self._arrivals.take(
            batch_df, number, reconciler.ledger.read(), reconciler.reconcile
        )
        if self._retention:
            clean_up(reconciler, self._clock(), self._retention)


class DeliveryLanding:
    """Appends the typed rows of each arriving delivery to a table, exactly once."""

    SCHEMA = (
        "row_id bigint, filename string, ss string, f_dod timestamp_ntz, q_factor double,"
        " line_text string"
    )

    def __init__(
        self,
        folder: WatchedFolder,
        home: Location,
        layout: Sequence[str] | None = REQUIRED_HEADER,
        rules: Rules = DEFAULT_RULES,
    ):
        self.failures = FailureNotices(home / "failures")
        self._spark = home.spark
        self._arrivals = _ArrivalTracker(
            folder, home, layout, self.failures, datetime.now
        )
        self._rules = rules
        self._table = AppendTable(home / "reports", self.SCHEMA)

    def start(self, every: str | None = None) -> StreamingQuery:
        """Start ingesting, resuming from the checkpoint if there is one."""
        return self._arrivals.start(self._on_batch, every)

    def read(self) -> DataFrame:
        """Return the well-formed rows ingested so far."""
        return self._table.read().filter(F.col("line_text").isNull()).drop("line_text")

    def quarantined(self) -> DataFrame:
        """Return the malformed lines of the ingested deliveries."""
        return self._table.read().select("filename", "line_text").dropna()

    def refused(self) -> dict[str, str]:
        """Return the rejection reason, by path, for each currently rejected delivery."""
        return self._arrivals.refused()

    def _on_batch(self, batch_df: DataFrame, number: int) -> None:
        filenames = [
            (name,)
            for commit in self._table.notes.all()
            for name in commit["filenames"]
        ]
        ledger_df = create_local_df(self._spark, filenames, SCHEMAS["file_ledger"])
        self._arrivals.take(batch_df, number, ledger_df, self._land)

    def _land(self, lines_df: DataFrame, feeds: Sequence[Feed]) -> None:
        filenames = [feed.name for feed in feeds]
        filename = F.element_at(F.lit(filenames), F.col("turn"))
        with before_any_write(READ_FEED):
            reports = cast_reports(lines_df, self._rules).withColumn(
                "filename", filename
            )
            self._table.append(reports, filenames=filenames)
