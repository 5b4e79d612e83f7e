"""Process deliveries with per-file failure isolation, recording a notice for each failure."""

import logging
from collections.abc import Callable, Iterator, Sequence
from contextlib import contextmanager

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.jobs.run import Feed
from feedrecon.sources.feed_csv import (
    Delivery,
    RefusedFile,
    open_delivery,
    read_deliveries,
)
from feedrecon.sources.storage import Location
from feedrecon.sources.tables import create_local_df
from feedrecon.sources.versions import CommitLog

log = logging.getLogger(__name__)

# Steps at which a run can fail. A failure in either of the first two persists no run state.
READ_FEED = "read_feed"
READ_MASTER = "read_master"
WRITE_MASTER = "write_master"
READ_BACK = "read_back"
PUBLISH = "publish"
SAVE_FEED = "save_feed"
WRITE_LEDGER = "write_ledger"


def _format_error(error: Exception) -> str:
    """Format an error message without the stack traces included in Spark exceptions."""
    if isinstance(error, RefusedFile):
        return error.reason
    lines = (line for line in str(error).splitlines() if not line.startswith("\t"))
    return f"{type(error).__name__}: {' '.join(dict.fromkeys(lines))}"


class DeliveryNotProcessedError(RuntimeError):
    """Raised when deliveries fail at a ``step`` before any of their output is written."""

    def __init__(self, step: str, reason: str):
        super().__init__(f"{step}: {reason}")
        self.step = step
        self.reason = reason


@contextmanager
def before_any_write(step: str) -> Iterator[None]:
    """Re-raise any exception from the block as :class:`DeliveryNotProcessedError`."""
    try:
        yield
    except Exception as error:
        raise DeliveryNotProcessedError(step, _format_error(error)) from error


class FailureNotices:
    """Persistent log of delivery failure notices, retained even after a successful retry."""

    def __init__(self, folder: Location):
        self._spark = folder.spark
        self._notes = CommitLog(folder)

    def add(self, feed: Feed, step: str, error: str) -> None:
        """Record a failure notice unless an identical one already exists."""
        log.error("%s failed at %s: %s", feed.name, step, error)
        as_of = feed.as_of.isoformat()
        notice = {"filename": feed.name, "as_of": as_of, "step": step, "error": error}
        if notice not in self._notes.all():
            self._notes.add(notice)

    @contextmanager
    def on_error(self, feeds: Sequence[Feed], step: str) -> Iterator[None]:
        """Record a notice for each feed if the block fails, then re-raise the exception."""
        try:
            yield
        except Exception as error:
            for feed in feeds:
                self.add(feed, step, _format_error(error))
            raise

    def read(self) -> DataFrame:
        """Return all notices, numbered in insertion order."""
        rows = [
            (notice_no, *notice.values())
            for notice_no, notice in enumerate(self._notes.all(), start=1)
        ]
        schema = (
            "notice_no int, filename string, as_of string, step string, error string"
        )
        notices = create_local_df(self._spark, rows, schema)
        return notices.withColumn("as_of", F.col("as_of").cast("timestamp_ntz"))


# Takes a delivery and its feed metadata; returns a rejection reason, or None to accept it.
DeliveryCheck = Callable[[Delivery, Feed], str | None]


def process_deliveries(
    files: Sequence[tuple[Location, Feed]],
    process_batch: Callable[[DataFrame, Sequence[Feed]], object],
    notices: FailureNotices,
    multiline: bool = False,
    check_delivery: DeliveryCheck | None = None,
) -> list[RefusedFile]:
    """Pass all files' lines to ``process_batch`` in order, and return an error per rejected file.

    The files are first tried as one batch. On :class:`DeliveryNotProcessedError`, the batch is
    recursively bisected and retried to isolate the failing files.
    """
    opened, rejections = [], []

    def reject(path: Location, feed: Feed, failure: DeliveryNotProcessedError) -> None:
        notices.add(feed, failure.step, failure.reason)
        rejections.append(
            RefusedFile(path, failure.reason, at_fault=failure.step == READ_FEED)
        )

    def process_or_bisect(batch: Sequence[tuple[Delivery, Feed]]) -> None:
        deliveries, feeds = zip(*batch, strict=True)
        try:
            with before_any_write(READ_FEED):
                lines = read_deliveries(deliveries, multiline)
            process_batch(lines, feeds)
            return
        except DeliveryNotProcessedError as failure:
            if len(batch) == 1:
                reject(deliveries[0].location, feeds[0], failure)
                return
        process_or_bisect(batch[: len(batch) // 2])
        process_or_bisect(batch[len(batch) // 2 :])

    for path, feed in files:
        try:
            with before_any_write(READ_FEED):
                delivery = open_delivery(path)
                if check_delivery and (reason := check_delivery(delivery, feed)):
                    raise RefusedFile(path, reason)
            opened.append((delivery, feed))
        except DeliveryNotProcessedError as failure:
            reject(path, feed, failure)
    if opened:
        process_or_bisect(opened)
    return rejections
