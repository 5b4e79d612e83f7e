"""Deletion of personal data that has passed its retention period."""

from dataclasses import dataclass
from datetime import datetime, timedelta

from feedrecon.jobs.reconciler import Reconciler
from feedrecon.sources.storage import Location, remove_owned_folder


@dataclass(frozen=True)
class Retention:
    """Retention periods for dated ``reports`` and the tables of ``runs``, counted from run time."""

    reports: timedelta = timedelta(days=30)
    runs: timedelta = timedelta(days=30)


def clean_up(
    reconciler: Reconciler, now: datetime, retention: Retention
) -> list[Location]:
    """Delete expired reports, ended runs' tables and superseded masters created by this process.

    The library never deletes anything else. Expired folders from earlier processes are returned for
    the storage's own lifecycle tools. Each month's latest report, the current master and its log,
    the ledger, the counts, the failure notices and the delivered files never expire.
    """
    expired_run_folders = (
        run.folder
        for run in reconciler.ended_runs()
        if all(feed.as_of <= now - retention.runs for feed in run.feeds)
    )
    expired = [
        *reconciler.reports.expired(now - retention.reports),
        *expired_run_folders,
        *reconciler.master.superseded(),
    ]
    return [
        folder
        for folder in expired
        if not remove_owned_folder(folder.name) and folder.exists()
    ]
