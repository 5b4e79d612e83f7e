"""Tests for malformed lines and files on every master ingestion path. All bad data is synthetic."""

import os
import time
from collections import Counter
from datetime import timedelta

import pytest

from feedrecon.jobs.folder import (
    reset_months,
    run_delivery,
    reconcile_month,
    summarize_batch,
)
from feedrecon.jobs.intake import preview_files
from feedrecon.jobs.reconciler import Reconciler
from feedrecon.rules import Rules
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.raw_csv import parse_file_layouts, read_headers, read_lines
from feedrecon.sources.tables import create_local_df
from feedrecon.sources.watched_folder import WatchedFolder
from feedrecon.streaming import deliveries
from feedrecon.streaming.deliveries import FolderWatcher
from tests.comparison import collect_sorted
from tests.scenario import AS_OF, drop, make_feed_csv, records

JUNE_FOLDER = "in/2021/Jun-21"
MALFORMED_LINES = [
    "100,900000001,Made,Up,,,5/1/2021,S1,surplus",
    "100,900000002,Made,Up,,,5/1/2021",
    '100,900000005,"Made,Up,,,5/1/2021,S1',
]
VALID_LINES = [
    f"100,{ss},Made,Up,,,5/1/2021,S1"
    for ss in ("900000009", "900000012", "900000012", "")
]
PARTLY_MALFORMED_CSV = "\n".join(
    ["Q_FACTOR,SS,LN,FN,DB,G,F_DOD,SRC", *MALFORMED_LINES, *VALID_LINES]
)


def make_reconciler(home, master_cls=ParquetMasterTable, **rules):
    return Reconciler(
        home, master_cls(home / "master", records(home.spark)), rules=Rules(**rules)
    )


@pytest.mark.parametrize("way", ["reconcile", "visit", "watch"])
def test_run_matches_preview_and_accounts_for_every_line(spark, home, way):
    feed_path = drop(home, f"{JUNE_FOLDER}/death_audit.csv", PARTLY_MALFORMED_CSV)
    folder = WatchedFolder(home / "in")
    reconciler = make_reconciler(home)
    if way == "reconcile":
        run_delivery(reconciler, feed_path, AS_OF)
    elif way == "visit":
        reconcile_month(folder, reconciler, AS_OF)
    else:
        FolderWatcher(
            folder, reconciler, clock=lambda: AS_OF
        ).start().awaitTermination()

    assert collect_sorted(reconciler.line_accounts(), "ss", "outcome", "n_lines") == [
        (None, "keyless", 1),
        (None, "malformed", 3),
        ("900000009", "auto_entered", 1),
        ("900000012", "auto_entered", 2),
    ]
    quarantined_df = (
        reconciler.finished_runs()[0].rejected.read().select("line_text").dropna()
    )
    assert collect_sorted(quarantined_df) == sorted(zip(MALFORMED_LINES))
    preview_inputs = read_lines(home / JUNE_FOLDER), parse_file_layouts(
        read_headers(home / JUNE_FOLDER)
    )
    preview_counts = collect_sorted(
        preview_files(*preview_inputs, records(spark), AS_OF), "outcome", "n_keys"
    )
    assert dict(preview_counts) == Counter(
        row.outcome for row in reconciler.outcomes().collect()
    )


def test_file_with_invalid_date_fails_in_isolation_and_is_reprocessed_after_fix(home):
    drop(
        home,
        f"{JUNE_FOLDER}/death_audit_a.csv",
        make_feed_csv("900000001 5/1/2021 100", "1234 junk 100"),
    )
    drop(
        home,
        f"{JUNE_FOLDER}/death_audit_b.csv",
        make_feed_csv("900000002 5/1/2021 100"),
    )
    folder = WatchedFolder(home / "in")
    reconciler = make_reconciler(home, strict_dates=True)

    def run_batch():
        summary_df = summarize_batch(
            reconciler, reconcile_month(folder, reconciler, AS_OF)
        )
        return collect_sorted(
            summary_df, "filename", "failed_step", "auto_entered", "in_ledger"
        )

    assert run_batch() == [
        ("death_audit_a.csv", "read_feed", None, False),
        ("death_audit_b.csv", None, 1, True),
    ]
    assert len((home / "runs").find("run-*")) == 1
    drop(
        home,
        f"{JUNE_FOLDER}/death_audit_a.csv",
        make_feed_csv("900000001 5/1/2021 100", "1234 5/2/2021 100"),
    )
    assert run_batch() == [("death_audit_a.csv", None, 2, True)]
    assert run_batch() == []
    (notice,) = reconciler.failures.read().collect()
    assert notice.as_of == AS_OF and "Unreadable date: junk" in notice.error


class LockedMaster(ParquetMasterTable):
    def enter(self, entries):
        raise PermissionError("the master is locked")


def test_failed_run_records_failure_and_resumes_with_original_rules(home):
    feed_path = drop(home, "feed.csv", make_feed_csv("900000006 1/1/2019 90"))
    original_rules = {
        "certain_score": 90,
        "max_age": timedelta(days=999),
        "audit_lookback": timedelta(99),
    }
    with pytest.raises(PermissionError):
        run_delivery(
            make_reconciler(home, LockedMaster, **original_rules), feed_path, AS_OF
        )
    restarted_reconciler = make_reconciler(home)
    assert collect_sorted(restarted_reconciler.failures.read(), "filename", "step") == [
        ("feed.csv", "write_master")
    ]
    (summary,) = restarted_reconciler.resume().summary_rows
    assert (summary.auto_entered, summary.dod_prior) == (1, 3)


def test_run_can_only_be_abandoned_before_writing_to_master(home):
    feed_path = drop(home, "feed.csv", make_feed_csv("900000001 5/1/2021 100"))
    locked_reconciler = make_reconciler(home, LockedMaster)
    with pytest.raises(PermissionError):
        run_delivery(locked_reconciler, feed_path, AS_OF)
    abandoned_run = locked_reconciler.abandon()
    assert (
        locked_reconciler.resume() is None and locked_reconciler.finished_runs() == []
    )
    assert locked_reconciler.ledger.read().isEmpty()

    with pytest.raises(PermissionError):
        run_delivery(locked_reconciler, feed_path, AS_OF)
    make_reconciler(home).master.enter(abandoned_run.work_list.read())
    with pytest.raises(RuntimeError, match="must be finished"):
        locked_reconciler.abandon()


def wait_until(condition):
    deadline = time.monotonic() + 180
    while not condition():
        assert time.monotonic() < deadline
        time.sleep(0.2)


def test_watcher_reprocesses_reset_months_and_corrected_files_once(
    spark, home, monkeypatch
):
    monkeypatch.setattr(deliveries, "_CORRECTION_CHECK_SECONDS", 0.2)
    may_file = "death_audit_202105.csv"
    invalid_file = "death_audit_202106.csv"
    drop(home, f"in/2021/May-21/{may_file}", make_feed_csv("900000001 5/1/2021 100"))
    drop(home, f"{JUNE_FOLDER}/{invalid_file}", "")
    reconciler = make_reconciler(home)
    watcher = FolderWatcher(WatchedFolder(home / "in"), reconciler, clock=lambda: AS_OF)
    query = watcher.start("0.2 seconds")
    try:
        query.processAllAvailable()
        requests_df = create_local_df(
            spark, zip(["5/2021", "05/2021"]), "month_text string"
        )
        reset_months(make_reconciler(home).ledger, requests_df, home)
        query.processAllAvailable()
        assert [os.path.basename(path) for path in watcher.refused()] == [invalid_file]

        corrected_file = drop(
            home, "corrected", make_feed_csv("900000002 5/1/2021 100")
        )
        os.replace(corrected_file.path, f"{home}/{JUNE_FOLDER}/{invalid_file}")
        wait_until(lambda: not watcher.refused())
        query.processAllAvailable()
    finally:
        query.stop()

    assert [run.feeds[0].name for run in reconciler.finished_runs()] == [
        may_file,
        may_file,
        invalid_file,
    ]
    columns = ("filename", "auto_entered", "already_entered", "n_ledger_rows")
    assert collect_sorted(reconciler.counts(), *columns) == [
        (may_file, 1, 1, 1),
        (invalid_file, 1, 0, 1),
    ]


def test_watcher_retries_until_master_is_available(spark, home, monkeypatch):
    monkeypatch.setattr(deliveries, "_CORRECTION_CHECK_SECONDS", 0.2)
    drop(home, f"{JUNE_FOLDER}/death_audit.csv", make_feed_csv("900000001 5/1/2021 90"))
    drop(home, f"{JUNE_FOLDER}/death_audit_faulty.csv", "SS,LN\n")
    records(spark).write.parquet(f"{home}/unmounted")
    reconciler = Reconciler(home, ParquetMasterTable(home / "master", home / "persons"))
    watcher = FolderWatcher(WatchedFolder(home / "in"), reconciler)
    query = watcher.start("0.2 seconds")
    try:
        wait_until(lambda: len(watcher.refused()) == 2)
        (home / "unmounted").move_to(home / "persons")
        wait_until(lambda: len(watcher.refused()) == 1)
    finally:
        query.stop()
    assert collect_sorted(reconciler.ledger.read()) == [("death_audit.csv",)]
    failures_by_step = Counter(
        notice.step for notice in reconciler.failures.read().collect()
    )
    assert failures_by_step["read_feed"] == 1 and failures_by_step["read_master"] >= 1
