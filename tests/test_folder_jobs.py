"""Watched folder jobs: processing order, rejected deliveries, crash recovery and replays."""

import os

import pytest

from feedrecon.jobs.folder import (
    replay_month,
    reset_months,
    run_delivery,
    reconcile_month,
)
from feedrecon.jobs.reconciler import Reconciler
from feedrecon.sources.ledger_store import Ledger
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.report_store import ReportStore
from feedrecon.sources.tables import create_local_df
from feedrecon.sources.versions import CommitLog
from feedrecon.sources.watched_folder import WatchedFolder
from tests.comparison import collect_sorted
from tests.scenario import AS_OF, drop, make_feed_csv, records

UNKNOWN = "8 5/1/2021 100"

# Listed in arrival order, which differs from filename order.
JUNE_DELIVERIES = {
    "death_audit_c.csv": make_feed_csv(
        "900000001 5/1/2021 100", "900000002 5/2/2021 90", UNKNOWN
    ),
    "death_audit_a.csv": make_feed_csv(
        "900000001 5/9/2021 70", "900000002 5/3/2021 100", UNKNOWN
    ),
    "death_audit_b.csv": make_feed_csv(),
}

# filename, auto_entered, already_entered, not_entered, failed, n_reports, n_ledger_rows
EXPECTED_JUNE_STATUS = [
    ("death_audit_a.csv", 1, 1, 0, 1, 1, 1),
    ("death_audit_b.csv", 0, 0, 0, 0, 0, 1),
    ("death_audit_c.csv", 1, 0, 1, 1, 1, 1),
]


@pytest.fixture
def folder(home):
    for mtime, (name, text) in enumerate(JUNE_DELIVERIES.items(), start=1):
        os.utime(drop(home / "in", f"2021/Jun-21/{name}", text).path, (mtime, mtime))
    return WatchedFolder(home / "in")


def make_reconciler(home):
    return Reconciler(home, ParquetMasterTable(home / "master", records(home.spark)))


def test_batch_run_matches_sequential_runs(home, folder):
    batch = make_reconciler(home / "together")
    sequential = make_reconciler(home / "apart")
    reconcile_month(folder, batch, AS_OF)
    for name in ("death_audit_c.csv", "death_audit_a.csv"):
        run_delivery(sequential, folder.root / "2021/Jun-21" / name, AS_OF)
        expected = sequential.reports.read(AS_OF, name).sections
        for section, df in batch.reports.read(AS_OF, name).sections.items():
            assert collect_sorted(df) == collect_sorted(expected[section])
    assert collect_sorted(batch.master.read()) == collect_sorted(
        sequential.master.read()
    )
    assert collect_sorted(batch.status()) == EXPECTED_JUNE_STATUS
    assert batch.reports.read_latest(AS_OF).feed == "death_audit_a.csv"
    assert reconcile_month(folder, batch, AS_OF).runs == []


class SimulatedCrash(Exception):
    pass


@pytest.mark.parametrize(
    ("owner", "step", "completes"),
    [
        (ParquetMasterTable, "enter", False),
        (ParquetMasterTable, "enter", True),
        (ReportStore, "publish", True),
        (Ledger, "record", True),
    ],
)
def test_crash_recovery_reaches_same_final_state(
    home, folder, monkeypatch, owner, step, completes
):
    original = getattr(owner, step)

    def crashing_step(*args):
        if completes:
            original(*args)
        raise SimulatedCrash

    with monkeypatch.context() as patch, pytest.raises(SimulatedCrash):
        patch.setattr(owner, step, crashing_step)
        reconcile_month(folder, make_reconciler(home), AS_OF)

    restarted = make_reconciler(home)
    assert restarted.finished_runs() == []
    assert restarted.ledger.read().isEmpty() == (owner is not Ledger)
    assert (
        len(reconcile_month(WatchedFolder(home / "gone"), restarted, AS_OF).runs) == 1
    )
    assert collect_sorted(restarted.status()) == EXPECTED_JUNE_STATUS
    assert CommitLog(home / "master").numbers() == [1]


def test_rejected_and_held_deliveries_do_not_block_others(home, folder):
    drop(folder.root, "2021/Jun-21/death_audit_d.csv", "SS,LN\n1,Made\n")
    reconciler = make_reconciler(home)
    result = reconcile_month(
        folder,
        reconciler,
        AS_OF,
        screen=lambda reports, *_: "empty" if reports.isEmpty() else None,
    )
    assert [rejection.reason[:15] for rejection in result.refused] == [
        "empty",
        "missing columns",
    ]
    assert collect_sorted(reconciler.ledger.read()) == [
        ("death_audit_a.csv",),
        ("death_audit_c.csv",),
    ]


def test_replay_backfills_missed_records_without_overwriting(spark, home, folder):
    may_file = "death_audit_20210503.csv"
    late_file = "death_audit_late.csv"
    drop(
        folder.root,
        f"2021/May-21/{may_file}",
        make_feed_csv("1234 5/1/2021 100", "900000007 5/1/2021 100"),
    )
    drop(
        folder.root, f"2021/May-21/{late_file}", make_feed_csv("900000005 5/1/2021 100")
    )
    filenames = create_local_df(
        spark,
        zip([may_file, may_file, late_file, "gone_202105.csv"]),
        "filename string",
    )
    master = ParquetMasterTable(home / "master", records(spark))
    reconciler = Reconciler(home, master, Ledger(home / "ledger", filenames))

    with pytest.raises(ValueError, match="MM/YYYY"):
        replay_month(folder, reconciler, "%/2021", AS_OF)
    assert reconciler.ledger.read().count() == 4

    replay_month(folder, reconciler, "5/2021", AS_OF)
    assert collect_sorted(reconciler.status()) == [(may_file, 1, 1, 0, 0, 1, 1)]
    assert collect_sorted(reconciler.ledger.read()) == [(may_file,), (late_file,)]
    assert collect_sorted(master.read().exceptAll(records(spark)), "rec_no") == [(3,)]


def test_reset_months_returns_invalid_requests(spark, home):
    filenames = create_local_df(
        spark, zip(["a_202105.csv", "a_202106.csv"]), "filename string"
    )
    requests = create_local_df(
        spark, zip(["5/2021", "%/2021", "13/2021"]), "month_text string"
    )
    ledger = Ledger(home / "ledger", filenames)
    assert collect_sorted(reset_months(ledger, requests, home)) == [
        ("%/2021",),
        ("13/2021",),
    ]
    assert collect_sorted(ledger.read()) == [("a_202106.csv",)]
