"""Test the fixed path of the latest report and the ownership rules for retention cleanup."""

from datetime import datetime, timedelta
from pathlib import Path

import pytest

from feedrecon.jobs.folder import run_delivery
from feedrecon.jobs.reconciler import Reconciler
from feedrecon.jobs.retention import Retention, clean_up
from feedrecon.sources import report_store, storage
from feedrecon.sources.master_store import ParquetMasterTable
from tests.comparison import collect_sorted
from tests.scenario import AS_OF, drop, make_feed_csv, records

TEN_DAY_RETENTION = Retention(reports=timedelta(days=10), runs=timedelta(days=10))
RUNS = {
    "old.csv": (datetime(2021, 6, 1), "900000001 5/1/2021 100"),
    "new.csv": (datetime(2021, 6, 14), "900000002 5/1/2021 100"),
}


@pytest.fixture
def reconciler(spark, home):
    return Reconciler(home, ParquetMasterTable(home / "master", records(spark)))


def run(reconciler, filename):
    as_of, feed_row = RUNS[filename]
    run_delivery(
        reconciler, drop(reconciler.home, filename, make_feed_csv(feed_row)), as_of
    )


def latest_entries(home):
    section_df = home.spark.read.parquet(
        f"{home}/reports/2021/Jun-21/latest/auto_entered"
    )
    return collect_sorted(section_df, "ss")


def test_cleanup_deletes_expired_output_of_current_process(
    home, reconciler, monkeypatch
):
    monkeypatch.setattr(report_store, "_PLAIN_COPY_BYTES", 0)
    for filename in RUNS:
        run(reconciler, filename)
    reconciler.master.take_in()
    status_rows = collect_sorted(reconciler.status())
    master_rows = collect_sorted(reconciler.master.read())

    assert (
        clean_up(reconciler, AS_OF, TEN_DAY_RETENTION)
        == clean_up(reconciler, AS_OF, TEN_DAY_RETENTION)
        == []
    )
    copies = set(collect_sorted(reconciler.reports.inventory(), "kind", "filename"))
    assert copies == {("dated", "new.csv"), ("latest", "new.csv")}
    assert (
        latest_entries(home)
        == collect_sorted(reconciler.outcomes(), "ss")
        == [("900000002",)]
    )
    assert [folder.exists() for folder in reconciler.master.superseded()] == [False]
    assert (
        collect_sorted(reconciler.status()),
        collect_sorted(reconciler.master.read()),
    ) == (status_rows, master_rows)
    assert (home / "old.csv").exists()


def test_cleanup_lists_but_keeps_expired_output_of_earlier_process(
    home, reconciler, monkeypatch
):
    run(reconciler, "old.csv")
    monkeypatch.setattr(storage, "_own_folders", {})
    run(reconciler, "new.csv")
    assert latest_entries(home) == [("900000002",)]

    paths_before = sorted(Path(home.path).rglob("*"))
    expired = clean_up(reconciler, AS_OF, TEN_DAY_RETENTION)
    assert [folder.name.split("-")[0] for folder in expired] == [
        "report",
        "latest",
        "run",
    ]
    assert sorted(Path(home.path).rglob("*")) == paths_before
