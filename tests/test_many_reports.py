"""Multi-delivery runs write each report section once and still produce complete reports."""

import os
from datetime import timedelta
from pathlib import Path

import pytest

from feedrecon.jobs.folder import reconcile_month
from feedrecon.jobs.reconciler import Reconciler
from feedrecon.jobs.retention import Retention, clean_up
from feedrecon.jobs.run import Feed
from feedrecon.sources import report_store
from feedrecon.sources.feed_csv import open_delivery, read_deliveries
from feedrecon.sources.formats import CSV, PARQUET
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.tables import SCHEMAS, create_local_df
from feedrecon.sources.watched_folder import WatchedFolder
from tests.comparison import physical_plan, collect_sorted
from tests.scenario import AS_OF, drop, make_feed_csv, records


def visit(home, master, feeds, report_format=PARQUET):
    for n, text in enumerate(feeds):
        os.utime(
            drop(home / "in", f"2021/Jun-21/death_audit_{n}.csv", text).path, (n, n)
        )
    reconciler = Reconciler(
        home, ParquetMasterTable(home / "master", master), report_format=report_format
    )
    reconcile_month(WatchedFolder(home / "in"), reconciler, AS_OF)
    return reconciler


def content(report):
    sections = {
        name: (df.dtypes, collect_sorted(df)) for name, df in report.sections.items()
    }
    return report.feed, report.summary, sections


def test_batch_run_writes_fewer_tables_than_deliveries(home, stored_tables):
    ssns = [str(900000100 + n) for n in range(40)]
    persons = [(n, ssn, None, None, AS_OF) for n, ssn in enumerate(ssns)]
    master = create_local_df(home.spark, persons, SCHEMAS["person_records_prior"])
    reconciler = visit(
        home, master, [make_feed_csv(f"{ssn} 5/1/2021 100") for ssn in ssns]
    )
    assert len(stored_tables) < len(ssns)
    assert collect_sorted(reconciler.status(), "n_reports") == [(1,)] * len(ssns)

    sections = reconciler.reports.read(AS_OF, "death_audit_2.csv").sections
    assert collect_sorted(sections["auto_entered"], "ss") == [(ssns[2],)]
    assert collect_sorted(sections["dod_prior"]) == list(enumerate(ssns[:3]))
    month_dir = Path(home.path, "reports/2021/Jun-21")
    assert len(list(month_dir.glob("reports-*/notices/*.txt"))) == len(ssns)

    assert clean_up(reconciler, AS_OF + timedelta(days=31), Retention()) == []
    assert reconciler.reports.read(AS_OF, "death_audit_2.csv") is None
    assert not list(month_dir.glob("reports-*"))
    latest_df = home.spark.read.parquet(f"{month_dir}/latest/auto_entered")
    assert latest_df.columns == ["ss", "master_dod", "q_factor"]
    assert collect_sorted(latest_df, "ss") == [(ssns[-1],)]


def test_counts_audited_records_without_exploding_per_delivery(home):
    ssns = [str(900000100 + n) for n in range(5)]
    persons = [(n, ssn, None, None, AS_OF) for n, ssn in enumerate(ssns)]
    master = create_local_df(home.spark, persons, SCHEMAS["person_records_prior"])
    files = [
        drop(home, f"{ssn}.csv", make_feed_csv(f"{ssn} 5/1/2021 100")) for ssn in ssns
    ]
    feeds = [
        Feed(file.name, AS_OF + timedelta(days))
        for file, days in zip(files, [0, 0, 3, 3, 0])
    ]
    reconciler = Reconciler(home, ParquetMasterTable(home / "master", master))
    run = reconciler.reconcile(read_deliveries(list(map(open_delivery, files))), feeds)
    assert [summary.dod_prior for summary in run.summary_rows] == [1, 2, 1, 2, 5]
    assert "explode(sequence(" not in physical_plan(run.summaries())


@pytest.mark.parametrize("report_format", [PARQUET, CSV], ids=lambda fmt: fmt.name)
def test_reports_in_shared_tables_match_separate_reports(
    home, monkeypatch, report_format
):
    feeds = [
        make_feed_csv(
            "900000001 5/1/2021 100", "900000002 5/2/2021 90", "8 5/1/2021 100"
        ),
        make_feed_csv("900000005 5/1/2021 90"),
        make_feed_csv("900000001 5/9/2021 70", "900000002 5/3/2021 100"),
    ]
    reconciler = visit(home, records(home.spark), feeds, report_format)

    def read_published_reports():
        dated_reports = (
            reconciler.reports.read(AS_OF, f"death_audit_{n}.csv")
            for n in range(len(feeds))
        )
        return [
            report and content(report)
            for report in (*dated_reports, reconciler.reports.read_latest(AS_OF))
        ]

    separate_reports = read_published_reports()
    monkeypatch.setattr(report_store, "MAX_SEPARATE_REPORTS", 1)
    reconciler.publish_again(reconciler.finished_runs()[0])
    assert len(list(Path(home.path).glob("reports/*/*/reports-*"))) == 1
    assert read_published_reports() == separate_reports
