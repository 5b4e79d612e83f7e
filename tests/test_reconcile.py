"""End-to-end tests from a CSV feed to the master table and report, with hand-computed results."""

from datetime import datetime
from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedrecon.functions.periods import as_timestamp_ntz
from feedrecon.jobs.folder import reconcile_feed, run_delivery
from feedrecon.jobs.reconciler import Reconciler
from feedrecon.plans.master import apply_entries
from feedrecon.rules import Rules
from feedrecon.sources.formats import CSV
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.storage import Location
from tests.comparison import physical_plan, collect_sorted
from tests.scenario import (
    AS_OF,
    EXPECTED_OUTCOMES,
    FEED,
    EXPECTED_WRITTEN_RECORDS,
    drop,
    make_feed_csv,
    records,
)


@pytest.fixture(scope="module")
def done(spark, tmp_path_factory):
    home = Location(spark, tmp_path_factory.mktemp("run"))
    feed = drop(home, "feed.csv", FEED)
    master = ParquetMasterTable(home / "master", records(spark))
    outcomes_df = reconcile_feed(feed, master, home / "out", AS_OF, report_format=CSV)
    reconciler = Reconciler(home / "out", master)
    return SimpleNamespace(
        home=home,
        feed=feed,
        master=master,
        outcomes=outcomes_df,
        run=reconciler.finished_runs()[0],
        report=reconciler.reports.read(AS_OF, "feed.csv"),
        latest=reconciler.reports.read_latest(AS_OF),
    )


def test_each_person_has_the_expected_outcome(done):
    assert collect_sorted(done.outcomes, "ss", "outcome") == EXPECTED_OUTCOMES


def test_updates_only_records_of_pending_persons(spark, done):
    changed_df = done.master.read().exceptAll(records(spark))
    assert done.master.read().count() == records(spark).count()
    assert collect_sorted(changed_df, "rec_no") == EXPECTED_WRITTEN_RECORDS
    assert set(collect_sorted(changed_df, "entered_date")) == {(AS_OF,)}
    assert changed_df.filter("rec_no = 3").first().died == datetime(2021, 5, 4)


def test_input_is_unchanged_and_rows_are_accounted_for(done):
    assert Path(done.feed.path).read_text() == FEED
    assert (
        collect_sorted(done.run.rejected.read(), "filename", "ln")
        == [("feed.csv", "Spruce")] * 2
    )
    assert collect_sorted(done.run.clean_feeds.read(), "ss") == collect_sorted(
        done.outcomes, "ss"
    )
    attempted_df = done.outcomes.filter(F.col("outcome").isin("auto_entered", "failed"))
    assert collect_sorted(done.run.work_list.read(), "ss", "f_dod") == collect_sorted(
        attempted_df, "ss", "f_dod"
    )


def test_report_sections_contain_expected_rows(done):
    sections = done.report.sections
    assert collect_sorted(sections["not_entered"], "ss", "ln", "src") == [
        ("900000005", " Fir ", "S1"),
        ("900000006", "Gum", "S1"),
        ("900000011", "Oak, Jr", "S1"),
        ("900000014", "Yew", "S1"),
    ]
    assert collect_sorted(sections["auto_entered"])[0] == (
        "000001234",
        datetime(2021, 5, 4),
        100.0,
    )
    assert collect_sorted(sections["failed"], "ss") == [("9000000011",), ("900000008",)]
    assert collect_sorted(sections["already_entered"]) == [
        ("900000004", datetime(2021, 4, 29), datetime(2021, 5, 6)),
        ("900000007", datetime(2021, 5, 8), datetime(2021, 5, 8)),
    ]
    assert collect_sorted(sections["dod_prior"]) == [
        (2, "900000002"),
        (14, "900000099"),
    ]
    assert collect_sorted(sections["mismatches"], "ss") == [
        ("900000013",),
        ("900000098",),
    ]


def test_publishes_report_and_notice_to_dated_and_latest_folders(done):
    (notice_path,) = Path(done.home.path, "out/reports/2021/Jun-21/Jun-15").rglob(
        "notice.txt"
    )
    assert notice_path.read_text() == (
        "Death audit 06-15-2021\n\nAutomatically entered: 5\nAlready entered: 2\n"
        "Not entered: 4\nFailed to automatically enter: 2\n"
    )
    assert done.report.summary["dod_prior"] == 2
    assert done.latest.summary == done.report.summary
    latest_dir = Path(done.home.path, "out/reports/2021/Jun-21/latest")
    assert (latest_dir / "notice.txt").read_text() == notice_path.read_text()
    assert "Oak, Jr" in "".join(
        part.read_text() for part in latest_dir.glob("not_entered/*.csv")
    )


def test_rerun_does_not_update_master_or_publish_report(home, done):
    master = ParquetMasterTable(home / "master", done.master.read())
    reconciler = Reconciler(home, master)
    summary = run_delivery(reconciler, done.feed, AS_OF).summaries().first()
    assert (summary.auto_entered, summary.already_entered, summary.send) == (
        0,
        7,
        False,
    )
    assert collect_sorted(master.read()) == collect_sorted(done.master.read())
    assert reconciler.reports.read_latest(AS_OF) is None


def test_republishing_replaces_report(home, done):
    report_store = Reconciler(home, done.master).reports
    for run_id in ("first", "first", "second"):
        report_store.publish([done.report], run_id)
    assert report_store.times_published(AS_OF, "feed.csv") == 2
    assert report_store.read_latest(AS_OF).sections["auto_entered"].count() == 5


def test_always_publish_creates_report_for_empty_feed(spark, home):
    master = ParquetMasterTable(home / "master", records(spark))
    reconciler = Reconciler(home, master, rules=Rules(always_publish=True))
    run_delivery(reconciler, drop(home, "feed.csv", make_feed_csv()), AS_OF)
    sections = reconciler.reports.read_latest(AS_OF).sections
    assert [df.count() for df in sections.values()] == [0, 0, 0, 0, 1, 2]
    assert master.read_marked() is None


@pytest.mark.usefixtures("as_if_large")
def test_small_feed_does_not_shuffle_master(done):
    master_df = done.master.read()
    entries_df = done.run.work_list.read()
    matched_df = done.master.look_up(entries_df)
    assert collect_sorted(matched_df, "rec_no") == EXPECTED_WRITTEN_RECORDS
    for result_df in (matched_df, apply_entries(master_df, entries_df)):
        assert "hashpartitioning" not in physical_plan(result_df)


class WriteDroppingMaster(ParquetMasterTable):
    def enter(self, entries):
        super().enter(entries.filter("ss <> '900000002'"))


def test_applying_work_list_is_idempotent(home, done):
    master = ParquetMasterTable(home, done.master.read())
    master.enter(
        done.run.work_list.read().withColumn(
            "as_of", as_timestamp_ntz(datetime(2022, 1, 1))
        )
    )
    assert master.read_marked().filter("changed").isEmpty()
    assert collect_sorted(master.read()) == collect_sorted(done.master.read())
