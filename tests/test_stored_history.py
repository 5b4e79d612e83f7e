"""Test that incremental table loads are idempotent."""

from pathlib import Path

import pytest
from pyspark.sql import functions as F
from feedrecon.jobs.history import BestReports, FeedArchive, rebuild_master
from feedrecon.plans.deliveries import get_delivered_reports, deliveries
from feedrecon.sources.ledger_store import Ledger
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.tables import read_table, read_tables
from feedrecon.sources.versions import CommitLog
from tests.comparison import collect_sorted


@pytest.fixture
def reports(spark, odd_folder):
    return read_table(spark, odd_folder, "audit_rows")


@pytest.fixture
def listing(spark, odd_folder):
    return read_table(spark, odd_folder, "audit_files")


def test_archive_completes_partial_load_without_rewriting_other_partitions(
    home, reports, listing
):
    def get_pre_june_mtimes():
        paths = Path(home.path).glob("archive/arrival_month=*/*")
        return {
            path: path.stat().st_mtime_ns
            for path in paths
            if "=2021-06" not in str(path)
        }

    in_june = F.month("arrived_at") == 6
    archive = FeedArchive(home / "archive")
    archive.load(reports, listing.filter(~in_june))
    original_mtimes = get_pre_june_mtimes()
    archive.load(reports.filter("row_id < 300"), listing.filter(in_june))
    archive.load(reports, listing.filter(in_june))
    assert original_mtimes and get_pre_june_mtimes() == original_mtimes
    assert collect_sorted(archive.read(), "row_id") == collect_sorted(
        get_delivered_reports(reports, listing), "row_id"
    )


def test_best_reports_are_independent_of_merge_order_and_overlap(
    home, reports, listing
):
    full_load = BestReports(home / "once")
    incremental_load = BestReports(home / "steps")
    full_load.merge(reports, listing)
    for predicate in (
        "month(arrived_at) = 6",
        "month(arrived_at) >= 5",
        "true",
        "true",
    ):
        incremental_load.merge(reports, listing.filter(predicate))
    columns = full_load.read().columns
    assert collect_sorted(incremental_load.read(), *columns) == collect_sorted(
        full_load.read()
    )
    assert CommitLog(home / "steps").numbers() == [1, 2, 3]


def test_rebuild_resets_ledger(spark, home, odd_folder, reports, listing):
    snapshot_df, old_ledger_df = read_tables(
        spark, odd_folder, "person_records_prior", "file_ledger"
    )
    master = ParquetMasterTable(home / "master")
    ledger = Ledger(home / "ledger", old_ledger_df)
    rebuild_master(reports, listing, snapshot_df, master, ledger)
    assert master.read().dtypes == snapshot_df.dtypes
    assert collect_sorted(ledger.read()) == collect_sorted(
        deliveries(listing).select("filename").distinct()
    )
