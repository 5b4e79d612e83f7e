"""End-to-end CLI tests, from argument parsing to persisted output."""

import pytest

from feedrecon.cli import SERVICES, main
from feedrecon.sources.ledger_store import Ledger
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.report_store import ReportStore
from feedrecon.sources.tables import read_table
from tests.comparison import get_data_folder, collect_sorted
from tests.scenario import AS_OF, FEED, drop, records


def test_visit_then_reset(spark, home, capsys):
    records(spark).write.parquet(f"{home}/persons")
    drop(home, "in/2021/Jun-21/death_audit_202106.csv", FEED)
    state_args = ["--home", f"{home}/state"]
    ledger = Ledger(home / "state" / "ledger")

    visit_args = [
        "visit",
        f"{home}/in",
        "--master",
        f"{home}/persons",
        "--as-of",
        "2021-06-15",
    ]
    assert main([*visit_args, *state_args, "--max-age-days", "60"]) == 0
    assert (
        ReportStore(home / "state/reports").read_latest(AS_OF).summary["auto_entered"]
        == 3
    )
    visit_output = capsys.readouterr().out
    assert main(["status", *state_args]) == 0
    assert capsys.readouterr().out == visit_output

    assert main(["reset", "6/2021", "--dry-run", *state_args]) == 0
    assert "death_audit_202106.csv" in capsys.readouterr().out
    assert collect_sorted(ledger.read()) == [("death_audit_202106.csv",)]
    assert main(["reset", "6/2021", *state_args]) == 0
    assert ledger.read().isEmpty()


def test_preview_then_watch_and_land(spark, home, capsys):
    records(spark).write.parquet(f"{home}/persons")
    drop(home, "in/2021/Jun-21/death_audit_202106.csv", FEED)
    state_args = ["--home", f"{home}/state"]
    run_args = [*state_args, "--master", f"{home}/persons", "--max-age-days", "36500"]

    assert main(["preview", f"{home}/in/2021/Jun-21", *run_args]) == 0
    assert "auto_entered" in capsys.readouterr().out and not (home / "state").exists()
    layout_args = ["--layout", FEED.splitlines()[0]]
    assert main(["watch", f"{home}/in", "--once", *layout_args, *run_args]) == 0
    assert (
        ParquetMasterTable(home / "state/master")
        .read_marked()
        .filter("changed")
        .count()
        == 7
    )

    assert main(["land", f"{home}/in", "--once", *state_args]) == 1
    assert (
        main(["land", f"{home}/in", "--once", *layout_args, "--home", f"{home}/other"])
        == 0
    )


def test_rebuild_then_merge(home, odd_folder, capsys):
    assert main(["rebuild", odd_folder, "--home", home.path]) == 0
    assert not Ledger(home / "ledger").read().isEmpty()
    merge_args = ["merge", f"{odd_folder}/clerk_entries.parquet", "--home", home.path]
    assert main(merge_args) == main(merge_args) == 0
    rebuild_count, first_merge_count, second_merge_count = map(
        int, capsys.readouterr().out.split()[::3]
    )
    assert rebuild_count > 0 and first_merge_count > 0 and second_merge_count == 0


@pytest.mark.parametrize("service", SERVICES)
def test_each_service_can_be_updated(spark, home, odd_folder, service):
    for table in ("audit_rows", "clerk_entries"):
        read_table(spark, odd_folder, table).write.parquet(f"{home}/in/{table}")
    path_args = ["--home", f"{home}/state", "--output", f"{home}/out"]
    assert main(["update", service, odd_folder, f"{home}/in", *path_args]) == 0
    assert not spark.read.parquet(f"{home}/out").isEmpty()


def test_rejected_file_returns_nonzero_exit_code(spark, home):
    drop(home, "in/good.csv", FEED)
    assert main(["validate", f"{home}/in"]) == 0
    invalid_file = drop(home, "in/bad.csv", "SS,LN\n")
    assert main(["validate", f"{home}/in"]) == 1
    records(spark).write.parquet(f"{home}/persons")
    state_args = ["--home", f"{home}/state", "--master", f"{home}/persons"]
    assert main(["reconcile", invalid_file.path, *state_args]) == 1
    assert main(["reconcile", f"{home}/in/absent.csv", *state_args]) == 1
    assert main(["abandon", *state_args]) == 0
    assert main(["failures", *state_args[:2], "--output", f"{home}/notices"]) == 0
    notices_df = spark.read.parquet(f"{home}/notices")
    assert collect_sorted(notices_df, "notice_no", "filename") == [
        (1, "bad.csv"),
        (2, "absent.csv"),
    ]


def test_settled_deaths_persist_after_refresh(home, odd_folder, capsys):
    state_args = ["--home", home.path]
    refresh_args = [
        "refresh",
        *state_args,
        "--master",
        f"{odd_folder}/person_records.parquet",
    ]
    for is_first_run in (True, False):
        assert main(refresh_args) == main(["settle", odd_folder, *state_args]) == 0
        assert ("written" in capsys.readouterr().out) == is_first_run
    assert main(["expired", *state_args]) == 0


def test_reconcile_requires_master_table(home):
    assert (
        main(
            ["reconcile", drop(home, "feed.csv", FEED).path, "--home", f"{home}/state"]
        )
        == 2
    )
    assert not (home / "state").exists()


def test_query_writes_all_rows(spark, home):
    query_args = [
        "query",
        "ledger_latest_names",
        get_data_folder("sf0.001"),
        "--output",
        f"{home}/out",
    ]
    assert main(query_args) == 0
    assert spark.read.parquet(f"{home}/out").count() == 200


def test_invalid_month_raises_usage_error(capsys):
    with pytest.raises(SystemExit):
        main(["reset", "%/2021", "--home", "unused"])
    assert "MM/YYYY" in capsys.readouterr().err
