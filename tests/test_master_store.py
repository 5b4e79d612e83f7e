"""Master table (base extract plus deltas): write volume, provenance and extract refreshes."""

from datetime import datetime
from feedrecon.jobs.folder import reconcile_feed
from feedrecon.plans.reconcile import work_list
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.tables import SCHEMAS, create_local_df
from tests.comparison import collect_sorted
from tests.scenario import AS_OF, drop, make_feed_csv

DIED = datetime(2021, 5, 1)
EARLIER = datetime(2021, 5, 20)
LATER = datetime(2021, 6, 20)


def extract(home, name, *rows):
    """Write a Parquet extract and return its location. Omitted trailing columns are null."""
    padded_rows = [(*row, *[None] * (5 - len(row))) for row in rows]
    df = create_local_df(home.spark, padded_rows, SCHEMAS["person_records_prior"])
    df.coalesce(1).write.parquet(f"{home}/{name}")
    return home / name


def entries(spark, *ssns):
    schema = "ss string, f_dod timestamp_ntz, as_of timestamp_ntz"
    return work_list(
        create_local_df(spark, [(ssn, DIED, AS_OF) for ssn in ssns], schema)
    )


def test_writes_only_changed_rows_and_compacts_parts(spark, home):
    base_extract = extract(home, "persons", *((n, str(n // 2)) for n in range(1_000)))
    master = ParquetMasterTable(home / "master", base_extract, max_parts=2)
    master.enter(entries(spark, "1", "2", "unknown"))
    assert spark.read.parquet(f"{home}/master/data-*").count() == 4
    for ssn in "345":
        master.enter(entries(spark, ssn, "1"))

    reopened = ParquetMasterTable(home / "master")
    updated_df = reopened.read_marked().dropna(subset="died")
    assert collect_sorted(
        updated_df, "rec_no", "provenance.usr_name", "n_writes", "changed"
    ) == [(n, "AutoScript", 1, n >= 10) for n in range(2, 12)]
    assert reopened.write_log().count() == 10 and len(reopened.superseded()) == 1
    assert len({path.split("/")[-2] for path in reopened.read().inputFiles()}) == 3


def test_extract_refresh_preserves_updates_unless_superseded(spark, home):
    old_extract = extract(
        home, "old", *((n, str(n)) for n in range(1, 5)), (5, "5", DIED, EARLIER)
    )
    ParquetMasterTable(home / "master", old_extract).enter(entries(spark, *"1234"))
    new_extract = extract(
        home, "new", (1, "1"), (2, "2", None, LATER), (3, "33"), (5, "5"), (6, "1")
    )
    expected = [
        (1, "1", DIED, AS_OF),
        (2, "2", None, LATER),
        (3, "33", None, None),
        (5, "5", None, None),
        (6, "1", None, None),
    ]
    for _ in range(2):
        master = ParquetMasterTable(home / "master", new_extract)
        assert collect_sorted(master.read().drop("inactive_file_date")) == expected
        master.take_in()
    copied_df = ParquetMasterTable(home / "master").read()
    assert collect_sorted(copied_df.drop("inactive_file_date")) == expected
    assert all("/master/" in path for path in copied_df.inputFiles())


def test_person_added_between_runs_is_auto_entered_on_next_run(home):
    feed = drop(home, "feed.csv", make_feed_csv("1 5/1/2021 100", "2 5/1/2021 100"))
    persons, outcomes = [(1, "000000001"), (2, "000000002")], []
    for size in (1, 2):
        master = ParquetMasterTable(
            home / "master", extract(home, f"extract{size}", *persons[:size])
        )
        outcomes += collect_sorted(
            reconcile_feed(feed, master, home, AS_OF), "ss", "outcome"
        )
    expected = ["auto_entered", "failed", "already_entered", "auto_entered"]
    assert [outcome for _, outcome in outcomes] == expected
