"""Test scratch directories and atomic table writes."""

from pathlib import Path
from types import SimpleNamespace

import pytest
from pyspark.sql import functions as F

from feedrecon.sources.formats import CSV
from feedrecon.sources.ledger_store import Ledger
from feedrecon.sources.storage import ScratchDirectory, materialize, get_checkpoint_root
from feedrecon.sources.tables import create_local_df
from feedrecon.sources.versions import (
    AppendTable,
    ConcurrentModificationError,
    UpsertTable,
    SnapshotTable,
)
from tests.comparison import collect_sorted


def test_scratch_directory_is_under_checkpoint_root_and_deleted_on_exit(spark):
    with ScratchDirectory(spark) as scratch:
        materialized_df = materialize(
            spark.range(5).select(F.rand().alias("x")), scratch
        )
        assert scratch.folder.path.startswith(get_checkpoint_root(spark).path)
        assert all(scratch.folder.name in path for path in materialized_df.inputFiles())
    assert get_checkpoint_root(spark).exists() and not scratch.folder.exists()


def test_cluster_requires_checkpoint_dir():
    context = SimpleNamespace(master="yarn", getCheckpointDir=lambda: None)
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_checkpoint_root(SimpleNamespace(conf={}, sparkContext=context))
    configured_spark = SimpleNamespace(
        conf={"spark.checkpoint.dir": "hdfs:///shared"}, sparkContext=context
    )
    assert get_checkpoint_root(configured_spark).path == "hdfs:///shared"


def test_create_does_not_overwrite_existing_file(home):
    (home / "note").create("first")
    with pytest.raises(FileExistsError):
        (home / "note").create("second")
    assert (home / "note").first_line() == "first"


def test_failed_write_preserves_previous_version(spark, home):
    table = SnapshotTable(home / "odd [name]*")
    assert table.read() is None
    first_version_df = table.write(spark.range(3))
    failing_df = spark.range(8).filter(
        F.assert_true(F.col("id") < 7, "half way").isNull()
    )
    with pytest.raises(Exception, match="half way"):
        table.write(failing_df)
    assert collect_sorted(table.read()) == [(0,), (1,), (2,)]
    table.write(first_version_df.filter("id > 1"))
    assert collect_sorted(table.read()) == [(2,)]
    assert first_version_df.count() == 3


def test_update_does_not_overwrite_concurrent_write(spark, home):
    table = SnapshotTable(home)
    table.write(spark.range(1))

    def read_with_concurrent_write():
        stale_df = table.read()
        SnapshotTable(home).write(spark.range(2))
        return stale_df

    with pytest.raises(ConcurrentModificationError):
        table.update(read_with_concurrent_write)
    assert collect_sorted(table.update(lambda: table.read().filter("id > 0"))) == [(1,)]


def test_csv_round_trip_preserves_special_characters(spark, home):
    texts = [
        " padded ",
        'a "quoted", word',
        "two\nlines",
        "back\\",
        "#hash",
        "007",
        "é😀",
        None,
    ]
    df = create_local_df(spark, enumerate(texts), "id bigint, text string").select(
        "text", "id"
    )
    assert collect_sorted(SnapshotTable(home, CSV).write(df)) == collect_sorted(df)


def test_batch_replay_is_idempotent_and_can_read_prior_state(spark, home):
    log = AppendTable(home / "log", "id bigint")
    state = UpsertTable(home / "state", "key string, id bigint", ["key"])
    assert log.read().isEmpty() and state.read().isEmpty()
    for batch_id, value in [(0, 10), (1, 11), (1, 99)]:
        batch_df = create_local_df(spark, [("a", value)], "key string, id bigint")
        log.append(batch_df, batch_id)
        state.upsert(batch_df, batch_id)
    assert collect_sorted(log.read()) == [(10,), (11,)]
    assert collect_sorted(state.read()) == [("a", 11)]
    assert (
        collect_sorted(log.read(before=1))
        == collect_sorted(state.read(before=1), "id")
        == [(10,)]
    )


def test_upsert_writes_only_batch_rows_until_compaction(spark, home):
    schema = "key string, value int"
    expected = {}
    files_read = []
    for batch_id, keys in [(0, "abc"), (1, "a"), (4, ""), (5, "bd"), (6, "a")]:
        table = UpsertTable(home, schema, ["key"], max_parts=3)
        table.upsert(
            create_local_df(spark, [(key, batch_id) for key in keys], schema), batch_id
        )
        expected |= dict.fromkeys(keys, batch_id)
        assert collect_sorted(table.read()) == sorted(expected.items())
        files_read.append(table.read().inputFiles())
    assert [spark.read.parquet(*files).count() for files in files_read] == [
        3,
        4,
        4,
        4,
        5,
    ]


def test_ledger_skips_write_for_already_recorded_filenames(spark, home):
    ledger = Ledger(home, create_local_df(spark, zip("aa"), "filename string"))
    files_df = create_local_df(spark, zip("abb"), "filename string")
    ledger.record(files_df)
    paths_before = sorted(Path(home.path).rglob("*"))
    ledger.record(files_df)
    assert collect_sorted(ledger.read()) == [("a",), ("a",), ("b",)]
    assert sorted(Path(home.path).rglob("*")) == paths_before
