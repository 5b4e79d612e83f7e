"""Tests for reading and writing CSV feed files. Malformed lines are synthetic."""

import gzip
from datetime import datetime
from pathlib import Path

import pytest
from pyspark.sql import functions as F

from feedrecon.jobs.intake import ingest_files, preview_files, quarantine_reports
from feedrecon.plans.feed import FEED_COLUMNS, select_best_per_key, get_keyed_reports
from feedrecon.sources.feed_csv import CleanFeedStore, RefusedFile, read_feed
from feedrecon.sources.raw_csv import parse_file_layouts, read_headers, read_lines
from feedrecon.sources.tables import read_table
from feedrecon.sources.watched_folder import WatchedFolder
from tests.comparison import collect_sorted
from tests.scenario import (
    AS_OF,
    EXPECTED_OUTCOMES,
    FEED,
    HEADER,
    drop,
    make_feed_csv,
    records,
)

BOM = "\N{BYTE ORDER MARK}"


def test_resolves_columns_by_name_and_preserves_raw_values(home):
    text = (
        f"{BOM}Q_FACTOR,,ss,SRC,F_DOD,G,DB,FN,LN,SS,SS\r\n"
        '100,0,x,"",5/1/2021,F,, Ann ,"O""Hare, Jr",007,later\r\n'
    )
    reports_df = read_feed(drop(home, "feed [1].csv", text))
    assert collect_sorted(reports_df, *FEED_COLUMNS) == [
        ("007", 'O"Hare, Jr', " Ann ", None, "F", "5/1/2021", None, "100")
    ]


@pytest.mark.parametrize(
    ("name", "text", "reason"),
    [
        ("a.csv", "ss,LN,FN,DB,G,DOD,SRC,Q_FACTOR\n", "missing columns SS,F_DOD"),
        ("a.csv", "", "missing columns SS,LN"),
        ("_a.csv", HEADER, "Spark skips"),
    ],
)
def test_rejects_unreadable_files(home, name, text, reason):
    with pytest.raises(RefusedFile, match=reason):
        read_feed(drop(home, name, text))


def test_resolves_columns_from_gzip_file_header(home):
    Path(home.path, "a.csv.gz").write_bytes(
        gzip.compress(make_feed_csv("1 5/1/2021 90").encode())
    )
    assert collect_sorted(read_feed(home / "a.csv.gz"), "ss", "q_factor") == [
        ("1", "90")
    ]


def test_multiline_option_allows_embedded_newlines(home):
    feed_path = drop(home, "a.csv", f'{HEADER}\n1,"two\nlines",,,,,,90\n{HEADER}\n')
    assert collect_sorted(read_feed(feed_path, multiline=True), "ln") == [
        ("two\nlines",)
    ]


def test_reassembles_multiline_values_across_splits(home, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "500",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    lines = (
        f'{n},"a\r\n\n""b""\nc","d\ne",,,,,9\r\n{n},plain,,,,,,9\r\n' for n in range(60)
    )
    reports_df = read_feed(
        drop(home, "a.csv", f"{HEADER}\r\n{''.join(lines)}"), multiline=True
    )
    values = [
        row[1:] for row in collect_sorted(reports_df, "row_id", "ln", "fn", "q_factor")
    ]
    assert values == [('a\r\n\n"b"\nc', "d\ne", "9"), ("plain", None, "9")] * 60


@pytest.mark.parametrize("last_line", ["3,sound,,,,,,", '3,"open too,,,,,,'])
def test_multiline_mode_rejects_file_with_unclosed_quote(home, last_line):
    feed_path = drop(
        home, "a.csv", f'{HEADER}\n1,"open,,,,,,\n2,sound,,,,,,\n{last_line}\n'
    )
    with pytest.raises(RefusedFile, match="quote is left open"):
        read_feed(feed_path, multiline=True)


def test_keeps_header_like_row_with_numeric_row_id(home):
    feed_path = drop(home, "a.csv", f"ROW_ID,{HEADER}\n7,{HEADER}\nROW_ID,{HEADER}\n")
    assert collect_sorted(read_feed(feed_path, multiline=True), "row_id", "ss") == [
        (7, "SS")
    ]


def test_row_ids_preserve_file_order_across_splits(home, configure):
    configure(
        {
            "spark.sql.files.maxPartitionBytes": "3000",
            "spark.sql.files.openCostInBytes": "1",
        }
    )
    reports_df = read_feed(
        drop(home, "a.csv", make_feed_csv(*(f"{n} 5/1/2021 90" for n in range(900))))
    )
    assert reports_df.select(F.spark_partition_id()).distinct().count() > 5
    assert [int(ss) for _, ss in collect_sorted(reports_df, "row_id", "ss")] == list(
        range(900)
    )


def test_part_files_are_ordered_by_row_id_or_name_and_require_matching_headers(home):
    drop(home, "plain/part-0.csv", make_feed_csv("2 5/1/2021 90"))
    drop(home, "plain/part-1.csv", make_feed_csv("3 5/1/2021 90", "1 5/1/2021 90"))
    assert [
        ss for _, ss in collect_sorted(read_feed(home / "plain"), "row_id", "ss")
    ] == ["2", "3", "1"]
    drop(home, "parts/part-0.csv", f"ROW_ID,{HEADER}\n8,1,,,,,,,\n")
    drop(home, "parts/part-1.csv", f"ROW_ID,{HEADER}\n3,2,,,,,,,\n")
    assert collect_sorted(read_feed(home / "parts"), "row_id", "ss") == [
        (3, "2"),
        (8, "1"),
    ]
    drop(home, "parts/part-2.csv", f"{HEADER},ROW_ID\n3,,,,,,,,9\n")
    with pytest.raises(RefusedFile, match="different headers"):
        read_feed(home / "parts")


def test_read_month_loads_only_matching_feed_files(home):
    for index, name in enumerate(
        [
            "2021/Jun-21/death_audit_1.csv",
            "2021/Jun-21/east_death_audit (2).csv",
            "2021/Jun-21/death_audit_1.csv.bak",
            "2021/Jun-21/DEATH_AUDIT_3.CSV",
            "2021/May-21/death_audit_4.csv",
        ]
    ):
        drop(home, name, make_feed_csv(f"{index} 5/1/2021 90"))
    folder = WatchedFolder(home)
    assert collect_sorted(folder.read_month(AS_OF), "ss", "filename") == [
        ("0", "death_audit_1.csv"),
        ("1", "east_death_audit (2).csv"),
    ]
    assert (
        folder.read_month(datetime(2021, 7, 1)).dtypes
        == folder.read_month(AS_OF).dtypes
    )
    drop(home, "2021/Jun-21/death_audit_5.csv", "SS,LN\n")
    with pytest.raises(RefusedFile):
        folder.read_month(AS_OF)


@pytest.mark.usefixtures("as_if_large")
def test_feed_cleaning_writes_sorted_output_and_is_idempotent(home):
    def clean_feed(feed_path, folder):
        store = CleanFeedStore(folder, "feed")
        store.write(
            select_best_per_key(get_keyed_reports(read_feed(feed_path))).withColumn(
                "feed", F.lit("one")
            )
        )
        return store.read(), folder.find("*/feed=one")[0].location

    cleaned_df, output_path = clean_feed(drop(home, "a.csv", FEED), home / "once")
    part_files = sorted(Path(output_path.path.removeprefix("file:")).glob("part-*"))
    written_keys = [
        line.split(",")[1]
        for part in part_files
        for line in part.read_text().splitlines()[1:]
    ]
    assert len(part_files) > 1
    assert list(enumerate(written_keys, start=1)) == collect_sorted(
        cleaned_df, "position", "ss"
    )
    assert written_keys[:3] == ["900000001", "900000002", "000001234"]
    assert written_keys[-4:] == ["900000005", "900000014", "900000007", "900000011"]
    assert collect_sorted(clean_feed(output_path, home / "twice")[0]) == collect_sorted(
        cleaned_df
    )


def test_ingest_rejects_invalid_files_and_quarantines_malformed_lines(home):
    long_name = 'x"' * 50_000
    escaped_name = long_name.replace('"', '""')
    malformed_lines = ['2,"open,,,,,,', "3,short", '4,in"side,,,,,,']
    lines = [f"{BOM}{HEADER}", "1,A,,,,5/1/2021,,100", "", HEADER, *malformed_lines]
    drop(home, "in/a +1%.csv", "\r\n".join([*lines, f',"{escaped_name}",,,,?,,?']))
    drop(home, "in/b.csv/part-0", "Q_FACTOR,SRC,F_DOD,G,DB,FN,LN,SS\n90,,,,,,B,5\n")
    drop(home, "in/b.csv/part-1", "80,,,,,,C,6\n")
    drop(home, "in/c.csv", "SS,LN,FN,DB,G,SRC\n7,,,,,\n")
    drop(home, "in/d.csv", "")
    result = ingest_files(home / "in", home / "out")
    assert collect_sorted(result.feed, "filename", "ss", "ln", "f_dod", "q_factor") == [
        ("a +1%.csv", None, long_name, None, None),
        ("a +1%.csv", "000000001", "A", datetime(2021, 5, 1), 100.0),
        ("b.csv", "000000005", "B", None, 90.0),
        ("b.csv", "000000006", "C", None, 80.0),
    ]
    assert collect_sorted(result.quarantine) == [
        ("a +1%.csv", line) for line in malformed_lines
    ]
    assert collect_sorted(result.refused) == [
        ("c.csv", "F_DOD,Q_FACTOR"),
        ("d.csv", HEADER),
    ]


def test_preview_evaluates_files_independently(spark, home):
    drop(home, "a.csv", FEED)
    drop(home, "b.csv", FEED)
    outcomes = [outcome for _, outcome in EXPECTED_OUTCOMES]
    layouts = parse_file_layouts(read_headers(home))
    assert collect_sorted(
        preview_files(read_lines(home), layouts, records(spark), AS_OF)
    ) == [
        (name, outcome, outcomes.count(outcome))
        for name in ("a.csv", "b.csv")
        for outcome in sorted(set(outcomes))
    ]


def test_every_report_is_valid_or_quarantined(spark, home, odd_folder):
    reports_df = read_table(spark, odd_folder, "audit_rows")
    valid_df, quarantined_df = quarantine_reports(reports_df, home, AS_OF)
    assert (
        not valid_df.isEmpty()
        and quarantined_df.filter(F.size("reasons") == 0).isEmpty()
    )
    assert collect_sorted(
        valid_df.union(quarantined_df.drop("reasons"))
    ) == collect_sorted(reports_df)
