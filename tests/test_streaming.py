"""Test streaming services across restarts and batch replays against pure Python references."""

import os
import re
from collections import Counter
from datetime import datetime, time, timedelta
from functools import partial
from itertools import groupby, pairwise

import pytest
from pyspark.errors import StreamingQueryException
from pyspark.sql import functions as F

from feedrecon.functions.fields import PLACEHOLDER_KEY, normalize_source
from feedrecon.functions.periods import as_timestamp_ntz
from feedrecon.jobs.reconciler import Reconciler
from feedrecon.plans.deliveries import get_delivered_reports
from feedrecon.plans.feed import cast_reports, with_route
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.tables import SCHEMAS, create_local_df, read_table, read_tables
from feedrecon.sources.watched_folder import WatchedFolder
from feedrecon.streaming import calls as call_services
from feedrecon.streaming import deliveries as delivery_services
from feedrecon.streaming import reports as report_services
from feedrecon.streaming.calls import EntryAlerts, LatestEntries, ReviewFollowUp
from feedrecon.streaming.deliveries import DeliveryLanding, FolderWatcher
from feedrecon.streaming.reports import (
    DateRevisions,
    ReviewCaseQueue,
    WeeklyRouteCounts,
)
from feedrecon.streaming.service import read_table_stream, start
from tests.comparison import physical_plan, collect_sorted
from tests.scenario import AS_OF, drop, make_feed_csv, records

BATCH_BOUNDARIES = (
    datetime(2000, 1, 1),
    datetime(2021, 4, 1),
    datetime(2021, 6, 5),
    datetime.max,
)


@pytest.fixture
def run(monkeypatch):
    """Return a function that runs a service to completion.

    With ``crash``, the service first fails after processing a batch but before committing it.
    """

    def start_failing_query(stream, on_batch, *args):
        def process_then_fail(batch_df, batch_id):
            on_batch(batch_df, batch_id)
            raise RuntimeError("crash before the batch is confirmed")

        return start(stream, process_then_fail, *args)

    def run_service(start_service, crash=False):
        if crash:
            with monkeypatch.context() as patch:
                for module in (call_services, delivery_services, report_services):
                    patch.setattr(module, "start", start_failing_query)
                with pytest.raises(
                    StreamingQueryException, match="before the batch is confirmed"
                ):
                    start_service().awaitTermination()
        start_service().awaitTermination()

    return run_service


@pytest.fixture
def table(spark, odd_folder):
    """Return a factory for loaders that re-read the named table on each call."""
    return lambda name: partial(read_table, spark, odd_folder, name)


@pytest.fixture
def feed_in_waves(home, table, run):
    """Return a function that runs a service once per batch of the named tables.

    The second batch simulates a crash and restart.
    """
    arrivals_df = table("audit_files")().select("file_id", "arrived_at")
    sources = {
        "audit_rows": (
            table("audit_rows")().join(arrivals_df, "file_id"),
            F.col("arrived_at"),
        ),
        "clerk_entries": (table("clerk_entries")(), F.col("received_at")),
    }

    def run_batches(service, *table_names):
        for batch_id, (start_time, end_time) in enumerate(pairwise(BATCH_BOUNDARIES)):
            for name in table_names:
                source_df, arrival_col = sources[name]
                # Calls are redelivered in every subsequent batch.
                start_filter = (
                    arrival_col >= as_timestamp_ntz(start_time)
                    if name == "audit_rows"
                    else F.lit(True)
                )
                batch_df = source_df.filter(
                    start_filter & (arrival_col < as_timestamp_ntz(end_time))
                )
                batch_df.write.parquet((home / name / f"wave-{batch_id}").path)
            streams = [read_table_stream(home / name, name) for name in table_names]
            run(partial(service.start, *streams), crash=batch_id == 1)
        return service

    return run_batches


@pytest.fixture(scope="module")
def reports(spark, odd_folder):
    """Return all delivered reports, cast and routed, ordered by arrival, then descending score."""
    typed_df = cast_reports(
        get_delivered_reports(
            *read_tables(spark, odd_folder, "audit_rows", "audit_files")
        )
    )
    routed_df = with_route(typed_df, F.col("arrived_at")).withColumn(
        "source", normalize_source("src")
    )
    return routed_df.orderBy(
        "arrived_at", "file_id", F.desc("q_factor"), "row_id"
    ).collect()


@pytest.fixture(scope="module")
def best_reports(reports):
    best_by_key = {}
    for report in reports:
        best_by_key.setdefault((report.file_id, report.ss), report)
    return [report for report in best_by_key.values() if report.ss]


@pytest.fixture(scope="module")
def calls(spark, odd_folder):
    """Return distinct calls with a non-null SSN, ordered by SSN and call time."""
    calls_df = (
        read_table(spark, odd_folder, "clerk_entries").dropna(subset="ssn").distinct()
    )
    return calls_df.orderBy("ssn", "called_at", "entry_id").collect()


def test_weekly_route_counts(home, table, feed_in_waves, reports):
    service = feed_in_waves(WeeklyRouteCounts(home, table("audit_files")), "audit_rows")
    expected = Counter(
        (
            datetime.combine(report.arrived_at, time())
            - timedelta(report.arrived_at.weekday()),
            report.source,
            report.route if report.ss else "rejected",
        )
        for report in reports
    )
    assert collect_sorted(service.read()) == sorted(
        (*key, count) for key, count in expected.items()
    )


def test_each_person_is_queued_once(home, table, feed_in_waves, best_reports):
    queue = ReviewCaseQueue(home, table("audit_files"), table("person_records"))
    excluded_ssns = {
        record.ssn
        for record in table("person_records")().collect()
        if record.entered_date
    }
    expected = []
    for report in best_reports:
        if report.route == "review" and report.ss not in excluded_ssns:
            excluded_ssns.add(report.ss)
            expected.append((report.ss, report.file_id, report.row_id))
    queued_df = feed_in_waves(queue, "audit_rows").read()
    assert (
        collect_sorted(queued_df, "ss", "file_id", "row_id") == sorted(expected) != []
    )


def test_date_revisions(home, table, feed_in_waves, best_reports):
    latest_by_ssn, expected = {}, []
    for report in best_reports:
        if report.f_dod and report.ss != PLACEHOLDER_KEY:
            previous = latest_by_ssn.get(report.ss, report)
            death_dates = previous.f_dod.date(), report.f_dod.date()
            if death_dates[0] != death_dates[1]:
                expected.append(
                    (report.ss, report.file_id, previous.file_id, *death_dates)
                )
            latest_by_ssn[report.ss] = report
    service = feed_in_waves(DateRevisions(home, table("audit_files")), "audit_rows")
    assert collect_sorted(service.read()) == sorted(expected) != []


def test_latest_entries(home, feed_in_waves, calls):
    expected = []
    for ssn, group in groupby(calls, lambda call: call.ssn):
        *earlier, latest = group
        expected.append(
            (ssn, latest.entry_id, latest.called_at, latest.died, len(earlier) + 1)
        )
    assert (
        collect_sorted(feed_in_waves(LatestEntries(home), "clerk_entries").read())
        == expected
    )


def test_entry_alerts(home, table, feed_in_waves, calls):
    expected = [
        (
            call.entry_id,
            record.rec_no,
            call.ssn,
            "before_completion" if call.died else "no_date",
        )
        for record in table("person_records")().collect()
        for call in calls
        if call.ssn == record.ssn
        if not call.died or call.died < (record.inactive_file_date or datetime.min)
    ]
    service = feed_in_waves(EntryAlerts(home, table("person_records")), "clerk_entries")
    assert collect_sorted(service.read()) == sorted(expected) != []


def test_call_matcher_handles_late_arriving_calls(
    home, table, feed_in_waves, reports, calls
):
    expected = []
    for report in reports:
        if report.ss not in (None, PLACEHOLDER_KEY) and report.q_factor != 100:
            deadline = report.arrived_at + timedelta(days=14)
            matches = (
                (call.entry_id, "answered")
                for call in calls
                if call.ssn == report.ss
                and report.arrived_at <= call.called_at <= deadline
            )
            no_match = (None, "overdue" if deadline < AS_OF else "waiting")
            expected.append((report.row_id, report.ss, *next(matches, no_match)))
    service = ReviewFollowUp(home, table("audit_files"))
    feed_in_waves(service, "audit_rows", "clerk_entries")
    assert collect_sorted(service.read(AS_OF)) == sorted(expected)
    assert {row[-1] for row in expected} == {"answered", "overdue", "waiting"}


def append_to_stream(home, table_name, *rows):
    """Append rows, padding missing trailing columns with nulls, and return the table's stream."""
    n_columns = SCHEMAS[table_name].count(",") + 1
    padded_rows = [(*row, *[None] * (n_columns - len(row))) for row in rows]
    create_local_df(home.spark, padded_rows, SCHEMAS[table_name]).write.parquet(
        f"{home}/{table_name}", "append"
    )
    return read_table_stream(home / table_name, table_name)


def three_files(spark):
    rows = [(n, "2021/Jun-21", f"death_audit_{n}.csv", AS_OF, AS_OF) for n in range(3)]
    return create_local_df(spark, rows, SCHEMAS["audit_files"])


def make_uncertain_report(ssn, file_id):
    return 100 * file_id + ssn, file_id, str(ssn), *[None] * 4, "6/1/2021", None, "90"


def test_call_matcher_processes_only_batch_keys_and_writes_no_duplicates(
    home, stored_tables
):
    service = ReviewFollowUp(home, partial(three_files, home.spark))
    report_stream = append_to_stream(
        home, "audit_rows", *(make_uncertain_report(n, 0) for n in range(20))
    )
    call_stream = append_to_stream(
        home, "clerk_entries", *((n, f"{n:09d}", None, AS_OF) for n in range(20))
    )
    service.start(report_stream, call_stream).awaitTermination()
    duplicate_call = (3, "000000003", None, AS_OF)
    call_stream = append_to_stream(
        home, "clerk_entries", (99, "unrelated", None, AS_OF), duplicate_call
    )
    stored_tables.clear()
    service.start(report_stream, call_stream).awaitTermination()

    (events_df,) = (df for df in stored_tables if "_slice" in df.columns)
    assert collect_sorted(events_df, "ss") == [
        ("000000003",),
        ("000000003",),
        ("unrelated",),
    ]
    assert home.spark.read.parquet(f"{home}/answers/data-*").count() == 20


@pytest.mark.usefixtures("as_if_large")
@pytest.mark.parametrize("service_type", [ReviewCaseQueue, DateRevisions])
def test_master_and_state_are_filtered_to_batch_keys_before_shuffle(
    spark, home, stored_tables, service_type
):
    records(spark).write.parquet(f"{home}/persons")
    master_loaders = [partial(spark.read.parquet, f"{home}/persons")] * (
        service_type is ReviewCaseQueue
    )
    service = service_type(home, partial(three_files, spark), *master_loaders)
    for file_id in range(3):
        report_stream = append_to_stream(
            home, "audit_rows", make_uncertain_report(file_id, file_id)
        )
        stored_tables.clear()
        service.start(report_stream).awaitTermination()

    plans = "".join(map(physical_plan, stored_tables))
    scans = re.findall(
        r"(?s)Exchange((?:(?!Exchange).)*?)FileScan parquet (\[.*?\])", plans
    )
    filtered_scans = [columns for subplan, columns in scans if "LeftSemi" in subplan]
    assert len(filtered_scans) == 1 + len(master_loaders)
    assert all(
        columns in filtered_scans
        for _, columns in scans
        if re.search("ssn#|_batch#", columns)
    )


def test_each_delivery_is_ingested_exactly_once(home, run):
    ingestion = DeliveryLanding(WatchedFolder(home / "in"), home / "landing")
    drop(
        home,
        "in/2021/May-21/death_audit_1.csv",
        make_feed_csv("1 5/1/2021 90", "1 5/1/2021 90"),
    )
    drop(home, "in/2021/May-21/death_audit[2].csv", make_feed_csv("2 junk 100"))
    drop(home, "in/2021/May-21/death_audit_empty.csv", make_feed_csv())
    drop(home, "in/2021/May-21/other.csv", make_feed_csv("9 5/1/2021 90"))
    run(ingestion.start, crash=True)

    drop(home, "in/2021/May-21/death_audit_1.csv", make_feed_csv("9 5/1/2021 90"))
    drop(home, "in/2021/Jun-21/death_audit_empty.csv", make_feed_csv("9 5/1/2021 90"))
    drop(
        home,
        "in/2021/Jun-21/death_audit_turned.csv",
        "LN,SS,FN,DB,G,F_DOD,SRC,Q_FACTOR\n",
    )
    backdated_file = drop(
        home, "in/2021/Jun-21/death_audit_old.csv", make_feed_csv("3 20210502 80")
    )
    os.utime(backdated_file.path, (1, 1))
    run(ingestion.start)

    assert collect_sorted(ingestion.read().drop("row_id")) == [
        ("death_audit[2].csv", "000000002", None, 100.0),
        *[("death_audit_1.csv", "000000001", datetime(2021, 5, 1), 90.0)] * 2,
        ("death_audit_old.csv", "000000003", datetime(2021, 5, 2), 80.0),
    ]
    assert [os.path.basename(path) for path in ingestion.refused()] == [
        "death_audit_turned.csv"
    ]


@pytest.mark.parametrize("multiline", [False, True])
def test_ingestion_skips_headers_with_byte_order_mark(home, multiline):
    csv_text = "\N{BYTE ORDER MARK}" + make_feed_csv("1 5/1/2021 90").replace(
        "\n", "\r\n"
    )
    drop(home, "in/2021/May-21/death_audit_two_in_one.csv", csv_text * 2)
    ingestion = DeliveryLanding(
        WatchedFolder(home / "in", multiline=multiline), home / "landing"
    )
    ingestion.start().awaitTermination()
    assert (
        collect_sorted(ingestion.read(), "ss", "q_factor") == [("000000001", 90.0)] * 2
    )


class CrashAfterWriteMaster(ParquetMasterTable):
    def enter(self, entries):
        super().enter(entries)
        raise RuntimeError("crash after the write")


def test_watcher_recovers_from_crash_and_processes_new_files(spark, home):
    arrived_at = datetime(2021, 5, 10, 6)
    arrivals_df = create_local_df(
        spark,
        [(1, "2021/May-21", "death_audit_1.csv", arrived_at)],
        "file_id bigint, folder string, filename string, arrived_at timestamp_ntz",
    )
    folder = WatchedFolder(home / "in", lambda: arrivals_df)
    drop(home, "in/2021/May-21/death_audit_1.csv", make_feed_csv("1234 5/20/2020 100"))
    failing_reconciler = Reconciler(
        home, CrashAfterWriteMaster(home / "master", records(spark))
    )
    with pytest.raises(StreamingQueryException, match="crash after the write"):
        FolderWatcher(folder, failing_reconciler).start().awaitTermination()

    reconciler = Reconciler(home, ParquetMasterTable(home / "master"))
    query = FolderWatcher(folder, reconciler, clock=lambda: AS_OF).start("1 second")
    try:
        query.processAllAvailable()
        csv_text = make_feed_csv("1234 5/1/2021 100", "900000001 5/1/2021 100")
        os.rename(
            drop(home, "next", csv_text).path,
            f"{folder.root}/2021/May-21/death_audit_2.csv",
        )
        query.processAllAvailable()
    finally:
        query.stop()

    assert collect_sorted(reconciler.status()) == [
        ("death_audit_1.csv", 1, 0, 0, 0, 1, 1),
        ("death_audit_2.csv", 1, 1, 0, 0, 1, 1),
    ]
    changed_df = reconciler.master.read().exceptAll(records(spark))
    assert collect_sorted(changed_df, "rec_no", "entered_date") == [
        (1, AS_OF),
        (3, arrived_at),
        (17, AS_OF),
    ]


def test_layout_must_include_required_columns(home):
    with pytest.raises(ValueError, match="Q_FACTOR"):
        DeliveryLanding(WatchedFolder(home), home, layout=["SS", "LN"])
