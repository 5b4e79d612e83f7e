"""Queries for each reconciliation step, treating all of ``audit_rows`` as a single feed."""

from datetime import datetime, timedelta

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from feedrecon.functions.periods import as_timestamp_ntz
from feedrecon.jobs.entry import enter_eligible, refresh_and_enter, write_eligible
from feedrecon.jobs.reconciler import Reconciler
from feedrecon.jobs.retention import Retention, clean_up
from feedrecon.jobs.run import Feed, Run
from feedrecon.plans import feed, reconcile, report
from feedrecon.plans.deliveries import (
    deliveries,
    get_reports_for_files,
    waiting,
    with_arrival_order,
)
from feedrecon.plans.master import apply_entries
from feedrecon.rules import AUTO_ENTERED, DEFAULT_RULES, FAILED, REPORTED_OUTCOMES
from feedrecon.sources.feed_csv import CleanFeedStore
from feedrecon.sources.ledger_store import Ledger
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.storage import Location, ScratchDirectory, materialize
from feedrecon.sources.tables import (
    EXTRACT_TIME,
    create_local_df,
    read_table,
    read_tables,
)
from feedrecon.sources.versions import SnapshotTable


def _read_feed_and_master(spark: SparkSession, folder: str) -> list[DataFrame]:
    return read_tables(spark, folder, "audit_rows", "person_records")


def _prepare_scratch_run(
    spark: SparkSession, folder: str
) -> tuple[DataFrame, ParquetMasterTable, Location]:
    """Return the feed, a writable scratch copy of the master, and an output directory."""
    reports, records = _read_feed_and_master(spark, folder)
    output_dir = ScratchDirectory(spark, "entry").folder
    return reports, ParquetMasterTable(output_dir / "master", records), output_dir


def _run_reconciliation(
    spark: SparkSession, folder: str, as_of: datetime
) -> tuple[Reconciler, Run]:
    """Run a full reconciliation in a scratch directory."""
    reports, records = _read_feed_and_master(spark, folder)
    work_dir = ScratchDirectory(spark, "run").folder
    reconciler = Reconciler(work_dir, ParquetMasterTable(work_dir / "master", records))
    feeds = [Feed(DEFAULT_RULES.feed_name, as_of)]
    return reconciler, reconciler.reconcile(reports.withColumn("turn", F.lit(1)), feeds)


def route_feed_rows(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return every report with parsed values and flags for automatic entry and manual review."""
    return feed.with_routing_checks(read_table(spark, folder, "audit_rows"), as_of)


def write_clean_feeds(spark: SparkSession, folder: str) -> DataFrame:
    """Deduplicate each delivery by person, write it as CSV (best score first), and read it back."""
    reports, file_listing = read_tables(spark, folder, "audit_rows", "audit_files")
    store = CleanFeedStore(ScratchDirectory(spark, "clean").folder, "file_id")
    store.write(
        feed.select_best_per_key(
            get_reports_for_files(
                feed.get_keyed_reports(reports), deliveries(file_listing)
            ),
            ["file_id"],
        )
    )
    return store.read().select(
        "file_id", "ss", "position", "row_id", *feed.FEED_COLUMNS[1:], "remark"
    )


def manual_review_queue(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the 'Not Entered' section: reported deaths that need manual review."""
    reports, master = _read_feed_and_master(spark, folder)
    return report.build_review_queue(feed.get_routed_reports(reports, as_of), master)


def already_entered_deaths(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the 'Already Entered' section: recorded deaths, with their master and feed dates."""
    reports, master = _read_feed_and_master(spark, folder)
    return report.build_already_entered_section(
        feed.get_routed_reports(reports, as_of), master
    )


def entry_payload(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the input rows for the death-entry procedure."""
    reports, master = _read_feed_and_master(spark, folder)
    pending = reconcile.exclude_entered(
        feed.get_eligible_reports(reports, as_of), master
    )
    return reconcile.work_list(pending).drop("as_of")


def enter_pending_deaths(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Enter recent deaths with a certain match, write the updated master, and read it back."""
    reports, master, output_dir = _prepare_scratch_run(spark, folder)
    write_eligible(reports, master, output_dir, as_of)
    updated_master = master.read_marked().drop("provenance", "n_writes")
    snapshot = SnapshotTable(ScratchDirectory(spark, "updated").folder).write(
        updated_master
    )
    return snapshot.select(
        "rec_no", "ssn", "died", "entered_date", "inactive_file_date", "changed"
    )


def reconcile_refreshed_master(
    spark: SparkSession,
    folder: str,
    first_run_time: datetime = datetime(2021, 6, 1),
    as_of: datetime = EXTRACT_TIME,
) -> DataFrame:
    """Reconcile against the prior extract, then the current one, and return the master.

    Each run processes the deliveries that arrived before its run time. ``run_no`` identifies the
    run that wrote a record's entry.
    """
    reports, file_listing = read_tables(spark, folder, "audit_rows", "audit_files")
    work_dir = ScratchDirectory(spark, "refresh").folder
    for extract, run_time in (
        ("person_records_prior", first_run_time),
        ("person_records", as_of),
    ):
        delivered_reports = get_reports_for_files(
            reports,
            deliveries(file_listing).filter(
                F.col("arrived_at") < as_timestamp_ntz(run_time)
            ),
        )
        master = refresh_and_enter(
            delivered_reports, read_table(spark, folder, extract), work_dir, run_time
        )
    run_no = F.when(
        F.col("entered_date") == as_timestamp_ntz(first_run_time), 1
    ).otherwise(2)
    records = master.read_marked().withColumn(
        "run_no", F.when(F.col("n_writes") > 0, run_no)
    )
    return records.select("rec_no", "ssn", "died", "entered_date", "run_no")


def auto_entered_deaths(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the 'Auto Entered' section: new entries, with the date read back from the master."""
    outcomes = enter_eligible(*_prepare_scratch_run(spark, folder), as_of)
    return report.build_outcome_section(outcomes, AUTO_ENTERED)


def failed_entries(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Return the 'Auto Enter Failed' section: eligible deaths not in the master after the write."""
    outcomes = enter_eligible(*_prepare_scratch_run(spark, folder), as_of)
    return report.build_outcome_section(outcomes, FAILED)


def audit_death_before_completion(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Apply the feed's entries to the master and return the 'DOD Prior to Completed' section."""
    reports, master = _read_feed_and_master(spark, folder)
    pending = reconcile.exclude_entered(
        feed.get_eligible_reports(reports, as_of), master
    )
    entries = materialize(pending.select("ss", "f_dod", "as_of"))
    return report.dod_prior(apply_entries(master, entries), as_of)


def audit_entered_without_date(spark: SparkSession, folder: str) -> DataFrame:
    """Return the 'Death Mismatches' section: persons marked as entered without a date of death."""
    return report.mismatches(read_table(spark, folder, "person_records"))


def publish_report_bundle(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run a reconciliation, republish its report, and return the rows of the month's latest report.

    The result is empty if nothing was entered automatically.
    """
    reconciler, run = _run_reconciliation(spark, folder, as_of)
    reconciler.publish_again(run)
    latest_report = reconciler.reports.read_latest(as_of)
    if latest_report is None:
        return create_local_df(spark, [], "section string, ss string, rec_no bigint")
    return report.index(latest_report.sections)


def run_summary_notice(
    spark: SparkSession, folder: str, as_of: datetime = EXTRACT_TIME
) -> DataFrame:
    """Run a reconciliation and return its counts and notice (stored with the report, not sent)."""
    _, run = _run_reconciliation(spark, folder, as_of)
    return run.summaries().select(
        *REPORTED_OUTCOMES, report.DOD_PRIOR, "send", "subject", "body"
    )


def maintain_report_archive(
    spark: SparkSession,
    folder: str,
    as_of: datetime = EXTRACT_TIME,
    report_retention: timedelta = timedelta(days=30),
) -> DataFrame:
    """Reconcile unprocessed deliveries, apply retention, and count the remaining report rows.

    Each delivery is processed as of its arrival time. Dated reports expire after
    ``report_retention``, and per-run tables are deleted immediately. Each month's latest report is
    retained at its fixed path.
    """
    table_names = ("audit_rows", "audit_files", "file_ledger", "person_records")
    reports, file_listing, processed_files, records = read_tables(
        spark, folder, *table_names
    )
    work_dir = ScratchDirectory(spark, "archive").folder
    ledger = Ledger(work_dir / "ledger", processed_files)
    reconciler = Reconciler(
        work_dir, ParquetMasterTable(work_dir / "master", records), ledger
    )
    files = with_arrival_order(waiting(file_listing, processed_files))
    if feeds := [
        Feed(file.filename, file.arrived_at) for file in files.orderBy("turn").collect()
    ]:
        reconciler.reconcile(get_reports_for_files(reports, files, "turn"), feeds)
    clean_up(reconciler, as_of, Retention(reports=report_retention, runs=timedelta(0)))
    return reconciler.reports.inventory()
