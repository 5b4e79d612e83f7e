"""Command-line interface. Run ``python -m feedrecon <command> --help`` for details on each job."""

import logging
from argparse import ArgumentError, ArgumentParser, Namespace
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from feedrecon import options
from feedrecon.jobs import folder as jobs
from feedrecon.jobs.entry import merge_clerk_calls, settle_reviews
from feedrecon.jobs.history import rebuild_master
from feedrecon.jobs.intake import ingest_files, preview_files
from feedrecon.jobs.reconciler import Reconciler
from feedrecon.jobs.retention import Retention, clean_up
from feedrecon.models.delivery_norms import DeliveryAnomalyDetector
from feedrecon.options import Options, option
from feedrecon.plans.ledger import get_filenames_to_reset
from feedrecon.queries.catalog import catalog
from feedrecon.session import build_session
from feedrecon.sources.feed_csv import REQUIRED_HEADER, RefusedFile
from feedrecon.sources.formats import FORMATS
from feedrecon.sources.raw_csv import (
    parse_file_layouts,
    read_headers,
    read_lines,
    build_validation_report,
)
from feedrecon.sources.storage import Location
from feedrecon.sources.tables import create_local_df, read_table, read_tables
from feedrecon.streaming.calls import EntryAlerts, LatestEntries, ReviewFollowUp
from feedrecon.streaming.deliveries import DeliveryLanding, FolderWatcher
from feedrecon.streaming.reports import (
    DateRevisions,
    ReviewCaseQueue,
    WeeklyRouteCounts,
)
from feedrecon.streaming.service import read_table_stream

log = logging.getLogger(__name__)

MAX_DISPLAY_ROWS = 50

# Exit codes: success, at least one delivery was rejected, or the job could not start.
EXIT_SUCCESS = 0
EXIT_FILES_REJECTED = 1
EXIT_NOT_STARTED = 2

# Service name -> (service class, static lookup tables, streaming input tables).
SERVICES = {
    "weekly-counts": (WeeklyRouteCounts, ["audit_files"], ["audit_rows"]),
    "review-cases": (
        ReviewCaseQueue,
        ["audit_files", "person_records"],
        ["audit_rows"],
    ),
    "date-revisions": (DateRevisions, ["audit_files"], ["audit_rows"]),
    "latest-entries": (LatestEntries, [], ["clerk_entries"]),
    "entry-alerts": (EntryAlerts, ["person_records"], ["clerk_entries"]),
    "follow-up": (ReviewFollowUp, ["audit_files"], ["audit_rows", "clerk_entries"]),
}

Job = Callable[[SparkSession, Namespace], int]

_COMMANDS: dict[Job, Sequence[Options]] = {}


def command(*command_options: Options) -> Callable[[Job], Job]:
    """Register a function as a subcommand of the same name, using its docstring as help text."""

    def register(job: Job) -> Job:
        _COMMANDS[job] = command_options
        return job

    return register


def _show(df: DataFrame) -> None:
    df.show(MAX_DISPLAY_ROWS, truncate=False)


def _output_result(result: DataFrame, args: Namespace) -> int:
    if args.output:
        FORMATS[args.format].write(result, Location(result.sparkSession, args.output))
    else:
        _show(result)
    return EXIT_SUCCESS


def _report_batch_result(reconciler: Reconciler, result: jobs.Visit) -> int:
    _show(reconciler.status(result.runs).orderBy("filename"))
    return EXIT_FILES_REJECTED if result.refused else EXIT_SUCCESS


def _process_arrivals(
    service: FolderWatcher | DeliveryLanding, trigger_interval: str | None
) -> int:
    service.start(trigger_interval).awaitTermination()
    return EXIT_FILES_REJECTED if service.refused() else EXIT_SUCCESS


def _read_raw_files(
    spark: SparkSession, args: Namespace
) -> tuple[DataFrame, DataFrame]:
    folder = Location(spark, args.folder)
    return read_lines(folder), parse_file_layouts(read_headers(folder))


_CSV_FOLDER = option("folder", help="a folder of CSV files")
_TABLES = option("tables", help="a folder of <table>.parquet")


@command(
    option("feed", help="a CSV file, or a folder of its parts"),
    options.add_multiline,
    options.add_reconciler,
    options.add_as_of,
)
def reconcile(spark: SparkSession, args: Namespace) -> int:
    """Reconcile one CSV feed, even if it is already in the ledger."""
    reconciler = options.build_reconciler(spark, args)
    run = jobs.run_delivery(
        reconciler, Location(spark, args.feed), args.as_of, args.multiline
    )
    return _report_batch_result(reconciler, jobs.Visit([run]))


@command(
    options.add_watched_folder,
    options.add_reconciler,
    options.add_as_of,
    option(
        "--hold-unusual",
        action="store_true",
        help="leave out deliveries unlike earlier ones",
    ),
)
def visit(spark: SparkSession, args: Namespace) -> int:
    """Reconcile the unprocessed deliveries in this month's folder."""
    folder = options.open_watched_folder(spark, args)
    reconciler = options.build_reconciler(spark, args)
    validator = (
        DeliveryAnomalyDetector(reconciler.home / "profiles").objection
        if args.hold_unusual
        else None
    )
    return _report_batch_result(
        reconciler,
        jobs.reconcile_month(folder, reconciler, args.as_of, screen=validator),
    )


@command(
    options.add_watched_folder,
    options.add_stream,
    options.add_reconciler,
    option(
        "--keep-days", type=options.retention_days, help="for its own reports and runs"
    ),
)
def watch(spark: SparkSession, args: Namespace) -> int:
    """Continuously reconcile deliveries as they arrive in any month's folder."""
    folder = options.open_watched_folder(spark, args)
    reconciler = options.build_reconciler(spark, args)
    watcher = FolderWatcher(folder, reconciler, args.layout, retention=args.keep_days)
    return _process_arrivals(watcher, args.every)


@command(
    options.add_watched_folder,
    option("month", type=options.typed_month, help="MM/YYYY"),
    options.add_reconciler,
    options.add_as_of,
)
def replay(spark: SparkSession, args: Namespace) -> int:
    """Remove a month's deliveries from the ledger and reprocess its folder."""
    folder = options.open_watched_folder(spark, args)
    reconciler = options.build_reconciler(spark, args)
    return _report_batch_result(
        reconciler, jobs.replay_month(folder, reconciler, args.month, args.as_of)
    )


@command(
    option("months", nargs="+", type=options.typed_month, help="MM/YYYY"),
    options.add_home,
    options.add_ledger,
    option("--dry-run", action="store_true", help="only list the names"),
)
def reset(spark: SparkSession, args: Namespace) -> int:
    """Clear the given months from the ledger so that visit or watch reprocesses their deliveries."""
    ledger = options.ledger(spark, args)
    requests = create_local_df(
        spark, enumerate(args.months), "request_id bigint, month_text string"
    )
    _show(
        get_filenames_to_reset(ledger.read(), requests)
        .drop("request_id")
        .orderBy("filename")
    )
    if not args.dry_run:
        jobs.reset_months(ledger, requests, Location(spark, args.home))
    return EXIT_SUCCESS


@command(options.add_home, options.add_output)
def status(spark: SparkSession, args: Namespace) -> int:
    """Report the counts for every completed delivery in the home directory."""
    status_df = options.open_stored_reconciler(spark, args).status()
    return _output_result(status_df.orderBy("filename", ascending=False), args)


@command(options.add_home, options.add_output)
def failures(spark: SparkSession, args: Namespace) -> int:
    """List all delivery failure notices, newest first."""
    notices = options.open_stored_reconciler(spark, args).failures.read()
    return _output_result(notices.orderBy("notice_no", ascending=False), args)


@command(options.add_home, options.add_master)
def abandon(spark: SparkSession, args: Namespace) -> int:
    """Abandon an interrupted run that has not updated the master, and requeue its deliveries."""
    run = Reconciler(Location(spark, args.home), options.master(spark, args)).abandon()
    print(f"Abandoned {run.folder.name}" if run else "No run had stopped")
    return EXIT_SUCCESS


@command(
    options.add_home,
    option("--keep-days", type=options.retention_days, default=Retention()),
)
def expired(spark: SparkSession, args: Namespace) -> int:
    """List folders in the home directory that are past retention, for manual deletion."""
    for folder in clean_up(
        options.open_stored_reconciler(spark, args), datetime.now(), args.keep_days
    ):
        print(folder)
    return EXIT_SUCCESS


@command(
    options.add_home,
    option("--master", required=True, help="Parquet table of the extract"),
)
def refresh(spark: SparkSession, args: Namespace) -> int:
    """Load a newer extract into the home directory, preserving deaths already recorded there."""
    options.open_parquet_master(spark, args).take_in()
    return EXIT_SUCCESS


@command(
    _TABLES, options.add_home, options.add_master, options.add_rules, options.add_as_of
)
def settle(spark: SparkSession, args: Namespace) -> int:
    """Update the master with the deaths that clerks confirmed during review."""
    tables = read_tables(spark, args.tables, "audit_rows", "review_verdicts")
    master = options.master(spark, args)
    output = Location(spark, args.home) / "settled"
    cases = settle_reviews(*tables, master, output, args.as_of, options.rules(args))
    _show(cases.groupBy("action").count().orderBy("action"))
    return EXIT_SUCCESS


@command(
    option("calls", help="Parquet table of the clerks' calls"),
    options.add_home,
    option("--master", help="Parquet table of the current extract; it is remembered"),
)
def merge(spark: SparkSession, args: Namespace) -> int:
    """Merge clerk-entered deaths and corrections into the master in the home directory."""
    master = options.open_parquet_master(spark, args)
    merged = merge_clerk_calls(
        spark.read.parquet(args.calls), master, Location(spark, args.home)
    )
    print(f"{merged.dropna(subset='entry_id').count()} records written")
    return EXIT_SUCCESS


@command(_TABLES, options.add_home, options.add_rules)
def rebuild(spark: SparkSession, args: Namespace) -> int:
    """Rebuild the home directory's master and ledger from a prior extract and all later deliveries."""
    tables = read_tables(
        spark, args.tables, "audit_rows", "audit_files", "person_records_prior"
    )
    master = options.open_parquet_master(spark, args, must_exist=False)
    rebuilt = rebuild_master(
        *tables, master, options.ledger(spark, args), options.rules(args)
    )
    print(f"{rebuilt.dropna(subset='file_id').count()} records written")
    return EXIT_SUCCESS


@command(_CSV_FOLDER)
def validate(spark: SparkSession, args: Namespace) -> int:
    """Validate the columns, lines and values of each CSV file in a folder."""
    lines, layouts = _read_raw_files(spark, args)
    _show(build_validation_report(lines, layouts).orderBy("accepted", "filename"))
    return (
        EXIT_SUCCESS
        if layouts.filter("NOT accepted").isEmpty()
        else EXIT_FILES_REJECTED
    )


@command(
    _CSV_FOLDER,
    options.add_home,
    options.add_master,
    options.add_rules,
    options.add_as_of,
)
def preview(spark: SparkSession, args: Namespace) -> int:
    """Dry-run each CSV file in a folder against the master and show the outcome counts."""
    master_df = options.master(spark, args).read()
    outcomes = preview_files(
        *_read_raw_files(spark, args), master_df, args.as_of, options.rules(args)
    )
    _show(outcomes.orderBy("filename", "outcome"))
    return EXIT_SUCCESS


@command(
    _CSV_FOLDER, option("output", help="where the typed table and the quarantine go")
)
def ingest(spark: SparkSession, args: Namespace) -> int:
    """Load a folder of CSV files into one typed table, quarantining invalid files and lines."""
    result = ingest_files(Location(spark, args.folder), Location(spark, args.output))
    print(
        f"{result.feed.count()} reports stored, {result.quarantine.count()} lines quarantined"
    )
    if result.refused.isEmpty():
        return EXIT_SUCCESS
    _show(result.refused)
    return EXIT_FILES_REJECTED


@command(options.add_watched_folder, options.add_stream, options.add_home)
def land(spark: SparkSession, args: Namespace) -> int:
    """Stream incoming deliveries into a typed table, appending each delivery exactly once."""
    folder = options.open_watched_folder(spark, args)
    home = Location(spark, args.home) / "landing"
    ingestion = DeliveryLanding(folder, home, args.layout or REQUIRED_HEADER)
    return _process_arrivals(ingestion, args.every)


@command(
    option("service", choices=SERVICES),
    _TABLES,
    option(
        "inbox", help="holds audit_rows/ and clerk_entries/, where Parquet files arrive"
    ),
    options.add_home,
    options.add_output,
)
def update(spark: SparkSession, args: Namespace) -> int:
    """Run a streaming service on the data received since its last run and output its table."""
    service_type, lookup_tables, stream_tables = SERVICES[args.service]
    home = Location(spark, args.home) / args.service
    inbox = Location(spark, args.inbox)
    service = service_type(
        home, *(partial(read_table, spark, args.tables, t) for t in lookup_tables)
    )
    service.start(
        *(read_table_stream(inbox / table, table) for table in stream_tables)
    ).awaitTermination()
    return _output_result(service.read(), args)


@command(
    option("name", choices=catalog(), metavar="name", help="one of %(choices)s"),
    _TABLES,
    options.add_output,
)
def query(spark: SparkSession, args: Namespace) -> int:
    """Run a predefined query over a folder of Parquet tables."""
    return _output_result(catalog()[args.name](spark, args.tables), args)


def build_parser() -> ArgumentParser:
    """Build the argument parser. Each subcommand sets ``job`` to its handler function."""
    parser = ArgumentParser(prog="feedrecon", description="Reconcile death audits.")
    subparsers = parser.add_subparsers(required=True, metavar="command")
    for job, command_options in _COMMANDS.items():
        subparser = subparsers.add_parser(
            job.__name__, help=job.__doc__, description=job.__doc__
        )
        subparser.set_defaults(job=job)
        for add_options in command_options:
            add_options(subparser)
        subparser.add_argument(
            "--spark-log", default="ERROR", choices=("ERROR", "WARN", "INFO")
        )
    return parser


def main(argv: Sequence[str] | None = None) -> int:
    """Run one command and return its exit code."""
    args = build_parser().parse_args(argv)
    logging.basicConfig(format="%(asctime)s %(levelname)s %(message)s")
    logging.getLogger("feedrecon").setLevel(logging.INFO)
    spark = build_session()
    spark.sparkContext.setLogLevel(args.spark_log)
    try:
        return args.job(spark, args)
    except RefusedFile as rejection:
        log.error("Refused %s", rejection)
        return EXIT_FILES_REJECTED
    except ArgumentError as error:
        log.error("%s", error)
        return EXIT_NOT_STARTED
