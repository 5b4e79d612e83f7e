"""Shared command-line options and factories for the objects they configure."""

import json
from argparse import ArgumentError, ArgumentParser, ArgumentTypeError, Namespace
from collections.abc import Callable
from datetime import datetime, timedelta
from functools import partial
from pathlib import Path

from pyspark.sql import SparkSession

from feedrecon.functions.periods import parse_month
from feedrecon.jobs.reconciler import Reconciler
from feedrecon.jobs.retention import Retention
from feedrecon.rules import DEFAULT_RULES, Rules
from feedrecon.sources.formats import FORMATS
from feedrecon.sources.ledger_store import Ledger
from feedrecon.sources.master_store import MasterTable, ParquetMasterTable
from feedrecon.sources.sql_master import SqlMaster
from feedrecon.sources.storage import Location
from feedrecon.sources.watched_folder import WatchedFolder

# Adds one or more options to a command's parser.
Options = Callable[[ArgumentParser], object]


def option(name: str, **kwargs: object) -> Options:
    """Return a function that adds one option to a parser via ``add_argument``."""
    return lambda parser: parser.add_argument(name, **kwargs)


def typed_month(text: str) -> str:
    """Validate that an argument is a month in ``MM/YYYY`` format and return it unchanged."""
    try:
        parse_month(text)
    except ValueError as error:
        raise ArgumentTypeError(str(error)) from error
    return text


def retention_days(text: str) -> Retention:
    """Parse a number of days into a retention policy for reports and runs."""
    period = timedelta(days=int(text))
    return Retention(reports=period, runs=period)


def add_as_of(parser: ArgumentParser) -> None:
    """Add the option for the run timestamp."""
    parser.add_argument(
        "--as-of",
        type=datetime.fromisoformat,
        default=datetime.now(),
        help="the run time",
    )


def add_output(parser: ArgumentParser) -> None:
    """Add the options for writing a result to a directory instead of displaying it."""
    parser.add_argument("--output", help="write the whole result to this new folder")
    parser.add_argument("--format", choices=FORMATS, default="parquet")


def add_rules(parser: ArgumentParser) -> None:
    """Add the options used by :func:`rules`."""
    parser.add_argument(
        "--certain-score", type=float, default=DEFAULT_RULES.certain_score
    )
    parser.add_argument("--max-age-days", type=int, default=DEFAULT_RULES.max_age.days)
    parser.add_argument(
        "--date-format", action="append", default=[], help="a further date pattern"
    )
    parser.add_argument(
        "--strict-dates", action="store_true", help="refuse unreadable dates"
    )
    parser.set_defaults(always_publish=False)


def add_home(parser: ArgumentParser) -> None:
    """Add the option for the directory in which a command stores its state."""
    parser.add_argument(
        "--home", required=True, help="keeps master, ledger, runs and reports"
    )
    parser.set_defaults(master=None, ledger=None)


def add_ledger(parser: ArgumentParser) -> None:
    """Add the options used by :func:`ledger`, except ``--home``."""
    parser.add_argument("--ledger", help="Parquet table that the ledger starts from")


def add_master(parser: ArgumentParser) -> None:
    """Add the options used by :func:`master`, except ``--home``."""
    source_group = parser.add_mutually_exclusive_group()
    source_group.add_argument(
        "--master", help="Parquet table of the current extract; it is remembered"
    )
    source_group.add_argument(
        "--database", type=Path, help="JSON file that describes a SQL master"
    )


def add_reconciler(parser: ArgumentParser) -> None:
    """Add the options used by :func:`build_reconciler`."""
    for add_options in (add_home, add_master, add_ledger, add_rules):
        add_options(parser)
    parser.add_argument(
        "--always-publish", action="store_true", help="report without entries too"
    )
    parser.add_argument("--report-format", choices=FORMATS, default="csv")


def add_multiline(parser: ArgumentParser) -> None:
    """Add the flag that allows quoted CSV values to span lines."""
    parser.add_argument(
        "--multiline", action="store_true", help="values may hold line breaks"
    )


def add_watched_folder(parser: ArgumentParser) -> None:
    """Add the options used by :func:`open_watched_folder`."""
    parser.add_argument("root", help="the watched folder, which holds <yyyy>/<MMM-yy>/")
    parser.add_argument("--arrival-log", help="Parquet table of when each file arrived")
    add_multiline(parser)


def add_stream(parser: ArgumentParser) -> None:
    """Add options for a delivery stream's header (``layout``) and trigger interval (``every``)."""
    parse_columns = partial(str.split, sep=",")
    parser.add_argument(
        "--layout",
        type=parse_columns,
        help="the exact header that deliveries must have",
    )
    trigger_group = parser.add_mutually_exclusive_group()
    trigger_group.add_argument(
        "--every", default="10 minutes", help="how often to look"
    )
    trigger_group.add_argument(
        "--once",
        dest="every",
        action="store_const",
        const=None,
        help="take what is there and stop",
    )


def rules(args: Namespace) -> Rules:
    """Build the business rules from the parsed arguments."""
    return Rules(
        certain_score=args.certain_score,
        max_age=timedelta(days=args.max_age_days),
        extra_date_formats=tuple(args.date_format),
        strict_dates=args.strict_dates,
        always_publish=args.always_publish,
    )


def ledger(spark: SparkSession, args: Namespace) -> Ledger:
    """Open the ledger under ``--home``."""
    initial_df = spark.read.parquet(args.ledger) if args.ledger else None
    return Ledger(Location(spark, args.home) / "ledger", initial_df)


def open_parquet_master(
    spark: SparkSession, args: Namespace, must_exist: bool = True
) -> ParquetMasterTable:
    """Open the Parquet master table under ``--home``."""
    extract_path = Location(spark, args.master) if args.master else None
    master_table = ParquetMasterTable(
        Location(spark, args.home) / "master", extract_path
    )
    if must_exist and not master_table.exists():
        raise ArgumentError(None, f"{args.home} has no master yet; give --master")
    return master_table


def master(spark: SparkSession, args: Namespace) -> MasterTable:
    """Open the SQL master if ``--database`` is given, else the Parquet master under ``--home``."""
    if args.database:
        return SqlMaster(spark, **json.loads(args.database.read_text()))
    return open_parquet_master(spark, args)


def build_reconciler(spark: SparkSession, args: Namespace) -> Reconciler:
    """Build a reconciler that stores its runs and reports under ``--home``."""
    return Reconciler(
        Location(spark, args.home),
        master(spark, args),
        ledger(spark, args),
        rules(args),
        FORMATS[args.report_format],
    )


def open_stored_reconciler(spark: SparkSession, args: Namespace) -> Reconciler:
    """Open the reconciler under ``--home``, for commands that only read its stored state."""
    return Reconciler(
        Location(spark, args.home), open_parquet_master(spark, args, must_exist=False)
    )


def open_watched_folder(spark: SparkSession, args: Namespace) -> WatchedFolder:
    """Open the watched folder that receives the supplier's deliveries."""
    read_arrival_log = (
        partial(spark.read.parquet, args.arrival_log) if args.arrival_log else None
    )
    return WatchedFolder(Location(spark, args.root), read_arrival_log, args.multiline)
