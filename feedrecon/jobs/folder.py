"""Entry points for CSV deliveries: reconcile one feed or a month's folder, or replay a month."""

from collections.abc import Callable, Sequence
from dataclasses import dataclass, field
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.periods import month_folder, parse_month
from feedrecon.jobs.failures import DeliveryCheck, process_deliveries
from feedrecon.jobs.reconciler import Reconciler
from feedrecon.jobs.run import Feed, Run
from feedrecon.plans.ledger import times_listed, with_month_token
from feedrecon.rules import DEFAULT_RULES, REPORTED_OUTCOMES, Rules
from feedrecon.sources.feed_csv import Delivery, RefusedFile, read_deliveries
from feedrecon.sources.formats import PARQUET, TableFormat
from feedrecon.sources.ledger_store import Ledger
from feedrecon.sources.master_store import MasterTable
from feedrecon.sources.storage import Location
from feedrecon.sources.tables import create_local_df
from feedrecon.sources.versions import SnapshotTable
from feedrecon.sources.watched_folder import WatchedFolder

# Takes a delivery's raw reports, its name and the run time; returns a rejection reason, or None.
FeedValidator = Callable[[DataFrame, str, datetime], str | None]


@dataclass
class Visit:
    """A batch's completed runs and its rejected deliveries, which are not added to the ledger."""

    runs: list[Run] = field(default_factory=list)
    refused: list[RefusedFile] = field(default_factory=list)


def _reconcile_deliveries(
    reconciler: Reconciler,
    paths: Sequence[Location],
    as_of: datetime,
    multiline: bool,
    check_delivery: DeliveryCheck | None = None,
) -> Visit:
    runs = []

    def reconcile(reports: DataFrame, feeds: Sequence[Feed]) -> None:
        runs.append(reconciler.reconcile(reports, feeds))

    files = [(path, Feed(path.name, as_of)) for path in paths]
    return Visit(
        runs,
        process_deliveries(
            files, reconcile, reconciler.failures, multiline, check_delivery
        ),
    )


def run_delivery(
    reconciler: Reconciler,
    delivery_path: Location,
    as_of: datetime,
    multiline: bool = False,
) -> Run:
    """Reconcile one delivery, even if already in the ledger, or raise :class:`RefusedFile`."""
    result = _reconcile_deliveries(reconciler, [delivery_path], as_of, multiline)
    if result.refused:
        raise result.refused[0]
    return result.runs[0]


def reconcile_feed(
    feed_path: Location,
    master: MasterTable,
    output: Location,
    as_of: datetime,
    rules: Rules = DEFAULT_RULES,
    report_format: TableFormat = PARQUET,
    multiline: bool = False,
) -> DataFrame:
    """Reconcile one CSV feed end to end and return each person's route and outcome.

    The cleaned feed, the keyless and malformed lines and the report are written under ``output``.
    The source feed is not modified.
    """
    reconciler = Reconciler(output, master, rules=rules, report_format=report_format)
    run = run_delivery(reconciler, feed_path, as_of, multiline)
    return reconciler.outcomes([run]).drop("filename")


def reconcile_month(
    folder: WatchedFolder,
    reconciler: Reconciler,
    as_of: datetime,
    month: date | None = None,
    screen: FeedValidator | None = None,
) -> Visit:
    """Reconcile a month's deliveries that are not yet in the ledger, in arrival order.

    ``month`` defaults to the month of ``as_of``. Any interrupted run is resumed first. A delivery
    that cannot be read or compared, or that ``screen`` rejects, gets a failure notice and is
    retried in the next batch. It does not block the other deliveries.
    """

    def check_delivery(delivery: Delivery, feed: Feed) -> str | None:
        return screen and screen(
            read_deliveries([delivery], folder.multiline), feed.name, as_of
        )

    resumed_run = reconciler.resume()
    pending = folder.waiting(
        folder.find(month_folder(month or as_of)), reconciler.ledger.read()
    )
    result = _reconcile_deliveries(
        reconciler,
        [path for path, _ in pending],
        as_of,
        folder.multiline,
        check_delivery,
    )
    if resumed_run:
        result.runs.insert(0, resumed_run)
    return result


def summarize_batch(reconciler: Reconciler, result: Visit) -> DataFrame:
    """Return the outcome counts or ``failed_step`` for each delivery in a batch that has just run."""
    spark = reconciler.home.spark
    rejected_names = [
        (Location(spark, rejection.path).name,) for rejection in result.refused
    ]
    failed_df = (
        reconciler.failures.read()
        .join(
            create_local_df(spark, rejected_names, "filename string"),
            "filename",
            "left_semi",
        )
        .groupBy("filename")
        .agg(F.max_by("step", "notice_no").alias("failed_step"))
    )
    in_ledger = F.col("times_listed").isNotNull().alias("in_ledger")
    return (
        failed_df.unionByName(reconciler.counts(result.runs), allowMissingColumns=True)
        .join(times_listed(reconciler.ledger.read()), "filename", "left")
        .select("filename", "failed_step", *REPORTED_OUTCOMES, in_ledger)
    )


def replay_month(
    folder: WatchedFolder, reconciler: Reconciler, month: str, as_of: datetime
) -> Visit:
    """Reprocess a month given as ``MM/YYYY``. Previously recorded deaths are left unchanged."""
    first_day = parse_month(month)
    reconciler.resume()
    request = create_local_df(folder.root.spark, [(month,)], "month_text string")
    reconciler.ledger.forget(with_month_token(request))
    return reconcile_month(folder, reconciler, as_of, first_day)


def reset_months(ledger: Ledger, requests: DataFrame, output: Location) -> DataFrame:
    """Remove the ledger entries for each requested ``month_text`` so its deliveries are reprocessed.

    Invalid requests remove nothing. They are stored under ``invalid_requests`` and returned.
    """
    months = with_month_token(requests)
    ledger.forget(months)
    invalid_requests = months.filter(F.col("month_token").isNull()).select(
        *requests.columns
    )
    return SnapshotTable(output / "invalid_requests").write(invalid_requests)
