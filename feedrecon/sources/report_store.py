"""Storage for published reports: ``<yyyy>/<MMM-yy>/<MMM-dd>/<feed>`` and a monthly ``latest``."""

from collections import defaultdict
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from datetime import date, datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedrecon.functions.periods import month_folder, report_name
from feedrecon.plans.report import SECTION_TITLES, get_feed_sections
from feedrecon.session import run_concurrently
from feedrecon.sources.formats import PARQUET, TableFormat
from feedrecon.sources.storage import Location, allocate_folder, remove_owned_folder
from feedrecon.sources.tables import create_local_df
from feedrecon.sources.versions import CommitLog

NOTICE_FILE = "notice.txt"
DATED, LATEST = "dated", "latest"

# Reports up to this size are copied directly on the file system. Spark rewrites larger ones.
_PLAIN_COPY_BYTES = 16 * 2**20

# Batches of up to this many reports get separate tables per report. Larger batches share tables.
MAX_SEPARATE_REPORTS = 16


@dataclass(frozen=True)
class Report:
    """The report for one feed: its sections by name, and a summary with counts and the notice."""

    feed: str
    as_of: datetime
    sections: dict[str, DataFrame]
    summary: dict


@dataclass(frozen=True)
class ReportBatch:
    """Reports with the same run time: their combined sections, and each feed's name and summary."""

    as_of: datetime
    sections: dict[str, DataFrame]
    summaries: Sequence[tuple[str, dict]]

    def separately(self) -> list[Report]:
        """Split the batch into one report per feed."""
        return [
            Report(
                feed,
                self.as_of,
                get_feed_sections(self.sections, summary["turn"]),
                summary,
            )
            for feed, summary in self.summaries
        ]


def _group_by_storage(
    reports: Sequence[Report | ReportBatch],
) -> Iterator[list[Report]]:
    """Yield the reports in order, grouped by the tables they will be written to."""
    for item in reports:
        if isinstance(item, Report):
            yield [item]
        elif len(item.summaries) <= MAX_SEPARATE_REPORTS:
            yield from ([report] for report in item.separately())
        else:
            yield [
                Report(feed, item.as_of, item.sections, summary)
                for feed, summary in item.summaries
            ]


def _as_of(commit: dict) -> datetime:
    return datetime.fromisoformat(commit["as_of"])


def _format_notice(summary: dict) -> str:
    return f"{summary['subject']}\n\n{summary['body']}"


def _serialize_schemas(sections: dict[str, DataFrame]) -> dict[str, dict]:
    return {name: df.schema.jsonValue() for name, df in sections.items()}


def _append_to_commit_log(home: Location, notes: Sequence[dict]) -> None:
    for commit in notes:
        CommitLog(home).add(commit)


class ReportStore:
    """Publishes each report atomically; republishing supersedes the previous version.

    ``<yyyy>/<MMM-yy>/latest`` holds a copy of the month's most recent report, including its
    sections and notice, for consumers that need a stable path.

    Every report audits the whole master, so separate copies scale as feeds times records. A large
    batch therefore stores each section once, under ``<yyyy>/<MMM-yy>/reports-<id>``, and its dated
    reports are read from there. They have the same run time, so they also expire together.
    """

    def __init__(self, folder: Location, table_format: TableFormat = PARQUET):
        self._folder = folder
        self._format = table_format

    def publish(self, reports: Sequence[Report | ReportBatch], run: str) -> None:
        """Publish reports in order, skipping those already published by this ``run``."""
        spark = self._folder.spark
        pending_commits = defaultdict(list)
        write_tasks = []
        latest_by_month = {}
        for group in _group_by_storage(reports):
            month = month_folder(group[0].as_of)
            data_dir = None
            is_shared = len(group) > 1
            for report in group:
                report_dir = self._home(report.as_of, report.feed)
                commit = CommitLog(report_dir).latest()
                if not commit or commit["run"] != run:
                    if is_shared:
                        if not data_dir:
                            data_dir = allocate_folder(self._folder / month, "reports")
                            write_tasks += self._table_writes(
                                report.sections, data_dir, self._format
                            )
                        notice_path = (
                            data_dir / "notices" / f"{report.summary['turn']}.txt"
                        )
                        write_tasks.append(
                            partial(notice_path.create, _format_notice(report.summary))
                        )
                    else:
                        data_dir = allocate_folder(report_dir, "report")
                        write_tasks += self._writes(report, data_dir, self._format)
                    commit = self._describe(report, run, data_dir.name) | {
                        "shared": is_shared
                    }
                    pending_commits[report_dir.path].append(commit)
                latest_by_month[month] = commit
        run_concurrently(spark, write_tasks)
        commit_tasks = (
            partial(_append_to_commit_log, Location(spark, path), commits)
            for path, commits in pending_commits.items()
        )
        run_concurrently(spark, commit_tasks)
        for month, commit in latest_by_month.items():
            self._make_latest(self._folder / month, commit)

    def read(self, day: date, feed: str) -> Report | None:
        """Return a feed's report for ``day``, or None if it was never published or was deleted."""
        commit = CommitLog(self._home(day, feed)).latest()
        return (
            self._load(commit, self._data(commit))
            if commit and self._data(commit).exists()
            else None
        )

    def read_latest(self, day: date) -> Report | None:
        """Return the most recently published report for the month containing ``day``, if any."""
        latest_dir = self._folder / month_folder(day) / LATEST
        commit = CommitLog(latest_dir).latest()
        return commit and self._load(commit, latest_dir)

    def times_published(self, day: date, feed: str) -> int:
        """Return how many times a feed's report for ``day`` has been published."""
        return len(CommitLog(self._home(day, feed)).numbers())

    def expired(self, before: datetime) -> list[Location]:
        """Return the folders of dated reports older than ``before`` and stale ``latest`` copies."""
        commits = (
            commit
            for report_dir in self._dated_homes()
            for commit in CommitLog(report_dir).all()
        )
        stale_copies = (
            status.location for status in self._folder.find(f"*/*/{LATEST}-*")
        )
        expired_dirs = {
            commit["data"]: self._data(commit)
            for commit in commits
            if _as_of(commit) < before
        }
        return [*expired_dirs.values(), *stale_copies]

    def inventory(self) -> DataFrame:
        """Return the row count of each section of every stored report copy."""
        key_columns = ("kind", "folder", "filename", "section")
        sections = {
            (kind, month_folder(report.as_of), report.feed, SECTION_TITLES[name]): df
            for kind, report in self._stored_copies()
            for name, df in report.sections.items()
        }
        schema = ", ".join([*(f"{name} string" for name in key_columns), "n_lines int"])
        zero_counts_df = create_local_df(
            self._folder.spark, [(*key, 0) for key in sections], schema
        )
        keyed_dfs = (df.select(*map(F.lit, (*key, 1))) for key, df in sections.items())
        grouped = reduce(DataFrame.union, keyed_dfs, zero_counts_df).groupBy(
            *key_columns
        )
        return grouped.agg(F.sum("n_lines").alias("n_lines"))

    def _stored_copies(self) -> Iterator[tuple[str, Report]]:
        for commit in filter(
            None, (CommitLog(report_dir).latest() for report_dir in self._dated_homes())
        ):
            if report := self.read(_as_of(commit), commit["feed"]):
                yield DATED, report
        for status in self._folder.find(f"*/*/{LATEST}"):
            yield LATEST, self._load(
                CommitLog(status.location).latest(), status.location
            )

    def _dated_homes(self) -> list[Location]:
        return [status.location for status in self._folder.find("*/*/???-??/*")]

    def _home(self, day: date, feed: str) -> Location:
        return self._folder / month_folder(day) / report_name(day) / feed

    def _data(self, commit: dict) -> Location:
        if commit.get("shared"):
            return self._folder / month_folder(_as_of(commit)) / commit["data"]
        return self._home(_as_of(commit), commit["feed"]) / commit["data"]

    def _make_latest(self, month: Location, commit: dict) -> None:
        """Stage a copy next to ``latest`` and swap it in, so readers never see a partial report."""
        latest_dir = month / LATEST
        data_dir = self._data(commit)
        previous_commit = CommitLog(latest_dir).latest()
        if previous_commit and all(
            previous_commit[key] == commit[key] for key in ("data", "summary")
        ):
            return
        staging_dir = allocate_folder(month, LATEST)
        if not commit.get("shared") and data_dir.size() <= _PLAIN_COPY_BYTES:
            data_dir.copy_to(staging_dir)
        else:
            report = self._load(commit, data_dir)
            run_concurrently(
                month.spark,
                self._writes(report, staging_dir, TableFormat(*commit["format"])),
            )
            commit = commit | {
                "shared": False,
                "schemas": _serialize_schemas(report.sections),
            }
        CommitLog(staging_dir).add(commit | {"copy": staging_dir.name})
        if previous_commit:
            latest_dir.move_to(month / previous_commit["copy"])
        staging_dir.move_to(latest_dir)
        if previous_commit:
            remove_owned_folder(previous_commit["copy"])

    def _describe(self, report: Report, run: str, data: str) -> dict:
        return {
            "run": run,
            "feed": report.feed,
            "as_of": report.as_of.isoformat(),
            "data": data,
            "format": [self._format.name, dict(self._format.options)],
            "summary": report.summary,
            "schemas": _serialize_schemas(report.sections),
        }

    @staticmethod
    def _table_writes(
        tables: dict[str, DataFrame], folder: Location, table_format: TableFormat
    ) -> list[partial]:
        return [
            partial(table_format.write, df, folder / name)
            for name, df in tables.items()
        ]

    def _writes(
        self, report: Report, folder: Location, table_format: TableFormat
    ) -> list[partial]:
        return [
            *self._table_writes(report.sections, folder, table_format),
            partial((folder / NOTICE_FILE).create, _format_notice(report.summary)),
        ]

    @staticmethod
    def _load(commit: dict, folder: Location) -> Report:
        sections = {
            name: TableFormat(*commit["format"]).read(
                [folder / name], StructType.fromJson(schema)
            )
            for name, schema in commit["schemas"].items()
        }
        if commit.get("shared"):
            sections = get_feed_sections(sections, commit["summary"]["turn"])
        return Report(commit["feed"], _as_of(commit), sections, commit["summary"])
