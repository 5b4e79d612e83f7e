"""Orchestration of reconciliation runs, including recovery of an interrupted run."""

import json
import logging
from collections.abc import Callable, Sequence
from datetime import datetime
from functools import partial, reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.jobs import failures
from feedrecon.jobs.failures import FailureNotices, before_any_write
from feedrecon.jobs.run import COUNT_CATEGORIES, Feed, Run
from feedrecon.plans.ledger import times_listed
from feedrecon.rules import DEFAULT_RULES, MALFORMED, REPORTED_OUTCOMES, Rules
from feedrecon.session import run_concurrently
from feedrecon.sources.formats import PARQUET, TableFormat
from feedrecon.sources.ledger_store import Ledger
from feedrecon.sources.master_store import MasterTable
from feedrecon.sources.report_store import ReportStore
from feedrecon.sources.storage import (
    Location,
    allocate_folder,
    remove_owned_folder,
    generate_unique_name,
)
from feedrecon.sources.tables import SCHEMAS, create_local_df
from feedrecon.sources.versions import CommitLog, SnapshotTable

log = logging.getLogger(__name__)

OUTCOME_SCHEMA = "filename string, ss string, f_dod timestamp_ntz, q_factor double, route string, outcome string"
_AUDIT_SCHEMA = (
    "filename string, ss string, outcome string, f_dod timestamp_ntz, q_factor double,"
    " n_lines bigint"
)


class Reconciler:
    """Runs reconciliations against one master, one at a time, storing their results in ``home``.

    A run's last step records its feeds in the ``ledger``, which by default is stored there too.
    """

    def __init__(
        self,
        home: Location,
        master: MasterTable,
        ledger: Ledger | None = None,
        rules: Rules = DEFAULT_RULES,
        report_format: TableFormat = PARQUET,
    ):
        self.home = home
        self.master = master
        self.ledger = ledger or Ledger(home / "ledger")
        self.reports = ReportStore(home / "reports", report_format)
        self.failures = FailureNotices(home / "failures")
        self._rules = rules
        self._journal = CommitLog(home / "runs")

    def reconcile(self, reports: DataFrame, feeds: Sequence[Feed]) -> Run:
        """Reconcile raw reports whose ``turn`` column is a 1-based index into ``feeds``.

        Each feed sees the master as updated by earlier feeds. The run and its rules are added to
        the commit log once both inputs are read and checkpointed. A failure before then raises
        :class:`failures.DeliveryNotProcessedError` and leaves no state that could block other runs.
        """
        self.resume()
        run = Run(allocate_folder(self.home / "runs", "run"), feeds, self._rules)
        try:
            with before_any_write(failures.READ_FEED):
                run.take(reports)
            with before_any_write(failures.READ_MASTER):
                run.compare(self.master)
        except failures.DeliveryNotProcessedError:
            remove_owned_folder(run.folder.name)
            raise
        feed_entries = [[feed.name, feed.as_of.isoformat()] for feed in feeds]
        self._journal.add(
            {
                "run": run.folder.name,
                "feeds": feed_entries,
                "rules": self._rules.as_note(),
            }
        )
        self._finish(run)
        return run

    def resume(self) -> Run | None:
        """If the last run was interrupted, finish it from its checkpoints and return it."""
        if run := self._stopped_run():
            log.warning("Taking up %s, which had stopped", run.folder.name)
            self._finish(run)
        return run

    def abandon(self) -> Run | None:
        """Abandon and return the interrupted run, if any, so its deliveries are pending again.

        Raises if the run has already written a death to the master, as it would go unreported.
        """
        if run := self._stopped_run():
            if run.has_written(self.master):
                raise RuntimeError(
                    f"{run.folder.name} has entered deaths, so it must be finished"
                )
            self._end_note(run).create(json.dumps(None))
        return run

    def publish_again(self, run: Run) -> None:
        """Republish a finished run's reports, e.g. in another format, replacing the old ones."""
        self.reports.publish(run.reports_due(), generate_unique_name(run.folder.name))

    def ended_runs(self) -> list[Run]:
        """Return all finished or abandoned runs, oldest first."""
        runs = map(self._run_of, self._journal.all())
        return [run for run in runs if self._end_note(run).exists()]

    def finished_runs(self) -> list[Run]:
        """Return all runs that finished successfully, oldest first."""
        return list(filter(self._stored_counts, self.ended_runs()))

    def outcomes(self, runs: Sequence[Run] | None = None) -> DataFrame:
        """Return one row per feed and person for the given runs, or all retained finished runs."""
        return self._gathered(runs, lambda run: run.outcomes, OUTCOME_SCHEMA)

    def line_accounts(self, runs: Sequence[Run] | None = None) -> DataFrame:
        """Return the outcomes of all input lines in the runs; ``n_lines`` counts the lines per row.

        Each feed has one row per person, one for its keyless lines and one for its malformed lines.
        """
        schema = "filename string, outcome string, n_lines bigint"
        rejected = self._gathered(runs, lambda run: run.rejected, schema)
        totals = rejected.groupBy("filename", "outcome").agg(
            F.sum("n_lines").alias("n_lines")
        )
        accepted = self._gathered(runs, lambda run: run.outcomes, _AUDIT_SCHEMA)
        return accepted.unionByName(totals, allowMissingColumns=True)

    def counts(self, runs: Sequence[Run] | None = None) -> DataFrame:
        """Return outcome and ledger row counts per filename, for the given or all finished runs.

        The counts contain no personal data and are retained after the runs' other tables expire.
        """
        rows = [
            (feed.name, *(counts[name] for name in COUNT_CATEGORIES))
            for run in (self.finished_runs() if runs is None else runs)
            for feed, counts in zip(run.feeds, self._stored_counts(run), strict=True)
        ]
        schema = ", ".join(
            ["filename string", *(f"{name} bigint" for name in COUNT_CATEGORIES)]
        )
        ledger_counts = times_listed(self.ledger.read()).toDF(
            "filename", "n_ledger_rows"
        )
        return (
            create_local_df(self.home.spark, rows, schema)
            .groupBy("filename")
            .agg(*(F.sum(name).alias(name) for name in COUNT_CATEGORIES))
            .join(ledger_counts, "filename", "left")
            .fillna(0)
        )

    def status(self, runs: Sequence[Run] | None = None) -> DataFrame:
        """Return the :meth:`counts` shown in reports, and the number of reports per filename."""
        runs = self.finished_runs() if runs is None else runs
        feed_dates = {
            (feed.name, feed.as_of.date()) for run in runs for feed in run.feeds
        }
        report_counts = create_local_df(
            self.home.spark,
            [
                (name, self.reports.times_published(day, name))
                for name, day in feed_dates
            ],
            "filename string, n_reports bigint",
        )
        return (
            report_counts.groupBy("filename")
            .agg(F.sum("n_reports").alias("n_reports"))
            .join(self.counts(runs), "filename")
            .select("filename", *REPORTED_OUTCOMES, "n_reports", "n_ledger_rows")
        )

    def _gathered(
        self,
        runs: Sequence[Run] | None,
        get_table: Callable[[Run], SnapshotTable],
        schema: str,
    ) -> DataFrame:
        empty_df = create_local_df(self.home.spark, [], schema)
        dfs = (
            get_table(run).read()
            for run in (self.finished_runs() if runs is None else runs)
        )
        retained_dfs = (df.select(*empty_df.columns) for df in dfs if df is not None)
        return reduce(DataFrame.union, retained_dfs, empty_df)

    def _run_of(self, commit: dict) -> Run:
        feeds = [
            Feed(name, datetime.fromisoformat(as_of)) for name, as_of in commit["feeds"]
        ]
        return Run(
            self.home / "runs" / commit["run"], feeds, Rules.from_note(commit["rules"])
        )

    def _stopped_run(self) -> Run | None:
        last_commit = self._journal.latest()
        if (
            last_commit is None
            or self._end_note(run := self._run_of(last_commit)).exists()
        ):
            return None
        return run

    def _end_note(self, run: Run) -> Location:
        return self.home / "runs" / "_ended" / f"{run.folder.name}.json"

    def _stored_counts(self, run: Run) -> list[dict] | None:
        return json.loads(self._end_note(run).first_line())

    def _finish(self, run: Run) -> None:
        spark = self.home.spark
        filenames = [feed.name for feed in run.feeds]

        def run_steps(steps: dict[str, Callable[[], object]]) -> None:
            for name, step in steps.items():
                with self.failures.on_error(run.feeds, name):
                    step()

        update_steps = {
            failures.WRITE_MASTER: partial(run.enter, self.master),
            failures.READ_BACK: partial(run.read_back, self.master),
            failures.PUBLISH: lambda: self.reports.publish(
                run.reports_due(), run.folder.name
            ),
        }
        save_steps = {failures.SAVE_FEED: run.save_feeds}
        run_concurrently(
            spark, [partial(run_steps, update_steps), partial(run_steps, save_steps)]
        )
        files = create_local_df(spark, zip(filenames), SCHEMAS["file_ledger"]).coalesce(
            1
        )
        run_steps({failures.WRITE_LEDGER: partial(self.ledger.record, files)})

        counts = [
            {name: summary[name] for name in COUNT_CATEGORIES}
            for summary in run.summary_rows
        ]
        self._end_note(run).create(json.dumps(counts))
        log.info("Finished %s: %s", run.folder.name, ", ".join(filenames))
        if n_malformed := sum(feed_counts[MALFORMED] for feed_counts in counts):
            log.warning(
                "%d malformed lines lie in %s", n_malformed, run.rejected.folder
            )
