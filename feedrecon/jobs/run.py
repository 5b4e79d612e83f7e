"""The steps of a reconciliation run, which can be interrupted at any point and resumed.

Each step checkpoints its result in the run's folder. From the master write onward, a step is
skipped if its checkpoint exists. The key checkpoint is ``cases``, the master's pre-write state.
Without it, deaths written just before a crash would look pre-existing and go unreported.

Regardless of the number of feeds, a run reads each once and writes the master once.
"""

from collections.abc import Sequence
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial
from itertools import groupby

from pyspark.sql import Column, DataFrame, Row, Window
from pyspark.sql import functions as F

from feedrecon.functions.fields import is_blank
from feedrecon.functions.periods import as_timestamp_ntz
from feedrecon.operators.joins import dimension_join
from feedrecon.operators.sizes import row_count
from feedrecon.plans import reconcile, report
from feedrecon.plans.feed import (
    get_best_and_keyless_reports,
    parse_death_date,
    cast_scored_reports,
    with_route,
)
from feedrecon.plans.master import get_entered_records, get_unentered_keys
from feedrecon.rules import DEFAULT_RULES, KEYLESS, MALFORMED, OUTCOMES, Rules
from feedrecon.session import run_concurrently
from feedrecon.sources.feed_csv import REPORT_COLUMNS, CleanFeedStore
from feedrecon.sources.master_store import MasterTable
from feedrecon.sources.report_store import ReportBatch
from feedrecon.sources.storage import Location, ScratchDirectory
from feedrecon.sources.tables import create_local_df
from feedrecon.sources.versions import SnapshotTable

# Categories counted for each feed: persons by outcome, and rejected lines by reason.
COUNT_CATEGORIES = (*OUTCOMES, KEYLESS, MALFORMED)

# Approximate minimum number of rows read by each task that writes a report section.
ROWS_PER_REPORT_TASK = 250_000


def _partition_for_report(df: DataFrame) -> DataFrame:
    """Coalesce so that a typical report has one file per section, as its consumers expect."""
    return df.coalesce(row_count(df) // ROWS_PER_REPORT_TASK + 1)


@dataclass(frozen=True)
class Feed:
    """One feed in a run: its name, and the time as of which it is evaluated and applied."""

    name: str
    as_of: datetime


class Run:
    """One run over ``feeds``. In its tables, ``turn`` is the feed's 1-based index.

    Attributes:
        kept: Each person's best report per feed, and the lines without a key, in raw form.
        rejected: The keyless reports, and the malformed lines with their ``line_text``.
        clean_feeds: The best reports as CSV.
        cases: The best reports, routed and joined to the master's pre-write state.
        work_list: The deaths to write to the master, with their provenance.
        outcomes: The cases with the master's post-write state.
        audited: The audit candidates, each with the ``first_turn`` from which it may be listed.
    """

    def __init__(
        self, folder: Location, feeds: Sequence[Feed], rules: Rules = DEFAULT_RULES
    ):
        self.folder = folder
        self.feeds = feeds
        self._rules = rules
        self._turns = list(range(1, len(feeds) + 1))
        self.kept = SnapshotTable(folder / "kept", measured=True)
        self.rejected = SnapshotTable(folder / "rejected")
        self.clean_feeds = CleanFeedStore(folder / "clean_feeds", "filename")
        self.cases = SnapshotTable(folder / "cases", measured=True)
        self.work_list = SnapshotTable(folder / "work_list", measured=True)
        self.outcomes = SnapshotTable(folder / "outcomes", measured=True)
        self.audited = SnapshotTable(folder / "audited", measured=True)

    def take(self, reports: DataFrame) -> None:
        """Deduplicate and stage the raw reports. No later step rereads the raw input."""
        if "line_text" not in reports.columns:
            reports = reports.withColumn("line_text", F.lit(None).cast("string"))
        group_cols = ["turn", "line_text"]
        staged = get_best_and_keyless_reports(
            reports.select(*group_cols, *REPORT_COLUMNS), group_cols
        )
        if self._rules.strict_dates:
            # This filter drops no rows. It fails fast on an unparseable date, before any commit.
            has_date = parse_death_date(self._rules).isNotNull()
            staged = staged.filter(F.col("ss").isNull() | is_blank("f_dod") | has_date)
        filename = F.element_at(
            F.lit([feed.name for feed in self.feeds]), F.col("turn")
        )
        self.kept.write(staged.withColumn("filename", filename))

    def compare(self, master: MasterTable) -> None:
        """Route the best reports, and checkpoint them with the master's pre-write state."""
        staged = self.kept.read()
        best_reports = cast_scored_reports(
            staged.dropna(subset="ss").drop("remark", "line_text"), self._rules
        )
        routed = with_route(best_reports, self._as_of(), self._rules)
        compare = (
            reconcile.compare_in_turn if len(self.feeds) > 1 else reconcile.compare
        )
        with ScratchDirectory(self.folder.spark) as scratch:
            self.cases.write(compare(routed, master.look_up(staged, scratch)))

    def save_feeds(self) -> None:
        """Write each feed deduplicated by person, and write the rejected lines separately."""
        columns = ("filename", "outcome", *REPORT_COLUMNS, "line_text", "n_lines")
        self.rejected.write_once(lambda: self._unused_lines().select(*columns))
        if not self.clean_feeds.exists():
            self.clean_feeds.write(self.kept.read().dropna(subset="ss"))

    def enter(self, master: MasterTable) -> None:
        """Write the deaths that are missing from the master."""
        is_retry = self.work_list.exists()
        pending = reconcile.filter_pending(self.cases.read())
        updates = self.work_list.write_once(
            lambda: reconcile.work_list(pending, self._rules, "filename")
        )
        if is_retry:
            updates = updates.join(get_unentered_keys(master.look_up(updates)), "ss")
        if not self.outcomes.exists() and row_count(updates):
            master.enter(updates)

    def has_written(self, master: MasterTable) -> bool:
        """Return whether the master contains any update from this run."""
        updates = self.work_list.read()
        if updates is None:
            return False
        keys = updates.select("ss", F.col("as_of").alias("entered_date"))
        return (
            not get_entered_records(master.look_up(updates))
            .join(keys, keys.columns)
            .isEmpty()
        )

    def read_back(self, master: MasterTable) -> None:
        """Verify the cases and audit all records against the master's post-write state."""
        cases = self.cases.read()
        with ScratchDirectory(self.folder.spark) as scratch:
            steps = [
                partial(
                    self.outcomes.write_once,
                    partial(self._verify, cases, master, scratch),
                ),
                partial(self.audited.write_once, partial(self._audit, cases, master)),
            ]
            run_concurrently(self.folder.spark, steps)

    def summaries(self) -> DataFrame:
        """Return, for each ``turn``, its counts, whether to ``send`` a report, and its notice.

        Within a group of consecutive feeds with the same run time, an audited record stays listed
        once it appears. It is therefore counted at its first turn in the group, in a running total.
        """
        by_time = groupby(self._turns, lambda turn: self.feeds[turn - 1].as_of)
        groups = [list(turns) for _, turns in by_time]
        turn_rows = [(turn, group[0]) for group in groups for turn in group]
        turns = create_local_df(self.folder.spark, turn_rows, "turn int, stretch int")
        bounds = (
            F.expr(f"struct({group[0]} AS turn, {group[-1]} AS last_turn)")
            for group in groups
        )
        running_window = Window.partitionBy("stretch").orderBy("turn")
        prior_deaths = (
            self.audited.read()
            .select("*", F.inline(F.array(*bounds)))
            .filter(F.col("first_turn") <= F.col("last_turn"))
            .filter(report.is_dod_prior(self._as_of(), self._rules))
            .select(F.greatest("turn", "first_turn"), F.lit(report.DOD_PRIOR))
        )
        counts = (
            self.outcomes.read()
            .select("turn", "outcome")
            .union(self._unused_lines().select("turn", "outcome"))
            .union(prior_deaths)
            .unionByName(turns, allowMissingColumns=True)
            .groupBy("turn")
            .agg(
                *reconcile.count_outcomes(*COUNT_CATEGORIES, report.DOD_PRIOR),
                F.max("stretch").alias("stretch"),
            )
            .withColumn(report.DOD_PRIOR, F.sum(report.DOD_PRIOR).over(running_window))
            .withColumn("as_of", self._as_of())
        )
        return report.with_notice(counts, self._rules).drop("as_of", "stretch")

    @cached_property
    def summary_rows(self) -> list[Row]:
        """The collected :meth:`summaries`, sorted by ``turn``."""
        return sorted(self.summaries().collect())

    def reports_due(self) -> list[ReportBatch]:
        """Return the reports to publish, in feed order and batched by run time."""
        outcomes = _partition_for_report(self.outcomes.read())
        audited = _partition_for_report(self.audited.read())
        due = [
            pair
            for pair in zip(self.feeds, self.summary_rows, strict=True)
            if pair[1].send
        ]
        batches = []
        for as_of, group in groupby(due, lambda pair: pair[0].as_of):
            summaries = [(feed.name, summary.asDict()) for feed, summary in group]
            turns = [summary["turn"] for _, summary in summaries]
            sections = report.sections(
                outcomes.filter(f"turn IN ({', '.join(map(str, turns))})"),
                audited.filter(F.col("first_turn") <= turns[-1]),
                as_of,
                self._rules,
            )
            batches.append(ReportBatch(as_of, sections, summaries))
        return batches

    def _as_of(self) -> Column:
        literals = {
            as_of: as_timestamp_ntz(as_of)
            for as_of in {feed.as_of for feed in self.feeds}
        }
        return F.element_at(
            F.array(*(literals[feed.as_of] for feed in self.feeds)), F.col("turn")
        )

    def _unused_lines(self) -> DataFrame:
        reason = F.when(F.col("line_text").isNull(), KEYLESS).otherwise(MALFORMED)
        return (
            self.kept.read().filter(F.col("ss").isNull()).withColumn("outcome", reason)
        )

    @staticmethod
    def _verify(
        cases: DataFrame, master: MasterTable, scratch: ScratchDirectory
    ) -> DataFrame:
        """Verify outcomes, clustered so each section of each feed reads only its own data pages."""
        verified = reconcile.verify_outcomes(cases, master.look_up(cases, scratch))
        return verified.sortWithinPartitions("turn", "outcome")

    def _audit(self, cases: DataFrame, master: MasterTable) -> DataFrame:
        """Find all feeds' audit candidates in one scan.

        A record written by this run is counted from the turn that wrote it.
        """
        since = min(feed.as_of for feed in self.feeds)
        records = report.get_audit_candidates(master.read(), since, self._rules)
        if len(self.feeds) == 1:
            return records.withColumn("first_turn", F.lit(1))
        write_turns = (
            reconcile.filter_pending(cases)
            .select("ss", "turn")
            .toDF("ssn", "first_turn")
        )
        return dimension_join(records, write_turns, ["ssn"], "left", "rec_no").fillna(
            1, "first_turn"
        )
