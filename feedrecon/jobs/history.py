"""Tables built incrementally from the deliveries. Loading a delivery is idempotent."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.periods import month_of
from feedrecon.plans.deliveries import (
    deliveries,
    deduplicate_by_filename,
    get_reports_for_files,
)
from feedrecon.plans.delivery_history import get_deciding_reports
from feedrecon.plans.feed import cast_scored_reports, get_keyed_reports, cast_reports
from feedrecon.plans.reconcile import work_list
from feedrecon.rules import DEFAULT_RULES, Rules
from feedrecon.sources.ledger_store import Ledger
from feedrecon.sources.master_store import ParquetMasterTable
from feedrecon.sources.storage import Location, ScratchDirectory, materialize
from feedrecon.sources.versions import SnapshotTable


class FeedArchive:
    """A typed table of all delivered reports, partitioned by ``arrival_month``."""

    SCHEMA = (
        "row_id bigint, file_id bigint, ss string, f_dod timestamp_ntz, q_factor double,"
        " arrival_month string"
    )

    def __init__(self, folder: Location, rules: Rules = DEFAULT_RULES):
        self._folder = folder
        self._rules = rules

    def load(self, reports: DataFrame, listing: DataFrame) -> None:
        """Append the reports from the listed deliveries that are not yet archived.

        Only the partitions for these deliveries are scanned, and no existing file is rewritten.
        The check is per row, so rerunning also completes an interrupted load.
        """
        files = deliveries(listing).withColumn("arrival_month", month_of("arrived_at"))
        months, file_ids = files.agg(
            *map(F.collect_set, ["arrival_month", "file_id"])
        ).first()
        incoming = get_reports_for_files(
            reports.filter(F.col("file_id").isin(file_ids)), files, "arrival_month"
        )
        new_reports = cast_reports(incoming, self._rules).select(
            "row_id", "file_id", "ss", "f_dod", "q_factor", "arrival_month"
        )
        if self._folder.exists():
            existing = self.read().filter(F.col("arrival_month").isin(months))
            new_reports = new_reports.join(existing, "row_id", "left_anti")
        new_reports.write.parquet(
            self._folder.path, mode="append", partitionBy="arrival_month"
        )

    def read(self) -> DataFrame:
        """Read the archived reports."""
        return self._folder.spark.read.schema(self.SCHEMA).parquet(self._folder.pattern)

    def months(self) -> DataFrame:
        """Return summary statistics for each monthly partition."""
        return (
            self.read()
            .groupBy("arrival_month")
            .agg(
                F.count_distinct("file_id").alias("n_files"),
                F.count("*").alias("n_rows"),
                F.count_distinct("ss").alias("n_keys"),
                F.min("f_dod").alias("first_dod"),
                F.max("f_dod").alias("last_dod"),
            )
        )


class BestReports:
    """Each person's best report so far, with first and last seen times and a delivery count.

    Each snapshot records its merged delivery IDs, so data and IDs are committed atomically.
    """

    def __init__(self, folder: Location, rules: Rules = DEFAULT_RULES):
        self._table = SnapshotTable(folder)
        self._rules = rules

    def merge(self, reports: DataFrame, listing: DataFrame) -> None:
        """Merge the new deliveries in the listing. Previously merged ones are not read."""
        last_commit = self._table.notes.latest()
        merged_ids = last_commit["file_ids"] if last_commit else []
        files = deliveries(listing).filter(~F.col("file_id").isin(merged_ids))
        new_ids = files.agg(F.collect_list("file_id")).first()[0]
        if last_commit and not new_ids:
            return
        arrived_at = F.col("arrived_at")
        new_reports = get_keyed_reports(reports.filter(F.col("file_id").isin(new_ids)))
        incoming = get_reports_for_files(new_reports, files, "arrived_at").withColumns(
            {"first_seen": arrived_at, "last_seen": arrived_at}
        )
        n_files = F.size(F.collect_set("file_id")).cast("long")
        best_reports = cast_scored_reports(
            self._per_person(incoming, "score", n_files), self._rules
        )
        if last_commit:
            combined = best_reports.unionByName(self._table.read())
            best_reports = self._per_person(combined, "q_factor", F.sum("n_files"))
        self._table.write(best_reports, file_ids=merged_ids + new_ids)

    def read(self) -> DataFrame | None:
        """Return one row per person, or None before the first merge."""
        return self._table.read()

    @staticmethod
    def _per_person(df: DataFrame, score_col: str, n_files: Column) -> DataFrame:
        """Deduplicate by person: highest score (nulls last), then earliest delivery and row."""
        cols = ("arrived_at", "file_id", "row_id", "f_dod", score_col)
        sort_key = F.struct(
            F.isnull(score_col).alias("unscored"),
            (-F.col(score_col)).alias("gap"),
            *cols
        )
        return (
            df.groupBy("ss")
            .agg(
                F.min(sort_key).alias("best"),
                F.min("first_seen").alias("first_seen"),
                F.max("last_seen").alias("last_seen"),
                n_files.alias("n_files"),
            )
            .withColumns({name: F.col("best")[name] for name in cols})
            .drop("best")
        )


def rebuild_master(
    reports: DataFrame,
    listing: DataFrame,
    extract: DataFrame,
    master: ParquetMasterTable,
    ledger: Ledger,
    rules: Rules = DEFAULT_RULES,
) -> DataFrame:
    """Rebuild the master and ledger by replaying every delivery against an old master extract.

    Returns the master as read back, with the ``file_id`` that wrote each record.
    """
    files = deduplicate_by_filename(deliveries(listing))
    deciding_reports = get_deciding_reports(reports, files, extract, rules)
    with ScratchDirectory(reports.sparkSession) as scratch:
        updates = materialize(
            work_list(deciding_reports, rules, "file_id", "filename"), scratch
        )
        master.start_over(extract, updates)
    ledger.start_over(files)
    return master.read_marked().withColumn("file_id", F.col("provenance.file_id"))
