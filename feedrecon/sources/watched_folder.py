"""The landing folder for supplier deliveries, with one subfolder per month."""

from collections.abc import Callable, Iterable
from dataclasses import dataclass
from datetime import date, datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.periods import month_folder
from feedrecon.plans.deliveries import (
    ARRIVAL_ORDER,
    FILENAME_SUFFIX,
    FILENAME_MARKER,
    deduplicate_by_filename,
)
from feedrecon.sources.feed_csv import REPORT_COLUMNS, open_delivery, read_deliveries
from feedrecon.sources.storage import FileStatus, Location
from feedrecon.sources.tables import create_local_df

DELIVERY_PATTERN = f"*{FILENAME_MARKER}*{FILENAME_SUFFIX}"
ALL_MONTHS_GLOB = "*/*"


@dataclass(frozen=True)
class WatchedFolder:
    """Deliveries under ``root/<yyyy>/<MMM-yy>/``. Each must appear atomically, e.g. by a rename.

    Attributes:
        root: The parent of the year folders.
        arrival_log: Returns ``file_id``, ``folder``, ``filename`` and ``arrived_at`` for each file
            received, if the transfer service keeps such a table. A file system does not record when
            a file was moved in, so files that are not logged are ordered by modification time.
        multiline: Whether quoted values may contain line breaks; see :func:`read_deliveries`.
        names: A glob pattern for delivery filenames.
    """

    root: Location
    arrival_log: Callable[[], DataFrame] | None = None
    multiline: bool = False
    names: str = DELIVERY_PATTERN

    @property
    def pattern(self) -> str:
        """The glob pattern that matches the deliveries of all months."""
        return f"{self.root.pattern}/{ALL_MONTHS_GLOB}/{self.names}"

    def find(self, folder: str = ALL_MONTHS_GLOB) -> list[FileStatus]:
        """List the deliveries in one or all month folders. A missing folder is treated as empty."""
        return self.root.find(f"{folder}/{self.names}")

    def listing(self, statuses: Iterable[FileStatus]) -> DataFrame:
        """Build a file listing with each delivery's ``path`` and, if logged, ``logged_at``."""
        rows = []
        for index, status in enumerate(statuses):
            year, month, name = status.location.path.split("/")[-3:]
            rows.append(
                (
                    index,
                    f"{year}/{month}",
                    name,
                    status.modified_at,
                    status.location.path,
                )
            )
        files_df = create_local_df(
            self.root.spark,
            rows,
            "file_id bigint, folder string, filename string, arrived_at timestamp_ntz, path string",
        ).coalesce(1)
        if self.arrival_log is None:
            return files_df.withColumn("logged_at", F.lit(None).cast("timestamp_ntz"))
        arrival_log_df = self.arrival_log().select(
            "folder",
            "filename",
            F.col("file_id").alias("logged_id"),
            F.col("arrived_at").alias("logged_at"),
        )
        return files_df.join(
            arrival_log_df, ["folder", "filename"], "left"
        ).withColumns(
            {
                "file_id": F.coalesce("logged_id", "file_id"),
                "arrived_at": F.coalesce("logged_at", "arrived_at"),
            }
        )

    def waiting(
        self, statuses: Iterable[FileStatus], ledger_df: DataFrame
    ) -> list[tuple[Location, datetime | None]]:
        """Return the path and logged arrival time of each delivery that is not in the ledger.

        Deliveries are deduplicated by filename, keeping the earliest, and sorted by arrival.
        """
        pending_df = self.listing(statuses).join(ledger_df, "filename", "left_anti")
        files = deduplicate_by_filename(pending_df).orderBy(*ARRIVAL_ORDER).collect()
        return [
            (Location(self.root.spark, file.path), file.logged_at) for file in files
        ]

    def read_month(self, day: date) -> DataFrame:
        """Read the month folder for ``day`` with :func:`read_deliveries`, adding ``filename``."""
        paths = [status.location for status in self.find(month_folder(day))]
        if not paths:
            fields = (
                f"{name} string"
                for name in (*REPORT_COLUMNS[1:], "line_text", "filename")
            )
            return create_local_df(
                self.root.spark, [], f"row_id bigint, {', '.join(fields)}"
            )
        lines_df = read_deliveries(list(map(open_delivery, paths)), self.multiline)
        filename = F.element_at(F.lit([path.name for path in paths]), F.col("turn"))
        return lines_df.withColumn("filename", filename).drop("turn")
