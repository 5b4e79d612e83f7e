"""Persistent ledger of processed deliveries."""

from collections.abc import Callable

from pyspark.sql import DataFrame

from feedrecon.plans.ledger import get_unprocessed_filenames, exclude_months
from feedrecon.sources.storage import Location
from feedrecon.sources.tables import SCHEMAS, create_local_df
from feedrecon.sources.versions import SnapshotTable


class Ledger:
    """Tracks the filenames of processed deliveries. Each update is atomic.

    Before the first write, reads return ``initial``, or an empty DataFrame if it was not given.
    """

    def __init__(self, folder: Location, initial: DataFrame | None = None):
        self._table = SnapshotTable(folder)
        self.notes = self._table.notes
        if initial is None:
            initial = create_local_df(folder.spark, [], SCHEMAS["file_ledger"])
        self._initial = initial.select("filename")

    def read(self) -> DataFrame:
        """Return the current ledger."""
        snapshot = self._table.read()
        return self._initial if snapshot is None else snapshot

    def record(self, files: DataFrame) -> None:
        """Append filenames not already in the ledger, skipping the write if there are none."""
        if not get_unprocessed_filenames(files, self.read()).isEmpty():
            self._update(
                lambda ledger: ledger.union(get_unprocessed_filenames(files, ledger))
            )

    def forget(self, months: DataFrame) -> None:
        """Remove every filename that contains a ``month_token`` from ``months``."""
        self._update(lambda ledger: exclude_months(ledger, months))

    def start_over(self, files: DataFrame) -> None:
        """Overwrite the ledger with the distinct filenames in ``files``."""
        self._table.write(files.select("filename").distinct())

    def _update(self, transform: Callable[[DataFrame], DataFrame]) -> None:
        self._table.update(lambda: transform(self.read()))
