"""Master table access: read person records and apply death entries to them."""

from collections.abc import Callable
from functools import partial
from typing import Protocol

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.fields import holds
from feedrecon.operators.joins import dimension_join, make_key_filter, many_to_many_join
from feedrecon.operators.ordering import first_per_group
from feedrecon.operators.sizes import is_broadcastable
from feedrecon.plans.master import is_entered
from feedrecon.plans.provenance import PROVENANCE_TYPES, entries_as_writes, write_order
from feedrecon.sources.storage import Location, ScratchDirectory
from feedrecon.sources.versions import VersionedTable

_DATE_COLUMNS = ("died", "entered_date")

# Columns needed to match a change to its record and overwrite the dates. ``seen_entry`` is the
# extract's ``entered_date`` at the time of the change.
_OVERLAY_COLUMNS = ("rec_no", "ssn", *_DATE_COLUMNS, "seen_entry", "version")

_PROVENANCE_SCHEMA = f"struct<{', '.join(map(': '.join, PROVENANCE_TYPES.items()))}>"

_EMPTY_STATE = {"copy": None, "path": None, "changes": [], "log": None}

# Takes records with audit columns and returns those to update, each with a ``write`` column.
Writer = Callable[[DataFrame], DataFrame]


class MasterTable(Protocol):
    """Interface for a master table that accepts death entries."""

    def read(self) -> DataFrame:
        """Return the current records."""

    def look_up(
        self, persons_df: DataFrame, scratch: ScratchDirectory | None = None
    ) -> DataFrame:
        """Return at least the records matching the ``ss`` keys of a materialized ``persons_df``.

        The result remains readable for the lifetime of ``scratch``.
        """

    def enter(self, entries: DataFrame) -> None:
        """Atomically apply ``entries`` to the matching records that have no death entry yet."""

    def superseded(self) -> list[Location]:
        """Return the folders used only by earlier versions of the master."""


def _match_records_to_update(entries: DataFrame, records_df: DataFrame) -> DataFrame:
    writes_df = entries_as_writes(entries)
    return dimension_join(
        records_df.filter(~is_entered()), writes_df, ["ssn"], "inner", "rec_no", entries
    )


def _to_change_records(updates_df: DataFrame, version: int) -> DataFrame:
    return updates_df.selectExpr(
        "rec_no",
        "ssn",
        *(f"write.{name}" for name in _DATE_COLUMNS),
        "seen_entry",
        f"{version} AS version",
        "write.provenance.*",
        "n_writes + 1 AS n_writes",
    )


class ParquetMasterTable:
    """A merge-on-read master table: an extract of person records overlaid with stored changes.

    A write stores only the changed records, so its cost scales with the number of entries. A change
    applies while the extract has its record under the same number with no newer entry. A later
    extract can therefore insert, update and delete records without losing deaths entered here.

    Args:
        folder: Storage location for the changes.
        extract: The base records, as a DataFrame or Parquet path. A path is re-read on each access
            and saved on commit. Defaults to the saved path or the snapshot from :meth:`take_in`.
        max_parts: Number of change sets that triggers compaction, which keeps reads cheap.
    """

    def __init__(
        self,
        folder: Location,
        extract: DataFrame | Location | None = None,
        max_parts: int = 16,
    ):
        self._table = VersionedTable(folder, measured=True)
        self._copies = VersionedTable(folder)
        self._extract = extract
        self._max_parts = max_parts

    def exists(self) -> bool:
        """Return whether an extract was provided or previously saved."""
        state = self._state()
        return self._extract is not None or bool(state["copy"] or state["path"])

    def read(self) -> DataFrame:
        """Return the current records."""
        return self._records(self._state())

    def look_up(
        self, persons_df: DataFrame, scratch: ScratchDirectory | None = None
    ) -> DataFrame:
        """Return the records for the given persons, possibly along with others."""
        return self._records(self._state(), persons_df)

    def read_marked(self) -> DataFrame | None:
        """Return the records with audit columns, or None if nothing has been committed yet.

        ``provenance`` describes the record's latest write, ``n_writes`` counts its writes, and
        ``changed`` flags the records updated by the master's latest write.
        """
        state = self._table.notes.latest()
        return state and self._records(state, marked=True).drop("seen_entry")

    def write_log(self) -> DataFrame | None:
        """Return the full write history with dates and provenance, or None if there is none."""
        logs = [commit["log"] for commit in self._table.notes.all() if commit["log"]]
        return self._table.load(logs).drop("seen_entry", "n_writes") if logs else None

    def enter(self, entries: DataFrame) -> None:
        """Apply materialized ``entries`` to the matching records that have no death entry yet."""
        # A broadcast join on the entries already filters the records, so no key filter is needed.
        self.write(
            partial(_match_records_to_update, entries),
            None if is_broadcastable(entries) else entries,
        )

    def write(self, writer: Writer, persons_df: DataFrame | None = None) -> None:
        """Update each record selected by ``writer`` once, unless a concurrent job commits first.

        If ``persons_df`` is given, the writer's input may be filtered to those persons.
        """
        version, state = self._next_version()
        updates_df = writer(self._records(state, persons_df, marked=True))
        change_set = self._table.draft(_to_change_records(updates_df, version))
        self._commit(state, change_set, change_set, version)

    def write_in_order(self, writes_df: DataFrame) -> None:
        """Apply materialized writes to all matching records, including those with a death entry.

        Writes no newer than a record's latest write are skipped, which makes this idempotent.
        """
        version, state = self._next_version()
        keyed_writes_df = writes_df.withColumn(
            "write_no", F.xxhash64(write_order(F.col("write")))
        )
        records_df = self._records(state, marked=True)
        last_write_order = write_order(F.struct("entered_date", "provenance"))
        updates_df = many_to_many_join(
            records_df, keyed_writes_df, ["ssn"], "rec_no", "write_no"
        ).filter(
            F.col("provenance").isNull()
            | (write_order(F.col("write")) > last_write_order)
        )
        log = self._table.draft(_to_change_records(updates_df, version))

        log_df = self._table.load([log])
        latest_write = F.max_by(
            F.struct(*log_df.columns), F.struct("entered_date", "entry_id", "file_id")
        )
        total_writes = F.max("n_writes") + F.count("*") - 1
        changes_df = log_df.groupBy("rec_no").agg(
            latest_write.withField("n_writes", total_writes).alias("last")
        )
        self._commit(
            state, self._table.draft(changes_df.select("last.*")), log, version
        )

    def take_in(self) -> None:
        """Snapshot the extract as the new base and drop the changes it supersedes."""
        version = self._table.notes.next_number()
        state = self._state()
        snapshot = self._copies.draft(self._extract_of(state))
        retained_changes = []
        if state["changes"]:
            joined_df = self._with_changes(
                self._copies.load([snapshot]), state, None, marked=True
            )
            retained_changes = [
                self._table.draft(
                    joined_df.filter(F.isnotnull("_change")).select("_change.*")
                )
            ]
        self._table.commit(
            _EMPTY_STATE | {"copy": snapshot, "changes": retained_changes}, version
        )
        self._extract = None

    def start_over(self, extract: DataFrame, entries: DataFrame) -> None:
        """Reset the table to a snapshot of ``extract`` with ``entries`` applied."""
        version = self._table.notes.next_number()
        state = _EMPTY_STATE | {"copy": self._copies.draft(extract)}
        self._extract = None
        updates_df = _match_records_to_update(
            entries, self._records(state, marked=True)
        )
        change_set = self._table.draft(_to_change_records(updates_df, version))
        self._commit(state, change_set, change_set, version)

    def superseded(self) -> list[Location]:
        """Return the folders of obsolete snapshots and change sets, excluding the write log."""
        commits = self._table.notes.all()

        def get_folder_names(parts: list[dict | None]) -> set[str]:
            return {part["data"] for part in parts if part}

        all_folders = get_folder_names(
            [
                part
                for commit in commits
                for part in (commit["copy"], *commit["changes"])
            ]
        )
        state = self._state()
        active_folders = get_folder_names(
            [state["copy"], *state["changes"], *(commit["log"] for commit in commits)]
        )
        return [
            self._table.folder / name for name in sorted(all_folders - active_folders)
        ]

    def _state(self) -> dict:
        return self._table.notes.latest() or _EMPTY_STATE

    def _next_version(self) -> tuple[int, dict]:
        """Return the version number and base state for the next write."""
        version = self._table.notes.next_number()
        state = self._state()
        if isinstance(self._extract, Location):
            state = state | {"copy": None, "path": self._extract.qualified().path}
        elif self._extract is not None and not self._extract.inputFiles():
            # Snapshot data that is not file-backed (e.g. a query result); it may be gone next time.
            state = state | {"copy": self._copies.draft(self._extract), "path": None}
        elif self._extract is not None:
            state = state | {"copy": None, "path": None}
        return version, state

    def _commit(self, state: dict, change_set: dict, log: dict, version: int) -> None:
        prior_changes = state["changes"]
        if len(prior_changes) >= self._max_parts:
            prior_changes = [
                self._table.draft(self._newest(self._table.load(prior_changes)))
            ]
        self._table.commit(
            state | {"changes": [*prior_changes, change_set], "log": log}, version
        )
        if state["copy"]:
            self._extract = None

    def _extract_of(self, state: dict) -> DataFrame:
        spark = self._table.folder.spark
        extract = self._extract
        if extract is None and state["copy"]:
            return self._copies.load([state["copy"]])
        if extract is None and state["path"]:
            extract = Location(spark, state["path"])
        if extract is None:
            raise FileNotFoundError(
                f"The master at {self._table.folder} needs an extract"
            )
        return (
            spark.read.parquet(extract.pattern)
            if isinstance(extract, Location)
            else extract
        )

    @staticmethod
    def _newest(changes_df: DataFrame) -> DataFrame:
        return first_per_group(changes_df, ["rec_no"], [F.desc("version")])

    def _with_changes(
        self,
        records_df: DataFrame,
        state: dict,
        persons_df: DataFrame | None,
        marked: bool,
    ) -> DataFrame:
        """Left-join each record to its latest change, as ``_change``, if that still applies."""
        changes_df = self._table.load(state["changes"])
        columns = changes_df.columns if marked else _OVERLAY_COLUMNS
        can_broadcast = is_broadcastable(changes_df, columns)
        if persons_df is not None and not can_broadcast:
            changes_df = make_key_filter(persons_df, "ss")(changes_df, "ssn")
        if len(state["changes"]) > 1:
            changes_df = self._newest(changes_df)
        overlay_df = changes_df.select(F.struct(*columns).alias("_change"))
        change = F.col("_change")
        join_condition = (
            (F.col("rec_no") == change["rec_no"])
            & (F.col("ssn") == change["ssn"])
            & (~is_entered() | (F.col("entered_date") == change["seen_entry"]))
        )
        return records_df.join(
            F.broadcast(overlay_df) if can_broadcast else overlay_df,
            join_condition,
            "left",
        )

    def _records(
        self, state: dict, persons_df: DataFrame | None = None, marked: bool = False
    ) -> DataFrame:
        records_df = self._extract_of(state)
        if persons_df is not None:
            records_df = make_key_filter(persons_df, "ss")(records_df, "ssn")
        audit_columns = {
            "seen_entry": F.col("entered_date"),
            "provenance": F.lit(None).cast(_PROVENANCE_SCHEMA),
            "n_writes": F.lit(0).cast("long"),
            "changed": F.lit(False),
        }
        if not state["changes"]:
            return records_df.withColumns(audit_columns) if marked else records_df

        change = F.col("_change")
        has_change = change.isNotNull()
        merged_columns = {
            name: F.when(has_change, change[name]).otherwise(F.col(name))
            for name in _DATE_COLUMNS
        }
        if marked:
            provenance_fields = ", ".join(
                f"_change.{name}" for name in PROVENANCE_TYPES
            )
            merged_columns |= audit_columns | {
                "provenance": F.when(
                    has_change, F.expr(f"struct({provenance_fields})")
                ),
                "n_writes": F.coalesce(change["n_writes"], audit_columns["n_writes"]),
                "changed": holds(
                    change["version"] == self._table.notes.next_number() - 1
                ),
            }
        joined_df = self._with_changes(records_df, state, persons_df, marked)
        return joined_df.withColumns(merged_columns).drop("_change")
