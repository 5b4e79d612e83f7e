"""Atomic writes to plain Parquet or CSV folders.

Every write goes to a new folder and becomes visible only once a numbered commit references it.
Readers follow the commit log, so they never see a partial write, and nothing is ever overwritten.
"""

import json
from collections import Counter
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, Observation
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from feedrecon.operators.joins import make_key_filter
from feedrecon.operators.ordering import first_per_group
from feedrecon.operators.sizes import cache_size, size_metrics
from feedrecon.sources.formats import PARQUET, TableFormat
from feedrecon.sources.storage import Location, allocate_folder
from feedrecon.sources.tables import create_local_df


class ConcurrentModificationError(RuntimeError):
    """Raised when another job committed to a table after this job read its base version."""


class CommitLog:
    """An append-only log of JSON commits, with one immutable file per version."""

    def __init__(self, folder: Location):
        self._folder = folder / "_versions"
        self._read_so_far: dict[int, dict] = {}

    @property
    def pattern(self) -> str:
        """The glob pattern that matches the commit files."""
        return f"{self._folder.pattern}/*.json"

    def numbers(self, before: int | None = None) -> list[int]:
        """Return the committed versions in ascending order, optionally only below ``before``."""
        filenames = (status.location.name for status in self._folder.find("*.json"))
        versions = sorted(int(filename.removesuffix(".json")) for filename in filenames)
        return [version for version in versions if before is None or version < before]

    def read(self, version: int) -> dict:
        """Return the commit for the given version."""
        if version not in self._read_so_far:
            self._read_so_far[version] = json.loads(self._file(version).first_line())
        return self._read_so_far[version]

    def all(self, before: int | None = None) -> list[dict]:
        """Return all commits, oldest first."""
        return [self.read(version) for version in self.numbers(before)]

    def latest(self, before: int | None = None) -> dict | None:
        """Return the latest commit, or None if there is none."""
        versions = self.numbers(before)
        return self.read(versions[-1]) if versions else None

    def next_number(self) -> int:
        """Return the version number that follows the latest commit."""
        return max(self.numbers(), default=0) + 1

    def add(self, commit: dict, version: int | None = None) -> dict:
        """Write a commit at the given version (default: the next) and return the stored commit.

        An existing version keeps its original commit, which makes retries idempotent.
        """
        if version is None:
            version = self.next_number()
        elif self._file(version).exists():
            return self.read(version)
        self._file(version).create(json.dumps(commit))
        return commit

    def _file(self, version: int) -> Location:
        return self._folder / f"{version:08d}.json"


class VersionedTable:
    """A table made of staged data folders and the commit log that makes them visible.

    A ``measured`` table collects size metrics during the write, so that broadcast decisions and
    row counts do not need another scan.
    """

    def __init__(
        self,
        folder: Location,
        table_format: TableFormat = PARQUET,
        partition_by: Sequence[str] = (),
        measured: bool = False,
    ):
        self.folder = folder
        self.notes = CommitLog(folder)
        self._format = table_format
        self._partition_by = partition_by
        self._measured = measured
        self._last_loaded: tuple[list[dict], DataFrame] | None = None

    def draft(self, df: DataFrame, **metadata: object) -> dict:
        """Stage the rows in a new data folder and return the pending commit."""
        data_dir = allocate_folder(self.folder, "data")
        observation = Observation()
        observed_df = (
            df.observe(observation, *size_metrics(df)) if self._measured else df
        )
        self._format.write(observed_df, data_dir, self._partition_by)
        commit = {"data": data_dir.name, "schema": df.schema.jsonValue(), **metadata}
        return commit | {"size": observation.get} if self._measured else commit

    def load(self, commits: list[dict]) -> DataFrame:
        """Read the data referenced by the given commits."""
        if (cached := self._last_loaded) and cached[0] == commits:
            return cached[1]
        schema = StructType.fromJson(commits[-1]["schema"])
        df = self._format.read(
            [self.folder / commit["data"] for commit in commits], schema
        )
        if all(commit.get("size") for commit in commits):
            cache_size(
                df, sum((Counter(commit["size"]) for commit in commits), Counter())
            )
        self._last_loaded = commits, df
        return df

    def commit(self, pending_commit: dict, version: int) -> None:
        """Commit a write that was based on the version before ``version``.

        Raises :class:`ConcurrentModificationError` rather than lose another job's concurrent write.
        """
        if self.notes.add(pending_commit, version) != pending_commit:
            raise ConcurrentModificationError(
                f"{self.folder} has changed; run the job again"
            )


class SnapshotTable(VersionedTable):
    """A table in which each version is a full snapshot."""

    def exists(self) -> bool:
        """Return whether any version has been committed."""
        return bool(self.notes.numbers())

    def read(self) -> DataFrame | None:
        """Return the latest snapshot, or None if there is none yet."""
        commit = self.notes.latest()
        return self.load([commit]) if commit else None

    def write(self, df: DataFrame, **metadata: object) -> DataFrame:
        """Write a new snapshot, with ``metadata`` in its commit, and read it back."""
        return self.load([self.notes.add(self.draft(df, **metadata))])

    def update(self, build: Callable[[], DataFrame], **metadata: object) -> DataFrame:
        """Write and :meth:`commit` a snapshot that is derived from the latest version."""
        version = self.notes.next_number()
        pending_commit = self.draft(build(), **metadata)
        self.commit(pending_commit, version)
        return self.load([pending_commit])

    def write_once(self, build: Callable[[], DataFrame]) -> DataFrame:
        """Return the snapshot, building and writing it only if no earlier attempt has done so."""
        existing_df = self.read()
        return self.write(build()) if existing_df is None else existing_df


class _FixedSchemaTable(VersionedTable):
    """A Parquet table that stores only its declared columns and reads as empty until written."""

    def __init__(self, folder: Location, schema: str):
        super().__init__(folder)
        self._empty = create_local_df(folder.spark, [], schema)

    def draft(self, df: DataFrame, **metadata: object) -> dict:
        return super().draft(df.select(*self._empty.columns), **metadata)

    def load(self, commits: list[dict]) -> DataFrame:
        return super().load(commits) if commits else self._empty


class UpsertTable(_FixedSchemaTable):
    """A merge-on-read table with one row per ``key``, upserted in numbered batches.

    A batch writes only its own rows, and a read takes the latest row per key. To keep reads cheap,
    the table is compacted once it would have more than ``max_parts`` parts.
    """

    def __init__(
        self, folder: Location, schema: str, key: Sequence[str], max_parts: int = 16
    ):
        super().__init__(folder, f"{schema}, _batch bigint")
        self._key = key
        self._max_parts = max_parts

    def read(
        self, before: int | None = None, keys: DataFrame | None = None
    ) -> DataFrame:
        """Return the merged result of all batches, or of those below ``before``.

        Given materialized ``keys``, rows whose first key column has no match there may be pruned.
        """
        parts = self._parts(before)
        df = self.load(parts)
        if parts and keys is not None:
            df = make_key_filter(keys, self._key[0])(df, self._key[0])
        return (self._newest(df) if len(parts) > 1 else df).drop("_batch")

    def upsert(self, df: DataFrame, batch_id: int) -> None:
        """Upsert a batch, which must have at most one row per key."""
        df = df.withColumn("_batch", F.lit(batch_id).cast("long")).select(
            *self._empty.columns
        )
        parts = self._parts(before=batch_id)
        if len(parts) >= self._max_parts:
            df = self._newest(df.union(self.load(parts)))
            parts = []
        self.notes.add(self.draft(df, parts=len(parts) + 1), batch_id)

    def _parts(self, before: int | None) -> list[dict]:
        versions = self.notes.numbers(before)
        n_parts = self.notes.read(versions[-1])["parts"] if versions else 0
        return [self.notes.read(version) for version in versions[-n_parts:]]

    def _newest(self, df: DataFrame) -> DataFrame:
        return first_per_group(df, self._key, [F.desc("_batch")])


class AppendTable(_FixedSchemaTable):
    """An append-only table whose writes are idempotent per batch ID."""

    def read(self, before: int | None = None) -> DataFrame:
        """Return the rows of all batches, or of those below ``before``."""
        return self.load(self.notes.all(before))

    def append(
        self, df: DataFrame, batch_id: int | None = None, **metadata: object
    ) -> DataFrame:
        """Append a batch, with ``metadata`` in its commit, and read that batch back."""
        return self.load([self.notes.add(self.draft(df, **metadata), batch_id)])
