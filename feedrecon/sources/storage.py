"""Hadoop file system paths, and scratch storage that survives executor loss."""

from __future__ import annotations

import re
import tempfile
import uuid
from dataclasses import dataclass
from datetime import datetime
from functools import cached_property, partial

from pyspark.sql import DataFrame, SparkSession

from feedrecon.session import run_concurrently

CHECKPOINT_SETTING = "spark.checkpoint.dir"


@dataclass(frozen=True)
class FileStatus:
    """Listing metadata for a file or folder. ``modified_at`` is in local time."""

    location: Location
    is_folder: bool
    modified_at: datetime
    is_empty_file: bool


class Location:
    """A path on any file system that Spark can read, for listings and small marker files."""

    def __init__(self, spark: SparkSession, path: object):
        self.spark = spark
        self.path = str(path).rstrip("/")

    def __truediv__(self, name: str) -> Location:
        return Location(self.spark, f"{self.path}/{name}")

    def __str__(self) -> str:
        return self.path

    @property
    def name(self) -> str:
        """The final path component."""
        return self.path.rsplit("/", 1)[-1]

    @property
    def pattern(self) -> str:
        """The path with glob characters escaped, so that Spark readers treat it literally."""
        return re.sub(r"([\\*?\[\]{}])", r"\\\1", self.path)

    @cached_property
    def hadoop_path(self):
        """The path as a Hadoop ``Path``."""
        return getattr(self.spark._jvm, "org.apache.hadoop.fs.Path")(self.path)

    @cached_property
    def file_system(self):
        """The Hadoop ``FileSystem`` for this path."""
        return self.hadoop_path.getFileSystem(self.spark._jsc.hadoopConfiguration())

    def qualified(self) -> Location:
        """Return the fully qualified path, which is independent of the working directory."""
        return Location(
            self.spark, self.file_system.makeQualified(self.hadoop_path).toString()
        )

    @cached_property
    def uri(self) -> str:
        """The fully qualified, percent-encoded URI, as it appears in ``_metadata.file_path``."""
        return self.qualified().hadoop_path.toUri().toString()

    def exists(self) -> bool:
        """Return whether a file or folder exists at this path."""
        return self.file_system.exists(self.hadoop_path)

    def is_folder(self) -> bool:
        """Return whether this path is a folder."""
        return self.file_system.isDirectory(self.hadoop_path)

    def size(self) -> int:
        """Return the size in bytes of this file, or of all files under this folder."""
        return self.file_system.getContentSummary(self.hadoop_path).getLength()

    def state(self) -> list[int] | None:
        """Return a size and mtime fingerprint for change detection, or None for a missing path."""
        if not self.exists():
            return None
        statuses = self.file_system.listStatus(self.hadoop_path)
        return [self.size(), sum(status.getModificationTime() for status in statuses)]

    def find(self, pattern: str = "*") -> list[FileStatus]:
        """List the entries under this folder that match a glob pattern, sorted by path."""
        glob_path = Location(self.spark, f"{self.pattern}/{pattern}")
        entries = [
            FileStatus(
                Location(self.spark, status.getPath().toString()),
                status.isDirectory(),
                datetime.fromtimestamp(status.getModificationTime() / 1000),
                status.getLen() == 0 and status.isFile(),
            )
            for status in self.file_system.globStatus(glob_path.hadoop_path) or ()
        ]
        return sorted(entries, key=lambda entry: entry.location.path)

    def first_line(self) -> str:
        """Read only the first line of a UTF-8 file, decompressing it if needed."""
        jvm = self.spark._jvm
        codec_factory = getattr(
            jvm, "org.apache.hadoop.io.compress.CompressionCodecFactory"
        )
        codec = codec_factory(self.file_system.getConf()).getCodec(self.hadoop_path)
        stream = self.file_system.open(self.hadoop_path)
        try:
            if codec:
                stream = codec.createInputStream(stream)
            reader = getattr(jvm, "java.io.InputStreamReader")(stream, "UTF-8")
            return getattr(jvm, "java.io.BufferedReader")(reader).readLine() or ""
        finally:
            stream.close()

    def create(self, content: str | bytes) -> None:
        """Atomically create a small file. The path must not already exist."""
        if self.exists():
            raise FileExistsError(self.path)
        temp_path = Location(self.spark, f"{self.path}.{generate_unique_name('draft')}")
        stream = self.file_system.create(temp_path.hadoop_path, False)
        try:
            stream.write(content.encode() if isinstance(content, str) else content)
        finally:
            stream.close()
        temp_path.move_to(self)

    def move_to(self, target: Location) -> None:
        """Move this file or folder to ``target``, which must not already exist."""
        self.file_system.mkdirs(target.hadoop_path.getParent())
        if target.exists() or not self.file_system.rename(
            self.hadoop_path, target.hadoop_path
        ):
            raise FileExistsError(target.path)

    def copy_to(self, target: Location) -> None:
        """Copy a small file or folder to a new path without launching a Spark job."""
        source_fs = self.file_system
        getattr(self.spark._jvm, "org.apache.hadoop.fs.FileUtil").copy(
            source_fs,
            self.hadoop_path,
            target.file_system,
            target.hadoop_path,
            False,
            source_fs.getConf(),
        )


def generate_unique_name(label: str) -> str:
    """Return ``label`` with a random suffix that makes it unique across runs."""
    return f"{label}-{uuid.uuid4().hex[:16]}"


# Folders allocated by this process, keyed by unique name.
_own_folders: dict[str, tuple[SparkSession, str]] = {}


def allocate_folder(parent: Location, label: str) -> Location:
    """Return a uniquely named folder path, registered for :func:`remove_owned_folder`."""
    folder = parent / generate_unique_name(label)
    _own_folders[folder.name] = folder.spark, folder.path
    return folder


def remove_owned_folder(name: str) -> bool:
    """Delete a folder if this process got it from :func:`allocate_folder`; return True if deleted."""
    if name not in _own_folders:
        return False
    folder = Location(*_own_folders.pop(name))
    return folder.file_system.delete(folder.hadoop_path, True)


def get_checkpoint_root(spark: SparkSession) -> Location:
    """Return the configured checkpoint directory, which must be accessible to all executors.

    It may be unset only in local mode, where it defaults to a temporary directory.
    """
    sc = spark.sparkContext
    path = spark.conf.get(CHECKPOINT_SETTING, None) or sc.getCheckpointDir()
    if not path:
        if not sc.master.startswith("local"):
            raise RuntimeError(
                f"Set {CHECKPOINT_SETTING} to a folder that all executors share"
            )
        sc.setCheckpointDir(tempfile.mkdtemp(prefix="feedrecon-"))
        path = sc.getCheckpointDir()
    return Location(spark, path)


class ScratchDirectory:
    """A temporary folder under :func:`get_checkpoint_root` for intermediate tables.

    The tables contain personal data, so the folder is deleted when the application ends, or on
    leaving the ``with`` block when used as a context manager.
    """

    def __init__(self, spark: SparkSession, label: str = "scratch"):
        self.folder = get_checkpoint_root(spark) / generate_unique_name(
            f"feedrecon-{label}"
        )
        self.folder.file_system.mkdirs(self.folder.hadoop_path)
        self.folder.file_system.deleteOnExit(self.folder.hadoop_path)

    def __enter__(self) -> ScratchDirectory:
        return self

    def __exit__(self, *error: object) -> None:
        self.folder.file_system.delete(self.folder.hadoop_path, True)
        self.folder.file_system.cancelDeleteOnExit(self.folder.hadoop_path)


def materialize(df: DataFrame, scratch: ScratchDirectory | None = None) -> DataFrame:
    """Write a DataFrame to shared storage and read it back, so that it is computed only once.

    This truncates the lineage and keeps the contents stable even if executors are lost later.
    """
    spark = df.sparkSession
    table_path = (scratch or ScratchDirectory(spark)).folder / generate_unique_name(
        "table"
    )
    df.write.parquet(table_path.path)
    return spark.read.schema(df.schema).parquet(table_path.pattern)


def materialize_all(*tables: DataFrame) -> list[DataFrame]:
    """Run :func:`materialize` on several independent DataFrames concurrently."""
    return run_concurrently(
        tables[0].sparkSession, [partial(materialize, df) for df in tables]
    )
