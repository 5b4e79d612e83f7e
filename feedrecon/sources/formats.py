"""File formats for table storage."""

from collections.abc import Mapping, Sequence
from dataclasses import dataclass, field

from pyspark.sql import DataFrame
from pyspark.sql.types import StructType

from feedrecon.sources.storage import Location

# RFC 4180 dialect: quotes are escaped by doubling, and surrounding whitespace is preserved.
CSV_DIALECT = {
    "quote": '"',
    "escape": '"',
    "ignoreLeadingWhiteSpace": "false",
    "ignoreTrailingWhiteSpace": "false",
}


@dataclass(frozen=True)
class TableFormat:
    """A Spark file format and the options needed to round-trip data through it."""

    name: str
    options: Mapping[str, str] = field(default_factory=dict)

    def write(
        self, df: DataFrame, folder: Location, partition_by: Sequence[str] = ()
    ) -> None:
        """Write ``df`` to ``folder``, which must not already exist."""
        df.write.save(
            folder.path,
            self.name,
            partitionBy=list(partition_by) or None,
            **self.options
        )

    def read(self, folders: Sequence[Location], schema: StructType) -> DataFrame:
        """Read folders that were written with the given schema."""
        paths = [folder.pattern for folder in folders]
        df = folders[0].spark.read.load(paths, self.name, schema, **self.options)
        return df if df.columns == schema.names else df.select(*schema.names)


PARQUET = TableFormat("parquet")

# Values may contain line breaks, so part files are not splittable. Cap their row count instead.
CSV = TableFormat(
    "csv",
    {
        **CSV_DIALECT,
        "header": "true",
        "multiLine": "true",
        "maxRecordsPerFile": "1000000",
        "timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSSSSS",
    },
)

FORMATS = {"parquet": PARQUET, "csv": CSV}
