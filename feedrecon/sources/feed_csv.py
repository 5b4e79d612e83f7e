"""Read CSV deliveries by header name and write cleaned feeds.

A delivery is one CSV file, or a directory of part files ordered by name, each of which may repeat
the header. An optional ``ROW_ID`` column defines the row order. Files are read line by line, so
large files are split across tasks and a malformed line does not affect other lines.
"""

from collections import defaultdict
from collections.abc import Sequence
from dataclasses import dataclass
from fnmatch import fnmatchcase
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from feedrecon.functions.csv_text import (
    BYTE_ORDER_MARK,
    parse_header_names,
    split_csv_line,
)
from feedrecon.functions.fields import compute_once, holds
from feedrecon.operators.ordering import forward_fill, with_position
from feedrecon.plans.feed import FEED_COLUMNS, best_report_order
from feedrecon.sources.formats import CSV
from feedrecon.sources.storage import Location, materialize
from feedrecon.sources.tables import create_local_df
from feedrecon.sources.versions import SnapshotTable

REQUIRED_HEADER = tuple(name.upper() for name in FEED_COLUMNS)

# The columns of a raw report. `row_id` and `remark` are optional in a delivery.
REPORT_COLUMNS = ("row_id", *FEED_COLUMNS, "remark")

# Spark's readers skip names that start with an underscore or a dot.
VISIBLE_FILES_GLOB = "[!_.]*"

# A multiline record larger than this is assumed to be the result of unbalanced quotes.
MAX_RECORD_BYTES = 16 * 2**20

# Size of the line number range reserved for each part file of a delivery.
_PART_OFFSET_STRIDE = 2**44


class RefusedFile(ValueError):
    """Raised when a delivery cannot be ingested. May be transient if ``at_fault`` is false."""

    def __init__(self, location: Location, reason: str, at_fault: bool = True):
        super().__init__(f"{location.path}: {reason}")
        self.path = location.path
        self.reason = reason
        self.at_fault = at_fault


def _read_first_line(part: Location) -> str:
    return part.first_line().removeprefix(BYTE_ORDER_MARK)


@dataclass(frozen=True)
class Delivery:
    """A delivery's part files and its header line, with any byte-order mark (BOM) removed."""

    location: Location
    parts: Sequence[Location]
    header: str

    @classmethod
    def at(cls, location: Location) -> "Delivery":
        """Return the delivery at ``location`` without validating its header."""
        parts = [location]
        if location.is_folder():
            parts = [entry.location for entry in location.find(VISIBLE_FILES_GLOB)]
        return cls(location, parts, _read_first_line(parts[0]) if parts else "")

    @property
    def names(self) -> tuple[str, ...]:
        """The column names parsed from the header."""
        return parse_header_names(self.header)


def open_delivery(location: Location) -> Delivery:
    """Validate and return the delivery at ``location``.

    Raises :class:`RefusedFile` if it is missing or hidden, lacks a required column, or has
    parts with different headers.
    """
    if not location.exists():
        raise RefusedFile(location, "no such file")
    if not fnmatchcase(location.name, VISIBLE_FILES_GLOB):
        raise RefusedFile(
            location, "Spark skips files whose name starts with '_' or '.'"
        )
    delivery = Delivery.at(location)
    if missing := [name for name in REQUIRED_HEADER if name not in delivery.names]:
        raise RefusedFile(location, f"missing columns {','.join(missing)}")
    for line in set(map(_read_first_line, delivery.parts[1:])) - {delivery.header}:
        if set(REQUIRED_HEADER) <= set(parse_header_names(line)):
            raise RefusedFile(location, "its parts have different headers")
    return delivery


def _read_lines(deliveries_by_turn: dict[int, Delivery], **options: str) -> DataFrame:
    """Read all lines of the deliveries in one scan as ``turn``, ``line_no`` and ``line_text``.

    ``line_no`` is the byte offset of the line's block plus its row index within the task. A block
    has fewer lines than bytes, so the numbers increase through the file and are deterministic
    across retries.
    """
    parts = [
        (part, turn, part_index * _PART_OFFSET_STRIDE)
        for turn, delivery in deliveries_by_turn.items()
        for part_index, part in enumerate(delivery.parts)
    ]
    spark = parts[0][0].spark
    raw_lines = spark.read.text([part.pattern for part, *_ in parts], **options)
    index_in_task = F.monotonically_increasing_id().bitwiseAND(2**33 - 1)
    lines = raw_lines.select(
        F.col("_metadata.file_path").alias("uri"),
        (F.col("_metadata.file_block_start") + index_in_task).alias("line_no"),
        F.col("value").alias("line_text"),
    )
    if len(parts) == 1:
        return lines.select(F.lit(parts[0][1]).alias("turn"), "line_no", "line_text")
    part_rows = [(part.uri, turn, offset) for part, turn, offset in parts]
    part_lookup = create_local_df(
        spark, part_rows, "uri string, turn int, first bigint"
    )
    turn = F.coalesce("turn", F.raise_error(F.concat(F.lit("Unexpected file "), "uri")))
    return lines.join(F.broadcast(part_lookup), "uri", "left").select(
        turn.alias("turn"),
        (F.col("first") + F.col("line_no")).alias("line_no"),
        "line_text",
    )


def _filter_data_lines(lines: DataFrame, header: str) -> DataFrame:
    """Drop empty lines and headers, including BOM-prefixed headers in concatenated files."""
    return lines.filter(~F.col("line_text").isin("", header, BYTE_ORDER_MARK + header))


def _has_expected_field_count(fields: Column, delivery: Delivery) -> Column:
    return F.array_size(fields).eqNullSafe(len(delivery.names))


def _records(turn: int, delivery: Delivery) -> DataFrame:
    """Read lines like :func:`_read_lines`, merging those spanned by a multiline quoted value.

    Such a value starts on a line with an odd number of quotes and ends on the next such line.
    Unbalanced quotes would merge the valid lines between them, so they raise
    :class:`RefusedFile`.
    """
    text = F.col("line_text")
    lines = _read_lines({turn: delivery}, lineSep="\n")
    strip_trailing_cr = {"line_text": F.regexp_replace(text, r"\r\z", "")}
    has_odd_quotes = F.regexp_count(text, F.lit('"')) % 2 == 1
    n_boundary_lines = lines.filter(has_odd_quotes).count()
    if n_boundary_lines == 0:
        return lines.withColumns(strip_trailing_cr)
    quote_error = RefusedFile(
        delivery.location, "a quote is left open, which would hide other lines"
    )
    if n_boundary_lines % 2:
        raise quote_error

    boundary_lines = with_position(lines.filter(has_odd_quotes), ["line_no"])
    tagged = boundary_lines.unionByName(
        lines.filter(~has_odd_quotes), allowMissingColumns=True
    )
    tagged = materialize(forward_fill(tagged, ["turn"], ["line_no"], ["position"]))
    is_multiline = has_odd_quotes | holds(F.col("position") % 2 == 1)
    record_groups = tagged.filter(is_multiline).groupBy(
        "turn", F.ceil(F.col("position") / 2)
    )
    too_long = F.sum(F.octet_length(text) + 1) > MAX_RECORD_BYTES
    if not record_groups.agg(too_long.alias("too_long")).filter("too_long").isEmpty():
        raise quote_error
    sorted_lines = F.sort_array(F.collect_list(F.struct("line_no", text)))["line_text"]
    merged_lines = record_groups.agg(
        F.min("line_no").alias("line_no"),
        F.array_join(sorted_lines, "\n").alias("line_text"),
    ).withColumns(strip_trailing_cr)
    if not merged_lines.filter(
        ~_has_expected_field_count(split_csv_line(text), delivery)
    ).isEmpty():
        raise quote_error
    single_lines = tagged.filter(~is_multiline).withColumns(strip_trailing_cr)
    return single_lines.select(*lines.columns).union(
        merged_lines.select(*lines.columns)
    )


def _parse_lines(lines: DataFrame, delivery: Delivery) -> DataFrame:
    columns = delivery.names
    is_valid = f"array_size(fields) = {len(columns)}"

    def field_expr(name: str) -> str:
        if name.upper() not in columns:
            return "string(NULL)"
        return f"if({is_valid}, nullif(get(fields, {columns.index(name.upper())}), ''), NULL)"

    return (
        _filter_data_lines(lines, delivery.header)
        .withColumn("fields", compute_once(split_csv_line(F.col("line_text"))))
        .selectExpr(
            "turn",
            f"coalesce(try_cast({field_expr('row_id')} AS bigint), line_no) AS row_id",
            *(f"{field_expr(name)} AS {name}" for name in REPORT_COLUMNS[1:]),
            f"if({is_valid}, NULL, line_text) AS line_text",
        )
    )


def _group_by_header(
    deliveries: Sequence[Delivery],
) -> list[tuple[Delivery, dict[int, Delivery]]]:
    """Group deliveries by header so that each group can be read in one scan.

    Returns one pair per group: its first delivery, and all its deliveries keyed by ``turn``.
    """
    groups: dict[str, dict[int, Delivery]] = defaultdict(dict)
    for turn, delivery in enumerate(deliveries, start=1):
        if delivery.parts:
            groups[delivery.header][turn] = delivery
    return [(group[min(group)], group) for group in groups.values()]


def read_deliveries(
    deliveries: Sequence[Delivery], multiline: bool = False
) -> DataFrame:
    """Read each data line as a raw report, with ``turn`` as its delivery's 1-based sequence number.

    Columns may be in any order, and empty strings become null. A line is *malformed* if its quoting
    is invalid or its field count differs from the header's. Malformed lines have null fields and
    are the only rows with a non-null ``line_text``.

    ``multiline`` allows line breaks inside quoted values, at the cost of reading each file twice
    and sorting any file that contains them. In this mode, an unclosed quote raises
    :class:`RefusedFile`.
    """
    if multiline:
        scans = [
            (delivery, _records(turn, delivery))
            for turn, delivery in enumerate(deliveries, start=1)
        ]
    else:
        scans = [
            (first, _read_lines(group)) for first, group in _group_by_header(deliveries)
        ]
    return reduce(
        DataFrame.union, (_parse_lines(lines, delivery) for delivery, lines in scans)
    )


def read_feed(location: Location, multiline: bool = False) -> DataFrame:
    """Read one delivery with :func:`read_deliveries`. Malformed lines have a null key."""
    return read_deliveries([open_delivery(location)], multiline).drop("turn")


def count_data_lines(paths: Sequence[Location]) -> DataFrame:
    """Return ``filename`` and ``n_lines`` for files with data lines, without validating headers."""
    filename = F.element_at(F.lit([path.name for path in paths]), F.col("turn"))
    scans = (
        _filter_data_lines(_read_lines(group), first.header).select("turn")
        for first, group in _group_by_header(list(map(Delivery.at, paths)))
    )
    data_lines = reduce(
        DataFrame.union, scans, create_local_df(paths[0].spark, [], "turn int")
    )
    return data_lines.groupBy(filename.alias("filename")).agg(
        F.count("*").alias("n_lines")
    )


class CleanFeedStore:
    """CSV store for deduplicated feeds, sorted by descending score; each is a valid delivery.

    ``feed_column`` identifies each feed and is used as the partition column.
    """

    def __init__(self, folder: Location, feed_column: str):
        self._feed = feed_column
        self._table = SnapshotTable(folder, CSV, [feed_column])

    def exists(self) -> bool:
        """Return whether feeds have been written to this store."""
        return self._table.exists()

    def write(self, reports: DataFrame) -> None:
        """Write scored reports. A large feed spans several part files, ordered by name."""
        columns = (F.col(name).alias(name.upper()) for name in REPORT_COLUMNS)
        self._table.write(
            reports.orderBy(self._feed, *best_report_order()).select(
                self._feed, *columns
            )
        )

    def read(self) -> DataFrame:
        """Read the stored reports, with ``position`` as the row number across each feed's files."""
        reports = self._table.read().withColumn("part", F.col("_metadata.file_name"))
        feed_window = Window.partitionBy(self._feed).orderBy("part")
        offsets = (
            reports.groupBy(self._feed, "part")
            .count()
            .withColumn("offset", F.sum("count").over(feed_window) - F.col("count"))
        )
        part_window = Window.partitionBy(self._feed, "part").orderBy("line")
        return (
            reports.withColumn("line", F.monotonically_increasing_id())
            .withColumn("place", F.row_number().over(part_window))
            .join(offsets, [self._feed, "part"])
            .select(
                self._feed,
                (F.col("offset") + F.col("place")).alias("position"),
                *(F.col(name.upper()).alias(name) for name in REPORT_COLUMNS),
            )
        )
