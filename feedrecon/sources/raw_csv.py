"""Validate CSV files with different layouts in one scan, from a folder or a table of raw lines.

Each file is parsed against its own header, using the same rules as a pipeline run.

*Lines* have ``filename``, ``line_text`` and a ``line_no`` of any type that sorts in file order.
*Headers* have ``filename`` and the ``line_text`` of each file's first line.
"""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from feedrecon.functions.csv_text import BYTE_ORDER_MARK, split_csv_line
from feedrecon.functions.fields import compute_once, is_blank, parse_date, parse_score
from feedrecon.operators.joins import dimension_join
from feedrecon.plans.feed import FEED_COLUMNS
from feedrecon.sources.feed_csv import REQUIRED_HEADER, VISIBLE_FILES_GLOB, Delivery
from feedrecon.sources.storage import Location
from feedrecon.sources.tables import create_local_df

_LINE_POSITION_TYPE = "struct<part: string, block: bigint, line: bigint>"


def read_lines(folder: Location) -> DataFrame:
    """Read the lines of all files in a folder, treating a subfolder's ordered parts as one file."""
    lines_df = folder.spark.read.text(folder.pattern, recursiveFileLookup=True)
    path = F.col("_metadata.file_path")
    top_level_name = F.substring_index(
        F.substring_index(path, "/", folder.uri.count("/") + 2), "/", -1
    )
    line_position = F.struct(
        "_metadata.file_name",
        "_metadata.file_block_start",
        F.monotonically_increasing_id(),
    ).cast(_LINE_POSITION_TYPE)
    return lines_df.select(
        F.url_decode(F.replace(top_level_name, F.lit("+"), F.lit("%2B"))).alias(
            "filename"
        ),
        line_position.alias("line_no"),
        F.col("value").alias("line_text"),
    )


def read_headers(folder: Location) -> DataFrame:
    """Read only the header of each file that :func:`read_lines` would scan."""
    files = (status.location for status in folder.find(VISIBLE_FILES_GLOB))
    headers = [(file.name, Delivery.at(file).header) for file in files]
    return create_local_df(folder.spark, headers, "filename string, line_text string")


def first_lines(lines_df: DataFrame) -> DataFrame:
    """Return the header line of each file in ``lines_df``."""
    return lines_df.groupBy("filename").agg(
        F.min_by("line_text", "line_no").alias("line_text")
    )


def _strip_bom(line: Column) -> Column:
    return F.when(line.startswith(BYTE_ORDER_MARK), F.substr(line, F.lit(2))).otherwise(
        line
    )


def parse_file_layouts(headers_df: DataFrame) -> DataFrame:
    """Parse the headers into one compact layout row per file.

    ``accepted`` files have no ``missing_columns``. ``places`` holds the positions of the required
    columns among ``width`` fields. The header length and digest are used to detect header lines.
    """
    positions = [
        F.coalesce(F.array_position("names", name), F.lit(0))
        for name in REQUIRED_HEADER
    ]
    missing_columns = (
        F.when(position == 0, name)
        for position, name in zip(positions, REQUIRED_HEADER)
    )
    # Fall back to a plain split, since a partly malformed header may still name its columns.
    fallback_names = F.transform(
        F.split("header", ","), lambda name: F.btrim(name, F.lit('"'))
    )
    return (
        headers_df.withColumn("header", _strip_bom(F.col("line_text")))
        .withColumn(
            "names",
            compute_once(F.coalesce(split_csv_line(F.col("header")), fallback_names)),
        )
        .select(
            "filename",
            F.concat_ws(",", *missing_columns).alias("missing_columns"),
            F.array(*positions).cast("array<int>").alias("places"),
            F.size("names").alias("width"),
            F.octet_length("header").alias("header_length"),
            F.sha2("header", 256).alias("header_digest"),
        )
        .withColumn("accepted", F.col("missing_columns") == "")
    )


def _is_header() -> Column:
    """Check whether a line, joined to its file's layout, is the header or a duplicate of it."""
    stripped_line = _strip_bom(F.col("line_text"))
    return F.when(
        F.octet_length(stripped_line) == F.col("header_length"),
        F.sha2(stripped_line, 256) == F.col("header_digest"),
    ).otherwise(False)


def parse_lines(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Parse the data lines of accepted files into raw feed columns and a ``malformed`` flag.

    Empty lines and repeated headers are dropped. A line is malformed if its quoting is invalid
    or its field count differs from the header's; its feed columns are then null.
    """
    line_text = F.col("line_text")
    is_well_formed = F.array_size("fields").eqNullSafe(F.col("width"))
    feed_columns = (
        F.expr(
            f"if(malformed, NULL, nullif(get(fields, places[{index}] - 1), '')) AS {name}"
        )
        for index, name in enumerate(FEED_COLUMNS)
    )
    return (
        dimension_join(
            lines_df.filter(line_text != ""),
            layouts_df,
            ["filename"],
            "inner",
            "line_no",
        )
        .filter(F.col("accepted") & ~_is_header())
        .withColumn("fields", compute_once(split_csv_line(line_text)))
        .withColumn("malformed", ~is_well_formed)
        .select(*lines_df.columns, "malformed", *feed_columns)
    )


def to_raw_reports(parsed_df: DataFrame) -> DataFrame:
    """Convert well-formed lines to raw reports, using ``line_no`` as ``row_id``."""
    return parsed_df.filter(~F.col("malformed")).select(
        "filename", F.col("line_no").alias("row_id"), *FEED_COLUMNS
    )


def build_validation_report(lines_df: DataFrame, layouts_df: DataFrame) -> DataFrame:
    """Return one row per file with its acceptance status and, if accepted, line and error counts."""
    is_malformed = F.col("malformed")
    metric_conditions = {
        "n_lines": F.lit(True),
        "n_malformed": is_malformed,
        "n_keyless": ~is_malformed & F.col("ss").isNull(),
        "n_bad_dates": ~is_blank("f_dod") & parse_date("f_dod").isNull(),
        "n_bad_scores": ~is_blank("q_factor") & parse_score("q_factor").isNull(),
    }
    counts_df = (
        parse_lines(lines_df, layouts_df)
        .groupBy("filename")
        .agg(
            *(
                F.count_if(condition).alias(name)
                for name, condition in metric_conditions.items()
            )
        )
    )
    return layouts_df.join(counts_df, "filename", "left").select(
        "filename",
        "accepted",
        "missing_columns",
        *(
            F.when(F.col("accepted"), F.coalesce(name, F.lit(0))).alias(name)
            for name in metric_conditions
        ),
    )
