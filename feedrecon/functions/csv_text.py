"""Strict RFC 4180 CSV line parsing, shared by all delivery readers.

Spark's CSV reader silently tolerates malformed quoting and extra fields. That could record a death
from a corrupt line, or drop the lines that follow it.
"""

import re

from pyspark.sql import Column
from pyspark.sql import functions as F

BYTE_ORDER_MARK = "\N{BYTE ORDER MARK}"

# Matches one field and its trailing comma. Possessive quantifiers avoid stack overflow on long input.
_FIELD_PATTERN = r'("[^"]*+(?:""[^"]*+)*+"|[^",]*+),'


def split_csv_line(line: Column) -> Column:
    """Split a CSV line into unquoted values; return null if its quoting is malformed."""
    fields = F.regexp_extract_all(
        F.concat(line, F.lit(",")), F.lit(rf"\G{_FIELD_PATTERN}"), 1
    )

    def unquote(field: Column) -> Column:
        unescaped = F.replace(
            F.substring(field, 2, F.length(field) - 2), F.lit('""'), F.lit('"')
        )
        return F.when(field.startswith('"'), unescaped).otherwise(field)

    return F.when(~line.contains('"'), F.split(line, ",")).when(
        F.array_join(fields, ",") == line, F.transform(fields, unquote)
    )


def parse_header_names(header: str) -> tuple[str, ...]:
    """Parse a header's column names. Malformed headers are split on commas to recover usable names."""
    if not re.fullmatch(f"(?:{_FIELD_PATTERN})*+", f"{header},"):
        return tuple(name.strip('"') for name in header.split(","))
    fields = re.findall(_FIELD_PATTERN, f"{header},")
    return tuple(
        name[1:-1].replace('""', '"') if name[:1] == '"' else name for name in fields
    )
