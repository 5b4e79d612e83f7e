"""Field-level identity comparison between a report and a master record."""

from collections.abc import Sequence
from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrecon.functions.fields import clean_name, parse_day, normalize_person_key
from feedrecon.functions.periods import day_of

SAME = "same"
CLOSE = "close"
DIFFERENT = "different"
MISSING = "missing"
AGREEMENT_LEVELS = (SAME, CLOSE, DIFFERENT, MISSING)

# Identity fields and the maximum edit distance at which two values count as close.
MAX_EDIT_DISTANCES = {"number": 2, "last": 2, "first": 1, "born": 1, "gender": 0}
FIELDS = tuple(MAX_EDIT_DISTANCES)

# Sentinel value the master uses for an unknown birth date.
PLACEHOLDER_BIRTH_DATE = date(1900, 1, 1)


def _build_identity(
    ssn: str, last_name: str, first_name: str, birth_date: Column, gender: str
) -> Column:
    normalized_gender = F.upper(F.trim(gender))
    return F.struct(
        normalize_person_key(ssn).alias("number"),
        clean_name(last_name).alias("last"),
        clean_name(first_name).alias("first"),
        F.nullif(birth_date, F.lit(PLACEHOLDER_BIRTH_DATE))
        .cast("string")
        .alias("born"),
        F.when(normalized_gender.isin("F", "M"), normalized_gender).alias("gender"),
    )


def build_report_identity() -> Column:
    """Build a struct of a raw report's :data:`FIELDS` as strings, with null for unknown values."""
    return _build_identity("ss", "ln", "fn", parse_day("db"), "g")


def build_master_identity() -> Column:
    """Build a struct of a master record's :data:`FIELDS`, as in :func:`build_report_identity`."""
    return _build_identity("ssn", "last_name", "first_name", day_of("born"), "gender")


def agreement(
    left: str, right: str, labels: Sequence = AGREEMENT_LEVELS
) -> dict[str, Column]:
    """Compare two identity columns, labeling each field with its level in :data:`AGREEMENT_LEVELS`.

    Two values are close if they are within the field's maximum edit distance or one is a prefix of
    the other, as with an initial or a name that has a suffix.
    """
    same, close, different, missing = labels

    def compare_field(field: str) -> Column:
        a, b = F.col(left)[field], F.col(right)[field]
        is_close = (
            a.startswith(b)
            | b.startswith(a)
            | (F.levenshtein(a, b, MAX_EDIT_DISTANCES[field]) >= 0)
        )
        return (
            F.when(a == b, same)
            .when(is_close, close)
            .when(a != b, different)
            .otherwise(missing)
        )

    return {field: compare_field(field) for field in FIELDS}
