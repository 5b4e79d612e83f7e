"""Parse and normalize the text fields of a report: key, score, dates, source and names.

Unparseable text becomes null, and no result depends on the session's time zone or ANSI mode.
"""

from collections.abc import Sequence

from pyspark.sql import Column
from pyspark.sql import functions as F

KEY_WIDTH = 9

# Sentinel value the supplier uses for an unknown person number.
PLACEHOLDER_KEY = "999999999"

# Default label for a blank source or user name.
UNKNOWN = "UNKNOWN"

_DECIMAL = r"^[+-]?[0-9]+(?:\.[0-9]+)?\z"

_YEAR = r"(?!0000)[0-9]{4}"
_TIME = r"(?:[01][0-9]|2[0-3]):[0-5][0-9]:[0-5][0-9]"
_SLASHED_DATE = rf"(0?[1-9]|1[0-2])/([0-9]{{1,2}})/({_YEAR})"
_COMPACT_DATE = rf"({_YEAR})(0[1-9]|1[0-2])([0-9]{{2}})"
_ISO_DATE = rf"({_YEAR})-(0[1-9]|1[0-2])-([0-9]{{2}}(?:[ T]{_TIME})?)"

# A single replacement normalizes any of the three formats to year-month-day, since the capture
# groups of the other two stay empty. Any other text leaves just the hyphens.
_DATE_OR_OTHER = rf"(?s)^(?: *(?:{_SLASHED_DATE}|{_COMPACT_DATE}|{_ISO_DATE}) *|.*)\z"
_YEAR_MONTH_DAY = "$3$4$7-$1$5$8-$2$6$9"
_EMPTY_DATE = "--"


def as_column(value: Column | str) -> Column:
    """Convert a column name to a Column; return an existing Column unchanged."""
    return F.col(value) if isinstance(value, str) else value


def holds(condition: Column) -> Column:
    """Return the condition with null treated as false."""
    return F.coalesce(condition, F.lit(False))


def matching_condition_names(conditions: dict[str, Column]) -> Column:
    """Return an array of the names whose condition is true, in the order given.

    Unlike ``array_compact``, removing a placeholder keeps the conditions eligible for codegen.
    """
    names = (
        F.when(condition, name).otherwise("") for name, condition in conditions.items()
    )
    return F.array_remove(F.array(*names), "")


def compute_once(value: Column) -> Column:
    """Force an expression to be evaluated once per row, where it is added to the plan.

    Spark inlines an expression into every filter that uses it, and defers it past a join to each
    matching pair, which would parse the same text many times. Wrapping it in a generator prevents this.
    """
    return F.explode(F.array(value))


def is_blank(text: Column | str) -> Column:
    """Return whether the text is null, empty or only spaces."""
    return ~holds(F.trim(text) != "")


def has_key(key: Column | str) -> Column:
    """Return a predicate for a non-empty person key that can be pushed down to the file scan."""
    return as_column(key) != ""


def pad_key(key: Column | str, width: int = KEY_WIDTH) -> Column:
    """Left-pad the person key to restore lost leading zeros; return null if it is missing.

    Longer keys are never truncated, since they could then match the wrong person.
    """
    key = as_column(key)
    return F.when(F.length(key) >= width, key).when(key != "", F.lpad(key, width, "0"))


def normalize_person_key(key: Column | str) -> Column:
    """Return the zero-padded key, or null if it is missing or the placeholder."""
    return F.when(as_column(key) != PLACEHOLDER_KEY, pad_key(key))


def is_wellformed_key(key: Column | str) -> Column:
    """Return whether the key is exactly nine ASCII digits."""
    return as_column(key).rlike(rf"^[0-9]{{{KEY_WIDTH}}}\z")


def parse_score(text: Column | str) -> Column:
    """Parse the match score; return null unless the text is a plain decimal number.

    ``NaN`` is deliberately rejected because Spark would rank it above a certain match.
    """
    trimmed = F.trim(text)
    return F.when(trimmed.rlike(_DECIMAL), trimmed.try_cast("double"))


def parse_date(
    text: Column | str, extra_formats: Sequence[str] = (), strict: bool = False
) -> Column:
    """Parse ``M/d/yyyy``, ``yyyyMMdd`` or ``yyyy-MM-dd[ HH:mm:ss]`` as ``timestamp_ntz``.

    ``extra_formats`` are fallback Spark date patterns. Unparseable text and invalid dates return
    null, or raise an error if ``strict`` is set. Blank text always returns null.
    """
    trimmed = F.trim(text)
    iso = F.nullif(
        F.regexp_replace(text, _DATE_OR_OTHER, _YEAR_MONTH_DAY), F.lit(_EMPTY_DATE)
    )
    parsed = F.coalesce(
        iso.try_cast("timestamp_ntz"),
        *(
            F.try_to_date(trimmed, pattern).cast("timestamp_ntz")
            for pattern in extra_formats
        ),
    )
    if strict:
        parse_error = F.raise_error(F.concat(F.lit("Unreadable date: "), trimmed))
        return F.coalesce(parsed, F.when(trimmed != "", parse_error))
    return parsed


def parse_day(text: Column | str) -> Column:
    """Parse text like :func:`parse_date`, but return only the date."""
    return F.try_to_date(F.regexp_replace(text, _DATE_OR_OTHER, _YEAR_MONTH_DAY))


def clean_name(text: Column | str) -> Column:
    """Trim and uppercase a name for comparison, preserving accents; return null if blank."""
    return F.when(F.trim(text) != "", F.upper(F.trim(text)))


def normalize_source(text: Column | str) -> Column:
    """Trim and uppercase a report's source; return ``UNKNOWN`` if blank."""
    return F.coalesce(clean_name(text), F.lit(UNKNOWN))
