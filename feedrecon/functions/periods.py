"""Helpers for run times, intervals, and the date labels used in folders, reports and notices."""

import re
from datetime import date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql import functions as F

from feedrecon.functions.fields import as_column

# Folder names use English month names regardless of the system locale.
MONTH_NAMES = (
    "Jan",
    "Feb",
    "Mar",
    "Apr",
    "May",
    "Jun",
    "Jul",
    "Aug",
    "Sep",
    "Oct",
    "Nov",
    "Dec",
)

# Month format entered by operators: MM/YYYY, with an optional leading zero.
_MONTH_INPUT_PATTERN = r"(0?[1-9]|1[0-2])/([0-9]{4})"


def as_timestamp_ntz(timestamp: datetime | Column) -> Column:
    """Convert a datetime to ``timestamp_ntz``; a plain literal would shift with the time zone."""
    if isinstance(timestamp, Column):
        return timestamp
    return F.lit(timestamp.isoformat()).cast("timestamp_ntz")


def span(duration: timedelta) -> Column:
    """Convert a timedelta to a day-time interval."""
    return F.make_dt_interval(F.lit(duration.days), secs=F.lit(duration.seconds))


def event_age(event_time: Column | str, as_of: datetime | Column) -> Column:
    """Return the absolute interval between the event time and the run time."""
    return F.abs(as_timestamp_ntz(as_of) - as_column(event_time))


def lookback_cutoff(as_of: datetime | Column, lookback: timedelta) -> Column:
    """Return the run time minus ``lookback``, without truncating the time of day."""
    return as_timestamp_ntz(as_of) - span(lookback)


def day_of(timestamp: Column | str) -> Column:
    """Cast a timestamp to a date."""
    return as_column(timestamp).cast("date")


def calendar_days(start: Column | str, end: Column | str) -> Column:
    """Count days from ``start`` to ``end``, ignoring time of day; negative if ``end`` is earlier."""
    return F.datediff(day_of(end), day_of(start))


def month_of(timestamp: Column | str) -> Column:
    """Format a timestamp as ``yyyy-MM``."""
    return F.date_format(day_of(timestamp), "yyyy-MM")


def period_labels(timestamp: Column | str) -> dict[str, Column]:
    """Return the month folder, report name, notice date and ledger token for a timestamp."""
    day = day_of(timestamp)
    return {
        "due_folder": F.date_format(day, "yyyy/MMM-yy"),
        "report_name": F.date_format(day, "MMM-dd"),
        "subject_date": F.date_format(day, "MM-dd-yyyy"),
        "month_token": F.date_format(day, "yyyyMM"),
    }


def month_token(month_text: Column | str) -> Column:
    """Convert ``MM/YYYY`` to the ``yyyyMM`` token used in file names; return null if invalid."""
    trimmed = F.trim(month_text)
    year = F.substring_index(trimmed, "/", -1)
    month = F.lpad(F.substring_index(trimmed, "/", 1), 2, "0")
    return F.when(trimmed.rlike(rf"^{_MONTH_INPUT_PATTERN}\z"), F.concat(year, month))


def parse_month(month_text: str) -> date:
    """Parse ``MM/YYYY`` as the first day of that month; raise ``ValueError`` if invalid."""
    match = re.fullmatch(_MONTH_INPUT_PATTERN, month_text.strip(" "))
    if not match:
        raise ValueError(f"Expected a month as MM/YYYY, got {month_text!r}")
    return date(int(match[2]), int(match[1]), 1)


def month_folder(day: date) -> str:
    """Return the month folder for a date, such as ``2021/Jun-21``."""
    return f"{day.year:04d}/{MONTH_NAMES[day.month - 1]}-{day.year % 100:02d}"


def report_name(day: date) -> str:
    """Return the report name for a date, such as ``Jun-07``."""
    return f"{MONTH_NAMES[day.month - 1]}-{day.day:02d}"
