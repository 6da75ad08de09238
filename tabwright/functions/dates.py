"""Calendar helpers and parsers for timestamp and duration strings."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from tabwright.functions.parsing import is_full_match
from tabwright.functions.text import keyword_category

TIMESTAMP_PATTERN = r"[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}"
DURATION_PATTERN = r"\A([0-9]+) ([\p{L}\p{N}_]+)\z"

# Nominal days per unit; these are not calendar intervals.
DAYS_PER_UNIT = {"day": 1, "week": 7, "month": 30, "year": 365}


def month_index(day: Column) -> Column:
    """Return a sequential index that increases by one per calendar month."""
    return F.year(day) * 12 + F.month(day)


def month_start(day: date, months_back: int = 0) -> date:
    """Return the first day of the calendar month ``months_back`` months before ``day``."""
    year, month = divmod(day.year * 12 + day.month - 1 - months_back, 12)
    return date(year, month + 1, 1)


def parse_timestamp(text: Column) -> Column:
    """Parse ``yyyy-MM-dd HH:mm:ss`` as ``timestamp_ntz``; null for other formats or bad dates."""
    return F.when(
        is_full_match(text, TIMESTAMP_PATTERN), text.try_cast("timestamp_ntz")
    )


def datetime_parts(timestamp: Column, missing: int = -1) -> dict[str, Column]:
    """Extract the month, weekday (Monday is 0) and hour from a timestamp."""
    parts = {
        "month": F.month(timestamp),
        "weekday": F.weekday(timestamp),
        "hour": F.hour(timestamp),
    }
    return {name: F.coalesce(part, F.lit(missing)) for name, part in parts.items()}


def duration_days(text: Column, missing: float = 1.0) -> Column:
    """Convert a duration such as ``3 weeks`` to days. Unknown units are treated as days."""
    amount = F.regexp_extract(text, DURATION_PATTERN, 1).try_cast("double")
    unit = F.regexp_extract(text, DURATION_PATTERN, 2)
    return F.coalesce(amount * keyword_category(unit, DAYS_PER_UNIT, 1), F.lit(missing))
