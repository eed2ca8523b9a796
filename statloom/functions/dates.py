"""Date and timestamp functions that are independent of the session time zone and the current date."""

from __future__ import annotations

from datetime import date

from pyspark.sql import Column
from pyspark.sql import functions as F

from statloom.frames import col
from statloom.functions.labels import recode

MONTH_NAMES = (
    "January",
    "February",
    "March",
    "April",
    "May",
    "June",
    "July",
    "August",
    "September",
    "October",
    "November",
    "December",
)

_UNIX_EPOCH = date(1970, 1, 1)
_SPREADSHEET_EPOCH = date(1899, 12, 30)
_SECONDS_PER_DAY = 86_400


def parse_month_name(name: str | Column) -> Column:
    """Convert an English month name to its number (1-12), or null if there is no exact match."""
    return recode(name, {month: number for number, month in enumerate(MONTH_NAMES, 1)})


def to_year_month(timestamp: str | Column) -> Column:
    """Format a date or timestamp as ``yyyy-MM``."""
    return F.substring_index(col(timestamp).cast("date").cast("string"), "-", 2)


def assemble_date(year: str | Column, month: str | Column, day: str | Column) -> Column:
    """Build a date from its parts. Return null if it is invalid or outside the years 1 to 9999."""
    year, zero = col(year), F.lit(0)
    midnight = F.try_make_timestamp_ntz(year, col(month), col(day), zero, zero, zero)
    return F.when(year.between(date.min.year, date.max.year), midnight.cast("date"))


def subtract_days(start_date: str | Column, days: str | Column) -> Column:
    """Subtract ``days`` from a date. Return null if the result is outside the years 1 to 9999."""
    epoch_days = F.unix_date(col(start_date)).cast("bigint") - col(days)
    in_range = epoch_days.between(
        (date.min - _UNIX_EPOCH).days, (date.max - _UNIX_EPOCH).days
    )
    return F.when(in_range, F.date_from_unix_date(epoch_days.try_cast("int")))


def parse_date(text: str | Column, day_first: bool = False) -> Column:
    """Parse a date like ``2024-03-07`` or, with ``day_first``, ``07-03-2024`` or ``7-3-2024``; null if invalid."""
    text = col(text)
    year_pattern = r"(?!0000)\d{4}"
    if not day_first:
        return F.when(
            text.rlike(rf"\A{year_pattern}-\d\d-\d\d\z"), text.try_cast("date")
        )
    pattern = rf"\A(\d\d?)-(\d\d?)-({year_pattern})\z"
    return F.when(
        text.rlike(pattern),
        F.regexp_replace(text, pattern, "$3-$2-$1").try_cast("date"),
    )


def parse_timestamp(
    text: str | Column, pattern: str | None = None, strict: bool = False
) -> Column:
    """Parse a string as ``timestamp_ntz``, using ISO format or the given Spark datetime ``pattern``.

    Malformed values become null. With ``strict``, they fail the job with an error that includes the value.
    """
    text = col(text)
    if pattern is None:
        parsed = F.when(
            text.rlike(r"\A\d{4}-\d\d?-\d\d?"), text.try_cast("timestamp_ntz")
        )
    else:
        is_parseable = F.try_to_timestamp(text, F.lit(pattern)).isNotNull()
        parsed = F.to_timestamp_ntz(F.when(is_parseable, text), F.lit(pattern))
    if not strict:
        return parsed
    parse_error = F.raise_error(F.concat(F.lit("Unreadable timestamp: "), text))
    return F.when(text.isNotNull(), F.coalesce(parsed, parse_error))


def from_serial_days(days: str | Column) -> Column:
    """Convert a spreadsheet serial date to a timestamp rounded to the second; null outside the years 1 to 9999."""
    seconds = F.rint(col(days) * _SECONDS_PER_DAY)
    min_seconds = (date.min - _SPREADSHEET_EPOCH).days * _SECONDS_PER_DAY
    max_seconds = ((date.max - _SPREADSHEET_EPOCH).days + 1) * _SECONDS_PER_DAY - 1
    elapsed = F.when(
        seconds.between(min_seconds, max_seconds), seconds.try_cast("bigint")
    )
    return F.timestamp_add(
        "SECOND", elapsed, F.lit(_SPREADSHEET_EPOCH.isoformat()).cast("timestamp_ntz")
    )


def age_from_year(birth_year: str | Column, as_of_year: int = 2025) -> Column:
    """Compute age as of a fixed year, so that results do not depend on the run date."""
    return F.try_subtract(F.lit(as_of_year), col(birth_year))
