"""Helpers for date strings and timestamps, using UTC regardless of the session time zone."""

import re
from contextlib import suppress
from datetime import UTC, date, datetime

from pyspark.sql import Column
from pyspark.sql import functions as F

from obsflow.functions import ColumnOrName, as_column

_DATE_PATTERN = "(?!0000)[0-9]{4}-[0-9]{2}-[0-9]{2}"
_DATE_PREFIX_PATTERN = "^[0-9]{4}-(?:0[1-9]|1[0-2])-(?:0[1-9]|[12][0-9]|3[01])"
_SECONDS_PER_HOUR = 3_600
_SECONDS_PER_DAY = 86_400


def parse_date(text: str) -> date:
    """Parse a date argument using the same validation rules as ``real_date``."""
    if re.fullmatch(_DATE_PATTERN, text):
        with suppress(ValueError):
            return date.fromisoformat(text)
    raise ValueError(f"Not a real date of the form YYYY-MM-DD: {text!r}")


def real_date(text: ColumnOrName = "observation_date") -> Column:
    """Parse a valid calendar date in strict YYYY-MM-DD format; return null otherwise."""
    text = as_column(text)
    return F.when(text.rlike(rf"^{_DATE_PATTERN}\z"), text.try_cast("date"))


def year_month(text: ColumnOrName = "observation_date") -> Column:
    """Extract YYYY-MM from a string with a date-like prefix (even '2024-02-30'), else null."""
    text = as_column(text)
    return F.when(text.rlike(_DATE_PREFIX_PATTERN), F.substring(text, 1, 7))


def explode_date_range(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Generate one row per day from ``start`` to ``end`` inclusive, or no rows if start > end."""
    start, end = as_column(start), as_column(end)
    return F.explode(F.when(start <= end, F.sequence(start, end)))


def day_count(start: ColumnOrName, end: ColumnOrName) -> Column:
    """Return the number of days from ``start`` to ``end`` inclusive."""
    return F.datediff(end, start).cast("bigint") + 1


def now() -> Column:
    """Return the current time, to the second, as a literal shared by all tasks and retries."""
    return F.lit(datetime.now(UTC).replace(microsecond=0))


def utc_day(instant: ColumnOrName) -> Column:
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(instant) / _SECONDS_PER_DAY).cast("int")
    )


def utc_month(instant: ColumnOrName) -> Column:
    """Return the UTC month of a timestamp as YYYY-MM."""
    return F.substring(utc_day(instant).cast("string"), 1, 7)


def utc_hour(instant: ColumnOrName) -> Column:
    """Truncate a timestamp to the start of its UTC hour."""
    epoch_hours = F.floor(F.unix_seconds(instant) / _SECONDS_PER_HOUR)
    return F.timestamp_seconds(epoch_hours * _SECONDS_PER_HOUR)


def seconds_between(start: ColumnOrName, end: ColumnOrName) -> Column:
    return (F.unix_micros(end) - F.unix_micros(start)) / 1e6


def stamp_time(instant: ColumnOrName) -> Column:
    """Format a timestamp for row audit columns: '2025-06-10 12:00:00' in UTC."""
    epoch = F.lit("1970-01-01").cast("timestamp_ntz")
    return F.timestamp_add("SECOND", F.unix_seconds(instant), epoch).cast("string")


def ledger_time(instant: ColumnOrName) -> Column:
    """Format a timestamp as ISO 8601 for the run ledger: '2025-06-10T12:00:00+00:00'."""
    return F.concat(
        F.replace(stamp_time(instant), F.lit(" "), F.lit("T")), F.lit("+00:00")
    )
