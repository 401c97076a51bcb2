"""Arithmetic on timezone-naive (``TIMESTAMP_NTZ``) timestamps.

Spark's ``date_trunc``, ``date_format`` and ``timestampdiff`` convert these through the session
time zone, which shifts times that fall in a daylight-saving gap. The functions here avoid that.
"""

import calendar
from collections.abc import Collection
from datetime import UTC, date, datetime, timedelta

from pyspark.sql import Column
from pyspark.sql.functions import (
    call_function,
    expr,
    hour,
    struct,
    to_csv,
    to_date,
    trunc,
    try_subtract,
    unix_micros,
    window,
)

MICROS_PER_SECOND = 1_000_000
MICROS_PER_HOUR = 3600 * MICROS_PER_SECOND
EPOCH = datetime(1970, 1, 1)


def timestamp(dt: datetime) -> Column:
    """Return ``dt`` as a ``TIMESTAMP_NTZ`` literal."""
    return expr(f"TIMESTAMP_NTZ '{dt.isoformat()}'")


def hours(count: int) -> Column:
    return expr(f"INTERVAL {count} HOURS")


def minutes(count: int) -> Column:
    return expr(f"INTERVAL {count} MINUTES")


def truncate_to_day(time_col: Column | str) -> Column:
    return to_date(time_col).cast("timestamp_ntz")


def truncate_to_hour(time_col: Column | str) -> Column:
    """Truncate ``time_col`` to the hour."""
    return truncate_to_day(time_col) + hour(time_col) * hours(1)


def tumbling_window_start(time_col: str, duration: str = "1 hour") -> Column:
    """Truncate ``time_col`` to a multiple of ``duration``.

    This is several times faster than ``truncate_to_hour``, but Spark drops rows with a null
    timestamp and allows only one such column per projection.
    """
    return window(time_col, duration)["start"]


def truncate_to_period(time_col: Column | str, grain: str) -> Column:
    """Return the start date of the enclosing ``day``, ``week`` (from Monday) or ``month``."""
    day = to_date(time_col)
    return day if grain == "day" else trunc(day, grain)


def is_on_days(time_col: str, days: Collection[date | None]) -> Column:
    """Check whether ``time_col`` falls on one of ``days``, where None matches a null timestamp."""
    date_literals = (
        ", ".join(f"DATE '{day}'" for day in sorted(filter(None, days))) or "NULL"
    )
    return expr(
        f"coalesce(to_date({time_col}) IN ({date_literals}), {time_col} IS NULL AND {None in days})"
    )


def is_within(time_col: str, ranges: Collection[tuple[datetime, datetime]]) -> Column:
    """Check whether ``time_col`` falls in any of the inclusive ``ranges``."""
    template = (
        f"{time_col} >= TIMESTAMP_NTZ '{{}}' AND {time_col} <= TIMESTAMP_NTZ '{{}}'"
    )
    return expr(" OR ".join(template.format(*bounds) for bounds in ranges) or "false")


def micros_between(start: Column | str, end: Column | str) -> Column:
    return call_function(
        "div", try_subtract(end, start), expr("INTERVAL 1 MICROSECOND")
    )


def epoch_micros(time_col: str) -> Column:
    return expr(f"({time_col} - TIMESTAMP_NTZ '{EPOCH}') div INTERVAL 1 MICROSECOND")


def seconds_between(start: Column | str, end: Column | str) -> Column:
    """Return the whole seconds from ``start`` to ``end``, which must not precede ``start``."""
    return call_function("div", try_subtract(end, start), expr("INTERVAL 1 SECOND"))


def to_utc_ntz(instant: Column | str) -> Column:
    """Convert a timezone-aware timestamp to ``TIMESTAMP_NTZ`` in UTC."""
    return timestamp(EPOCH) + unix_micros(instant) * expr("INTERVAL 1 MICROSECOND")


def to_millisecond_text(time_col: Column | str) -> Column:
    """Format a timestamp with millisecond precision, e.g. '2024-04-03 07:05:09.120'."""
    return to_csv(struct(time_col), {"timestampNTZFormat": "yyyy-MM-dd HH:mm:ss.SSS"})


def utc_now() -> datetime:
    return datetime.now(UTC).replace(tzinfo=None)


def start_of_hour(dt: datetime) -> datetime:
    return dt.replace(minute=0, second=0, microsecond=0)


def start_of_day(dt: datetime) -> datetime:
    return start_of_hour(dt).replace(hour=0)


def next_full_hour(dt: datetime) -> datetime:
    return start_of_hour(dt) + timedelta(hours=1)


def month_before(dt: datetime) -> datetime:
    """Subtract one calendar month, clamping to the last day of a shorter month."""
    year, month = divmod(dt.year * 12 + dt.month - 2, 12)
    last_day = calendar.monthrange(year, month + 1)[1]
    return dt.replace(year=year, month=month + 1, day=min(dt.day, last_day))
