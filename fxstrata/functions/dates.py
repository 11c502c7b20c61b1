"""Date arithmetic. Timestamps are interpreted in UTC regardless of the session time zone."""

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86_400

_REFERENCE_MONDAY = dt.date(1970, 1, 5)


def iso_date(text: Column) -> Column:
    """Parse `text` as a strict YYYY-MM-DD date; return null for anything else."""
    return F.when(text.rlike(r"\A(?!0000)\d{4}-\d{2}-\d{2}\z"), text.try_cast("date"))


def is_weekday(date: Column) -> Column:
    """Return true for Monday through Friday."""
    return F.weekday(date) < 5


def date_span(start: Column, end: Column) -> Column:
    """Return the dates from `start` to `end` inclusive; null (explodes to no rows) if reversed."""
    days = F.when(start <= end, F.sequence(F.unix_date(start), F.unix_date(end)))
    return F.transform(days, lambda day: F.date_from_unix_date(day))


def weekdays_between(start: Column, end: Column) -> Column:
    """Count the weekdays between two dates, excluding both endpoints."""
    return (_weekdays_before(end) - _weekdays_before(F.date_add(start, 1))).cast("int")


def _weekdays_before(date: Column) -> Column:
    whole_weeks = F.floor(F.datediff(date, F.lit(_REFERENCE_MONDAY)) / 7)
    return whole_weeks * 5 + F.least(F.weekday(date), F.lit(5))


def utc_date(timestamp: Column) -> Column:
    """Return the UTC date of `timestamp`."""
    return F.date_from_unix_date(
        F.floor(F.unix_seconds(timestamp) / SECONDS_PER_DAY).cast("int")
    )


def slot_start(timestamp: Column, duration: dt.timedelta) -> Column:
    """Return the start of the epoch-aligned tumbling window that contains `timestamp`."""
    seconds = F.unix_seconds(timestamp)
    return F.timestamp_seconds(
        seconds - F.pmod(seconds, F.lit(int(duration.total_seconds())))
    )


def utc_moment(moment: dt.datetime | None = None) -> dt.datetime:
    """Convert `moment` to UTC, assuming UTC if naive. Defaults to now, truncated to seconds."""
    if moment is None:
        return dt.datetime.now(dt.UTC).replace(microsecond=0)
    return moment.astimezone(dt.UTC) if moment.tzinfo else moment.replace(tzinfo=dt.UTC)
