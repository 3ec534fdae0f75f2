"""Date and time expressions that do not depend on the session time zone.

Stock days, job creation days and log hours are defined in UTC. Spark renders
timestamps in the session time zone, so these helpers work on epoch
micro- and milliseconds instead, which gives the same answer whatever the
session is set to.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_DAY = 86_400_000_000


def utc_midnight(day: str | dt.date) -> dt.datetime:
    """00:00 UTC of ``day`` (``yyyy-MM-dd`` text or a date) as an aware datetime."""
    if isinstance(day, str):
        day = dt.date.fromisoformat(day)
    return dt.datetime(day.year, day.month, day.day, tzinfo=dt.timezone.utc)


def in_period(ts: Column, start: str | dt.date, end: str | dt.date, *,
              whole_last_day: bool = False) -> Column:
    """``start 00:00 <= ts <= end 00:00`` in UTC, as a string ``BETWEEN`` on dates gives.

    Rows later on the end day are outside, unless ``whole_last_day`` is set,
    which keeps ``start 00:00 <= ts < (end + 1 day) 00:00``. The comparison
    is against timestamp literals, so Parquet and JDBC sources receive it as
    a pushed filter.
    """
    if whole_last_day:
        next_day = utc_midnight(end) + dt.timedelta(days=1)
        return (ts >= F.lit(utc_midnight(start))) & (ts < F.lit(next_day))
    return ts.between(F.lit(utc_midnight(start)), F.lit(utc_midnight(end)))


def utc_date(ts: Column) -> Column:
    """The UTC calendar date of a timestamp."""
    return F.date_from_unix_date(
        F.floor(F.unix_micros(ts) / F.lit(MICROS_PER_DAY)).cast("int"))


def utc_day_text(ts: Column) -> Column:
    """The UTC calendar date of a timestamp as ``yyyy-MM-dd`` text."""
    return utc_date(ts).cast("string")


def floor_epoch_millis(millis: Column, width_ms: int) -> Column:
    """Start of the ``width_ms`` bucket holding an epoch-millisecond value."""
    return F.floor(millis / F.lit(width_ms)).cast("bigint") * F.lit(width_ms)


def iso_local_to_utc_hour(text: Column) -> Column:
    """Read ISO local time text as UTC and truncate it to the hour.

    Text that does not parse gives NULL.
    """
    at = F.try_to_timestamp(F.concat(text, F.lit("+00:00")),
                            F.lit("yyyy-MM-dd'T'HH:mm:ss[.SSSSSSSSS]XXX"))
    hour = F.lit(3_600_000_000)
    return F.timestamp_micros(F.unix_micros(at) - F.pmod(F.unix_micros(at), hour))


def leading_iso_date(text: Column) -> Column:
    """The date in the leading ``yyyy-MM-dd`` of a text, NULL when there is none."""
    head = F.substring(text, 1, 10)
    return F.when(head.rlike(r"^[0-9]{4}-[0-9]{2}-[0-9]{2}$"),
                  F.try_to_date(head, "yyyy-MM-dd"))


def month_end(d: Column) -> Column:
    """The last calendar day of the month of ``d``."""
    return F.last_day(d)
