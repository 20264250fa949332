"""UTC calendar buckets of timestamps, whatever the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

DAY_SECONDS = 86400


def utc_date(ts: Column | str) -> Column:
    """The UTC calendar date of an instant."""
    col = F.col(ts) if isinstance(ts, str) else ts
    return F.date_from_unix_date(F.floor(F.unix_seconds(col) / DAY_SECONDS).cast("int"))


def utc_week_start(ts: Column | str) -> Column:
    """The Monday (UTC) of the week containing an instant."""
    day = utc_date(ts)
    return F.date_sub(day, F.pmod(F.dayofweek(day) + 5, F.lit(7)))


def utc_month_start(ts: Column | str) -> Column:
    """The first day of the UTC calendar month of an instant."""
    return F.trunc(utc_date(ts), "month")
