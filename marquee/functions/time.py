"""Calendar helpers on epoch seconds, independent of the session time zone."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

SECONDS_PER_DAY = 86400


def utc_date(epoch_seconds: Column) -> Column:
    """UTC calendar date of an epoch-seconds value."""
    return F.date_from_unix_date(F.floor(epoch_seconds / SECONDS_PER_DAY).cast("int"))


def nearest_month_start(epoch_seconds: Column) -> Column:
    """First day of the month whose start is nearest to the instant (UTC).

    With ``lo`` the start of the instant's month and ``hi`` the start of the
    next, ``hi`` wins when it is at most as far away, so the exact midpoint
    rounds up.
    """
    lo = F.trunc(utc_date(epoch_seconds), "month")
    hi = F.add_months(lo, 1)
    lo_s = F.unix_date(lo).cast("bigint") * SECONDS_PER_DAY
    hi_s = F.unix_date(hi).cast("bigint") * SECONDS_PER_DAY
    return F.when(hi_s - epoch_seconds <= epoch_seconds - lo_s, hi).otherwise(lo)


def utc_month_start(ts: Column) -> Column:
    """First day of the UTC calendar month of a timestamp."""
    return F.trunc(utc_date(F.unix_seconds(ts)), "month")


def utc_year(epoch_seconds: Column) -> Column:
    """UTC calendar year of an epoch-seconds value."""
    return F.year(utc_date(epoch_seconds))
