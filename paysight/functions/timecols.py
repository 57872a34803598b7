"""Epoch-millisecond arithmetic as Spark Column expressions.

Payment times (``DealTime``) are the UTC+8 wall clock written as epoch
milliseconds, so they run eight hours ahead of the true instant.  Every
helper here is pure arithmetic on longs and never depends on the session
time zone.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from paysight.config import DAY_MS, HOUR_MS, MINUTE_MS


# A TIMESTAMP counts microseconds in 64 bits; a day is left for sums with it.
MAX_INSTANT_MS = 2**63 // 1000 - DAY_MS


def _c(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def add(ms: Column | str, more: int) -> Column:
    """``ms`` plus ``more``; null where the sum does not fit 64 bits, which only broken times come near."""
    return F.try_add(_c(ms), F.lit(more).cast("bigint"))


def floor_to(ms: Column | str, unit: int) -> Column:
    """``ms`` rounded down to a multiple of ``unit`` (correct for negatives); null below the 64-bit range."""
    m = _c(ms)
    return F.try_subtract(m, F.pmod(m, F.lit(unit).cast("bigint")))


def ms_of_day(ms: Column | str) -> Column:
    """Time of day of a wall-clock epoch value, 0 <= m < one day."""
    return F.pmod(_c(ms), F.lit(DAY_MS))


def wall_date(ms: Column | str) -> Column:
    """Calendar date of an epoch value read as UTC (the wall-clock date of DealTime).

    Null beyond the range of TIMESTAMP.
    """
    date = F.date_from_unix_date((floor_to(ms, DAY_MS) / F.lit(DAY_MS)).cast("int"))
    return F.when(_c(ms).between(-MAX_INSTANT_MS, MAX_INSTANT_MS), date)


def instant(ms: Column | str) -> Column:
    """The TIMESTAMP at epoch milliseconds ``ms``; null beyond its range."""
    return F.when(_c(ms).between(-MAX_INSTANT_MS, MAX_INSTANT_MS), F.timestamp_millis(_c(ms)))


def epoch_ms(ts: Column | str) -> Column:
    """Epoch milliseconds of a TIMESTAMP column."""
    return F.unix_millis(_c(ts))


def shift_hours(ms: Column | str, hours: int) -> Column:
    """Shift epoch milliseconds by whole hours; null where the result does not fit 64 bits."""
    return add(ms, hours * HOUR_MS)


def local_date_of_instant(ts: Column | str, offset_ms: int) -> Column:
    """Calendar date of an instant on a clock ``offset_ms`` ahead of UTC."""
    return wall_date(epoch_ms(ts) + F.lit(offset_ms))


def wall_label(ms: Column | str) -> Column:
    """``yyyy-MM-dd HH:mm:ss`` of an epoch value read as UTC, zone independent."""
    m = _c(ms)
    tod = ms_of_day(m)

    def two(x: Column) -> Column:
        return F.lpad(x.cast("string"), 2, "0")

    return F.concat(
        wall_date(m).cast("string"),
        F.lit(" "),
        two(F.floor(tod / HOUR_MS)),
        F.lit(":"),
        two(F.floor(F.pmod(tod, F.lit(HOUR_MS)) / MINUTE_MS)),
        F.lit(":"),
        two(F.floor(F.pmod(tod, F.lit(MINUTE_MS)) / 1000)),
    )
