"""UTC day and minute arithmetic on epoch numbers.

Reporting days and minutes are computed from epoch microseconds, never from
the session or machine time zone, so a job gives the same days wherever it
runs.  Formatting a DATE (not a TIMESTAMP) as text does not depend on the
time zone either.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

MICROS_PER_MINUTE = 60_000_000
MICROS_PER_HOUR = 3_600_000_000
MICROS_PER_DAY = 86_400_000_000

# Largest |epoch ms| that still fits a TIMESTAMP (microseconds in 64 bits), less
# a day, so that the start and end of any minute, hour or day around it fit too.
MAX_EPOCH_MS = 9_223_372_036_854_775 - 86_400_000


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def epoch_ms_to_ts(ms: Column | str) -> Column:
    """TIMESTAMP from epoch milliseconds; null when out of the representable range."""
    ms = _col(ms)
    return F.when(ms.between(F.lit(-MAX_EPOCH_MS), F.lit(MAX_EPOCH_MS)), F.timestamp_millis(ms))


def floor_div(value: Column, width: int) -> Column:
    """Exact integer floor of ``value / width`` (also for values before the epoch)."""
    return ((value - F.pmod(value, F.lit(width))) / F.lit(width)).cast("bigint")


def utc_date(ts: Column | str) -> Column:
    """UTC calendar DATE of a timestamp."""
    return F.date_from_unix_date(floor_div(F.unix_micros(_col(ts)), MICROS_PER_DAY).cast("int"))


def utc_day(ts: Column | str) -> Column:
    """UTC day of a timestamp as ``yyyy-MM-dd`` text."""
    return F.date_format(utc_date(ts), "yyyy-MM-dd")


def utc_day_compact(ts: Column | str) -> Column:
    """UTC day of a timestamp as ``yyyyMMdd`` text, the form used in module keys."""
    return F.date_format(utc_date(ts), "yyyyMMdd")


def minute_index(ts: Column | str) -> Column:
    """Whole minutes since the epoch (floor), a cheap grouping key for calendar minutes."""
    return floor_div(F.unix_micros(_col(ts)), MICROS_PER_MINUTE)


def floor_ts(ts: Column | str, micros: int) -> Column:
    """Start of the epoch-aligned bucket of ``micros`` width holding ``ts``."""
    us = F.unix_micros(_col(ts))
    return F.timestamp_micros(us - F.pmod(us, F.lit(micros)))


def index_to_ts(index: Column | str, micros: int) -> Column:
    """Start timestamp of bucket number ``index`` of ``micros`` width."""
    return F.timestamp_micros(_col(index) * F.lit(micros))
