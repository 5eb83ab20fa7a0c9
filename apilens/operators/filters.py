"""Filters and conformance of parsed platform logs.

``filter_open_api`` picks the traffic that endpoint metrics measure,
``filter_named_modules`` the input of module hit counts, and
``conform_platform_requests`` maps platform logs onto the request schema
shared by every endpoint metric.  All are plain ``where``/``select`` so
Catalyst pushes them as far down as the JSON parse allows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.clock import utc_day, utc_day_compact

OPEN_API_SOURCE = "openAPI"
# Module names that mean "no module" (compared exactly: no trimming, no case folding).
UNNAMED_MODULES = ("", "null")

REQUEST_COLUMNS = ["msg_partition", "msg_offset", "request_ts", "day", "method", "endpoint", "ip", "use_time"]


def filter_open_api(logs: DataFrame, source: str = OPEN_API_SOURCE) -> DataFrame:
    """Rows whose ``log_source`` equals ``source`` exactly (case-sensitive; null fails)."""
    return logs.where(F.col("log_source") == F.lit(source))


def filter_named_modules(logs: DataFrame) -> DataFrame:
    """Rows that name a module: not null, not ``""`` and not the text ``null``."""
    return logs.where(F.col("module").isNotNull() & ~F.col("module").isin(*UNNAMED_MODULES))


def conform_platform_requests(logs: DataFrame, extra: Sequence[str] = ()) -> DataFrame:
    """Open-API platform logs as request rows, endpoint = the raw URL.

    Records whose URL is null or empty are dropped; every other URL is kept
    unchanged, spaces, case and query strings included.  ``day`` is the UTC
    date of the event time.  ``extra`` carries further input columns along
    (for example ``msg_ts`` for arrival-clock metrics).
    """
    url = F.col("url")
    return (filter_open_api(logs)
            .where(url.isNotNull() & (url != ""))
            .select("msg_partition", "msg_offset",
                    F.col("event_ts").alias("request_ts"),
                    utc_day("event_ts").alias("day"),
                    "method",
                    url.alias("endpoint"),
                    "ip",
                    F.col("duration").alias("use_time"),
                    *extra))


def assign_report_day(logs: DataFrame) -> DataFrame:
    """Reporting days of each record under both clocks.

    ``event_day``: UTC date of the event time; ``arrival_day``: UTC date the
    bus received it, standing in for the wall clock at processing time;
    ``module_day``: the event day as ``yyyyMMdd``, the form of module keys.
    """
    return logs.select("msg_partition", "msg_offset",
                       utc_day("event_ts").alias("event_day"),
                       utc_day("msg_ts").alias("arrival_day"),
                       utc_day_compact("event_ts").alias("module_day"))


CLOCKS = ("event", "arrival", "wall")


def with_day(df: DataFrame, clock: str = "event", name: str = "day", compact: bool = False) -> DataFrame:
    """Add the reporting day under a clock: ``event`` (``event_ts``), ``arrival``
    (``msg_ts``, when the bus received the record) or ``wall`` (the time the
    query runs).  Days are UTC; ``compact`` gives ``yyyyMMdd``.
    """
    if clock not in CLOCKS:
        raise ValueError(f"clock must be one of {CLOCKS}")
    if clock == "event":
        ts = F.col("event_ts")
    elif clock == "arrival":
        ts = F.col("msg_ts")
    else:
        ts = F.current_timestamp()
    return df.withColumn(name, (utc_day_compact if compact else utc_day)(ts))
