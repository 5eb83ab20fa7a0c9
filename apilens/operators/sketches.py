"""Bounded-error summaries: distinct client IPs, response-time quantiles and heavy hitters.

All three are aggregates with a mergeable partial state, so each map task
summarises its own rows and only small sketches cross the shuffle; a hot key
never moves its raw rows to one reducer.

- Distinct IPs per hour are counted exactly by default: a map-side distinct
  on (hour, ip) followed by a count, which shuffles at most one row per
  distinct pair.  HyperLogLog++ (``exact=False``) shuffles only one sketch per
  hour and map task, but small windows can be off by one IP, more than 5%
  of a count below 20.
- Quantiles use the Greenwald-Khanna sketch behind ``percentile_approx``; with
  ``accuracy=1000`` the rank error is at most 0.1% of the group size, and the
  returned values are always values of the group.
- Heavy hitters are the endpoints with at least a given share of the day's
  calls.  Per-(day, endpoint) counts are exact and combined map-side; the
  day totals, one row per day, are broadcast to them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..operators.windows import HOUR, bucket, with_window_bounds

QUANTILES = (0.50, 0.95, 0.99)


def approx_hourly_distinct_ips(requests: DataFrame, exact: bool = True, rsd: float = 0.01) -> DataFrame:
    """Distinct client IPs per one-hour window (``distinct_ips`` DOUBLE), exact or HLL++-estimated."""
    hours = requests.select(bucket("request_ts", HOUR).alias("w"), "ip")
    if exact:
        counts = (hours.distinct().groupBy("w")
                  .agg(F.count("ip").cast("double").alias("distinct_ips")))
    else:
        counts = hours.groupBy("w").agg(F.approx_count_distinct("ip", rsd).cast("double").alias("distinct_ips"))
    return with_window_bounds(counts, HOUR)


def approx_use_time_quantiles(requests: DataFrame, accuracy: int = 1000) -> DataFrame:
    """Median, 95th and 99th percentile of ``use_time`` per (day, endpoint)."""
    q = F.percentile_approx("use_time", list(QUANTILES), accuracy)
    return (requests.groupBy("day", "endpoint").agg(q.alias("_q"))
            .select("day", "endpoint", *[F.col("_q")[i].cast("bigint").alias(n)
                                         for i, n in enumerate(("p50", "p95", "p99"))]))


def heavy_hitters_per_day(requests: DataFrame, share: float = 0.01) -> DataFrame:
    """Endpoints with at least ``share`` of their day's calls, with their call counts as DOUBLE."""
    per_key = requests.groupBy("day", "endpoint").agg(F.count(F.lit(1)).alias("calls"))
    totals = per_key.groupBy("day").agg(F.sum("calls").alias("_total"))
    # One row per day: bounded by the days covered, so a busy day is never a
    # single join task.
    return (per_key.join(F.broadcast(totals), "day")
            .where(F.col("calls") >= F.col("_total") * F.lit(share))
            .select("day", "endpoint", F.col("calls").cast("double").alias("calls_estimate")))
