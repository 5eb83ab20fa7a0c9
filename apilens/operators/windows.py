"""Tumbling-window reports over request rows: counts per window, maxima and busiest keys.

Windows are half-open, aligned to the Unix epoch in UTC, and exist only when
they hold a request.  A window is represented by its bucket number while
aggregating (a cheap BIGINT key) and turned into ``window_start`` /
``window_end`` timestamps at the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.clock import MICROS_PER_HOUR, MICROS_PER_MINUTE, floor_div, index_to_ts
from ..sinks.tables import stored

HOUR = MICROS_PER_HOUR
MINUTE = MICROS_PER_MINUTE


def bucket(ts_col: str, width: int):
    """Bucket number of ``ts_col`` for windows of ``width`` microseconds."""
    return floor_div(F.unix_micros(F.col(ts_col)), width)


def with_window_bounds(df: DataFrame, width: int, bucket_col: str = "w") -> DataFrame:
    """Replace a bucket number with ``window_start`` and ``window_end``."""
    return df.select(index_to_ts(F.col(bucket_col), width).alias("window_start"),
                     index_to_ts(F.col(bucket_col) + 1, width).alias("window_end"),
                     *[c for c in df.columns if c != bucket_col])


def window_counts(requests: DataFrame, width: int, key: str, ts_col: str = "request_ts") -> DataFrame:
    """Requests per (window, ``key``): ``window_start``, ``window_end``, key, ``calls``."""
    counts = (requests.groupBy(bucket(ts_col, width).alias("w"), F.col(key))
              .agg(F.count(F.lit(1)).alias("calls")))
    return with_window_bounds(counts, width)


def hourly_endpoint_counts(requests: DataFrame) -> DataFrame:
    return window_counts(requests, HOUR, "endpoint")


def hourly_ip_counts(requests: DataFrame) -> DataFrame:
    return window_counts(requests, HOUR, "ip")


def minute_endpoint_counts(requests: DataFrame) -> DataFrame:
    return window_counts(requests, MINUTE, "endpoint")


def window_max_count(counts: DataFrame) -> DataFrame:
    """Highest ``calls`` per window of a window-count table."""
    return counts.groupBy("window_start", "window_end").agg(F.max("calls").alias("max_calls"))


def busiest_per_window(counts: DataFrame, key: str = "endpoint") -> DataFrame:
    """Rows of a window-count table whose calls equal their window's maximum; all ties kept.

    The maxima are one row per window, so however many keys tie in a quiet
    window, they are matched where they are and never gathered.
    """
    most = counts.groupBy("window_start").agg(F.max("calls").alias("_most"))
    return (counts.join(most, "window_start").where(F.col("calls") == F.col("_most"))
            .select("window_start", "window_end", key, "calls"))


def busiest_endpoint_per_hour(requests: DataFrame) -> DataFrame:
    return busiest_per_window(hourly_endpoint_counts(requests))


def busiest_endpoint_per_minute(requests: DataFrame) -> DataFrame:
    return busiest_per_window(minute_endpoint_counts(requests))


def offline_reports(requests: DataFrame) -> DataFrame:
    """The three offline reports stacked as (report, window_start, window_end, name, calls).

    ``busiest_hour``: busiest endpoints per hour; ``ip_hour``: requests per
    client IP per hour; ``busiest_minute``: busiest endpoints per minute.
    The requests are read once, into written counts per (minute, endpoint,
    ip); all three reports are sums of those.
    """
    counts = stored(requests.groupBy(bucket("request_ts", MINUTE).alias("w"), "endpoint", "ip")
                    .agg(F.count(F.lit(1)).alias("calls")), "request-counts")
    hour = floor_div(F.col("w"), 60).alias("w")

    def summed(width: int, window, key: str) -> DataFrame:
        return with_window_bounds(counts.groupBy(window, key).agg(F.sum("calls").cast("bigint").alias("calls")), width)

    return (_stack(busiest_per_window(summed(HOUR, hour, "endpoint")), "busiest_hour", "endpoint")
            .unionByName(_stack(summed(HOUR, hour, "ip"), "ip_hour", "ip"))
            .unionByName(_stack(busiest_per_window(summed(MINUTE, F.col("w"), "endpoint")), "busiest_minute", "endpoint")))


def _stack(df: DataFrame, report: str, key: str) -> DataFrame:
    return df.select(F.lit(report).alias("report"), "window_start", "window_end",
                     F.col(key).alias("name"), F.col("calls").cast("bigint").alias("calls"))


REPORT_ORDER = ("busiest_hour", "ip_hour", "busiest_minute")


def _order_keys():
    return (F.col("report").asc(), F.col("window_start").asc(), F.col("calls").desc(), F.col("name").asc())


def order_reports(reports: DataFrame, partitions: int | None = None) -> DataFrame:
    """Give every report row its 1-based position in a total, repeatable order.

    Order within a report: ``window_start`` ascending, then ``calls``
    descending, then ``name`` ascending by code point.  The rows are
    range-partitioned on that full order, so even one window holding most of
    the rows is split across tasks, and the sorted result is checkpointed to
    the shared checkpoint folder so that its partitions cannot change between
    the two passes below.  Each partition's row count per report (a table of
    partitions x reports rows, broadcast) gives the partition's starting
    offset; a row's position is that offset plus its index in the partition.
    """
    from ..session import checkpoint_root
    spark = reports.sparkSession
    checkpoint_root(spark)
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    sorted_rows = (reports.repartitionByRange(n, *_order_keys()).sortWithinPartitions(*_order_keys())
                   .select("report", "window_start", "window_end", "name", "calls",
                           F.spark_partition_id().alias("_part"),
                           F.monotonically_increasing_id().alias("_row"))
                   .checkpoint(eager=True))
    per_part = sorted_rows.groupBy("report", "_part").agg(F.count(F.lit(1)).alias("_n"),
                                                          F.min("_row").alias("_first"))
    before = Window.partitionBy("report").orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = per_part.select("report", "_part", "_first",
                              F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_offset"))
    # One row per (report, partition): bounded by the partition count.
    return (sorted_rows.join(F.broadcast(offsets), ["report", "_part"])
            .select("report", (F.col("_offset") + F.col("_row") - F.col("_first") + 1).cast("bigint").alias("position"),
                    "window_start", "window_end", "name", "calls"))


def preview_reports(reports: DataFrame, n: int = 100) -> DataFrame:
    """The first ``n`` rows of each ordered report (the limit is per report, not per window).

    Every window holds at least one row, so only a report's first ``n``
    windows can hold its first ``n`` rows: those windows are picked with a
    ``row_number() <= n`` limit, and their offsets are running totals over at
    most ``n`` rows per report.  Within a window, only its first ``n`` rows
    are ranked.  Both limits are applied map-side before the shuffle, so a
    crowded window or a long report is trimmed to ``n`` rows per task.
    """
    reports = stored(reports, "reports")
    per_window = reports.groupBy("report", "window_start").agg(F.count(F.lit(1)).alias("_n"))
    by_start = Window.partitionBy("report").orderBy("window_start")
    first = per_window.withColumn("_w", F.row_number().over(by_start)).where(F.col("_w") <= F.lit(n))
    running = by_start.rowsBetween(Window.unboundedPreceding, -1)
    offsets = (first.withColumn("_offset", F.coalesce(F.sum("_n").over(running), F.lit(0)).cast("bigint"))
               .where(F.col("_offset") < F.lit(n)).select("report", "window_start", "_offset"))
    in_window = Window.partitionBy("report", "window_start").orderBy(F.col("calls").desc(), F.col("name").asc())
    top = reports.withColumn("_rn", F.row_number().over(in_window)).where(F.col("_rn") <= F.lit(n))
    return (top.join(offsets, ["report", "window_start"])
            .withColumn("position", (F.col("_offset") + F.col("_rn")).cast("bigint"))
            .where(F.col("position") <= F.lit(n))
            .select("report", "position", "window_start", "window_end", "name", "calls"))
