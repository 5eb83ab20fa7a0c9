"""Running metrics kept in Spark's own state, over messages that are landed once each.

``land_logs`` parses bus messages as they come and lands each of them once, in
files that appear only when their batch is complete.  Any number of
streams can then follow these files:

- ``running_totals`` and ``running_module_hits`` keep whole days of any age in state and
  give the rows that a trigger changed;
- ``closed_minute_counts`` counts each minute until it is closed, gives it once and
  forgets it; ``late_requests`` are those that came after that;
- ``closed_day_peaks`` chains minutes to days and gives the peaks of closed days.

State is kept in RocksDB on the executors' disks and in the checkpoint, so it may grow
beyond their memory.
"""

from __future__ import annotations

import json

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.clock import utc_day
from ..functions.jsonnum import whole_sum
from ..operators import filters, metrics, parse
from ..operators.landed import RANGES, merge_ranges, not_in_ranges, offset_ranges
from ..sinks.commits import LatestRows, SlicedTables
from ..sinks.tables import move, path_exists
from .jobs import DEFAULT_TRIGGER, MESSAGE_KEY, PLATFORM_FIELDS

LOGS = ("msg_partition INT, msg_offset BIGINT, msg_ts TIMESTAMP, event_ts TIMESTAMP, log_source STRING, url STRING, "
        "method STRING, ip STRING, module STRING, duration BIGINT, accepted BOOLEAN")
STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
#: A minute stays open for so long after its end, on the clock of the bus.
GRACE = "10 minutes"


def land_logs(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Land each platform message once under ``root``, parsed; rejected ones keep only their place and time.

    A batch is written aside, committed with the ranges of offsets that have been landed, and then
    moved to where ``landed_logs`` reads.  A batch that runs again after its
    commit is only moved, if it was not yet; a new checkpoint lands nothing twice.
    """

    def finish(spark: SparkSession, name: str | None) -> None:
        if name and path_exists(spark, f"{root}/aside/{name}"):
            move(spark, f"{root}/aside/{name}", f"{root}/logs/batch={name}")

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        run = json.loads(spark.read.text(f"{checkpoint}/metadata").first()["value"])["id"]
        tables = SlicedTables(spark, root)
        marks = tables.state()["marks"]
        finish(spark, marks.get("newest"))
        if batch_id <= marks.get(run, -1):
            return
        logs = parse.assess_platform_logs(parse.platform_messages(df), columns=PLATFORM_FIELDS)
        logs = logs.select(*MESSAGE_KEY, "msg_ts", *PLATFORM_FIELDS, F.col("reject_reason").isNull().alias("accepted")).distinct()
        counted = tables.read("counted", RANGES)
        name = f"{run}-{batch_id}"
        not_in_ranges(logs, counted).write.mode("overwrite").parquet(f"{root}/aside/{name}")
        written = spark.read.schema(LOGS).parquet(f"{root}/aside/{name}")
        change = tables.change()
        change.replace("counted", merge_ranges(offset_ranges(written), counted).coalesce(1))
        change.mark(run, batch_id)
        change.mark("newest", name)
        change.commit()
        finish(spark, name)

    return (messages.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
            .foreachBatch(handle).start())


def landed_logs(spark: SparkSession, root: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """The stream of all messages that ``land_logs`` lands."""
    reader = spark.readStream.schema(LOGS)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(f"{root}/logs").drop("batch")


def _requests(logs: DataFrame) -> DataFrame:
    return filters.conform_platform_requests(logs.where("accepted"), extra=["msg_ts"])


def _start(rows: DataFrame, mode: str, checkpoint: str, trigger: dict | None, sink: LatestRows) -> StreamingQuery:
    """Put each trigger's rows into ``sink``; rows that a repeated batch puts again are the same."""
    spark = rows.sparkSession
    before = spark.conf.get(STATE_STORE, None)
    spark.conf.set(STATE_STORE, ROCKSDB)  # taken over by the query when it starts
    try:
        return (rows.writeStream.outputMode(mode).option("checkpointLocation", checkpoint)
                .trigger(**(trigger or DEFAULT_TRIGGER)).foreachBatch(lambda df, _: sink.put(df)).start())
    finally:
        spark.conf.unset(STATE_STORE) if before is None else spark.conf.set(STATE_STORE, before)


def totals_table(spark: SparkSession, root: str) -> LatestRows:
    return LatestRows(spark, root, "day STRING, endpoint STRING, calls BIGINT, total_use_time BIGINT", ["day", "endpoint"])


def running_totals(logs: DataFrame, sink: LatestRows, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Calls and response time per (day, endpoint); every trigger gives the rows that it changed.

    No request is too late, so all days stay in state.
    """
    totals = _requests(logs).groupBy("day", "endpoint").agg(F.count(F.lit(1)).alias("calls"), whole_sum("use_time").alias("total_use_time"))
    return _start(totals, "update", checkpoint, trigger, sink)


def module_table(spark: SparkSession, root: str) -> LatestRows:
    return LatestRows(spark, root, "day STRING, module STRING, hits BIGINT", ["day", "module"])


def running_module_hits(logs: DataFrame, sink: LatestRows, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Hits per (day, named module); every trigger gives the rows that it changed."""
    return _start(metrics.daily_module_hits(logs.where("accepted")), "update", checkpoint, trigger, sink)


def _closing_time() -> Column:
    return F.date_trunc("minute", "request_ts") + F.expr(f"INTERVAL 1 minute + INTERVAL {GRACE}")


def _minutes(logs: DataFrame, grace: str, on_time: Column) -> DataFrame:
    """Calls per minute and endpoint of the requests that are ``on_time``, each minute once it is closed.

    Minutes close on the clock of the bus.  Request times may run ahead of it, so
    each message also gives a row with its own time and no endpoint: the slower
    of two watermarks, one with ``grace`` over the bus times alone, decides.
    """
    nobody = F.lit(None).cast("string").alias("endpoint")
    bus_time = F.col("msg_ts").alias("at")
    clock = logs.select(bus_time, nobody).withWatermark("at", grace)
    requests = _requests(logs).where(on_time).select(F.col("request_ts").alias("at"), "endpoint")
    both = requests.union(logs.select(bus_time, nobody)).withWatermark("at", "0 seconds")
    return both.union(clock).groupBy(F.window("at", "1 minute"), "endpoint").agg(F.count(F.lit(1)).alias("calls"))


def minute_table(spark: SparkSession, root: str) -> LatestRows:
    return LatestRows(spark, root, "window_start TIMESTAMP, window_end TIMESTAMP, endpoint STRING, calls BIGINT",
                      ["window_start", "window_end", "endpoint"])


def closed_minute_counts(logs: DataFrame, sink: LatestRows, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Calls per (minute, endpoint), given once when the minute closes, ``GRACE`` after its end; then its state goes.

    A row without an endpoint says that its minute is closed.  Messages must
    come in the order of the bus, as far as ``GRACE`` doesn't cover it.
    """
    counts = _minutes(logs, GRACE, F.col("msg_ts") < _closing_time())
    return _start(counts.select("window.start", "window.end", "endpoint", "calls").toDF("window_start", "window_end", "endpoint", "calls"),
                  "append", checkpoint, trigger, sink)


def late_table(spark: SparkSession, root: str) -> LatestRows:
    return LatestRows(spark, root, "msg_partition INT, msg_offset BIGINT, window_start TIMESTAMP, endpoint STRING", MESSAGE_KEY)


def late_requests(logs: DataFrame, sink: LatestRows, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """The requests that ``closed_minute_counts`` leaves out, as their minute had closed when they reached the bus."""
    late = _requests(logs).where(F.col("msg_ts") >= _closing_time())
    return _start(late.select(*MESSAGE_KEY, F.date_trunc("minute", "request_ts").alias("window_start"), "endpoint"),
                  "append", checkpoint, trigger, sink)


def final_minute_counts(counts: LatestRows, late: LatestRows) -> DataFrame:
    """(window_start, window_end, endpoint, calls, late_calls) of all closed minutes."""
    zero = F.lit(0).cast("bigint")
    on_time = counts.read().where("endpoint is not null").select("window_start", "endpoint", "calls", zero.alias("late_calls"))
    too_late = late.read().groupBy("window_start", "endpoint").agg(zero.alias("calls"), F.count(F.lit(1)).alias("late_calls"))
    return (on_time.unionByName(too_late).groupBy("window_start", "endpoint")
            .agg(F.sum("calls").alias("calls"), F.sum("late_calls").alias("late_calls"))
            .select("window_start", (F.col("window_start") + F.expr("INTERVAL 1 minute")).alias("window_end"), "endpoint", "calls", "late_calls"))


def peak_table(spark: SparkSession, root: str) -> LatestRows:
    return LatestRows(spark, root, "day STRING, endpoint STRING, peak_per_minute BIGINT", ["day", "endpoint"])


def closed_day_peaks(logs: DataFrame, sink: LatestRows, checkpoint: str, trigger: dict | None = None,
                     grace: str = "21 days") -> StreamingQuery:
    """Each endpoint's highest calls in one minute of a day, given once, ``grace`` after the day's end.

    Requests that reach the bus later than that play no part.
    """
    minutes = _minutes(logs, grace, F.col("msg_ts") < F.date_trunc("minute", "request_ts") + F.expr(f"INTERVAL 1 minute + INTERVAL {grace}"))
    days = minutes.groupBy(F.window("window", "1 day").alias("days"), "endpoint").agg(F.max("calls").alias("peak_per_minute"))
    return _start(days.select(utc_day("days.start").alias("day"), "endpoint", "peak_per_minute"), "append", checkpoint, trigger, sink)
