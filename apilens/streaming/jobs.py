"""Structured Streaming jobs built from the batch operators.

Every job reads a file or Kafka stream and handles each micro-batch with the
same code as the batch jobs.  It keeps no state in Spark: a batch stores its
per-minute counts and sums, and daily metrics are read as the totals of
those, so any lateness is accepted, nothing is dropped, and a peak is taken
only after a minute that spans batches has been summed.

Bus messages may be landed or delivered again.  Which offsets have been
counted is kept as a few ranges per bus partition, so a message counts once.
A batch's counts, rejects and ranges are committed together; a batch that
runs again after that changes nothing.

With ``publish``, which takes a table of changed values, a job also publishes
on every trigger: absolute values of the days that the batch touched, as far
as they differ from what was sent before.  ``hash_publisher`` sends them to a
key-value store.
"""

from __future__ import annotations

import json
from collections.abc import Callable, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from ..functions.clock import MICROS_PER_MINUTE, index_to_ts, minute_index
from ..functions.jsonnum import whole_sum
from ..operators import filters, metrics, parse, store
from ..operators.landed import RANGES, merge_ranges, not_in_ranges, offset_ranges
from ..operators.windows import MINUTE, with_window_bounds
from ..session import scratch_dir
from ..sinks.commits import SlicedTables
from ..sinks.tables import remove, stored
from .deltas import DeltaTable

DEFAULT_TRIGGER = {"processingTime": "3 seconds"}
MESSAGE_KEY = ["msg_partition", "msg_offset"]
PLATFORM_FIELDS = ["event_ts", "log_source", "url", "method", "ip", "module", "duration"]
Publisher = Callable[[DataFrame], None]


def minute_deltas(requests: DataFrame, batch_cols: Sequence[str] = ()) -> DataFrame:
    """Calls and response-time sums per (day, endpoint, UTC minute), or of each batch of many."""
    return (requests.groupBy(*batch_cols, "day", "endpoint", minute_index("request_ts").alias("minute"))
            .agg(F.count(F.lit(1)).alias("calls"), whole_sum("use_time").alias("total_use_time")))


def minute_table(root: str) -> DeltaTable:
    return DeltaTable(root, "day STRING, endpoint STRING, minute BIGINT, calls BIGINT, total_use_time BIGINT",
                      ["day", "endpoint", "minute"], {"calls": F.sum, "total_use_time": whole_sum})


def minute_counters(minutes: DataFrame) -> DataFrame:
    """Merged minute deltas with the minute as a timestamp (``minute_start``)."""
    return minutes.select("day", "endpoint", index_to_ts(F.col("minute"), MICROS_PER_MINUTE).alias("minute_start"),
                          "calls", "total_use_time")


class StreamStore:
    """What a streaming job keeps under ``root``: minute counts, module hits, rejects, and which messages are in them.

    A batch commits all of these at once, under the identity of its checkpoint
    and its number.  A crash before the commit leaves nothing of the batch, and
    after it the batch is known, so a job goes on right with its old
    checkpoint as with a new one.
    """

    MINUTES = "day STRING, endpoint STRING, minute BIGINT, calls BIGINT, total_use_time BIGINT"
    MODULES = "day STRING, module STRING, hits BIGINT"
    PUBLISHED = "key STRING, field STRING, value BIGINT, day STRING"

    def __init__(self, root: str):
        self.root = root.rstrip("/")
        self._tables: SlicedTables | None = None

    def tables(self, spark: SparkSession) -> SlicedTables:
        if self._tables is None:
            self._tables = SlicedTables(spark, self.root)
        return self._tables

    def minutes(self, spark: SparkSession, days: Sequence[str] | None = None) -> DataFrame:
        """Calls and response time per (day, endpoint, minute), whole also where a minute spans batches."""
        return (self.tables(spark).read("minutes", self.MINUTES, days).groupBy("day", "endpoint", "minute")
                .agg(F.sum("calls").alias("calls"), whole_sum("total_use_time").alias("total_use_time")))

    def module_hits(self, spark: SparkSession, days: Sequence[str] | None = None) -> DataFrame:
        return (self.tables(spark).read("modules", self.MODULES, days).groupBy("day", "module")
                .agg(F.sum("hits").alias("hits")))

    def report(self, spark: SparkSession, days: Sequence[str] | None = None) -> DataFrame:
        """Daily calls, response time and peak per minute of each endpoint."""
        return metrics.rollup_minutes(self.minutes(spark, days))

    def metric_rows(self, spark: SparkSession, days: Sequence[str] | None = None) -> DataFrame:
        """The metric store's rows, as ``to_metric_rows`` lays them out."""
        return store.to_metric_rows(self.report(spark, days), self.module_hits(spark, days))

    def minute_counts(self, spark: SparkSession) -> DataFrame:
        counts = self.minutes(spark).groupBy("minute", "endpoint").agg(F.sum("calls").alias("calls"))
        return with_window_bounds(counts, MINUTE, "minute")

    def rejects(self, spark: SparkSession) -> DataFrame:
        return self.tables(spark).read("rejects")

    def fold(self, spark: SparkSession) -> None:
        """Add up the batches of each day, so that reads stay short however long the job runs."""
        tables = self.tables(spark)
        held, change = tables.state()["tables"], tables.change()
        for name, merged in (("minutes", self.minutes), ("modules", self.module_hits)):
            many = [day for day, folders in held.get(name, {}).items() if len(folders) > 1]
            if many:
                rows = merged(spark, many)
                change.replace(name, rows.repartitionByRange(*rows.columns[:2]), "day")  # a busy day spreads over several tasks
        change.commit()

    def publish(self, spark: SparkSession, days: Sequence[str], publish: Publisher) -> None:
        """Send what differs from the values sent before, for some days, and remember what was sent.

        A crash in between sends the same values again, which changes nothing.
        """
        tables = self.tables(spark)
        now = stored(self.metric_rows(spark, days).withColumn("day", store.metric_day()), "to-publish")
        publish(store.changed_values(tables.read("published", self.PUBLISHED, days), now))
        change = tables.change()
        change.replace("published", now, "day", days)
        change.commit()

    def write(self, assessed: DataFrame, run: str, batch_id: int, key: Sequence[str], good_columns: Sequence[str],
              to_deltas: Callable[[DataFrame], tuple[DataFrame | None, DataFrame | None]], once: bool,
              publish: Publisher | None) -> None:
        """Take in one batch of assessed inputs, unless it is in already, then publish the days that it touched.

        ``once`` leaves out messages that other batches have counted.
        """
        spark = assessed.sparkSession
        tables = self.tables(spark)
        marks = tables.state()["marks"]
        # The last commit of an earlier job may not have been published any more.
        days = set(marks.get("touched", []))
        if batch_id > marks.get("batches", {}).get(run, -1):
            narrow = assessed.withColumn("value", F.when(F.col("reject_reason").isNotNull(), F.col("value")))
            if once:
                narrow = not_in_ranges(narrow.distinct(), tables.read("counted", RANGES))
            # Written, not cached: caches are refreshed when a table that they read from gets new files.
            path = scratch_dir(spark, "batch")
            narrow.write.parquet(f"{path}/rows")
            try:
                rows = spark.read.schema(narrow.schema).parquet(f"{path}/rows")
                change = tables.change()
                change.append("rejects", parse.select_by_verdict(rows, [*key, "value", "reject_reason"], accepted=False))
                minutes, hits = to_deltas(parse.select_by_verdict(rows, [*key, *good_columns]))
                touched = {day for name, deltas in (("minutes", minutes), ("modules", hits)) if deltas is not None
                           for day in change.append(name, deltas, "day")}
                if once:
                    counted = merge_ranges(offset_ranges(rows), tables.read("counted", RANGES))
                    change.replace("counted", counted.coalesce(1))
                change.mark("batches", {**marks.get("batches", {}), run: batch_id})
                change.mark("touched", sorted(touched))
                change.commit()
                days |= touched
            finally:
                remove(spark, path)
        if publish is not None and days:
            self.publish(spark, sorted(days), publish)


def platform_batch(kept: StreamStore, run: str, publish: Publisher | None = None, requests: bool = True,
                   modules: bool = True, clock: str = "event") -> Callable[[DataFrame, int], None]:
    """The work on one batch of platform messages: request metrics, module hits or both.

    ``clock`` is ``event`` or ``arrival``: whose day and minute a message counts for.
    """

    def to_deltas(logs: DataFrame) -> tuple[DataFrame | None, DataFrame | None]:
        logs = logs.withColumn("event_ts", F.col("event_ts" if clock == "event" else "msg_ts"))
        return (minute_deltas(filters.conform_platform_requests(logs)) if requests else None,
                metrics.daily_module_hits(logs) if modules else None)

    def handle(df: DataFrame, batch_id: int) -> None:
        assessed = parse.assess_platform_logs(parse.platform_messages(df), columns=PLATFORM_FIELDS)
        kept.write(assessed, run, batch_id, [*MESSAGE_KEY, "msg_ts"], PLATFORM_FIELDS, to_deltas, True, publish)
    return handle


def access_batch(kept: StreamStore, run: str, publish: Publisher | None = None,
                 from_bus: bool = False) -> Callable[[DataFrame, int], None]:
    """The work on one batch of access-log lines; those from the bus count once per message."""

    def handle(df: DataFrame, batch_id: int) -> None:
        lines = df.where(F.col("topic") == F.lit(parse.ACCESS_TOPIC)) if from_bus else df
        key = MESSAGE_KEY if from_bus else parse.line_key(lines)
        kept.write(parse.assess_access_logs(lines, keep=key), run, batch_id, key, parse.ACCESS_COLUMNS,
                   lambda good: (minute_deltas(good), None), from_bus, publish)
    return handle


def _start(df: DataFrame, checkpoint: str, trigger: dict | None, kept: StreamStore, fold_every: int | None,
           work: Callable[[str], Callable[[DataFrame, int], None]]) -> StreamingQuery:
    """Run ``work`` on every micro-batch, under the identity that Spark gave the checkpoint."""
    state: dict = {}

    def handle(df: DataFrame, batch_id: int) -> None:
        spark = df.sparkSession
        if not state:
            run = json.loads(spark.read.text(f"{checkpoint}/metadata").first()["value"])["id"]
            state["work"] = work(run)
        state["work"](df, batch_id)
        if fold_every and (batch_id + 1) % fold_every == 0:
            kept.fold(spark)

    return (df.writeStream.option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER))
            .foreachBatch(handle).start())


def stream_platform_metrics(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                            fold_every: int | None = 100, publish: Publisher | None = None,
                            **parts) -> StreamingQuery:
    """The main streaming job: platform messages to daily endpoint metrics and module hits.

    Rejected messages are kept apart.  ``parts`` are those of ``platform_batch``.
    """
    kept = StreamStore(root)
    return _start(messages, checkpoint, trigger, kept, fold_every,
                  lambda run: platform_batch(kept, run, publish, **parts))


def stream_access_metrics(messages: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                          fold_every: int | None = 100, publish: Publisher | None = None) -> StreamingQuery:
    """Access-log lines from the bus to daily metrics per templated endpoint.

    The day is the line's dated prefix; minutes are UTC minutes of
    ``requestTime``.  Rejected lines (null values included) are kept apart.
    """
    kept = StreamStore(root)
    return _start(messages, checkpoint, trigger, kept, fold_every,
                  lambda run: access_batch(kept, run, publish, from_bus=True))


def socket_line_metrics(lines: DataFrame, root: str, checkpoint: str, trigger: dict | None = None,
                        fold_every: int | None = 100, publish: Publisher | None = None) -> StreamingQuery:
    """Pushed access-log lines (a landing folder) to daily metrics per templated endpoint.

    ``lines`` come from landed tables or plain text files.  Every line is one
    record, repeated lines counting each time.
    """
    kept = StreamStore(root)
    return _start(lines, checkpoint, trigger, kept, fold_every, lambda run: access_batch(kept, run, publish))


def read_landing_lines(lines: DataFrame, out_path: str, checkpoint: str, trigger: dict | None = None) -> StreamingQuery:
    """Copy landed lines to a Parquet table exactly once (the file sink keeps a commit log)."""
    return (lines.writeStream.format("parquet").option("path", out_path)
            .option("checkpointLocation", checkpoint).trigger(**(trigger or DEFAULT_TRIGGER)).start())
