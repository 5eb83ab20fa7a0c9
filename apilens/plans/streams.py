"""Streaming jobs run to completion over the tables of a folder.

Each function starts the streaming job on the files of the folder's table (the
stream picks them up as it would newly landed ones), runs it with an
``availableNow`` trigger until everything present is processed, and returns
the job's final result table.  Checkpoints and outputs go to a fresh folder
under the session's checkpoint directory.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_dir
from ..sinks.kv import HashTable
from ..sources.tables import ACCESS_LINES, MESSAGES
from ..streaming import jobs, running
from ..streaming.sources import line_stream, message_stream, table_files

ONCE = {"availableNow": True}


def _messages(spark: SparkSession, base: str, topic: str | None = None) -> DataFrame:
    return message_stream(spark, table_files(base, MESSAGES), topic=topic)


def _lines(spark: SparkSession, base: str) -> DataFrame:
    return line_stream(spark, table_files(base, ACCESS_LINES))


def _run(start, spark: SparkSession, name: str):
    root = scratch_dir(spark, name)
    query = start(f"{root}/out", f"{root}/checkpoint")
    query.awaitTermination()
    if query.exception():
        raise query.exception()
    return f"{root}/out"


def _platform(spark: SparkSession, base: str, name: str, **parts) -> jobs.StreamStore:
    out = _run(lambda o, c: jobs.stream_platform_metrics(_messages(spark, base), o, c, ONCE, **parts), spark, name)
    return jobs.StreamStore(out)


def _landed(spark: SparkSession, base: str, name: str) -> tuple[str, DataFrame]:
    """(a new folder, the stream of the messages landed there once each)."""
    root = scratch_dir(spark, name)
    running.land_logs(_messages(spark, base), f"{root}/landed", f"{root}/landing-checkpoint", ONCE).awaitTermination()
    return root, running.landed_logs(spark, f"{root}/landed")


def stream_daily_totals(spark: SparkSession, base: str) -> DataFrame:
    """Running calls and response time per day and endpoint, kept in Spark's state."""
    root, logs = _landed(spark, base, "daily-totals")
    totals = running.totals_table(spark, f"{root}/totals")
    running.running_totals(logs, totals, f"{root}/checkpoint", ONCE).awaitTermination()
    return totals.read()


def stream_module_hits(spark: SparkSession, base: str) -> DataFrame:
    """Running hits per day and named module, kept in Spark's state."""
    root, logs = _landed(spark, base, "module-hits")
    hits = running.module_table(spark, f"{root}/hits")
    running.running_module_hits(logs, hits, f"{root}/checkpoint", ONCE).awaitTermination()
    return hits.read()


def stream_final_minute_counts(spark: SparkSession, base: str) -> DataFrame:
    """Calls per minute and endpoint, published when the minute closes, beside the requests that came too late."""
    root, logs = _landed(spark, base, "final-minutes")
    counts, late = running.minute_table(spark, f"{root}/minutes"), running.late_table(spark, f"{root}/late")
    running.closed_minute_counts(logs, counts, f"{root}/minutes-checkpoint", ONCE).awaitTermination()
    running.late_requests(logs, late, f"{root}/late-checkpoint", ONCE).awaitTermination()
    return running.final_minute_counts(counts, late)


def stream_closed_day_peaks(spark: SparkSession, base: str) -> DataFrame:
    """Each endpoint's highest calls in one minute of a day, for days that no late request can change any more."""
    root, logs = _landed(spark, base, "closed-days")
    peaks = running.peak_table(spark, f"{root}/peaks")
    running.closed_day_peaks(logs, peaks, f"{root}/checkpoint", ONCE).awaitTermination()
    return peaks.read().where("endpoint is not null")


def stream_minute_counts(spark: SparkSession, base: str) -> DataFrame:
    return _platform(spark, base, "minute-counts", modules=False).minute_counts(spark)


def stream_daily_peak(spark: SparkSession, base: str) -> DataFrame:
    return _platform(spark, base, "daily-peak", modules=False).report(spark).select("day", "endpoint", "peak_per_minute")


def stream_platform_metrics(spark: SparkSession, base: str) -> DataFrame:
    return _platform(spark, base, "platform-metrics").metric_rows(spark)


def stream_access_metrics(spark: SparkSession, base: str) -> DataFrame:
    out = _run(lambda o, c: jobs.stream_access_metrics(_messages(spark, base), o, c, ONCE), spark, "access-metrics")
    return jobs.StreamStore(out).report(spark)


def publish_bus_access_lines(spark: SparkSession, base: str) -> DataFrame:
    """Daily metrics of access lines from the bus, published to a key-value store on every trigger and read back."""
    hashes = HashTable(spark, scratch_dir(spark, "bus-line-hashes"))
    _run(lambda o, c: jobs.stream_access_metrics(_messages(spark, base), o, c, ONCE, publish=hashes.publish), spark, "bus-lines")
    return hashes.read()


def socket_line_metrics(spark: SparkSession, base: str) -> DataFrame:
    out = _run(lambda o, c: jobs.socket_line_metrics(_lines(spark, base), o, c, ONCE), spark, "line-metrics")
    return jobs.StreamStore(out).report(spark)


def read_landing_lines(spark: SparkSession, base: str) -> DataFrame:
    out = _run(lambda o, c: jobs.read_landing_lines(_lines(spark, base), o, c, ONCE), spark, "landing-lines")
    return spark.read.parquet(out).select("file_name", "line_no", "value")
