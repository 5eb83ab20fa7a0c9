"""Landing jobs: turn raw feeds into typed, day-partitioned tables, with rejects kept apart.

``land_platform_messages`` appends only offsets not landed yet, whatever order
they arrive in: landed offsets are kept as ranges.  Rows are written
partitioned by event day and by run, and the offsets are recorded only after
the data is written.  A run that fails before that is retried with the same
run id and replaces its own partitions, so nothing is landed twice.

``land_access_lines`` replaces per source file: each run writes a load of its
own, and one small commit names the load that counts for each file.
"""

from __future__ import annotations

import hashlib
import uuid

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..functions.clock import utc_day
from ..operators import parse
from ..operators.landed import merge_ranges, not_in_ranges, offset_ranges
from ..session import scratch_dir
from ..sinks.tables import VersionedTable, path_exists, write_partitions
from ..sources.tables import read_access_lines, read_messages

LANDED_PLATFORM_COLUMNS = ["msg_partition", "msg_offset", "day", "event_ts", "tenant_id", "log_source", "module",
                           "method", "url", "ip", "duration", "success"]
LANDED_ACCESS_COLUMNS = ["file_name", "line_no", "day", "method", "path", "endpoint", "request_ts", "ip",
                         "use_time"]


def _writers(spark: SparkSession) -> int:
    return int(spark.conf.get("spark.sql.shuffle.partitions"))


def _run_id(progress_version: str | None) -> str:
    """A run id fixed by the progress state a run starts from, so a retried run reuses it."""
    return hashlib.sha1((progress_version or "initial").encode()).hexdigest()[:12]


def land_platform_messages(spark: SparkSession, messages: DataFrame, out_root: str) -> dict:
    """Land new platform messages under ``out_root``; returns the paths it wrote.

    Layout: ``data/day=.../run=...`` (valid messages), ``quarantine/run=...``
    (rejected messages with their raw value and reason) and ``progress`` (the
    ranges of landed offsets, replaced atomically).
    """
    progress = VersionedTable(spark, f"{out_root}/progress")
    current = progress.current_version()
    run = _run_id(current)
    msgs = parse.platform_messages(messages)
    before = [progress.read()] if current is not None else []
    for ranges in before:
        msgs = not_in_ranges(msgs, ranges)
    # Only rejected messages are kept as they came.  The distinct collapses repeated copies map-side first,
    # however many copies one message has; all that is written starts from its result.
    columns = ["msg_partition", "msg_offset", *parse.PLATFORM_COLUMNS]
    rejected = F.when(F.col("reject_reason").isNotNull(), F.struct("reject_reason", "value", "msg_ts"))
    assessed = (parse.assess_platform_logs(msgs).select(*columns, rejected.alias("rejected")).distinct()
                .select(*columns, "rejected.*").persist(StorageLevel.MEMORY_AND_DISK))
    try:
        # Range-partitioning on (day, partition, offset) gives each task a contiguous slice of days: a hot day
        # is split across tasks and no task writes a file for every day.
        good = (parse.select_by_verdict(assessed, columns).withColumn("day", utc_day("event_ts"))
                .repartitionByRange(_writers(spark), "day", "msg_partition", "msg_offset")
                .withColumn("run", F.lit(run)))
        write_partitions(good.select(*LANDED_PLATFORM_COLUMNS, "run"), f"{out_root}/data", ["day", "run"])
        # The rejects of all tasks are few; this distinct gathers them in few files.
        bad = (parse.select_by_verdict(assessed, ["msg_partition", "msg_offset", "value", "msg_ts", "reject_reason"],
                                       accepted=False).distinct().withColumn("run", F.lit(run)))
        write_partitions(bad, f"{out_root}/quarantine", ["run"])
        progress.write(merge_ranges(offset_ranges(assessed), *before).coalesce(1))
    finally:
        assessed.unpersist()
    return {"data": f"{out_root}/data", "quarantine": f"{out_root}/quarantine", "progress": progress.root}


def _text_day(df: DataFrame) -> DataFrame:
    # Partition discovery may type ``day=2024-03-05`` as a DATE; the table's day is text.
    return df.withColumn("day", F.date_format(F.col("day").cast("date"), "yyyy-MM-dd"))


def read_landed_platform(spark: SparkSession, out_root: str) -> DataFrame:
    return _text_day(spark.read.parquet(f"{out_root}/data")).select(*LANDED_PLATFORM_COLUMNS)


def land_access_lines(spark: SparkSession, lines: DataFrame, out_root: str) -> dict:
    """Land access-log lines under ``out_root``, replacing what earlier runs landed of the same files.

    Layout: ``data/day=.../load=...``, ``rejects/load=...`` and ``files``, which
    names the load that counts for each file and is replaced atomically.
    Other files of the same day, from other hosts, keep theirs.
    """
    load = uuid.uuid4().hex[:12]
    assessed = parse.assess_extracted_requests(lines).persist(StorageLevel.MEMORY_AND_DISK)
    try:
        good = parse.select_by_verdict(assessed, ["file_name", "line_no", *parse.EXTRACT_COLUMNS])
        good = (good.withColumn("day", utc_day("request_ts"))
                .repartitionByRange(_writers(spark), "day", "file_name", "line_no"))
        write_partitions(good.select(*LANDED_ACCESS_COLUMNS, F.lit(load).alias("load")), f"{out_root}/data", ["day", "load"])
        bad = parse.select_by_verdict(assessed, ["file_name", "line_no", "value", "reject_reason"], accepted=False)
        write_partitions(bad.withColumn("load", F.lit(load)), f"{out_root}/rejects", ["load"])
        landed = assessed.select("file_name").distinct().withColumn("load", F.lit(load))
        files = VersionedTable(spark, f"{out_root}/files")
        if files.current_version() is not None:
            landed = landed.unionByName(files.read().join(landed, "file_name", "left_anti"))
        files.write(landed)
    finally:
        assessed.unpersist()
    return {"data": f"{out_root}/data", "rejects": f"{out_root}/rejects"}


def _current_loads(spark: SparkSession, out_root: str, part: str, schema: str) -> DataFrame:
    """Rows of the loads that count; the declared schema also reads a table that got no rows."""
    files = VersionedTable(spark, f"{out_root}/files").read()
    path = f"{out_root}/{part}"
    if not path_exists(spark, path):
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(path).join(files, ["file_name", "load"], "left_semi")


def read_landed_access(spark: SparkSession, out_root: str) -> DataFrame:
    return _current_loads(spark, out_root, "data", "file_name STRING, line_no BIGINT, method STRING, path STRING, "
                          "endpoint STRING, request_ts TIMESTAMP, ip STRING, use_time BIGINT, day STRING, load STRING"
                          ).select(*LANDED_ACCESS_COLUMNS)


def read_rejected_access(spark: SparkSession, out_root: str) -> DataFrame:
    return _current_loads(spark, out_root, "rejects", "file_name STRING, line_no BIGINT, value STRING, "
                          "reject_reason STRING, load STRING").drop("load")


def land_platform_messages_job(spark: SparkSession, base: str) -> DataFrame:
    """Land the platform topic of ``base`` into a fresh folder and read the table back."""
    out = scratch_dir(spark, "landed-platform")
    land_platform_messages(spark, read_messages(spark, base, topic=parse.PLATFORM_TOPIC), out)
    return read_landed_platform(spark, out)


def land_access_lines_job(spark: SparkSession, base: str) -> DataFrame:
    """Land the access lines of ``base`` into a fresh folder and read the table back."""
    out = scratch_dir(spark, "landed-access")
    land_access_lines(spark, read_access_lines(spark, base), out)
    return read_landed_access(spark, out)


def landed_daily_endpoint_report(spark: SparkSession, out_root: str, days=None) -> DataFrame:
    """Daily endpoint report from a landed platform table.

    Landed rows are typed and unique per message, so this job reads three
    columns, needs no JSON parse and no de-duplication, and a ``days`` filter
    prunes whole day partitions.
    """
    from ..operators import filters, metrics
    rows = spark.read.parquet(f"{out_root}/data")
    if days is not None:
        rows = rows.where(F.col("day").cast("string").isin(list(days)))
    logs = rows.select("msg_partition", "msg_offset", "event_ts", "log_source", "url", "method", "ip", "duration")
    reqs = filters.conform_platform_requests(logs).select("day", "endpoint", "request_ts", "use_time")
    return metrics.daily_endpoint_report(reqs)


def landed_daily_endpoint_report_job(spark: SparkSession, base: str) -> DataFrame:
    """Land the folder's platform messages into a fresh table, then report from the landed table."""
    out = scratch_dir(spark, "landed-report")
    land_platform_messages(spark, read_messages(spark, base, topic=parse.PLATFORM_TOPIC), out)
    return landed_daily_endpoint_report(spark, out)
