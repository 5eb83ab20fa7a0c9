"""Jobs over bus positions and input quality: offsets, lag, resumption and reject counts."""

from __future__ import annotations

import logging

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import filters, metrics, offsets, parse, store
from ..session import scratch_dir
from ..sinks.tables import VersionedTable, stored
from ..sources.bus import bus_messages
from ..sources.tables import (MESSAGES, read_access_lines, read_consumer_offsets, read_messages, read_metric_store,
                              read_table)

log = logging.getLogger("apilens.resume")

METRICS_GROUP = "apilog-metrics"
LEGACY_GROUP = "apilog-legacy"


def _positions(spark: SparkSession, base: str) -> DataFrame:
    return read_messages(spark, base, columns=("topic", "msg_partition", "msg_offset"))


def consumer_lag(spark: SparkSession, base: str) -> DataFrame:
    return offsets.consumer_lag(_positions(spark, base), read_consumer_offsets(spark, base))


def resume_start_offsets(spark: SparkSession, base: str, group: str = LEGACY_GROUP) -> DataFrame:
    return offsets.resume_start_offsets(_positions(spark, base), read_consumer_offsets(spark, base), group)


def resume_platform_stream(spark: SparkSession, base: str, group: str = METRICS_GROUP) -> DataFrame:
    """Daily endpoint report over the platform messages the group has not committed yet."""
    msgs = read_messages(spark, base, topic=parse.PLATFORM_TOPIC)
    starts = offsets.resume_start_offsets(msgs.select("topic", "msg_partition", "msg_offset"),
                                          read_consumer_offsets(spark, base), group)
    unread = offsets.unread_messages(msgs, starts)
    logs = parse.parse_platform_logs(unread, distinct=False,
                                     columns=["event_ts", "log_source", "url", "method", "ip", "duration"])
    reqs = filters.conform_platform_requests(logs).select(
        "msg_partition", "msg_offset", "day", "endpoint", "request_ts", "use_time")
    return metrics.daily_endpoint_report(metrics.distinct_messages(reqs))


def read_bus_messages(spark: SparkSession, base: str, topics=(parse.PLATFORM_TOPIC,),
                      start: str = "earliest") -> DataFrame:
    return bus_messages(read_table(spark, base, MESSAGES), topics, start)


def reject_counts(spark: SparkSession, base: str) -> DataFrame:
    """Accepted and rejected inputs per feed: platform messages and the two access-line parsers."""
    msgs = read_messages(spark, base, topic=parse.PLATFORM_TOPIC)
    platform = (parse.assess_platform_logs(msgs, columns=[])
                .select("msg_partition", "msg_offset", F.col("reject_reason").isNull().alias("platform"))
                .distinct())
    # Both line parsers look at each line in the same pass.
    extracted = (parse.assess_extracted_requests(read_access_lines(spark, base), keep=[])
                 .select("value", F.col("reject_reason").isNull().alias("access_extract")))
    lines = (parse.assess_access_logs(extracted, keep=["access_extract"])
             .select("access_extract", F.col("reject_reason").isNull().alias("access_json")))

    def tally(df: DataFrame, feeds: list[str]) -> DataFrame:
        counted = df.agg(F.count(F.lit(1)).alias("total"), *(F.count(F.when(F.col(f), 1)).alias(f) for f in feeds))
        return (counted.unpivot(["total"], feeds, "feed", "accepted")
                .select("feed", "total", "accepted", (F.col("total") - F.col("accepted")).alias("rejected")))

    return tally(platform, ["platform"]).unionByName(tally(lines, ["access_extract", "access_json"]))


def offset_rows(commits: DataFrame) -> DataFrame:
    """Committed offsets as store rows: key ``offsets:<group>:<topic>``, field the bus partition."""
    return commits.select(F.concat_ws(":", F.lit("offsets"), "group_id", "topic").alias("key"),
                          F.col("msg_partition").cast("string").alias("field"), F.col("committed_offset").alias("value"))


def committed_offsets(state: DataFrame, group: str, topic: str) -> DataFrame:
    """A group's committed offsets of a topic, read from the store's rows."""
    return (state.where(F.col("key") == F.lit(f"offsets:{group}:{topic}"))
            .select(F.lit(group).alias("group_id"), F.lit(topic).alias("topic"),
                    F.col("field").cast("int").alias("msg_partition"), F.col("value").alias("committed_offset")))


def resume_platform_job(spark: SparkSession, messages: DataFrame, state: VersionedTable,
                        group: str = METRICS_GROUP) -> DataFrame:
    """Restart the main job after a stop: count what the group has not committed, then commit.

    ``state`` holds stored metrics and committed offsets together as (key,
    field, value) rows.  Calls, response times and module hits of the unread
    messages are added to the stored ones, of peaks the larger stays, and the
    partitions that were read get their new offsets, all in one atomic
    commit: a crash before it changes nothing, and after it nothing is
    unread.  Other partitions, topics and groups keep their offsets.
    Returns the daily report of the unread messages.
    """
    msgs, before = parse.platform_messages(messages), state.read()
    starts = offsets.resume_start_offsets(msgs.select("topic", "msg_partition", "msg_offset"),
                                          committed_offsets(before, group, parse.PLATFORM_TOPIC), group)
    starts = stored(starts, "resume-starts")
    for r in starts.where(F.col("reason") == "expired").collect():
        log.warning("partition %s/%s: committed range expired; resuming at %s", r["topic"], r["msg_partition"],
                    r["start_offset"])
    logs = parse.parse_platform_logs(offsets.unread_messages(msgs, starts), distinct=False,
                                     columns=["event_ts", "log_source", "url", "duration", "module"])
    report, hits = metrics.report_and_module_hits(logs)
    report, hits = stored(report, "resume-report"), stored(hits, "resume-hits")
    is_peak = F.col("key").startswith(store.PEAK_PREFIX)
    fresh = store.to_metric_rows(report, hits)
    read = offset_rows(starts.select(F.lit(group).alias("group_id"), "topic", "msg_partition",
                                     F.col("end_offset").alias("committed_offset")))
    is_offset = F.col("key").startswith("offsets:")
    counters = store.add_counters(before.where(~is_offset & ~is_peak), fresh.where(~is_peak))
    peaks = store.keep_max(before.where(is_peak), fresh.where(is_peak))
    kept = before.where(is_offset).join(read, ["key", "field"], "left_anti")
    state.write(counters.unionByName(peaks).unionByName(kept).unionByName(read))
    return report


def resume_platform_stream_job(spark: SparkSession, base: str) -> DataFrame:
    """Run the restart over a copy of the folder's offsets and stored metrics; return the report."""
    state = VersionedTable(spark, scratch_dir(spark, "resume"))
    kv = read_metric_store(spark, base)
    held = (store.family_rows(kv, list(store.ENDPOINT_FAMILIES.values()))
            .unionByName(kv.where(F.col("key").rlike(store.module_key_pattern()))
                         .select("key", "field", F.col("value").try_cast("bigint").alias("value"))))
    state.write(held.unionByName(offset_rows(read_consumer_offsets(spark, base))))
    return resume_platform_job(spark, read_messages(spark, base, topic=parse.PLATFORM_TOPIC), state)
