"""Bus read positions: where a consumer group resumes and how far behind it is.

Partition bounds come from one aggregate over the landed messages (one row
per topic and partition), so the consumer-offset table is joined against a
table whose size is the number of partitions, not the number of messages.
Each partition is decided on its own: one partition without a commit never
resets the others.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def partition_bounds(messages: DataFrame) -> DataFrame:
    """Per (topic, msg_partition): earliest offset present and end offset (largest + 1)."""
    return (messages.groupBy("topic", "msg_partition")
            .agg(F.min("msg_offset").alias("earliest_offset"),
                 (F.max("msg_offset") + 1).alias("end_offset")))


def _start(committed, earliest):
    return F.when(committed.isNull() | (committed < 0) | (committed < earliest), earliest).otherwise(committed)


def resume_start_offsets(messages: DataFrame, offsets: DataFrame, group: str) -> DataFrame:
    """Per partition present in the messages: start offset, end offset and the reason.

    ``new``: the group never committed (no row, or -1) and starts at the
    earliest retained message; ``expired``: the commit is below the earliest
    retained offset (retention deleted the gap); ``committed``: resume there.
    """
    commits = (offsets.where(F.col("group_id") == F.lit(group))
               .select("topic", "msg_partition", "committed_offset").distinct())
    b = partition_bounds(messages).join(commits, ["topic", "msg_partition"], "left")
    c, e = F.col("committed_offset"), F.col("earliest_offset")
    reason = (F.when(c.isNull() | (c == -1), F.lit("new"))
               .when(c < e, F.lit("expired"))
               .otherwise(F.lit("committed")))
    return b.select("topic", "msg_partition", _start(c, e).alias("start_offset"), "end_offset",
                    reason.alias("reason"))


def consumer_lag(messages: DataFrame, offsets: DataFrame) -> DataFrame:
    """Per consumer-offset row: bounds, start offset, unread messages and messages lost to retention.

    ``unread`` counts distinct messages with offset >= start; it is computed
    from the distinct (topic, partition, offset) keys, joined to each group's
    start offsets and counted before the next shuffle.
    """
    bounds = partition_bounds(messages)
    rows = offsets.select("group_id", "topic", "msg_partition", "committed_offset").distinct()
    with_bounds = rows.join(bounds, ["topic", "msg_partition"], "left")
    c, e = F.col("committed_offset"), F.col("earliest_offset")
    decided = with_bounds.select(
        "group_id", "topic", "msg_partition", "committed_offset", "earliest_offset", "end_offset",
        _start(c, e).alias("start_offset"),
        F.when((c >= 0) & (c < e), e - c).otherwise(F.lit(0)).cast("bigint").alias("lost"))
    # One row per consumer-offset row: bounded by groups x partitions, never by messages.
    starts = F.broadcast(decided.select("group_id", "topic", "msg_partition", "start_offset"))
    unread = (messages.select("topic", "msg_partition", "msg_offset").distinct()
              .join(starts, ["topic", "msg_partition"])
              .where(F.col("msg_offset") >= F.col("start_offset"))
              .groupBy("group_id", "topic", "msg_partition").agg(F.count(F.lit(1)).alias("unread")))
    return (decided.join(unread, ["group_id", "topic", "msg_partition"], "left")
            .select("group_id", "topic", "msg_partition", "committed_offset", "earliest_offset", "end_offset",
                    "start_offset", F.coalesce("unread", F.lit(0)).cast("bigint").alias("unread"), "lost"))


def unread_messages(messages: DataFrame, starts: DataFrame) -> DataFrame:
    """Messages at or after each partition's start offset (``starts`` from ``resume_start_offsets``).

    ``starts`` has one row per partition, so it is broadcast: its size is
    bounded by the partition count, not by the data.
    """
    return (messages.join(F.broadcast(starts.select("topic", "msg_partition", "start_offset")),
                          ["topic", "msg_partition"])
            .where(F.col("msg_offset") >= F.col("start_offset"))
            .drop("start_offset"))
