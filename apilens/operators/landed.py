"""Which bus messages have been counted, kept as ranges of offsets.

A bus partition that is read in order has one range, which grows at its end.
Messages that came too early or were left out make further ranges until the
gaps between them are filled, so the table stays as small as the disorder is.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

RANGES = "msg_partition INT, first BIGINT, last BIGINT"
#: Offsets are compared within blocks of this many, so that a busy partition spreads over the tasks.
BLOCK = 1 << 15


def _block(offset):
    return F.floor(F.col(offset) / BLOCK)


def _touching(ranges: DataFrame, *keys: str) -> DataFrame:
    """Ranges that overlap or follow on each other, as one."""
    in_order = Window.partitionBy(*keys).orderBy("first")
    reached = F.max("last").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    return (ranges.withColumn("new", F.coalesce(F.col("first") > reached + 1, F.col("first").isNotNull()).cast("int"))
            .withColumn("nth", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
            .groupBy(*keys, "nth").agg(F.min("first").alias("first"), F.max("last").alias("last")).drop("nth"))


def offset_ranges(messages: DataFrame) -> DataFrame:
    """(msg_partition, first, last): the ranges that the messages' offsets fill.

    A message may come twice; where there may be very many copies of one, they are best dropped before.
    """
    offsets = messages.select("msg_partition", F.col("msg_offset").alias("first"))
    blocks = _touching(offsets.withColumns({"last": F.col("first"), "block": _block("first")}), "msg_partition", "block")
    return merge_ranges(blocks.drop("block"))


def merge_ranges(*parts: DataFrame) -> DataFrame:
    """The ranges of all parts together."""
    rows = parts[0].select("msg_partition", "first", "last")
    for part in parts[1:]:
        rows = rows.unionByName(part.select("msg_partition", "first", "last"))
    return _touching(rows, "msg_partition")


def not_in_ranges(messages: DataFrame, ranges: DataFrame) -> DataFrame:
    """The messages whose offset lies in no range.

    The longest range of each partition, one row, is compared directly, the
    others through the blocks of offsets that they reach into.
    """
    longest = ranges.groupBy("msg_partition").agg(
        F.max(F.struct((F.col("last") - F.col("first")).alias("length"), "first", "last")).alias("_longest"))
    others = (ranges.join(F.broadcast(longest), "msg_partition").where("first != _longest.first")
              .select(F.col("msg_partition").alias("_partition"), "first", "last",
                      F.explode(F.sequence(_block("first"), _block("last"))).alias("_block")))
    rest = (messages.join(F.broadcast(longest), "msg_partition", "left")
            .where(F.col("_longest").isNull() | ~F.col("msg_offset").between(F.col("_longest.first"), F.col("_longest.last")))
            .drop("_longest"))
    inside = ((F.col("msg_partition") == F.col("_partition")) & (_block("msg_offset") == F.col("_block"))
              & F.col("msg_offset").between(F.col("first"), F.col("last")))
    return rest.join(others, inside, "left_anti")
