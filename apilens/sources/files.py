"""Access-log files: choose files by the day suffix of their names and read their lines.

Gateway hosts write ``/logs/<host>/api-access.log.<yyyy-MM-dd>``.  A job over
some days reads only the files whose names end with those days, so the choice
is made on file names (path pruning), never by looking at dates inside lines.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

LOG_FILE_PREFIX = "api-access.log."


def day_suffix_filter(days: Iterable[str] | None):
    """Predicate on ``file_name`` selecting files whose name ends with ``.<day>``; None keeps all."""
    if days is None:
        return F.lit(True)
    days = list(days)
    if not days:
        return F.lit(False)
    cond = None
    for d in days:
        c = F.col("file_name").endswith("." + d)
        cond = c if cond is None else (cond | c)
    return cond


def scan_log_files(lines: DataFrame, days: Iterable[str] | None = None) -> DataFrame:
    """Lines of the files of ``days`` from (file_name, value) and, for a landed table, line_no.

    Lines are returned unchanged, blank, noise and repeated lines included.
    """
    columns = [c for c in ("file_name", "line_no", "value") if c in lines.columns]
    return lines.where(day_suffix_filter(days)).select(*columns)


def read_log_files(spark: SparkSession, root: str, days: Iterable[str] | None = None,
                   pattern: str = "*/" + LOG_FILE_PREFIX + "{day}", numbered: bool = False) -> DataFrame:
    """Lines of raw text log files under ``root`` as (file_name, value), or ``numbered`` as (file_name, line_no, value).

    ``pattern`` says where the files of a ``{day}`` lie.  With ``days`` it names
    exactly those files, so others are never listed or opened.

    A large file is read in splits by several tasks.  Line numbers come
    from the lines of a split and the counts of those before it, so they
    are the same whatever the size of the splits.
    """
    paths = [f"{root.rstrip('/')}/{pattern.replace('{day}', day)}" for day in (["*"] if days is None else days)]
    lines = spark.read.text(paths).select(F.col("_metadata.file_path").alias("file_name"), "value",
                                          F.col("_metadata.file_block_start").alias("_split"))
    if not numbered:
        return lines.drop("_split")
    lines = lines.withColumn("_at", F.monotonically_increasing_id())  # counts up within a split
    earlier = Window.partitionBy("file_name").orderBy("_split").rowsBetween(Window.unboundedPreceding, -1)
    splits = (lines.groupBy("file_name", "_split").agg(F.min("_at").alias("_first"), F.count(F.lit(1)).alias("_lines"))
              .select("file_name", "_split", "_first", F.coalesce(F.sum("_lines").over(earlier), F.lit(0)).alias("_before")))
    # One row per split.
    return (lines.join(F.broadcast(splits), ["file_name", "_split"])
            .select("file_name", (F.col("_before") + F.col("_at") - F.col("_first") + 1).alias("line_no"), "value"))
