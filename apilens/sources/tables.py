"""Readers for the stored tables the jobs consume.

A table is ``<base>/<name>.parquet``: one Parquet file or a folder of them.
Readers select only the columns a job needs, so the Parquet scan reads just
those column chunks (``ReadSchema`` in the plan), and filters written after
the read are pushed into the scan by Catalyst.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

MESSAGES = "api_messages"
ACCESS_LINES = "access_lines"
METRIC_STORE = "metric_store"
DAILY_REPORT = "daily_api_report"
CONSUMER_OFFSETS = "consumer_offsets"


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, base: str, name: str, columns: Sequence[str] | None = None) -> DataFrame:
    df = spark.read.parquet(table_path(base, name))
    return df.select(*columns) if columns else df


def read_messages(spark: SparkSession, base: str, topic: str | None = None,
                  columns: Sequence[str] = ("topic", "msg_partition", "msg_offset", "value", "msg_ts")) -> DataFrame:
    """Landed bus messages, optionally of one topic (pushed down to the scan)."""
    df = read_table(spark, base, MESSAGES, columns)
    return df.where(F.col("topic") == F.lit(topic)) if topic else df


def read_access_lines(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, ACCESS_LINES, ["file_name", "line_no", "value"])


def read_metric_store(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, METRIC_STORE, ["key", "field", "value"])


def read_daily_report(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, DAILY_REPORT,
                      ["report_date", "requrl", "times", "usetime", "times_perminute"])


def read_consumer_offsets(spark: SparkSession, base: str) -> DataFrame:
    return read_table(spark, base, CONSUMER_OFFSETS,
                      ["group_id", "topic", "msg_partition", "committed_offset", "commit_ts"])
