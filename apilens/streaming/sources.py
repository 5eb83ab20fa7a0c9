"""Streaming sources: landed bus messages and access-log lines arriving as files.

Both are Structured Streaming file sources with a declared schema: each
trigger picks up only files it has not seen, and the set of processed files
is kept in the query's checkpoint, so a restarted query continues where it
stopped.  ``max_files_per_trigger`` bounds a micro-batch.  A live Kafka topic
is read with ``apilens.sources.bus.kafka_messages(streaming=True)`` and gives
the same columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

MESSAGE_SCHEMA = T.StructType([
    T.StructField("topic", T.StringType()),
    T.StructField("msg_partition", T.IntegerType()),
    T.StructField("msg_offset", T.LongType()),
    T.StructField("msg_key", T.StringType()),
    T.StructField("value", T.StringType()),
    T.StructField("msg_ts", T.TimestampType()),
])

LINE_SCHEMA = T.StructType([
    T.StructField("file_name", T.StringType()),
    T.StructField("line_no", T.LongType()),
    T.StructField("value", T.StringType()),
])


def table_files(base: str, name: str) -> str:
    """The path of a stored table for a stream, be the table one file or a folder of them.

    It is written as a pattern, because a stream takes a plain path for a folder only.
    """
    return f"{base.rstrip('/')}/{{{name}.parquet}}"


def _file_stream(spark: SparkSession, path: str, schema: T.StructType, max_files_per_trigger: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def message_stream(spark: SparkSession, path: str, topic: str | None = None,
                   max_files_per_trigger: int | None = None) -> DataFrame:
    """Bus messages landed as Parquet files under ``path``, optionally of one topic."""
    df = _file_stream(spark, path, MESSAGE_SCHEMA, max_files_per_trigger)
    return df.where(F.col("topic") == F.lit(topic)) if topic else df


def line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Access-log lines (file_name, line_no, value) landed as Parquet files under ``path``."""
    return _file_stream(spark, path, LINE_SCHEMA, max_files_per_trigger)


def text_line_stream(spark: SparkSession, path: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Newline-delimited text files pushed into a landing folder, one row per line.

    Text files carry no line numbers; ``file_name`` comes from the file
    metadata.
    """
    reader = spark.readStream.format("text")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.load(path).select(F.col("_metadata.file_path").alias("file_name"), "value")
