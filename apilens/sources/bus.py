"""The message bus: raw string messages of chosen topics.

Two sources give the same columns (topic, msg_partition, msg_offset, msg_key,
value, msg_ts):

- ``bus_messages`` reads a landed copy of the bus (a table), where a range
  may have been landed twice; repeated landings are exact copies and are
  removed, while producer retries (same key and value at a new offset) stay.
- ``kafka_messages`` subscribes to a live Kafka cluster, batch or streaming.
  The Kafka connector is not bundled with Spark; add
  ``org.apache.spark:spark-sql-kafka-0-10`` to the session's packages.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

BUS_COLUMNS = ["topic", "msg_partition", "msg_offset", "msg_key", "value", "msg_ts"]


def bus_messages(landed: DataFrame, topics: Iterable[str], start: str = "earliest") -> DataFrame:
    """Distinct messages of ``topics`` from a landed bus table.

    ``start="earliest"`` reads everything retained; ``"latest"`` reads
    nothing that is already there, as a new consumer starting at the end.
    """
    if start not in ("earliest", "latest"):
        raise ValueError("start must be 'earliest' or 'latest'")
    picked = landed.where(F.col("topic").isin(list(topics))).select(*BUS_COLUMNS)
    if start == "latest":
        picked = picked.where(F.lit(False))
    return picked.distinct()


def kafka_messages(spark: SparkSession, brokers: str, topics: Iterable[str], start: str = "earliest",
                   streaming: bool = True, options: dict | None = None) -> DataFrame:
    """Messages of ``topics`` from Kafka with the bus column names.

    ``failOnDataLoss=false`` lets a restarted query skip ranges that
    retention deleted instead of failing; progress lives in the query's
    checkpoint, per partition.
    """
    reader = spark.readStream if streaming else spark.read
    reader = (reader.format("kafka").option("kafka.bootstrap.servers", brokers)
              .option("subscribe", ",".join(topics)).option("startingOffsets", start)
              .option("failOnDataLoss", "false"))
    for k, v in (options or {}).items():
        reader = reader.option(k, v)
    return decode_kafka(reader.load())


def decode_kafka(records: DataFrame) -> DataFrame:
    """Kafka source rows (binary key and value) as bus messages with text key and value."""
    return records.select(
        "topic", F.col("partition").alias("msg_partition"), F.col("offset").alias("msg_offset"),
        F.col("key").cast("string").alias("msg_key"), F.col("value").cast("string").alias("value"),
        F.col("timestamp").alias("msg_ts"))
