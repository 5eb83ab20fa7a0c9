"""Small builders for test inputs."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import SparkSession

MESSAGE_DDL = "topic STRING, msg_partition INT, msg_offset BIGINT, msg_key STRING, value STRING, msg_ts TIMESTAMP"
LINE_DDL = "file_name STRING, line_no BIGINT, value STRING"

T0 = dt.datetime(2018, 8, 22, 0, 5, tzinfo=dt.timezone.utc)


def messages(spark: SparkSession, values: list, topic: str = "svc-platform-log", partition: int = 0,
             start: int = 100, ts=T0):
    rows = [(topic, partition, start + i, None, v, ts) for i, v in enumerate(values)]
    return spark.createDataFrame(rows, MESSAGE_DDL)


def lines(spark: SparkSession, texts: list, file_name: str = "/logs/h1/api-access.log.2018-05-15"):
    return spark.createDataFrame([(file_name, i + 1, t) for i, t in enumerate(texts)], LINE_DDL)


def _key(row):
    return tuple((v is not None, v if v is not None else 0) if not isinstance(v, str) else (True, v) for v in row)


def rows(df, *cols):
    """Rows as tuples in a stable order (nulls first within a column)."""
    cols = cols or tuple(df.columns)
    return sorted((tuple(r[c] for c in cols) for r in df.collect()), key=_key)
