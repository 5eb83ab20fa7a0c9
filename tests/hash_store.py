"""A key-value store of hashes kept in a folder, for tests."""

from __future__ import annotations

import json
import os
import time
import uuid
from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from apilens.sinks.kv import HashClient


class FolderHashStore(HashClient):
    """A hash store kept as JSON-lines files in a shared folder.

    Every client writes its own file; each record carries its write time and
    a per-client sequence number, and the latest write of a (key, field)
    wins when the store is read.
    Fields with ``|``, quotes or empty text are stored intact.
    """

    def __init__(self, root: str):
        os.makedirs(root, exist_ok=True)
        self.path = os.path.join(root, f"part-{uuid.uuid4().hex}.jsonl")
        self.handle = open(self.path, "a", encoding="utf-8")
        self.seq = 0

    def hset_many(self, items: list[tuple[str, str, int]]) -> None:
        written = time.time_ns()
        for key, field, value in items:
            self.seq += 1
            self.handle.write(json.dumps({"key": key, "field": field, "value": value, "at": written,
                                          "writer": self.path, "seq": self.seq}) + "\n")
        self.handle.flush()

    def hdel_many(self, items: list[tuple[str, str]]) -> None:
        self.hset_many([(key, field, None) for key, field in items])

    def close(self) -> None:
        self.handle.close()

    @staticmethod
    def factory(root: str) -> Callable[[], "FolderHashStore"]:
        return lambda: FolderHashStore(root)

    @staticmethod
    def read(spark: SparkSession, root: str) -> DataFrame:
        """Current contents: one row per (key, field), the value of its latest write."""
        raw = spark.read.schema("key STRING, field STRING, value BIGINT, at BIGINT, writer STRING, seq BIGINT").json(root)
        return (raw.groupBy("key", "field")
                .agg(F.max_by(F.struct("value"), F.struct("at", "seq", "writer")).alias("latest"))
                .select("key", "field", "latest.value").where("value is not null"))
