"""Table writers: day-partitioned tables that reruns replace, and atomically replaced tables.

``write_partitions`` uses Spark's dynamic partition overwrite: a write
replaces exactly the partitions present in its output and leaves every other
partition alone, so rerunning a job over the same input replaces its rows
instead of adding them again.

``VersionedTable`` gives a plain Parquet folder an atomic "replace the whole
table" step, which Parquet alone lacks: every write goes to a new version
folder, and a small commit file, renamed into place only after the data is
complete, names the current version.  Readers follow the newest commit, so
they see either the old table or the new one, never a half-written one, and
a job can read the current version while writing the next.  File-system
calls go through Hadoop's FileSystem API, so the same code works on HDFS,
object stores and local disks.
"""

from __future__ import annotations

import re
import time
import uuid
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from ..session import scratch_dir


def write_partitions(df: DataFrame, path: str, partition_cols: Sequence[str], fmt: str = "parquet") -> None:
    """Write ``df`` partitioned by ``partition_cols``, replacing only the partitions it holds."""
    (df.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partition_cols).format(fmt).save(path))


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to a fresh folder under the shared checkpoint folder and read it back.

    Steps that use the result several times then start from written files:
    nothing above is computed twice, and a lost executor costs a re-read.
    """
    path = f"{scratch_dir(df.sparkSession, name)}/table"
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def remove(spark: SparkSession, path: str) -> None:
    """Delete a folder that the caller made itself."""
    fs, p = _fs(spark, path)
    fs.delete(p, True)


def move(spark: SparkSession, path: str, to: str) -> None:
    """Give a finished folder its place; its parent folder is made."""
    fs, source = _fs(spark, path)
    _, target = _fs(spark, to)
    fs.mkdirs(target.getParent())
    if not fs.rename(source, target):
        raise RuntimeError(f"{path} could not be moved to {to}")


class VersionedTable:
    """A Parquet table whose whole content is replaced atomically by each commit."""

    COMMITS = "_commits"

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root.rstrip("/")

    def _commit_dir(self) -> str:
        return f"{self.root}/{self.COMMITS}"

    def _commits(self) -> list[int]:
        fs, p = _fs(self.spark, self._commit_dir())
        if not fs.exists(p):
            return []
        names = [s.getPath().getName() for s in fs.listStatus(p)]
        return sorted(int(n) for n in names if re.fullmatch(r"[0-9]{20}", n))

    def current_version(self) -> str | None:
        commits = self._commits()
        if not commits:
            return None
        fs, p = _fs(self.spark, f"{self._commit_dir()}/{commits[-1]:020d}")
        stream = fs.open(p)
        try:
            reader = self.spark.sparkContext._jvm.java.io.BufferedReader(
                self.spark.sparkContext._jvm.java.io.InputStreamReader(stream, "UTF-8"))
            return reader.readLine().strip()
        finally:
            stream.close()

    def read(self) -> DataFrame:
        version = self.current_version()
        if version is None:
            raise FileNotFoundError(f"no committed version under {self.root}")
        return self.spark.read.parquet(f"{self.root}/{version}")

    def write(self, df: DataFrame) -> str:
        """Write ``df`` as a new version and make it current; returns the version name."""
        version = f"v-{int(time.time() * 1000)}-{uuid.uuid4().hex[:8]}"
        df.write.mode("errorifexists").parquet(f"{self.root}/{version}")
        self._commit(version)
        return version

    def _commit(self, version: str) -> None:
        seq = (self._commits() or [0])[-1] + 1
        tmp = f"{self._commit_dir()}/.pending-{uuid.uuid4().hex}"
        fs, tmp_path = _fs(self.spark, tmp)
        out = fs.create(tmp_path, False)
        try:
            out.write(bytearray(version.encode("utf-8")))
        finally:
            out.close()
        _, final = _fs(self.spark, f"{self._commit_dir()}/{seq:020d}")
        if not fs.rename(tmp_path, final):
            raise RuntimeError(f"another writer committed version {seq} of {self.root} first")
