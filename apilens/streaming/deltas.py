"""Per-batch results that add up to a table, folded into a base now and then.

A micro-batch may run again after a crash.  It is known by its run (the
checkpoint it belongs to) and its number, and writing it again replaces its
own rows.  Folding merges all batches so far into a base that is split into
slices, such as days; only slices with new rows are rewritten, and one small
commit names the files that count and the batches they hold.  A folded batch
that is delivered again is therefore left out, while a new checkpoint, whose
numbers start at 0 again, brings new batches.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable, Mapping, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..sinks.tables import VersionedTable, path_exists, remove, stored, write_partitions

BATCH = ["run", "batch_id"]


class DeltaTable:
    """Rows of (slice, other keys, values); ``merge`` says how each value's deltas combine."""

    def __init__(self, root: str, schema: str, keys: Sequence[str], merge: Mapping[str, Callable[[str], Column]]):
        self.root, self.schema, self.keys, self.merge = root.rstrip("/"), schema, list(keys), dict(merge)
        self.slice = self.keys[0]
        self._own: set[tuple[str, int]] = set()

    def write(self, df: DataFrame, run: str, batch_id: int) -> None:
        """Store a batch's deltas in place of what the same batch stored before."""
        rows = df.select(*self.keys, *self.merge, F.lit(run).alias("run"), F.lit(int(batch_id)).cast("bigint").alias("batch_id"))
        self.write_batches(rows)
        self._own.add((run, int(batch_id)))

    def write_batches(self, df: DataFrame) -> None:
        """Store deltas of many batches at once, each in place of its own."""
        write_partitions(df, f"{self.root}/batches", BATCH)

    def read(self, spark: SparkSession, slices: Sequence | None = None, without: tuple[str, int] | None = None) -> DataFrame:
        """The merged rows of base and later batches, of some slices only or without one batch."""
        rows = self._base(spark).unionByName(self._later(spark, without))
        return self._merged(rows if slices is None else rows.where(F.col(self.slice).isin(list(slices))))

    def fold(self, spark: SparkSession) -> None:
        """Merge the later batches into the base, then drop those that this object wrote itself."""
        later = self._later(spark, None, BATCH)
        newest = {r["run"]: r["b"] for r in later.groupBy("run").agg(F.max("batch_id").alias("b")).collect()}
        if not newest:
            return
        commits, fold = self._commits(spark), uuid.uuid4().hex[:12]
        touched = stored(later.select(self.slice).distinct(), "touched")  # a few days or bus partitions
        old = self._base(spark).join(touched, self.slice, "left_semi")
        merged = self._merged(old.unionByName(later.drop(*BATCH))).withColumn("fold", F.lit(fold))
        write_partitions(merged.repartitionByRange(self.slice, *self.keys[1:]), f"{self.root}/base", [self.slice, "fold"])
        names = touched.select(F.col(self.slice).cast("string").alias("slice"), F.lit(fold).alias("fold"))
        marks = spark.createDataFrame(list(newest.items()), "run string, through bigint")
        if commits is not None:
            names = names.unionByName(commits.where("slice is not null").select("slice", "fold").join(names, "slice", "left_anti"))
            marks = marks.unionByName(commits.where("run is not null").select("run", "through").join(marks, "run", "left_anti"))
        VersionedTable(spark, f"{self.root}/folds").write(names.unionByName(marks, allowMissingColumns=True).coalesce(1))
        for run, batch_id in [b for b in self._own if b[1] <= newest.get(b[0], -1)]:
            remove(spark, f"{self.root}/batches/run={run}/batch_id={batch_id}")
            self._own.discard((run, batch_id))

    def _merged(self, rows: DataFrame) -> DataFrame:
        return rows.groupBy(*self.keys).agg(*(merge(v).alias(v) for v, merge in self.merge.items()))

    def _commits(self, spark: SparkSession) -> DataFrame | None:
        folds = VersionedTable(spark, f"{self.root}/folds")
        return folds.read() if folds.current_version() is not None else None

    def _files(self, spark: SparkSession, part: str, more: str) -> DataFrame:
        """The rows of one part; the declared schema also reads a part that got no rows yet."""
        path, schema = f"{self.root}/{part}", f"{self.schema}, {more}"
        if not path_exists(spark, path):
            return spark.createDataFrame([], schema)
        return spark.read.schema(schema).parquet(path)

    def _base(self, spark: SparkSession) -> DataFrame:
        rows, commits = self._files(spark, "base", "fold STRING"), self._commits(spark)
        columns = [*self.keys, *self.merge]
        if commits is None:
            return rows.select(*columns)
        current = commits.where("slice is not null").select(F.col("slice").alias("_slice"), F.col("fold").alias("_fold"))
        same = (F.col(self.slice).cast("string") == F.col("_slice")) & (F.col("fold") == F.col("_fold"))
        return rows.join(F.broadcast(current), same, "left_semi").select(*columns)  # one row per slice

    def _later(self, spark: SparkSession, without: tuple[str, int] | None, more: Sequence[str] = ()) -> DataFrame:
        rows, commits = self._files(spark, "batches", "run STRING, batch_id BIGINT"), self._commits(spark)
        if commits is not None:
            marks = commits.where("run is not null").select("run", "through")  # one row per checkpoint
            rows = (rows.join(F.broadcast(marks), "run", "left")
                    .where(F.col("through").isNull() | (F.col("batch_id") > F.col("through"))))
        if without is not None:
            rows = rows.where((F.col("run") != without[0]) | (F.col("batch_id") != without[1]))
        return rows.select(*self.keys, *self.merge, *more)
