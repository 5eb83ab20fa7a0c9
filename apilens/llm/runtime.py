"""What the corpus operators share: stored intermediate tables, code on the executors, byte-sized batches."""

from __future__ import annotations

import tempfile
import zipfile
from collections.abc import Callable, Iterator
from pathlib import Path

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import scratch_dir

_shipped: set[str] = set()


def ship_library(spark: SparkSession) -> None:
    """Send this package to the executors once per application, so Python tasks can import it anywhere."""
    app = spark.sparkContext.applicationId
    if app in _shipped:
        return
    package = Path(__file__).resolve().parent.parent
    archive = Path(tempfile.mkdtemp(prefix="apilens-code-")) / "apilens-code.zip"
    with zipfile.ZipFile(archive, "w", zipfile.ZIP_DEFLATED) as z:
        for source in sorted(package.rglob("*.py")):
            z.write(source, source.relative_to(package.parent))
    spark.sparkContext.addPyFile(str(archive))
    _shipped.add(app)


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as a table in the shared checkpoint folder and read it back.

    Later steps then start from files that every executor can read, so a lost
    executor costs a re-read and not a recomputation, and repeated uses do
    not repeat the work above.
    """
    spark = df.sparkSession
    path = f"{scratch_dir(spark, name)}/table"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


_held: dict[tuple, object] = {}


def held(key: tuple, make: Callable[[], object]) -> object:
    """A large object that Python workers keep between tasks; they keep one at a time, whichever operator asked last."""
    if key not in _held:
        _held.clear()
        _held[key] = make()
    return _held[key]


def hold_nothing() -> None:
    """Free what earlier operators left in this worker."""
    _held.clear()


def byte_slices(texts: pa.Array, max_bytes: int = 8_000_000) -> Iterator[tuple[int, pa.Array]]:
    """Cut a text array into consecutive slices of about ``max_bytes``, each with its first row.

    A text longer than that gets a slice of its own, whole.
    """
    if len(texts) == 0:
        return
    ends = np.cumsum(pc.fill_null(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False).astype(np.int64))
    start = 0
    while start < len(texts):
        done = ends[start - 1] if start else 0
        stop = max(start + 1, int(np.searchsorted(ends, done + max_bytes, side="right")))
        yield start, texts.slice(start, stop - start)
        start = stop


def ragged(starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Positions ``start, start + 1, ...`` of every run, one run after the other."""
    before = np.cumsum(lengths) - lengths
    return np.repeat(starts - before, lengths) + np.arange(int(lengths.sum()))


def ranked(df: DataFrame, *order, name: str = "rank") -> DataFrame:
    """Every row with its place (from 1) in the given order, without gathering the rows anywhere.

    Rows are sorted by range; the counts of the ranges before, one number per
    partition, are added to each row's place in its own range.
    """
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    rows = stored(df.repartitionByRange(parts, *order).sortWithinPartitions(*order)
                  .withColumn("_at", F.monotonically_increasing_id()), "ranked")
    part = F.shiftright("_at", 33)  # the number's upper bits hold the partition, the lower ones count its rows
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    before = (rows.groupBy(part.alias("_part")).agg(F.count(F.lit(1)).alias("_n"))
              .select("_part", F.coalesce(F.sum("_n").over(earlier), F.lit(0)).alias("_before")))
    return (rows.withColumn("_part", part).join(F.broadcast(before), "_part")
            .withColumn(name, F.col("_before") + F.col("_at").bitwiseAND(F.lit((1 << 33) - 1)) + 1)
            .drop("_part", "_at", "_before"))
