"""Token ids in binary record files, with an offset index for reads in any order."""

from __future__ import annotations

import hashlib
import uuid
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .records import FRAME, frame, unframe
from .runtime import byte_slices, ship_library
from .word_store import kept_store, library_store

#: Bytes of text encoded at a time, and characters of words whose ids a worker keeps.  In texts where most words are
#: new, a worker's memory follows these two and not the size of the table.
SLICE_BYTES, KEPT_CHARS = 2_000_000, 4_000_000

#: The folder of the index beside the record files.
INDEX = "index"


def _file_system(uri: str) -> tuple[fs.FileSystem, str]:
    return fs.FileSystem.from_uri(uri)


def write_token_files(docs: DataFrame, tokenizer_file: str, folder: str, end_id: int = 1, id_col: str = "doc_id",
                      text_col: str = "text", files: int | None = None) -> DataFrame:
    """Encode every text and write the ids, in ascending order of id, to record files under ``folder``.

    Returns the offset index, one row per record: (id, part, file, width,
    position, first, n_tokens): the record's first byte in its file and the ids before
    it in that file.  Parts are in the order of the ids.  Each record holds
    one text's ids and ``end_id``, in 16 bits each if the vocabulary allows
    and else in 32 (column ``width``: bytes of an id).

    ``folder`` must be a new one that all executors share.  The index is kept there too, and
    ``token_index`` reads it again.  Every attempt of a task writes a file of its own, and only
    files of finished tasks get into the index, so a lost executor or a task
    that runs twice leaves no wrong or repeated records; the files that it leaves are removed.

    A null text counts as empty and gives a record of ``end_id`` alone.  Null
    ids come first; rows with equal ids stand in the order of their texts'
    hashes.  An empty table gives an empty index.
    """
    from tokenizers import Tokenizer

    spark = docs.sparkSession
    ship_library(spark)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    run = uuid.uuid4().hex[:12]
    width = 2 if Tokenizer.from_str(definition).get_vocab_size() <= 1 << 16 else 4
    key = ("ids", hashlib.sha256(definition.encode()).hexdigest())
    fields = ["part", "file", "position", "first", "n_tokens"]
    kind = docs.schema[id_col].dataType.simpleString()

    def write(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = kept_store(key, lambda: library_store(definition, KEPT_CHARS))
        part = TaskContext.get().partitionId()
        system, path = _file_system(folder)
        name = f"part-{part:06d}-{run}-{uuid.uuid4().hex}.records"
        out, position, first = None, 0, 0
        for batch in batches:
            for row, texts in byte_slices(batch.column("_text"), SLICE_BYTES):
                if out is None:
                    system.create_dir(path, recursive=True)
                    out = system.open_output_stream(f"{path}/{name}")
                ids, counts = store.token_ids(texts)
                ends = np.cumsum(counts + 1)
                words = np.full(int(ends[-1]), end_id, f"<u{width}")
                words[np.delete(np.arange(len(words)), ends - 1)] = ids
                out.write(frame(words.view("<u2"), (counts + 1) * (width // 2)))
                sizes = width * (counts + 1) + 2 * FRAME
                yield pa.RecordBatch.from_arrays(
                    [batch.column("_id").slice(row, len(texts)), pa.array(np.full(len(texts), part, np.int32)),
                     pa.array([name] * len(texts)), pa.array(position + np.cumsum(sizes) - sizes),
                     pa.array(first + ends - counts - 1), pa.array(counts + 1)], ["_id", *fields])
                position, first = position + int(sizes.sum()), first + int(ends[-1])
        if out is not None:
            out.close()

    files = files or int(spark.conf.get("spark.sql.shuffle.partitions"))
    rows = docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
    order = [F.col("_id"), F.col("_tie")]
    index = (rows.withColumn("_tie", F.xxhash64("_text")).repartitionByRange(files, *order).sortWithinPartitions(*order)
             .select("_id", "_text")
             .mapInArrow(write, f"_id {kind}, part int, file string, position bigint, first bigint, n_tokens bigint"))
    index.withColumn("width", F.lit(width)).withColumnRenamed("_id", id_col).write.parquet(f"{folder}/{INDEX}")
    index = token_index(spark, folder)
    named = {r["file"] for r in index.select("file").distinct().toLocalIterator()}  # one row per file
    system, path = _file_system(folder)
    for left in system.get_file_info(fs.FileSelector(path)):
        if f"-{run}-" in left.base_name and left.base_name not in named:
            system.delete_file(left.path)
    return index


def token_index(spark: SparkSession, folder: str) -> DataFrame:
    """The offset index of the record files in ``folder``, as ``write_token_files`` returned it."""
    return spark.read.parquet(f"{folder}/{INDEX}")


def read_token_files(index: DataFrame, folder: str, id_col: str = "doc_id", block: int = 16_000_000) -> DataFrame:
    """The records that ``index`` lists, in its order: (id, part, first, ids), ids as little-endian 32-bit words.

    ``index`` may be any selection of rows in any order.  Records that follow
    each other in a file are fetched together, up to ``block`` bytes.
    Lengths and checksums are verified; a damaged record stops the job.
    """
    ship_library(index.sparkSession)
    kind = index.schema[id_col].dataType.simpleString()

    def read(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        system, path = _file_system(folder)
        for batch in batches:
            if not batch.num_rows:
                continue
            names = batch.column("file").dictionary_encode()
            codes = names.indices.to_numpy()
            position = batch.column("position").to_numpy()
            counts, widths = batch.column("n_tokens").to_numpy(), batch.column("width").to_numpy()
            sizes = widths * counts + 2 * FRAME
            apart = (codes[1:] != codes[:-1]) | (position[1:] != position[:-1] + sizes[:-1])
            start = 0
            for stop in [*(np.flatnonzero(apart) + 1), len(codes)]:
                while start < stop:
                    fits = int(np.searchsorted(np.cumsum(sizes[start:stop]), block, side="right"))
                    rows = slice(start, start + max(1, fits))
                    with system.open_input_file(f"{path}/{names.dictionary[codes[start]].as_py()}") as f:
                        data = f.read_at(int(sizes[rows].sum()), int(position[start]))
                    width = widths[start]
                    words = unframe(np.frombuffer(data, "<u2"), (position[rows] - position[start]) // 2,
                                    counts[rows] * (width // 2)).view(f"<u{width}").astype("<u4")
                    edges = np.concatenate([[0], 4 * np.cumsum(counts[rows])])
                    ids = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(edges) - 1,
                                                           [None, pa.py_buffer(edges.astype(np.int64)), pa.py_buffer(words)])
                    yield pa.RecordBatch.from_arrays(
                        [*(batch.column(c).slice(start, len(ids)) for c in ("_id", "part", "first")), ids.cast(pa.binary())],
                        ["_id", "part", "first", "ids"])
                    start = rows.stop if rows.stop < stop else stop

    return (index.withColumnRenamed(id_col, "_id").select("_id", "part", "file", "width", "position", "first", "n_tokens")
            .mapInArrow(read, f"_id {kind}, part int, first bigint, ids binary").withColumnRenamed("_id", id_col))


def tokens_before(index: DataFrame) -> DataFrame:
    """Ids in all earlier parts, for each part: (part, before). One row per file."""
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    return (index.groupBy("part").agg(F.sum("n_tokens").alias("n"))
            .select("part", F.coalesce(F.sum("n").over(earlier), F.lit(0)).alias("before")))
