"""Choosing documents that resemble a target: importance weights from hashed word models, drawn by Gumbel top-k."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .runtime import byte_slices, ranked, ship_library
from .word_hashes import runs_of_words, word_hashes

#: Hashed words and word pairs share so many counters.
BUCKETS = 16_384


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(buckets of all words and word pairs, grouped by text; how many each text has)."""
    words, counts = word_hashes(texts)
    pairs, pair_counts = runs_of_words(words, counts, 2)
    owner = np.concatenate([np.repeat(np.arange(len(counts)), counts), np.repeat(np.arange(len(counts)), pair_counts)])
    order = np.argsort(owner, kind="stable")
    return (np.concatenate([words, pairs])[order] % np.uint64(BUCKETS)).astype(np.int64), counts + pair_counts


def word_models(docs: DataFrame, target_col: str, text_col: str = "text") -> np.ndarray:
    """Log ratio, for each bucket, of its share in the target rows' text to its share in all text.

    All texts are counted; a task adds up its own counters and only those
    leave it.  Every counter starts from 1.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros((2, BUCKETS), np.int64)
        for batch in batches:
            for row, texts in byte_slices(batch.column("text"), 4_000_000):
                buckets, counts = features(texts)
                chosen = np.repeat(batch.column("target").slice(row, len(texts)).to_numpy(zero_copy_only=False), counts)
                total += np.stack([np.bincount(buckets, minlength=BUCKETS), np.bincount(buckets[chosen], minlength=BUCKETS)])
        if total.any():
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(BUCKETS)), *map(pa.array, total)], ["bucket", "n", "target"])

    rows = (docs.select(F.coalesce(text_col, F.lit("")).alias("text"), F.coalesce(target_col, F.lit(False)).alias("target"))
            .mapInArrow(count, "bucket bigint, n bigint, target bigint")
            .groupBy("bucket").agg(F.sum("n").alias("n"), F.sum("target").alias("target")).collect())
    total = np.ones((2, BUCKETS))
    for row in rows:
        total[:, row["bucket"]] += row["n"], row["target"]
    share = total / total.sum(axis=1, keepdims=True)
    return np.log(share[1] / share[0])


def importance_weights(docs: DataFrame, ratios: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, log_weight): the log ratio of the text's chances under both models, summed over its words and word pairs; an empty text has 0."""

    def weigh(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in byte_slices(batch.column("text"), 4_000_000):
                buckets, counts = features(texts)
                owner = np.repeat(np.arange(len(counts)), counts)
                total = np.bincount(owner, ratios[buckets], len(counts))
                yield pa.RecordBatch.from_arrays([batch.column("id").slice(row, len(texts)),
                                                  pa.array(total.astype(float))], ["id", "log_weight"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
            .mapInArrow(weigh, f"id {kind}, log_weight double").withColumnRenamed("id", id_col))


def resample(docs: DataFrame, target_ids: DataFrame, share: float = 0.8, seed: int = 7,
             id_col: str = "doc_id", text_col: str = "text", target_limit: int = 20_000) -> DataFrame:
    """Draw ``share`` of the documents, those like the target more likely: (id, log_weight, rank, selected).

    ``target_ids`` (a column named like ``id_col``) names documents of the wanted
    kind; the target model learns from ``target_limit`` of them, chosen by
    hash, the other model from all documents.  Each log weight gets Gumbel
    noise, and the highest are selected: a draw without replacement.  The noise comes
    from a hash of id, weight and seed, so a repeated run draws the same.

    A null text counts as empty and has weight 0.  Repeated rows share their
    fate but for the last place; null ids keep their rows; an empty table
    gives an empty result; other columns are not read.
    """
    ship_library(docs.sparkSession)
    target = (target_ids.select(F.col(id_col).alias("_id")).where("_id is not null").distinct()
              .orderBy(F.xxhash64("_id", F.lit(seed)), "_id").limit(target_limit).withColumn("_target", F.lit(True)))
    marked = docs.select(F.col(id_col).alias("_id"), F.col(text_col).alias("_text")).join(F.broadcast(target), "_id", "left")
    weighed = importance_weights(docs, word_models(marked, "_target", "_text"), id_col, text_col)
    even = (F.pmod(F.xxhash64(id_col, "log_weight", F.lit(seed)), F.lit(1 << 52)) + 0.5) / float(1 << 52)
    drawn = ranked(weighed.withColumn("_key", F.col("log_weight") - F.log(-F.log(even))),
                   F.col("_key").desc(), F.col(id_col))
    total = drawn.count()
    return drawn.drop("_key").withColumn("selected", F.col("rank") <= F.lit(round(share * total)))
