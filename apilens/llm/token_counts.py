"""Token counts of whole texts, for length budgets and corpus statistics."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .runtime import byte_slices, ship_library
from .word_store import kept_store, library_store


def count_tokens(docs: DataFrame, tokenizer_file: str, limit: int = 1024, id_col: str = "doc_id",
                 text_col: str = "text") -> DataFrame:
    """UTF-8 bytes and tokens of every text: (id, n_bytes, n_tokens, over_limit).

    Texts go through in Arrow batches cut to equal bytes; a long text is cut
    where no token can span the cut (between a word and the space after it),
    and only lengths leave the task.  Special strings inside a text count as
    the tokenizer's default has it; nothing is added, truncated or padded.

    A null text counts as empty (0 tokens).  Repeated rows and null ids each
    keep their row; an empty table gives an empty result; other columns are
    not read, so their names cannot clash.
    """
    ship_library(docs.sparkSession)
    with open(tokenizer_file, encoding="utf-8") as f:
        definition = f.read()
    key = ("lengths", hashlib.sha256(definition.encode()).hexdigest())

    def lengths(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        store = kept_store(key, lambda: library_store(definition))
        for batch in batches:
            texts = batch.column("_text")
            counts = [store.token_counts(part) for _, part in byte_slices(texts)]
            yield pa.RecordBatch.from_arrays(
                [batch.column("_id"), pc.cast(pc.binary_length(texts), pa.int64()),
                 pa.array(np.concatenate([np.zeros(0, np.int64), *counts]))], ["_id", "n_bytes", "n_tokens"])

    kind = docs.schema[id_col].dataType.simpleString()
    counted = (docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
               .mapInArrow(lengths, f"_id {kind}, n_bytes bigint, n_tokens bigint"))
    return counted.select(F.col("_id").alias(id_col), "n_bytes", "n_tokens",
                          (F.col("n_tokens") > F.lit(limit)).alias("over_limit"))
