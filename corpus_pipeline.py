"""The corpus pipeline: from raw documents to piece ids ready for training.

Each stage takes (spark, docs, tables_dir) and returns a DataFrame, which is
written as a table before the next stage reads it.  All but the last return
the columns of the documents.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from apilens.llm.exact_copies import drop_copies
from apilens.llm.languages import settle_languages
from apilens.llm.mixing import mix
from apilens.llm.near_copies import drop_near_copies
from apilens.llm.pieces import encode_pieces
from apilens.llm.queries import MIX_POWERS, MIX_SHARE, held_out, mixing_margins, tokenizer
from apilens.llm.runtime import stored
from apilens.sources.tables import read_table


def known_language(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Documents in a known language; noise goes, and missing or clearly wrong labels are replaced."""
    return settle_languages(docs, held_out())


def one_of_each_text(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of documents with the same text, the one with the smallest id."""
    return drop_copies(docs)


def one_of_near_copies(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Of each group of near copies, the document with the smallest id."""
    return drop_near_copies(docs)


def balanced_mix(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """A sample whose sources, languages and forms of text have their target shares of the tokens."""
    return mix(docs, mixing_margins(), MIX_POWERS, share=MIX_SHARE).where("kept").select(*docs.columns)


def piece_ids(spark: SparkSession, docs: DataFrame, tables_dir: str) -> DataFrame:
    """Each document's piece ids and the text they decode to."""
    return encode_pieces(docs, tokenizer("piece_bpe_32k.model"))


STAGES = [
    ("language", known_language),
    ("exact copies", one_of_each_text),
    ("near copies", one_of_near_copies),
    ("mix", balanced_mix),
    ("piece ids", piece_ids),
]


def run(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Apply all stages to the documents in ``tables_dir``; each result is stored before the next stage."""
    docs = read_table(spark, tables_dir, "documents")
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, tables_dir), name.replace(" ", "-"))
    return docs
