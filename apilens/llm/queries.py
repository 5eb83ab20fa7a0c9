"""Corpus jobs over a folder of tables: each takes (spark, tables_dir) and returns a DataFrame."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import scratch_dir
from ..sources.tables import read_table
from .exact_copies import mark_copies
from .importance import resample
from .infilling import infilling, restored
from .languages import identify_languages, language_samples
from .mixing import mix, text_form
from .near_copies import mark_near_copies
from .periodic_runs import periodic_runs, spaced_words, text_key
from .pieces import encode_pieces
from .runtime import stored
from .secrets import KINDS, scan_secrets
from .shingle_join import shingle_components
from .token_counts import count_tokens
from .token_files import read_token_files, tokens_before, write_token_files
from .vector_search import nearest_by_product

#: Documents are dealt to folds by a checksum of their id; this fold is never learned from.
FOLDS, HELD_OUT = 4, 2


def tokenizer(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def token_lengths(spark: SparkSession, base: str) -> DataFrame:
    """Bytes and tokens of every document, and whether it is over 1,024 tokens."""
    return count_tokens(read_table(spark, base, "documents"), tokenizer("byte_bpe_50k.json"), limit=1024)


def secret_report(spark: SparkSession, base: str) -> DataFrame:
    """Secrets of every document; a source is an owner, and each of its documents one repository."""
    found = scan_secrets(read_table(spark, base, "documents"), owner_col="source", repository_col="doc_id")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of_kind(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    kinds = [k for k, *_ in KINDS]
    base_spans = F.filter("spans", lambda s: s["kind"].isin(kinds))
    return found.select(
        "doc_id", *map(of_kind, kinds),
        F.sha2(listed(base_spans), 256).alias("base_sha256"), listed(F.col("spans")).alias("spans"),
        F.col("live").alias("n_live"))


def exact_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, the document that stays of those with the same text."""
    return mark_copies(read_table(spark, base, "documents", ["doc_id", "text"])).select(
        "doc_id", "keep_id", "group_size", "kept", F.lower(F.hex("digest")).alias("text_sha256"))


def token_file_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Write all documents' token ids to record files, read them back and report place, length and checksum."""
    folder = scratch_dir(spark, "token-files")
    index = write_token_files(read_table(spark, base, "documents"), tokenizer("word_bpe_49k.json"), folder, end_id=1)
    # One row per file.
    return (read_token_files(index, folder).join(F.broadcast(tokens_before(index)), "part")
            .select("doc_id", (F.col("before") + F.col("first")).alias("start"),
                    (F.octet_length("ids") / 4).cast("bigint").alias("n_tokens"), F.crc32("ids").alias("ids_crc32")))


def piece_round_trip(spark: SparkSession, base: str) -> DataFrame:
    """Encode every document to piece ids and decode them again, as digests."""
    coded = encode_pieces(read_table(spark, base, "documents"), tokenizer("piece_bpe_32k.model"))
    return coded.select("doc_id", F.size("ids").cast("bigint").alias("n_tokens"),
                        F.sha2(F.concat_ws(",", F.col("ids").cast("array<string>")), 256).alias("ids_sha256"),
                        F.sha2("decoded", 256).alias("decoded_sha256"))


def best_inner_products(spark: SparkSession, base: str) -> DataFrame:
    """The 20 highest inner products with all other vectors, for every twentieth vector."""
    return nearest_by_product(read_table(spark, base, "embeddings", ["vec_id", "embedding"]), F.col("vec_id") % 20 == 0)


def near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its group of near copies by runs of five words, and whether it is the one that stays."""
    return mark_near_copies(read_table(spark, base, "documents", ["doc_id", "text"])).select(
        "doc_id", "group_id", "kept")


def held_out() -> Column:
    return F.coalesce(F.crc32(F.col("doc_id").cast("string")) % FOLDS == HELD_OUT, F.lit(False))


def document_languages(spark: SparkSession, base: str) -> DataFrame:
    """The predicted language of every document, learned from the documents that are not held out."""
    docs = read_table(spark, base, "documents", ["doc_id", "text", "lang"])
    samples = language_samples(docs.where(~held_out() & F.col("doc_id").isNotNull()))
    return identify_languages(docs, samples, columns=["doc_id"]).select("doc_id", held_out().alias("held_out"), "lang_pred", "score")


#: Larger sources and languages lose share to smaller ones; the forms of text keep theirs.
MIX_POWERS = {"source": 0.7, "lang": 0.7, "form": 1.0}
#: Share of all tokens that the mix holds.
MIX_SHARE = 0.6


def mixing_margins() -> dict[str, Column]:
    """What the mix balances. Documents carry no topic, so the form of their text stands for it."""
    return {"source": F.col("source"), "lang": F.col("lang"), "form": text_form(F.col("text"))}


def mixing_weights(spark: SparkSession, base: str) -> DataFrame:
    """Every document's chance of joining the training mix, and whether it does."""
    return mix(read_table(spark, base, "documents"), mixing_margins(), MIX_POWERS, share=MIX_SHARE).select(
        "doc_id", "source", "lang", "tokens", "probability", "kept")


def quality_resampling(spark: SparkSession, base: str) -> DataFrame:
    """Every document's likeness to documents labelled good, and whether the draw selects it."""
    good = read_table(spark, base, "labels").where("quality = 1")
    return resample(read_table(spark, base, "documents", ["doc_id", "text"]), good)


def infilling_report(spark: SparkSession, base: str) -> DataFrame:
    """Every document rearranged for infilling and put back again, as digests."""
    made = infilling(read_table(spark, base, "documents", ["doc_id", "text"]), columns=["doc_id"])
    return made.select("doc_id", "n", "form", "prefix_chars", "middle_chars", F.sha2("output", 256).alias("output_sha256"),
                       F.sha2(restored(F.col("output"), F.col("form")), 256).alias("restored_sha256"))


def run_report(docs: DataFrame) -> DataFrame:
    """Runs of repeating words of every document: how many, the one that repeats most often, and digests of all and of the text without them."""
    often = F.transform("runs", lambda r: F.struct((-r["length"] / r["period"]).alias("less"), r["start"], r["period"], r["length"]))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    found = stored(periodic_runs(docs).select(
        "text_key", F.size("runs").cast("bigint").alias("n_runs"), F.array_min(often).alias("most"),
        F.sha2(F.array_join(lines, ""), 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256")), "runs")
    # Digests are taken before the join, so that no text has to move.
    rows = docs.select("doc_id", text_key(F.col("text")).alias("text_key"), F.sha2(spaced_words(F.col("text")), 256).alias("whole"))
    return rows.join(found, "text_key", "left").select(
        "doc_id", F.coalesce("n_runs", F.lit(0).cast("bigint")).alias("n_runs"), "most.start", "most.length", "most.period",
        F.floor(F.lit(1000) * F.col("most.length") / F.col("most.period")).alias("exponent_milli"),
        F.coalesce("runs_sha256", F.sha2(F.lit(""), 256)).alias("runs_sha256"),
        F.coalesce("collapsed_sha256", "whole").alias("collapsed_sha256"))


def shingle_links(spark: SparkSession, base: str) -> DataFrame:
    """For every document, its different runs of five words and the component that it links to by them."""
    return shingle_components(read_table(spark, base, "documents", ["doc_id", "text"]))
