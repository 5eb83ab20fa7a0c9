"""Exact de-duplication of whole texts, whatever the size of a group of copies."""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .runtime import stored


def one_spaced(text: Column) -> Column:
    """The text with every run of ASCII white space as one space; a null counts as empty."""
    runs = r"[\x09-\x0D][\x20\x09-\x0D]*|\x20[\x20\x09-\x0D]+"  # a lone space is already right
    return F.regexp_replace(F.coalesce(text, F.lit("")), runs, " ")


def spacing(text: Column) -> Column:
    """The white space of a text, with a letter for each word between."""
    return F.regexp_replace(text, r"[^\x20\x09-\x0D]+", "w")


def respaced(even: Column, spaces: Column) -> Column:
    """The text that was made ``one_spaced``, from what is left of it and its ``spacing``."""
    words, runs = F.split(F.trim(even), " ", -1), F.split(spaces, "w", -1)
    rest = F.zip_with(words, F.slice(runs, F.lit(2), F.size(words)), lambda word, run: F.concat(word, run))
    return F.when(F.trim(even) == "", spaces).otherwise(F.concat(runs[0], F.array_join(rest, "")))


def sha256_bytes(text: Column) -> Column:
    return F.unhex(F.sha2(text, 256))


def copy_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                digest: Callable[[Column], Column] = sha256_bytes) -> DataFrame:
    """Groups of two or more rows with the same text: (digest, keep_id, group_size).

    Copies are combined three times, each time on the whole text and not on
    its digest alone: within each task, then among tasks that share a salt,
    then among the salts.  However many copies a text has, at most one row
    per task and text meets in a salted group and at most ``salts`` rows meet
    in the last one.  Should two different texts ever share a digest, the job
    stops and says so, rather than join one text's rows to the other's group.
    """
    texts = docs.select(F.col(id_col).alias("_id"), one_spaced(F.col(text_col)).alias("_text"))
    salted = (texts.select("_id", "_text", digest(F.col("_text")).alias("_digest"),
                           (F.spark_partition_id() % F.lit(salts)).alias("_salt"))
              .groupBy("_digest", "_salt", "_text")
              .agg(F.min("_id").alias("_id"), F.count(F.lit(1)).alias("_rows")))
    whole = (salted.repartition("_digest").groupBy("_digest", "_text")
             .agg(F.min("_id").alias("_id"), F.sum("_rows").alias("_rows")))
    by_digest = whole.groupBy("_digest").agg(F.min("_id").alias("keep_id"), F.sum("_rows").alias("group_size"),
                                             F.count(F.lit(1)).alias("_texts"))
    clash = F.raise_error(F.lit("two different texts have the same digest")).cast("bigint")
    return (by_digest.where(F.col("group_size") > 1)
            .select(F.col("_digest").alias("digest"), "keep_id",
                    F.when(F.col("_texts") == 1, F.col("group_size")).otherwise(clash).alias("group_size")))


def mark_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16,
                digest: Callable[[Column], Column] = sha256_bytes) -> DataFrame:
    """Every row of ``docs`` with its group: all columns and (digest, keep_id, group_size, kept).

    Of equal texts, the row with the smallest id stays.  A null text counts
    as empty.  Null ids lose to any other; where a group has only null ids,
    or repeats its smallest id, all rows with that id are marked as kept
    (``drop_copies`` leaves one row).  An empty table gives an empty
    result.  Columns of ``docs`` named like a result column are replaced.
    """
    groups = stored(copy_groups(docs, id_col, text_col, salts, digest), "copy-groups")
    added = ("digest", "keep_id", "group_size", "kept")
    rows = (docs.drop(*(c for c in docs.columns if c.lower() in added and c != id_col))
            .withColumn("digest", digest(one_spaced(F.col(text_col)))))
    return (rows.join(groups, "digest", "left")
            .withColumn("keep_id", F.when(F.col("group_size").isNull(), F.col(id_col)).otherwise(F.col("keep_id")))
            .withColumn("group_size", F.coalesce("group_size", F.lit(1).cast("bigint")))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("keep_id"))))


def drop_copies(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", salts: int = 16) -> DataFrame:
    """``docs`` with one row for each different text, the one with the smallest id.

    Combined in the same three steps as ``copy_groups``, with the whole row
    of the winner carried along, so that no list of copies is ever joined
    back to the texts.  Null ids lose to any other; of rows that repeat id
    and text, one stays.
    """
    others = [c for c in docs.columns if c != text_col]
    text, even = F.col(text_col), one_spaced(F.col(text_col))
    # Where a text differs from the compared one, its white space is enough to tell how.
    row = F.struct(*others, text.eqNullSafe(even).alias("_same"), F.when(text != even, spacing(text)).alias("_spaces"))
    place = F.struct(F.col(id_col).isNull().alias("last"), F.col(id_col).alias("id"))
    rows = docs.select(even.alias("_text"), row.alias("_row"), place.alias("_place"),
                       (F.spark_partition_id() % F.lit(salts)).alias("_salt"))

    def first(rows: DataFrame, *keys: str) -> DataFrame:
        return rows.groupBy(*keys).agg(F.min_by("_row", "_place").alias("_row"), F.min("_place").alias("_place"))

    salted = first(rows.withColumn("_digest", sha256_bytes(F.col("_text"))), "_digest", "_salt", "_text")
    kept = first(salted, "_digest", "_text").select("_row.*", "_text")
    return kept.withColumn(text_col, F.when(F.col("_same"), F.col("_text")).when(
        F.col("_spaces").isNotNull(), respaced(F.col("_text"), F.col("_spaces")))).select(*docs.columns)
