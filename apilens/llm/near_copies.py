"""Near-duplicate texts: weighted MinHash signatures from hashed darts, banded, then compared exactly.

A text is a set of word runs, each weighted by how often it occurs; two texts
are alike by the weighted Jaccard similarity of these sets.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .components import components
from .runtime import byte_slices, hold_nothing, ship_library, stored
from .word_hashes import mixed, runs_of_words, word_hashes

_U = np.uint64
#: Signature coordinates, coordinates per band and bands: two texts of similarity 0.8 miss each other in all bands with probability 0.0002.
COORDINATES, PER_BAND = 64, 4
BANDS = COORDINATES // PER_BAND
#: Texts of a band that are compared side by side; larger groups are compared a piece against a piece.
PIECE = 2048
#: Of texts that hang together, every candidate pair is checked among up to so many; of more, at first, as many as tie them.
FEW = 9
#: Texts that are compared side by side when a crowd is searched whole.
BLOCK = 256


def regions(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(unit regions of all texts in a row, regions per text): a word run that occurs n times has n regions."""
    runs, counts = runs_of_words(*word_hashes(texts), words)
    own = mixed(runs + np.repeat(np.arange(1, len(counts) + 1, dtype=np.uint64), counts) * _U(0x9E3779B97F4A7C15))
    order = np.argsort(own, kind="stable")
    new = np.ones(len(own), bool)
    new[1:] = own[order][1:] != own[order][:-1]
    at = np.arange(len(own))
    nth = np.empty(len(own), np.uint64)
    nth[order] = at - np.maximum.accumulate(np.where(new, at, 0))
    return mixed(runs ^ mixed(nth)), counts


def signatures(units: np.ndarray, counts: np.ndarray) -> np.ndarray:
    """One row of ``COORDINATES`` 16-bit values per text; texts agree in a coordinate with the probability of their similarity.

    Each region is hit by darts at hashed, exponentially spaced times, each
    dart belonging to one coordinate; a coordinate keeps its earliest dart.
    A text throws only until about ``COORDINATES`` * (log ``COORDINATES`` + 3)
    darts have hit, so a long text costs little more than hashing it; where a
    coordinate is still empty then, the text throws for twice as long.
    """
    out = np.full((len(counts), COORDINATES), ~_U(0))
    pending, darts = np.flatnonzero(counts), COORDINATES * (np.log(COORDINATES) + 3)
    starts = np.cumsum(counts) - counts
    while pending.size:
        rows = np.repeat(pending, counts[pending])
        region = units if pending.size == len(counts) else units[
            np.concatenate([np.arange(starts[p], starts[p] + counts[p]) for p in pending])]
        until, time, throw = darts / counts[rows], np.zeros(len(rows)), 0
        while rows.size:
            throw += 1
            dart = mixed(region + _U(throw * 0xD6E8FEB86659FD93 % 2**64))
            time = time - np.log1p((dart >> _U(11)) * -2.0**-53)
            hit = np.flatnonzero(time < until)
            rows, region, until, time, dart = rows[hit], region[hit], until[hit], time[hit], mixed(dart[hit])
            # Earliest first; times of up to 2^16 keep 32 bits below the point, and 16 bits name the dart.
            value = (np.minimum(time * 2.0**32, 2.0**48 - 1).astype(np.uint64) << _U(16)) | (dart >> _U(48))
            np.minimum.at(out.reshape(-1), rows * COORDINATES + (dart % _U(COORDINATES)).astype(np.int64), value)
        pending, darts = pending[(out[pending] == ~_U(0)).any(axis=1)], 2 * darts
    return (out & _U(0xFFFF)).astype(np.uint16)


def _band_rows(marks: np.ndarray) -> np.ndarray:
    """For each text and band a sortable row of bytes: band, its coordinates, then the low bytes of all from there on."""
    low = (marks & 255).astype(np.uint8)
    out = np.empty((len(marks), BANDS, 1 + 2 * PER_BAND + COORDINATES), np.uint8)
    for band in range(BANDS):
        own = marks[:, band * PER_BAND:(band + 1) * PER_BAND]
        out[:, band, 0] = band
        out[:, band, 1:1 + 2 * PER_BAND] = np.ascontiguousarray(own).view(np.uint8)
        out[:, band, 1 + 2 * PER_BAND:] = np.roll(low, -(band + 1) * PER_BAND, axis=1)
    return out


def _fixed_rows(rows: np.ndarray) -> pa.Array:
    """A byte matrix as an array of binary values, one per row."""
    edges = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.Array.from_buffers(pa.binary(), len(rows), [None, pa.py_buffer(edges), pa.py_buffer(np.ascontiguousarray(rows))])


def _matrix(column: pa.Array) -> np.ndarray:
    width = 1 + 2 * PER_BAND + COORDINATES
    begin = np.frombuffer(column.buffers()[1], np.int32, 1, 4 * column.offset)[0]
    return np.frombuffer(column.buffers()[2], np.uint8, len(column) * width, begin).reshape(-1, width)


def agreeing(a: np.ndarray, b: np.ndarray, least: float) -> np.ndarray:
    """Which rows of ``a`` agree with which of ``b`` in ``least`` of the coordinates, as a matrix."""
    out, columns = np.empty((len(a), len(b)), bool), np.ascontiguousarray(b.T)
    for start in range(0, len(a), 256):
        some = a[start:start + 256]
        same = np.zeros((len(some), len(b)), np.uint8)
        for own, other in zip(some.T, columns):
            same += own[:, None] == other
        out[start:start + 256] = same >= least * COORDINATES
    return out


def tied(alike: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """(pairs, label per row) from a symmetric matrix: rows with the same label hang together.

    Up to ``FEW`` rows that hang together give all their pairs; more give a
    tree that grows from the row with the most others, as copies with edits
    of their own are each closest to the text that they were made from.
    """
    np.fill_diagonal(alike, False)
    degree = alike.sum(axis=1)
    label, tree = np.where(degree > 0, -1, np.arange(len(alike))), [np.zeros((0, 2), np.int64)]
    for first in np.argsort(-degree, kind="stable"):
        if label[first] >= 0:
            continue
        label[first], front = first, [first]
        while front:
            at = front.pop()
            new = np.flatnonzero(alike[at] & (label < 0))
            label[new] = first
            tree.append(np.stack([np.full(len(new), at), new], axis=1))
            front.extend(new)
    few = np.bincount(label, minlength=len(label))[label] <= FEW
    branches, own = np.concatenate(tree), np.flatnonzero(few & (degree > 0))
    whole = own[np.argwhere(np.triu(alike[np.ix_(own, own)]))]
    return np.concatenate([whole, branches[~few[branches[:, 0]]]]), label


def candidate_pairs(rows: np.ndarray, least: float) -> tuple[np.ndarray, list[tuple[int, int, np.ndarray]]]:
    """(pairs, open groups) of sorted ``rows``: pairs share a band and agree in ``least`` of the coordinates.

    All rows of a group, those with the same band, are compared, and ``tied``
    says which pairs a large group gives.  The first and the last group may go
    on in other rows; they are returned as (first row, end, labels), for
    ``piece_pairs`` to compare with their other pieces.
    """
    key = np.ascontiguousarray(rows[:, :1 + 2 * PER_BAND])
    marks = rows[:, 1 + 2 * PER_BAND:]
    new = np.ones(len(rows), bool)
    new[1:] = (key[1:] != key[:-1]).any(axis=1)
    group, first = np.cumsum(new) - 1, np.flatnonzero(new)
    sizes = np.bincount(group)
    large = sizes > FEW
    large[[0, -1]] = True
    pairs, edges = [np.zeros((0, 2), np.int64)], []
    for back in range(1, FEW):
        i = np.flatnonzero((group[back:] == group[:-back]) & ~large[group[back:]]) + back
        pairs.append(np.stack([i - back, i], axis=1)[(marks[i - back] == marks[i]).mean(axis=1) >= least])
    for g in np.flatnonzero(large):
        own = marks[first[g]:first[g] + sizes[g]]
        found, label = tied(agreeing(own, own, least))
        pairs.append(first[g] + found)
        if g in (0, len(sizes) - 1):
            edges.append((first[g], first[g] + sizes[g], label))
    return np.concatenate(pairs), edges


def piece_pairs(a: np.ndarray, a_label: np.ndarray, b: np.ndarray, b_label: np.ndarray, least: float) -> np.ndarray:
    """Pairs between two pieces of a group: all among few rows that hang together, else one for each two labels."""
    i, j = np.nonzero(agreeing(a, b, least))
    kept = np.bincount(a_label)[a_label[i]] + np.bincount(b_label)[b_label[j]] <= FEW
    kept[np.unique(a_label[i].astype(np.int64) * PIECE + b_label[j], return_index=True)[1]] = True
    return np.stack([i[kept], j[kept]], axis=1)


def shared_counts(a: np.ndarray, a_counts: np.ndarray, b: np.ndarray, b_counts: np.ndarray) -> np.ndarray:
    """How many regions each text of one side shares with each of the other."""
    common = np.intersect1d(a, b)
    total = np.zeros((len(a_counts), len(b_counts)), np.float32)
    for start in range(0, len(common), 16_384):
        some, sides = common[start:start + 16_384], []
        for units, counts in ((a, a_counts), (b, b_counts)):
            at = np.minimum(np.searchsorted(some, units), len(some) - 1)
            there = some[at] == units
            side = np.zeros((len(counts), len(some)), np.float32)
            side[np.repeat(np.arange(len(counts)), counts)[there], at[there]] = 1
            sides.append(side)
        total += sides[0] @ sides[1].T
    return total


def crowd_links(pairs: DataFrame, links: DataFrame, units: DataFrame, similarity: float) -> DataFrame:
    """Links between groups that the candidate pairs left apart in a crowd, as (a, b) of their roots.

    A crowd is a set of texts connected by candidate pairs, and larger than
    those of which every such pair is checked.  Most of it usually hangs together
    already; every text outside its largest group is compared exactly with
    all texts of the crowd, a block of texts against a block at a time, so
    that no task holds a crowd and no row stands for a mere pair.
    """
    apart = (components(pairs).withColumnRenamed("root", "crowd")
             .join(components(links), "node", "left").withColumn("root", F.coalesce("root", "node")))
    groups = apart.groupBy("crowd", "root").agg(F.count(F.lit(1)).alias("n"))
    # Stored, so that the join below has no aggregate beside it and Spark can split a crowd that fills a partition.
    crowds = stored(groups.groupBy("crowd").agg(F.sum("n").alias("size"), F.max("n").alias("largest"),
                                                F.max_by("root", F.struct("n", "root")).alias("most"))
                    .where((F.col("size") > FEW) & (F.col("largest") < F.col("size"))), "crowds")
    members = stored(apart.join(crowds, "crowd").join(units.withColumnRenamed("text_key", "node"), "node")
                     .select("crowd", "root", "units", (F.col("root") != F.col("most")).alias("seeks"),
                             F.pmod(F.xxhash64("node"), F.ceil(F.col("size") / BLOCK)).alias("block")), "crowd-members")

    def packed(rows: DataFrame, side: str) -> DataFrame:
        return stored(rows.groupBy("crowd", F.col("block").alias(side)).agg(
            F.collect_list(F.struct("root", "units")).alias(f"{side}_texts")), f"crowd-{side}")

    seekers, others = packed(members.where("seeks"), "s"), packed(members, "o")

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in range(batch.num_rows):
                sides = []
                for name in ("s_texts", "o_texts"):
                    root, own = batch.column(name).slice(row, 1).flatten().flatten()
                    sides.append((root, own.flatten().to_numpy(), own.value_lengths().to_numpy().astype(np.int64)))
                (a_root, a_units, a_counts), (b_root, b_units, b_counts) = sides
                shared = shared_counts(a_units, a_counts, b_units, b_counts)
                i, j = np.nonzero(shared >= similarity * (a_counts[:, None] + b_counts[None] - shared))
                found = pa.table([a_root.take(pa.array(i)), b_root.take(pa.array(j))], ["a", "b"])
                # One link ties two groups; it is given between their roots.
                yield from found.group_by(["a", "b"]).aggregate([]).combine_chunks().to_batches()

    meetings = seekers.select("crowd", "s").join(others.select("crowd", "o"), "crowd")
    return (meetings.join(seekers, ["crowd", "s"]).join(others, ["crowd", "o"]).select("s_texts", "o_texts")
            .mapInArrow(compare, "a binary, b binary"))


def near_copy_links(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                    text_col: str = "text") -> tuple[DataFrame, DataFrame]:
    """(texts, links): the different texts as (text_key, first_id, copies), and pairs (a, b) of keys that belong together.

    Copies count as one text, so a text that fills a third of the table is
    compared once.  Links come from sorted bands, range-partitioned by band
    and signature, so that a crowded band spreads over the tasks.
    """
    ship_library(docs.sparkSession)
    texts = docs.select(F.col(id_col).alias("id"), F.coalesce(text_col, F.lit("")).alias("text"))
    keyed = texts.select("id", "text", F.unhex(F.md5("text")).alias("text_key"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        hold_nothing()
        for batch in batches:
            for row, part in byte_slices(batch.column("text"), 4_000_000):
                marks = signatures(*regions(part, words))
                yield pa.RecordBatch.from_arrays(
                    [batch.column("id").slice(row, len(part)), batch.column("text_key").slice(row, len(part)),
                     _fixed_rows(marks.view(np.uint8))], ["id", "text_key", "marks"])

    kind = docs.schema[id_col].dataType.simpleString()
    signed = keyed.mapInArrow(sign, f"id {kind}, text_key binary, marks binary")
    different = stored(signed.groupBy("text_key").agg(F.min("id").alias("first_id"), F.count(F.lit(1)).alias("copies"),
                                                      F.first("marks").alias("marks")), "signatures")

    def band(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            marks = np.frombuffer(b"".join(batch.column("marks").to_pylist()), np.uint16).reshape(-1, COORDINATES)
            for start in range(0, len(marks), 2000):
                rows = _band_rows(marks[start:start + 2000])
                keys = batch.column("text_key").slice(start, len(rows))
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(np.repeat(np.arange(len(rows)), BANDS))),
                     _fixed_rows(rows.reshape(-1, rows.shape[2]))], ["text_key", "place"])

    least = similarity - 3.2 * np.sqrt(similarity * (1 - similarity) / COORDINATES)

    def pair(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, PIECE):
                part = batch.slice(start, PIECE)
                rows, keys = _matrix(part.column("place")), part.column("text_key")
                found, edges = candidate_pairs(rows, least)
                yield pa.RecordBatch.from_arrays(
                    [keys.take(pa.array(found[:, 0])), keys.take(pa.array(found[:, 1])), *[pa.nulls(len(found), pa.binary())] * 3],
                    names=["a", "b", "band", "marks", "labels"])
                for first, end, label in edges:
                    band, marks = rows[first, :1 + 2 * PER_BAND], rows[first:end, 1 + 2 * PER_BAND:]
                    yield pa.RecordBatch.from_arrays(
                        [pa.array([b"".join(keys.slice(first, end - first).to_pylist())]), pa.nulls(1, pa.binary()),
                         *(pa.array([x.tobytes()]) for x in (band, marks, label.astype(np.int16)))],
                        names=["a", "b", "band", "marks", "labels"])

    def meet(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row in batch.to_pylist():
                keys, sides = [], []
                for side in ("s", "o"):
                    keys.append(np.frombuffer(row[f"{side}_keys"], "V16"))
                    sides += [np.frombuffer(row[f"{side}_marks"], np.uint8).reshape(-1, COORDINATES),
                              np.frombuffer(row[f"{side}_labels"], np.int16)]
                found = piece_pairs(*sides, least)
                yield pa.RecordBatch.from_arrays([pa.array([k.tobytes() for k in own[at]], pa.binary())
                                                  for own, at in zip(keys, found.T)], names=["a", "b"])

    spark = docs.sparkSession
    places = different.select("text_key", "marks").mapInArrow(band, "text_key binary, place binary")
    parts = int(spark.conf.get("spark.sql.shuffle.partitions"))
    compared = stored(places.repartitionByRange(parts, "place").sortWithinPartitions("place")
                      .mapInArrow(pair, "a binary, b binary, band binary, marks binary, labels binary")
                      .withColumn("piece", F.monotonically_increasing_id()), "compared")
    pieces = compared.where("band is not null")

    def payload(side: str) -> DataFrame:
        return pieces.select(F.col("piece").alias(side), F.col("a").alias(f"{side}_keys"), F.col("marks").alias(f"{side}_marks"),
                             F.col("labels").alias(f"{side}_labels"))

    meetings = stored(pieces.select("band", F.col("piece").alias("s")).join(pieces.select("band", F.col("piece").alias("o")), "band")
                      .where("s < o").select("s", "o"), "meetings")
    across = (meetings.join(payload("s"), "s").join(payload("o"), "o").drop("s", "o").mapInArrow(meet, "a binary, b binary"))
    pairs = stored(compared.where("band is null").select("a", "b").union(across)
                   .select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "pairs")

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in byte_slices(batch.column("text"), 4_000_000):
                units, counts = regions(part, words)
                edges = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
                yield pa.RecordBatch.from_arrays([batch.column("text_key").slice(row, len(part)),
                                                  pa.ListArray.from_arrays(edges, pa.array(units.view(np.int64)))],
                                                 ["text_key", "units"])

    paired = pairs.select(F.explode(F.array("a", "b")).alias("text_key")).distinct()
    wanted = different.select("text_key", F.col("first_id").alias("id")).join(paired, "text_key", "left_semi")
    units = stored(keyed.withColumn("id", F.coalesce(F.col("id").cast("string"), F.lit("")))
                   .join(wanted.withColumn("id", F.coalesce(F.col("id").cast("string"), F.lit(""))), ["text_key", "id"], "left_semi")
                   .select("text_key", "text").mapInArrow(measure, "text_key binary, units array<bigint>")
                   .dropDuplicates(["text_key"]), "units")
    shared = F.size(F.array_intersect("a_units", "b_units"))
    links = (pairs.join(units.select(F.col("text_key").alias("a"), F.col("units").alias("a_units")), "a")
             .join(units.select(F.col("text_key").alias("b"), F.col("units").alias("b_units")), "b")
             .where(shared / (F.size("a_units") + F.size("b_units") - shared) >= F.lit(similarity)))
    links = stored(links.select("a", "b"), "near-links")
    rest = crowd_links(pairs, links, units, similarity)
    return different.select("text_key", "first_id", "copies"), stored(links.union(rest), "all-links")


def mark_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """Every row of ``docs`` with its group of near copies: all columns and (text_key, grouped, group_id, kept).

    Texts of at least ``similarity`` belong together, also through others.
    ``group_id`` is the smallest id of the group and that row stays;
    ``grouped`` tells whether any other row belongs to the group.

    A null text counts as empty; empty texts are copies of each other.  Texts
    shorter than ``words`` words are alike only if their words are the same.
    Null ids lose to any other; rows that repeat the id that stays are all
    marked as kept.  An empty table gives an empty result.  Columns of
    ``docs`` named like a result column are replaced.
    """
    texts, links = near_copy_links(docs, words, similarity, id_col, text_col)
    roots = components(links)
    grouped = (texts.join(roots.withColumnRenamed("node", "text_key"), "text_key", "left")
               .withColumn("root", F.coalesce("root", "text_key")))
    smallest = grouped.groupBy("root").agg(F.min("first_id").alias("group_id"), F.sum("copies").alias("_size"))
    # Only texts with copies or links need more than their own row.
    groups = stored(grouped.join(smallest.where("_size > 1"), "root").select("text_key", "group_id"), "near-groups")
    added = ("text_key", "grouped", "group_id", "kept")
    rows = (docs.drop(*(c for c in docs.columns if c.lower() in added and c != id_col))
            .withColumn("text_key", F.unhex(F.md5(F.coalesce(text_col, F.lit(""))))))
    # The groups grow with the corpus, so they are never sent to every task, however few they are.
    return (rows.join(groups.withColumn("grouped", F.lit(True)).hint("merge"), "text_key", "left")
            .withColumn("grouped", F.coalesce("grouped", F.lit(False)))
            .withColumn("group_id", F.when(F.col("grouped"), F.col("group_id")).otherwise(F.col(id_col)))
            .withColumn("kept", F.col(id_col).eqNullSafe(F.col("group_id"))))


def drop_near_copies(docs: DataFrame, words: int = 5, similarity: float = 0.8, id_col: str = "doc_id",
                     text_col: str = "text") -> DataFrame:
    """``docs`` with one row of each group of near copies, the one with the smallest id.

    Rows that repeat that id, or share a null id, all stay: drop exact copies first.
    """
    return mark_near_copies(docs, words, similarity, id_col, text_col).where("kept").select(*docs.columns)
