"""Texts that share most of their word shingles, found exactly by a join on their rarest ones.

Two sets can only be alike if they share one of their first shingles in a
common order, the rarest first.  Sets with the same first shingles and the same
size are one group; groups are joined, and their members compared.
"""

from __future__ import annotations

import hashlib
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .components import components
from .runtime import byte_slices, ship_library, stored
from .word_hashes import mixed, runs_of_words, word_hashes

_U = np.uint64
#: Counters that say how common a shingle is, and those that travel together; each counts the shingles of one hash range.
COUNTERS, COUNTER_BLOCK = 1 << 18, 1 << 12
#: Bits that tell how much two sets differ at least: so many for a small set, and two or more for each shingle of a large one.
PARITY_BITS = 1024
#: Bits that tell which texts to read again.
WANTED_BITS = 1 << 26


def shingle_sets(texts: pa.Array, words: int) -> tuple[np.ndarray, np.ndarray]:
    """(different shingles of all texts in a row, each text's in ascending order; shingles per text)."""
    shingles, counts = runs_of_words(*word_hashes(texts), words)
    owner = np.repeat(np.arange(len(counts)), counts)
    order = np.lexsort((shingles, owner))
    shingles, owner = shingles[order], owner[order]
    new = np.ones(len(shingles), bool)
    new[1:] = (shingles[1:] != shingles[:-1]) | (owner[1:] != owner[:-1])
    return shingles[new], np.bincount(owner[new], minlength=len(counts))


def set_keys(shingles: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """A digest of each set; an empty one has none."""
    ends = np.cumsum(counts)
    return [hashlib.md5(shingles[end - n:end]).digest() if n else None for end, n in zip(ends, counts)]


def parities(shingles: np.ndarray, counts: np.ndarray) -> list[bytes]:
    """For each set, whether an even or odd number of its shingles falls to each bit.

    Two sets differ in at least as many shingles as their bits differ.  Widths
    are powers of two, so that a wide one can be folded to a narrower one.
    """
    widths = np.maximum(PARITY_BITS, 2 << np.ceil(np.log2(np.maximum(counts, 1))).astype(np.int64))
    ends = np.cumsum(widths)
    place = np.repeat(ends - widths, counts) + (mixed(shingles) & np.repeat(widths - 1, counts).astype(np.uint64)).astype(np.int64)
    odd = np.packbits((np.bincount(place, minlength=int(widths.sum())) & 1).astype(bool)).tobytes()
    return [odd[(end - width) // 8:end // 8] for end, width in zip(ends, widths)]


def differing_bits(a: list[bytes], b: list[bytes]) -> np.ndarray:
    """In how many bits the parities of each pair differ."""
    widths, out = np.array([[len(x), len(y)] for x, y in zip(a, b)]).reshape(-1, 2), np.zeros(len(a), np.int64)
    for pair in np.unique(widths, axis=0):
        rows, width = np.flatnonzero((widths == pair).all(axis=1)), int(pair.min())
        sides = [np.bitwise_xor.reduce(np.frombuffer(b"".join(side[i] for i in rows), np.uint64).reshape(len(rows), -1, width // 8), axis=1)
                 for side in (a, b)]
        out[rows] = np.bitwise_count(sides[0] ^ sides[1]).sum(axis=1)
    return out


def lowered(text: Column) -> Column:
    """ASCII letters in lower case, others as they are; a null counts as empty."""
    return F.translate(F.coalesce(text, F.lit("")), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def shingle_counts(texts: DataFrame, words: int) -> np.ndarray:
    """How many texts hold a shingle of each hash range, over all texts.

    A task adds up its own texts; blocks of counters are then added up by
    block, so the driver gets ``COUNTERS`` numbers however many texts there are.
    """

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total = np.zeros(COUNTERS, np.int64)
        for batch in batches:
            for _, part in byte_slices(batch.column("text"), 2_000_000):
                total += np.bincount((shingle_sets(part, words)[0] % _U(COUNTERS)).astype(np.int64), minlength=COUNTERS)
        yield from blocks({i: part for i, part in enumerate(total.reshape(-1, COUNTER_BLOCK)) if part.any()})

    def add(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        total: dict[int, np.ndarray] = {}
        for batch in batches:
            for block, counts in zip(batch.column("block").to_pylist(), batch.column("counts").to_pylist()):
                total[block] = total.get(block, 0) + np.frombuffer(counts, np.int64)
        yield from blocks(total)

    def blocks(total: dict[int, np.ndarray]) -> Iterator[pa.RecordBatch]:
        yield pa.RecordBatch.from_arrays([pa.array([*total], pa.int32()), pa.array([c.tobytes() for c in total.values()], pa.binary())],
                                         names=["block", "counts"])

    schema, out = "block int, counts binary", np.zeros((COUNTERS // COUNTER_BLOCK, COUNTER_BLOCK), np.int64)
    for row in texts.select("text").mapInArrow(count, schema).repartition("block").mapInArrow(add, schema).toLocalIterator():
        out[row["block"]] += np.frombuffer(row["counts"], np.int64)
    return np.minimum(out.reshape(-1), 2**31 - 1).astype(np.int32)


def signed_sets(texts: DataFrame, words: int, percent: int) -> DataFrame:
    """Every row of ``texts`` (id, text_hash, text) with its set: (id, text_hash, set_key, size, group_id, parity, first_shingles).

    The first shingles are those of which a set of at least ``percent`` likeness must share one.
    """
    common = shingle_counts(texts, words)

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, part in byte_slices(batch.column("text"), 2_000_000):
                shingles, sizes = shingle_sets(part, words)
                starts, owner = np.cumsum(sizes) - sizes, np.repeat(np.arange(len(sizes)), sizes)
                rarest = np.argsort((owner << 32) | common[(shingles % _U(COUNTERS)).astype(np.int64)], kind="stable")
                needed = sizes - -(-percent * sizes // 100) + (sizes > 0)
                first = shingles[rarest][np.arange(len(shingles)) - starts[owner] < needed[owner]]
                edges = np.concatenate([[0], np.cumsum(needed)]).astype(np.int32)
                group = [int.from_bytes(hashlib.md5(first[a:b].tobytes() + int(n).to_bytes(8)).digest()[:8], signed=True)
                         for a, b, n in zip(edges, edges[1:], sizes)]
                yield pa.RecordBatch.from_arrays(
                    [*(c.slice(row, len(part)) for c in batch.columns[:2]), pa.array(set_keys(shingles, sizes), pa.binary()), pa.array(sizes),
                     pa.array(group, pa.int64()), pa.array(parities(shingles, sizes), pa.binary()),
                     pa.ListArray.from_arrays(edges, pa.array(first.view(np.int64)))],
                    names=["id", "text_hash", "set_key", "size", "group_id", "parity", "first_shingles"])

    kind = texts.schema["id"].dataType.simpleString()
    return stored(texts.select("id", "text_hash", "text").mapInArrow(
        sign, f"id {kind}, text_hash bigint, set_key binary, size bigint, group_id bigint, parity binary, first_shingles array<bigint>"),
        "signed-sets")


def shared_places(signed: DataFrame, percent: int) -> DataFrame:
    """(shingle, group_id, size, most, first): groups by shared first shingle, with the largest size that each can still match.

    A group whose shingle number k, counted from 0, is the first that it shares has at
    most ``size`` - k in common with the other, which limits the other's size.
    ``first`` is the group with the earliest such place.  Shingles of one group alone are left out.
    """
    groups = signed.where("size > 0").select("group_id", "size", "first_shingles").distinct()
    places = groups.select("group_id", "size", F.posexplode("first_shingles").alias("place", "shingle"))
    most = F.floor((F.col("size") - F.col("place")) * (100 + percent) / percent) - F.col("size")
    by_shingle = Window.partitionBy("shingle").orderBy("place", "size", "group_id")
    return stored(places.withColumn("most", most)
                  .withColumns({"first": F.first(F.struct("group_id", "size", "most")).over(by_shingle),
                                "next": F.lead("group_id").over(by_shingle), "nth": F.row_number().over(by_shingle)})
                  .where((F.col("nth") > 1) | F.col("next").isNotNull()).drop("next", "nth", "place"), "shared-places")


def closest(pairs: DataFrame, sets: DataFrame, percent: int) -> DataFrame:
    """(a, b, apart): members of the groups in ``pairs`` (group_a, group_b) that parities don't tell to be unlike."""
    sides = [sets.select(F.col("group_id").alias(f"group_{s}"), *(F.col(c).alias(f"{s}_{c}") for c in ("set_key", "size", "parity")))
             for s in "ab"]

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            apart = differing_bits(*(batch.column(f"{s}_parity").to_pylist() for s in "ab"))
            both = batch.column("a_size").to_numpy() + batch.column("b_size").to_numpy()
            near = pa.array(apart <= both - 2 * -(-percent * both // (100 + percent)))
            yield pa.RecordBatch.from_arrays([batch.column("a_set_key"), batch.column("b_set_key"), pa.array(apart)],
                                             names=["a", "b", "apart"]).filter(near)

    return (pairs.join(sides[0], "group_a").join(sides[1], "group_b").where("a_set_key != b_set_key").drop("group_a", "group_b")
            .mapInArrow(measure, "a binary, b binary, apart bigint"))


def verified(pairs: DataFrame, texts: DataFrame, sets: DataFrame, words: int, percent: int) -> DataFrame:
    """Those of ``pairs`` (a, b) whose sets have at least ``percent`` of their union in common.

    Only the texts of these sets are read again: a table of bits, of a fixed size, tells them from nearly all others.
    """
    pairs = stored(pairs.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).distinct(), "to-verify")
    wanted = (pairs.select(F.explode(F.array("a", "b")).alias("set_key")).distinct().join(sets, "set_key")
              .select(F.pmod("text_hash", F.lit(WANTED_BITS)).alias("bit")))
    bits = np.zeros(WANTED_BITS // 8, np.uint8)
    for row in wanted.groupBy(F.bitmap_bucket_number("bit").alias("bucket")).agg(
            F.bitmap_construct_agg(F.bitmap_bit_position("bit")).alias("bits")).toLocalIterator():
        # Bucket 0 holds number 0 alone; the others hold as many numbers as a bitmap has bits.
        numbers = np.flatnonzero(np.unpackbits(np.frombuffer(row["bits"], np.uint8), bitorder="little"))
        at = numbers + (row["bucket"] - 1) * 32768 + 1 if row["bucket"] else numbers
        np.bitwise_or.at(bits, at >> 3, np.uint8(1) << (at & 7).astype(np.uint8))

    def measure(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        done: set[bytes] = set()
        for batch in batches:
            at = batch.column("text_hash").to_numpy() % WANTED_BITS
            batch = batch.filter(pa.array((bits[at >> 3] >> (at & 7).astype(np.uint8)) & 1 == 1))
            for _, part in byte_slices(batch.column("text"), 2_000_000):
                shingles, sizes = shingle_sets(part, words)
                keys, ends = set_keys(shingles, sizes), np.cumsum(sizes)
                new = [i for i, key in enumerate(keys) if key is not None and not (key in done or done.add(key))]
                yield pa.RecordBatch.from_arrays(
                    [pa.array([keys[i] for i in new], pa.binary()),
                     pa.array([shingles[ends[i] - sizes[i]:ends[i]].view(np.int64) for i in new], pa.list_(pa.int64()))],
                    names=["set_key", "shingles"])

    members = stored(texts.select("text_hash", "text").mapInArrow(measure, "set_key binary, shingles array<bigint>")
                     .dropDuplicates(["set_key"]), "members")
    sides = [members.select(F.col("set_key").alias(s), F.col("shingles").alias(f"{s}_shingles")) for s in "ab"]
    common = F.size(F.array_intersect("a_shingles", "b_shingles"))
    union = F.size("a_shingles") + F.size("b_shingles") - common
    return stored(pairs.join(sides[0], "a").join(sides[1], "b").where(100 * common >= percent * union).select("a", "b"), "verified")


def shingle_components(docs: DataFrame, words: int = 5, percent: int = 80, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """(id, n_shingles, component_id) for every row of ``docs``, the first under the name ``id_col``.

    A text's set holds its different runs of ``words`` words in lower-cased
    ASCII letters, as ASCII white space sets words apart; a shorter text is one run.  Two
    texts link if at least ``percent`` of the union of their sets is in both.
    ``component_id`` is the smallest id that links lead to.

    Null and empty texts have no shingles, and link with nothing, not even each
    other.  Repeated rows and equal texts give equal results.  Null ids lose to any
    other.  An empty table gives an empty result; further columns play no part.

    First each group is compared with one other for every shingle that it
    shares, and each member is verified with the closest of those; as copies hang together, that
    ties most of what belongs together.  Then only groups of different
    components are joined, and all of those pairs are verified, so no link between components is missed
    and no crowd of copies is compared pair by pair.
    """
    ship_library(docs.sparkSession)
    texts = (docs.select(F.col(id_col).alias("id"), lowered(F.col(text_col)).alias("text"))
             .select("id", "text", F.xxhash64("text").alias("text_hash")))
    signed = signed_sets(texts, words, percent)
    sets = stored(signed.where("size > 0").groupBy("set_key", "group_id", "size", "parity")
                  .agg(F.min("id").alias("first_id"), F.min("text_hash").alias("text_hash")), "sets")
    places = shared_places(signed, percent)
    with_first = places.where("group_id != first.group_id and size <= first.most and first.size <= most")
    alone = sets.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1")
    pairs = (with_first.select(F.col("group_id").alias("group_a"), F.col("first.group_id").alias("group_b"))
             .union(alone.select("group_id", "group_id")).distinct())
    near = closest(pairs, sets, percent).groupBy("a").agg(F.min_by("b", F.struct("apart", "b")).alias("b"))
    links = verified(near, texts, sets, words, percent)

    roots = components(links).select(F.col("node").alias("set_key"), "root")
    found = sets.select("set_key", "group_id").join(roots, "set_key", "left").select(
        "group_id", F.coalesce("root", "set_key").alias("root")).distinct()
    labelled = stored(places.drop("first").join(found, "group_id"), "labelled-places")
    a, b = labelled.alias("a"), labelled.alias("b")
    apart = (F.col("a.shingle") == F.col("b.shingle")) & (F.col("a.root") < F.col("b.root")) & (
        F.col("a.size") <= F.col("b.most")) & (F.col("b.size") <= F.col("a.most"))
    rest = a.join(b, apart).select(F.col("a.group_id").alias("group_a"), F.col("b.group_id").alias("group_b")).distinct()
    inside = found.groupBy("group_id").agg(F.count(F.lit(1)).alias("n")).where("n > 1").select("group_id", "group_id")
    links = stored(links.union(verified(closest(rest.union(inside), sets, percent), texts, sets, words, percent)), "all-links")

    named = sets.join(components(links).withColumnRenamed("node", "set_key"), "set_key", "left").withColumn(
        "root", F.coalesce("root", "set_key"))
    smallest = stored(named.groupBy("root").agg(F.min("first_id").alias("component_id")), "component-ids")
    ids = stored(named.select("set_key", "root").join(smallest, "root").select("set_key", "component_id"), "set-components")
    return signed.select("id", "size", "set_key").join(ids, "set_key", "left").select(
        F.col("id").alias(id_col), F.col("size").alias("n_shingles"),
        F.when(F.col("set_key").isNull(), F.col("id")).otherwise(F.col("component_id")).alias("component_id"))
