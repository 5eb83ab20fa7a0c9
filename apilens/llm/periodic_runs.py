"""Stretches of words that repeat with a period, and texts without their repeats.

A stretch of period q is looked for at boundaries that lie about q words apart,
so a text is gone through once for each octave of periods.  Tiles, pieces of
words around boundaries from which words seem to repeat, are dealt out and
solved on their own; what they find of a stretch is stitched together by text
and period.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from .exact_copies import one_spaced
from .runtime import byte_slices, ship_library, stored
from .word_hashes import mixed, word_hashes

_U = np.uint64
#: Words of a tile's own boundaries, at least and in the octave's smallest periods; then words read beyond each boundary.
TILE_WORDS, TILE_PERIODS, REACH = 1024, 32, 8
#: A run holds its period so many times, and so many words.
REPEATS, SHORTEST = 4, 6
RUN = "start: bigint, period: bigint, length: bigint"


def text_key(text: Column) -> Column:
    """Names a text in the results; a null counts as empty."""
    return F.unhex(F.md5(F.coalesce(text, F.lit(""))))


def spaced_words(text: Column) -> Column:
    """The words of a text joined by one space."""
    return F.trim(one_spaced(text))


def repeating_boundaries(words: np.ndarray, counts: np.ndarray) -> Iterator[tuple[int, np.ndarray]]:
    """(smallest period of an octave, boundaries) from which the words may hold a period of the octave three times.

    ``words`` are those of all texts in a row.  Boundaries are as many words
    apart as the smallest period.  Hashes of word runs twice as long find every
    boundary whose run comes again one period further on.
    """
    period, hashes = 1, words
    place = np.arange(len(words)) - np.repeat(np.cumsum(counts) - counts, counts)
    left = np.repeat(counts, counts) - place
    while len(counts) and counts.max() >= REPEATS * period:
        hashes = mixed(hashes[:-period] * _U(31) + hashes[period:])  # of runs of twice the period
        again = np.flatnonzero((place[:len(hashes)] >= period) & (left[:len(hashes)] >= 2 * period))
        boundary = again - place[again] % period - period
        yield period, np.unique(boundary[hashes[again] == hashes[boundary]])
        period *= 2


def z_function(words: list[int]) -> list[int]:
    """How many words from each place on equal those from the start on."""
    out, begin, end = [len(words)] + [0] * (len(words) - 1), 0, 0
    for at in range(1, len(words)):
        same = min(end - at, out[at - begin]) if at < end else 0
        while at + same < len(words) and words[same] == words[at + same]:
            same += 1
        out[at] = same
        if at + same > end:
            begin, end = at, at + same
    return out


def solve_tile(words: np.ndarray, boundaries: np.ndarray, least: int) -> Iterator[tuple[int, int, int]]:
    """(period, start, end) of all that a tile shows of stretches with a period from ``least`` to twice that.

    At most one period of an octave that is not itself made of repeats occurs
    three times from a boundary on, and it is the smallest that does so at
    all.  Boundaries inside a stretch found before are passed over, but for the last
    one of a stretch that goes on beyond the reach.
    """
    settled = -1
    for boundary in boundaries.tolist():
        if boundary <= settled:
            continue
        ahead = words[boundary:boundary + REACH * least]
        same = z_function(ahead.tolist())
        period = next((q for q in range(least, min(2 * least, len(same))) if same[q] >= 2 * q), 0)
        if not period:
            continue
        end = boundary + period + same[period]
        cut = period + same[period] == REACH * least
        settled = end - 3 * period - (least if cut else 0)
        if any(period % part == 0 and same[part] >= period - part for part in range(1, period // 2 + 1)):
            continue
        before = np.arange(boundary - 1, max(boundary - least, 0) - 1, -1)
        other = np.flatnonzero(words[before] != words[before + period])
        yield period, boundary - (int(other[0]) if len(other) else len(before)), end


def repeating_tiles(docs: DataFrame, text_col: str) -> DataFrame:
    """(text_key, least, first, words, boundaries, text): all tiles in which words may repeat, each of equal texts once.

    ``least`` is the smallest period, ``first`` the number of the tile's first
    word, and ``text`` is given with a text's first tile.
    """

    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in byte_slices(batch.column("text"), 4_000_000):
                words, counts = word_hashes(texts)
                starts, seen, out = np.cumsum(counts) - counts, set(), []
                for least, found in repeating_boundaries(words, counts):
                    owner = np.searchsorted(starts, found, side="right") - 1
                    tile_words = max(TILE_WORDS, TILE_PERIODS * least)
                    tile = (found - starts[owner]) // tile_words
                    new = np.flatnonzero(np.diff(owner, prepend=-1) | np.diff(tile, prepend=-1))
                    for at, own in zip(new, np.split(found, new[1:])):
                        text = owner[at]
                        first = max(own[0] - least, starts[text])
                        last = min(own[-1] + REACH * least, starts[text] + counts[text])
                        out.append((row + text, least, first - starts[text], words[first:last].tobytes(),
                                    (own - first).astype(np.int32), None if text in seen else texts[text].as_py()))
                        seen.add(text)
                    if sum(len(tile[3]) for tile in out) > 32_000_000:
                        yield from tables(batch, out)
                        out = []
                yield from tables(batch, out)

    def tables(batch: pa.RecordBatch, tiles: list[tuple]) -> Iterator[pa.RecordBatch]:
        if tiles:
            text, least, first, words, boundaries, whole = zip(*tiles)
            yield pa.RecordBatch.from_arrays(
                [batch.column("text_key").take(pa.array(text)), pa.array(least, pa.int64()), pa.array(first, pa.int64()),
                 pa.array(words, pa.binary()), pa.array(boundaries, pa.list_(pa.int32())), pa.array(whole, pa.string())],
                names=["text_key", "least", "first", "words", "boundaries", "text"])

    texts = docs.select(F.coalesce(text_col, F.lit("")).alias("text")).select("text", text_key(F.col("text")).alias("text_key"))
    tiles = texts.mapInArrow(cut, "text_key binary, least bigint, first bigint, words binary, boundaries array<int>, text string")
    return tiles.dropDuplicates(["text_key", "least", "first"])


def periodic_runs(docs: DataFrame, text_col: str = "text") -> DataFrame:
    """(text_key, runs, collapsed) for each different text with runs.

    A run is a stretch of words, as ASCII white space sets them apart, in which
    words a period apart are the same; it holds its period, the smallest one,
    at least ``REPEATS`` times and ``SHORTEST`` words at least, and goes on as far as it can
    on both sides.  ``runs`` lists (start, period, length) by start, then
    period, all in words.  ``collapsed`` is the text without what
    any run holds after its first period, its words joined by one space.

    Null and empty texts and texts without runs have no row: their words stay
    as they are (``spaced_words``).  Equal texts share a row, found by
    ``text_key``, however many there are; ids and other columns play no part.
    An empty table gives an empty result.
    """
    ship_library(docs.sparkSession)
    tiles = stored(repeating_tiles(docs, text_col), "tiles")

    def solve(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = []
            for i in range(batch.num_rows):
                least, first = batch.column("least")[i].as_py(), batch.column("first")[i].as_py()
                words = np.frombuffer(batch.column("words")[i].as_buffer(), np.uint64)
                boundaries = batch.column("boundaries")[i].values.to_numpy()
                rows += [(i, q, first + start, first + end) for q, start, end in solve_tile(words, boundaries, least)]
            text, period, start, end = np.array(rows, np.int64).reshape(-1, 4).T
            yield pa.RecordBatch.from_arrays([batch.column("text_key").take(pa.array(text)), *map(pa.array, (period, start, end))],
                                             names=["text_key", "period", "start", "end"])

    pieces = (tiles.select("text_key", "least", "first", "words", "boundaries")
              .mapInArrow(solve, "text_key binary, period bigint, start bigint, end bigint"))
    # Two stretches of one period share less than a period, or they are one.
    in_order = Window.partitionBy("text_key", "period").orderBy("start", "end")
    reached = F.max("end").over(in_order.rowsBetween(Window.unboundedPreceding, -1))
    stretches = (pieces.withColumn("new", F.coalesce(F.col("start") + F.col("period") > reached, F.lit(True)).cast("int"))
                 .withColumn("stretch", F.sum("new").over(in_order.rowsBetween(Window.unboundedPreceding, 0)))
                 .groupBy("text_key", "period", "stretch").agg(F.min("start").alias("start"), F.max("end").alias("end"))
                 .withColumn("length", F.col("end") - F.col("start"))
                 .where(F.col("length") >= F.greatest(F.lit(SHORTEST), F.lit(REPEATS) * F.col("period"))))
    runs = stretches.groupBy("text_key").agg(F.array_sort(F.collect_list(F.struct("start", "period", "length"))).alias("runs"))

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            left = []
            for text, own in zip(batch.column("text").to_pylist(), batch.column("runs").to_pylist()):
                words = text.split(" ")
                change = np.zeros(len(words) + 1, np.int64)
                for run in own:
                    change[run["start"] + run["period"]] += 1
                    change[run["start"] + run["length"]] -= 1
                left.append(" ".join(words[i] for i in np.flatnonzero(np.cumsum(change[:-1]) == 0)))
            yield pa.RecordBatch.from_arrays([batch.column("text_key"), batch.column("runs"), pa.array(left, pa.string())],
                                             names=["text_key", "runs", "collapsed"])

    texts = tiles.where("text is not null").select("text_key", spaced_words(F.col("text")).alias("text"))
    return runs.join(texts, "text_key").mapInArrow(collapse, f"text_key binary, runs array<struct<{RUN}>>, collapsed string")
