"""Texts rearranged for infilling: cut at word ends into prefix, middle and suffix, which change places.

Cuts are found eight bytes at a time: a text is read as 64-bit numbers, whose
arithmetic marks each byte that ends a unit; counts of marks per number lead
to the number that holds a cut, and its marks to the byte.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StringType, StructField, StructType

from .runtime import byte_slices, ship_library

_U = np.uint64
PREFIX, SUFFIX, MIDDLE = "<P>", "<S>", "<M>"
ANY_MARKER = "<[PSM]>"
RESULTS = ("n", "form", "prefix_chars", "middle_chars", "output")


def _in_every_byte(value: int) -> np.uint64:
    return _U(value * 0x0101010101010101)


TOP, BELOW = _in_every_byte(0x80), _in_every_byte(0x7F)


def white_space(numbers: np.ndarray) -> np.ndarray:
    """The top bit of every byte that is a space or one of 0x09 to 0x0D."""
    low = numbers & BELOW
    other_than_space = (low ^ _in_every_byte(0x20)) + BELOW
    from_tab, past_return = low + _in_every_byte(0x80 - 0x09), low + _in_every_byte(0x80 - 0x0E)
    return (~other_than_space | (from_tab & ~past_return)) & ~numbers & TOP


def unit_ends(numbers: np.ndarray, edges: np.ndarray) -> np.ndarray:
    """The top bit of every byte that ends a unit: a word with the white space before it, or white space at a text's end."""
    white = white_space(numbers)
    white_next = white >> _U(8)
    white_next[:-1] |= white[1:] << _U(56)
    ends = ~white & white_next & TOP
    last = edges[1:][edges[1:] > edges[:-1]] - 1
    np.bitwise_or.at(ends, last >> 3, _U(0x80) << (last & 7).astype(np.uint64) * _U(8))
    return ends


def first_bytes(numbers: np.ndarray) -> np.ndarray:
    """The top bit of every byte that begins a character."""
    return (~numbers | (numbers << _U(1))) & TOP


class Marks:
    """Marked bytes that can be counted up to a byte, and found by their number."""

    def __init__(self, marks: np.ndarray):
        self.marks = marks
        self.until = np.concatenate([[0], np.cumsum(np.bitwise_count(marks), dtype=np.int64)])

    def before(self, at: np.ndarray) -> np.ndarray:
        """How many bytes before each of ``at`` are marked."""
        lower = (_U(1) << (at & 7).astype(np.uint64) * _U(8)) - _U(1)
        return self.until[at >> 3] + np.bitwise_count(self.marks[at >> 3] & lower)

    def after(self, nth: np.ndarray) -> np.ndarray:
        """The byte after the marked byte number ``nth``, counted from 1."""
        at = np.searchsorted(self.until, nth) - 1
        left, mark = nth - self.until[at], self.marks[at]
        for _ in range(7):
            mark = np.where(left > 1, mark & (mark - _U(1)), mark)  # takes away the lowest
            left = left - 1
        lowest = mark & (~mark + _U(1))
        return 8 * at + np.bitwise_count(lowest - _U(1)) // 8 + 1


def cut_texts(texts: pa.Array, draws: Sequence[np.ndarray]) -> tuple[np.ndarray, ...]:
    """(units, first cut, second cut as bytes of the text, characters before the first cut, characters between them).

    Each draw, modulo the number of units plus one, says after how many units to cut.
    """
    edges = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    data = np.zeros((int(edges[-1] - edges[0]) // 8 + 1) * 8, np.uint8)
    size = int(edges[-1] - edges[0])
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8, size, int(edges[0]))
    edges = edges - edges[0]
    numbers = data.view("<u8")
    ends, letters = Marks(unit_ends(numbers, edges)), Marks(first_bytes(numbers))
    passed = ends.before(edges)
    units = np.diff(passed)
    after = np.sort(np.stack([draw % (units + 1) for draw in draws]), axis=0)
    cuts = [np.where(k > 0, ends.after(np.maximum(passed[:-1] + k, 1)), edges[:-1]) for k in after]
    letters_before = [letters.before(at) for at in (edges[:-1], *cuts)]
    return (units, *(cut - edges[:-1] for cut in cuts), *np.diff(letters_before, axis=0))


def infilling(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text", seed: int = 42, rate: int = 50,
              suffix_first: int = 80, columns: Sequence[str] | None = None) -> DataFrame:
    """``docs`` (or its ``columns``) with each whole text rearranged, as (n, form, prefix_chars, middle_chars, output).

    Of 100 texts about ``rate`` are cut after two drawn numbers of their ``n``
    units.  Of 100 cut texts about ``suffix_first`` become ``spm``, marker and
    suffix, marker and prefix, marker and middle, and the others ``psm``, with
    the prefix first.  Draws depend on ``seed`` and id alone, so a row gets the
    same form and the same cuts wherever and whenever it runs.

    ``plain`` texts stay as they are, without character counts: those not
    drawn, empty ones, and those that hold a marker, as they could not be told
    apart again.  A null text counts as empty and a null id as an empty one.
    Repeated rows give equal results, an empty table an empty one.  Columns of
    ``docs`` named like a result column are replaced.
    """
    ship_library(docs.sparkSession)
    kept = [c for c in columns or docs.columns if c.lower() not in RESULTS]
    schema = StructType([*docs.select(*kept).schema, StructField("n", LongType()), StructField("form", StringType()),
                         StructField("prefix_chars", LongType()), StructField("middle_chars", LongType()),
                         StructField("output", StringType())])

    def rearrange(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for row, texts in byte_slices(batch.column(len(kept)), 4_000_000):
                own = batch.slice(row, len(texts))
                draws = [own.column(len(kept) + 1 + k).to_numpy() for k in range(4)]
                units, first, second, before, between = cut_texts(texts, draws[:2])
                plain = ((units == 0) | (draws[2] % 100 >= rate)
                         | pc.match_substring_regex(texts, ANY_MARKER).to_numpy(zero_copy_only=False))
                spm = draws[3] % 100 < suffix_first
                outputs = texts.to_pylist()
                for i in np.flatnonzero(~plain):
                    whole = outputs[i].encode()
                    prefix, middle, suffix = (part.decode() for part in (
                        whole[:first[i]], whole[first[i]:second[i]], whole[second[i]:]))
                    start = SUFFIX + suffix + PREFIX + prefix if spm[i] else PREFIX + prefix + SUFFIX + suffix
                    outputs[i] = start + MIDDLE + middle
                yield pa.RecordBatch.from_arrays(
                    [*own.columns[:len(kept)], pa.array(units), pa.array(np.where(plain, "plain", np.where(spm, "spm", "psm"))),
                     pa.array(before, mask=plain), pa.array(between, mask=plain), pa.array(outputs, pa.string())],
                    names=schema.names)

    key = F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col(id_col).cast("string"), F.lit(""))), 256)
    draws = [F.conv(F.substring(key, 8 * k + 1, 8), 16, 10).cast("bigint").alias(f"_draw_{k}") for k in range(4)]
    return docs.select(*kept, F.coalesce(text_col, F.lit("")).alias("_whole"), *draws).mapInArrow(rearrange, schema)


def restored(output: Column, form: Column) -> Column:
    """The text that ``output`` was made from."""
    part = F.split(output, ANY_MARKER, -1)
    return (F.when(form == "plain", output)
            .when(form == "spm", F.concat(part[2], part[3], part[1]))
            .otherwise(F.concat(part[1], part[3], part[2])))
