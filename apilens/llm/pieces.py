"""SentencePiece encoding and decoding for vocabularies whose pieces merge by score."""

from __future__ import annotations

import hashlib
from collections.abc import Iterator
from heapq import heapify, heappop, heappush
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .runtime import byte_slices, ship_library
from .word_store import WordStore, kept_store

#: How pieces write a space.
GAP = "▁"

#: Bytes of text encoded at a time, and characters of words whose ids a worker keeps.  In texts where most words are
#: new, a worker's memory follows these two, at some 40 bytes a character kept, and not the size of the table.
SLICE_BYTES, KEPT_CHARS = 1_000_000, 4_000_000


class PieceModel:
    """A merge-type vocabulary: encodes words by an agenda of adjacent symbol pairs, decodes ids."""

    def __init__(self, model: bytes):
        from sentencepiece import SentencePieceProcessor

        self.library = SentencePieceProcessor(model_proto=model)
        size = range(self.library.get_piece_size())
        pieces = [self.library.id_to_piece(i) for i in size]
        bytes_ = {i for i in size if self.library.is_byte(i)}
        plain = [i for i in size if not (i in bytes_ or self.library.is_control(i) or self.library.is_unknown(i))]
        self.ids = {pieces[i]: i for i in plain}
        self.scores = {pieces[i]: -self.library.get_score(i) for i in plain}
        self.bytes = {int(pieces[i][3:5], 16): i for i in bytes_}
        self.unknown = self.library.unk_id()
        if (self.library.normalize(" a  b ") != f"{GAP}{GAP}a{GAP}{GAP}b{GAP}" or len(self.bytes) != 256
                or any(GAP in p.lstrip(GAP) for p in self.ids)):
            raise ValueError("only vocabularies with byte pieces, no clean-up of texts and spaces at the start of pieces")
        surfaces = [b""] * len(pieces)
        for i in plain:
            surfaces[i] = pieces[i].replace(GAP, " ").encode()
        for value, i in self.bytes.items():
            surfaces[i] = bytes([value])
        self.surfaces = pa.array(surfaces, pa.binary())
        self.store = WordStore(self.encode_words, " " + GAP, bare_start=False, max_chars=KEPT_CHARS)

    def encode_word(self, word: str) -> list[int]:
        """Ids of one word: the pair of neighbours with the best score merges first, the leftmost of equals."""
        scores = self.scores
        symbols = list(word.replace(" ", GAP))
        count = len(symbols)
        agenda = [(s, i, i + 1, pair) for i, pair in enumerate(map("".join, zip(symbols, symbols[1:])))
                  if (s := scores.get(pair)) is not None]
        heapify(agenda)
        before, after = list(range(-1, count - 1)), list(range(1, count + 1))
        while agenda:
            _, left, right, pair = heappop(agenda)
            if not symbols[left] or not symbols[right] or symbols[left] + symbols[right] != pair:
                continue
            symbols[left], symbols[right] = pair, ""
            after[left] = follower = after[right]
            if follower < count:
                before[follower] = left
                if (s := scores.get(both := pair + symbols[follower])) is not None:
                    heappush(agenda, (s, left, follower, both))
            if (leader := before[left]) >= 0 and (s := scores.get(both := symbols[leader] + pair)) is not None:
                heappush(agenda, (s, leader, left, both))
        ids: list[int] = []
        for symbol in filter(None, symbols):
            if (i := self.ids.get(symbol)) is not None:
                ids.append(i)
            else:
                ids.extend(self.bytes[b] for b in symbol.encode())
        return ids

    def encode_words(self, words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        """Ids of new words, each checked against the library, which puts the leading space itself."""
        found = [self.encode_word(w) for w in words]
        for word, ids, right in zip(words, found, self.library.encode([w[1:] for w in words], num_threads=1)):
            if ids != right and word != " ":
                raise ValueError(f"the library splits a word of {len(word)} characters in another way")
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    def decode(self, ids: np.ndarray, counts: np.ndarray) -> pa.Array:
        """The texts of ids that lie one text after the other; the space put before each text goes."""
        ends = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
        joined = pc.binary_join(pa.ListArray.from_arrays(ends, self.surfaces.take(pa.array(ids))), b"")
        try:
            texts = joined.cast(pa.string())
        except pa.ArrowInvalid:
            texts = pa.array([b.decode("utf-8", "replace") for b in joined.to_pylist()])
        return pc.replace_substring_regex(texts, r"\A ", "")

    def coded(self, texts: pa.Array) -> Iterator[tuple[int, pa.ListArray, pa.Array]]:
        """(first row, ids of each text, decoded texts) of one slice of the texts after the other."""
        for row, part in byte_slices(texts, SLICE_BYTES):
            ids, counts = self.store.token_ids(part)
            edges = np.concatenate([[0], np.cumsum(counts)]).astype(np.int32)
            yield row, pa.ListArray.from_arrays(edges, pa.array(ids.astype(np.int32))), self.decode(ids, counts)


def encode_pieces(docs: DataFrame, model_file: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Ids of every whole text and the text that they decode to: (id, ids, decoded).

    Words are merged by ``PieceModel`` and checked against the sentencepiece
    library as they first appear, a batch at a time.  No begin, end or sampling.

    A null text counts as empty and has no ids.  Repeated rows and null ids
    keep their rows; an empty table gives an empty result; other columns are
    not read.
    """
    ship_library(docs.sparkSession)
    with open(model_file, "rb") as f:
        model = f.read()
    key = ("pieces", hashlib.sha256(model).hexdigest())

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        pieces = kept_store(key, lambda: PieceModel(model))
        for batch in batches:
            for row, ids, decoded in pieces.coded(batch.column("_text")):
                yield pa.RecordBatch.from_arrays([batch.column("_id").slice(row, len(ids)), ids, decoded], ["_id", "ids", "decoded"])

    kind = docs.schema[id_col].dataType.simpleString()
    return (docs.select(F.col(id_col).alias("_id"), F.coalesce(text_col, F.lit("")).alias("_text"))
            .mapInArrow(encode, f"_id {kind}, ids array<int>, decoded string").withColumnRenamed("_id", id_col))
