"""Token ids of texts, put together from the ids of their words.

Subword tokenizers never merge across the gap between a word and the space
after it, so a text's ids are the ids of its space-led words in a row.  Words
repeat far more often than texts do: each Python worker keeps the ids of the
words it has met and asks the tokenizer only for new ones.
"""

from __future__ import annotations

import re
from collections.abc import Callable
from functools import cache
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

from .runtime import held, ragged

#: New words that the tokenizer gets at a time: what it returns for them takes up far more memory than their ids.
NEW_WORDS = 5_000

#: White space in Unicode, and the separators U+001C to U+001F that some tools count as such.
SPACES = "\t-\r\x1c-\x20\x85\xa0\u1680\u2000-\u200a\u2028\u2029\u202f\u205f\u3000"


class WordStore:
    """Ids of the words met so far, emptied when they take up ``max_chars`` characters.

    ``encode`` maps a list of words to (all ids in a row, ids per word).
    ``gap_breakers`` is a character class: a space after one of those, or
    after another space, may merge with what stands before it, so the text
    isn't cut there.  ``bare_start`` tells that a text's first word has no
    space before it; otherwise all words are looked up with a leading space.
    """

    def __init__(self, encode: Callable[[list[str]], tuple[np.ndarray, np.ndarray]], gap_breakers: str,
                 bare_start: bool, max_chars: int = 8_000_000):
        self.encode, self.bare_start, self.max_chars = encode, bare_start, max_chars
        self.uncut = f"[{gap_breakers}] " if bare_start else f"(^|[{gap_breakers}]) "
        self.cuts = re.compile(f"(?<=[^{gap_breakers}])(?= )")
        self.clear()

    def clear(self) -> None:
        self.index: dict[str, int] = {}
        self.chars = 0
        self.ids = np.zeros(0, np.uint32)
        self.lengths = np.zeros(0, np.int64)
        self.starts = np.zeros(0, np.int64)

    def codes(self, words: list[str]) -> np.ndarray:
        """Each word's row in ``starts`` and ``lengths``; new words are encoded first."""
        index = self.index
        found = np.fromiter((index.get(w, -1) for w in words), np.int64, len(words))
        missing = np.flatnonzero(found < 0)
        if missing.size:
            new = list(dict.fromkeys(words[i] for i in missing))
            runs = [self.encode(new[i:i + NEW_WORDS]) for i in range(0, len(new), NEW_WORDS)]
            ids, lengths = map(np.concatenate, zip(*runs))
            index.update(zip(new, range(len(index), len(index) + len(new))))
            self.chars += sum(map(len, new))
            self.starts = np.concatenate([self.starts, len(self.ids) + np.cumsum(lengths) - lengths])
            self.lengths = np.concatenate([self.lengths, lengths])
            self.ids = np.concatenate([self.ids, ids])
            found[missing] = [index[words[i]] for i in missing]
        return found

    def texts(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(word codes of all texts in a row, words per text); an empty text has none."""
        if self.chars > self.max_chars:
            self.clear()
        counts = np.zeros(len(texts), np.int64)
        empty = pc.equal(pc.binary_length(texts), 0).to_numpy(zero_copy_only=False)
        uncut = pc.match_substring_regex(texts, self.uncut).to_numpy(zero_copy_only=False)
        parts: list[tuple[np.ndarray, np.ndarray]] = []
        if (plain := np.flatnonzero(~empty & ~uncut)).size:
            split = pc.split_pattern(texts.take(pa.array(plain)), " ")
            words = split.flatten().dictionary_encode()
            codes = self.codes([" " + w for w in words.dictionary.to_numpy(zero_copy_only=False)])[words.indices.to_numpy()]
            lengths = pc.list_value_length(split).to_numpy().astype(np.int64)
            if self.bare_start:
                codes[np.cumsum(lengths) - lengths] = self.codes(pc.list_element(split, 0).to_numpy(zero_copy_only=False))
            counts[plain] = lengths
            parts.append((plain, codes))
        for row in np.flatnonzero(uncut):
            text = texts[row].as_py()
            codes = self.codes(self.cuts.split(text if self.bare_start else " " + text))
            counts[row] = len(codes)
            parts.append((np.array([row]), codes))
        out = np.zeros(int(counts.sum()), np.int64)
        first = np.cumsum(counts) - counts
        for rows, codes in parts:
            out[ragged(first[rows], counts[rows])] = codes
        return out, counts

    def token_counts(self, texts: pa.Array) -> np.ndarray:
        codes, words = self.texts(texts)
        total = np.concatenate([[0], np.cumsum(self.lengths[codes])])
        ends = np.cumsum(words)
        return total[ends] - total[ends - words]

    def token_ids(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """(ids of all texts in a row, ids per text)."""
        codes, words = self.texts(texts)
        lengths = self.lengths[codes]
        total, ends = np.concatenate([[0], np.cumsum(lengths)]), np.cumsum(words)
        return self.ids[ragged(self.starts[codes], lengths)], total[ends] - total[ends - words]


def kept_store(key: tuple, make: Callable[[], WordStore]) -> WordStore:
    """The worker's store for ``key``, kept from task to task."""
    return held(key, make)


def byte_letters() -> list[str]:
    """The character that byte-level vocabularies write for each byte value.

    Printable Latin-1 characters stand for themselves; the other bytes, in
    order, take the characters from U+0100 on.
    """
    shown = {*range(33, 127), *range(161, 173), *range(174, 256)}
    others = iter(range(256, 512))
    return [chr(b if b in shown else next(others)) for b in range(256)]


def library_store(definition: str, max_chars: int = 8_000_000) -> WordStore:
    """A store over a byte-level ``tokenizers`` definition (the text of its JSON file).

    Whether its clean-up lowers letters, and drops the space before a word, is tried out.

    A plain word of Latin letters, with or without a few marks such as full
    stops after it, skips the library's text clean-up, which leaves it as it
    is, and goes straight to its merge model.
    """
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_str(definition)
    merge, letters = tokenizer.model.tokenize, dict(enumerate(byte_letters()))

    def same(a: str, b: str) -> bool:
        return tokenizer.encode(a, add_special_tokens=False).ids == tokenizer.encode(b, add_special_tokens=False).ids

    bare_start, lowers = not same(" a", "a"), same("A", "a")
    plain = re.compile("( ?[A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?#$%&*()]{0,4})").fullmatch

    @cache
    def marks(after: str) -> list[int]:
        return tokenizer.encode(after, add_special_tokens=False).ids

    def encode(words: list[str]) -> tuple[np.ndarray, np.ndarray]:
        found: list[list[int]] = []
        others: list[int] = []
        for i, word in enumerate(words):
            if m := plain(word):
                core = m[1] if bare_start else m[1].strip()
                core = core.lower() if lowers else core
                core = core.replace(" ", letters[32]) if core.isascii() else core.encode().decode("latin-1").translate(letters)
                found.append([t.id for t in merge(core)] + marks(m[2]))
            else:
                others.append(i)
                found.append([])
        for i, e in zip(others, tokenizer.encode_batch_fast([words[i] for i in others], add_special_tokens=False)):
            found[i] = e.ids
        lengths = np.fromiter(map(len, found), np.int64, len(found))
        return np.fromiter(chain.from_iterable(found), np.uint32, int(lengths.sum())), lengths

    return WordStore(encode, SPACES, bare_start, max_chars)
