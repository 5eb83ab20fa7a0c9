"""Hashes of words and word runs, for a whole batch of texts at once."""

from __future__ import annotations

import numpy as np
import pyarrow as pa

_U = np.uint64


def mixed(x: np.ndarray) -> np.ndarray:
    """A 64-bit finalizer: every input bit reaches every output bit."""
    x = (x ^ (x >> _U(30))) * _U(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> _U(27))) * _U(0x94D049BB133111EB)
    return x ^ (x >> _U(31))


def word_hashes(texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all words in a row, words per text); words are what ASCII white space sets apart.

    ``texts`` must hold no null.
    """
    edges = np.frombuffer(texts.buffers()[1], np.int32, len(texts) + 1, 4 * texts.offset).astype(np.int64)
    size = int(edges[-1] - edges[0])
    data = np.zeros(size + 8, np.uint8)
    if size:
        data[:size] = np.frombuffer(texts.buffers()[2], np.uint8, size, int(edges[0]))
    edges -= edges[0]
    letter = np.zeros(size + 2, bool)
    letter[1:-1] = (data[:size] != 32) & (data[:size] - np.uint8(9) > 4)  # 9 to 13 and 32 are white space
    first, last = letter[1:] & ~letter[:-1], letter[:-1] & ~letter[1:]
    inner = edges[1:-1]
    first[inner], last[inner] = letter[inner + 1], letter[inner]  # a text's edge ends a word too
    starts, ends = np.flatnonzero(first[:size]), np.flatnonzero(last)
    hashes = np.zeros(len(starts), np.uint64)
    eight = np.ndarray(size + 1, "<u8", data, strides=(1,))
    at, left, rows = starts, ends - starts, slice(None)
    while len(at):
        part = eight[at] & (~_U(0) >> (_U(64) - _U(8) * np.minimum(left, 8).astype(np.uint64)))
        hashes[rows] = mixed(hashes[rows] * _U(31) + part + _U(0x9E3779B97F4A7C15))
        more = np.flatnonzero(left > 8)
        rows = more if isinstance(rows, slice) else rows[more]
        at, left = at[more] + 8, left[more] - 8
    return hashes, np.diff(np.searchsorted(starts, edges))


def runs_of_words(words: np.ndarray, counts: np.ndarray, length: int) -> tuple[np.ndarray, np.ndarray]:
    """(hashes of all runs of ``length`` words, runs per text); a shorter text is one run, an empty one has none."""
    owner = np.repeat(np.arange(len(counts)), counts)
    left = np.repeat(np.cumsum(counts), counts) - np.arange(len(words))  # words from here to the text's end
    out = np.zeros(len(words), np.uint64)
    for k in range(length):
        there = np.flatnonzero(left > k)
        out[there] = mixed(out[there] * _U(31) + words[there + k] + _U(k + 1))
    keep = (left >= length) | (left == counts[owner])
    return out[keep], np.bincount(owner[keep], minlength=len(counts))
