"""Framing of binary records with masked checksums, a whole block of records at a time.

A record is its length in bytes (8 bytes), the masked CRC-32C of those, its
data, and the masked CRC-32C of the data, all little-endian: the framing that
common training-data readers expect.  Everything is handled in units of two
bytes, so data are 16-bit or 32-bit numbers.
"""

from __future__ import annotations

import numpy as np

from .runtime import ragged

#: CRC-32C: the reflected Castagnoli polynomial; and what masking adds after turning by 15 bits.
POLYNOMIAL, MASK = 0x82F63B78, 0xA282EAD8
#: Units of a record besides its data, units before its data, and units checked in one row.
FRAME, HEAD, ROW = 8, 6, 128


def _byte_tables(units: int) -> np.ndarray:
    """For each byte of a checksum, what ``units`` zero units after it turn it into."""
    one = np.arange(256, dtype=np.uint32)
    for _ in range(8):
        one = np.where(one & 1, (one >> 1) ^ np.uint32(POLYNOMIAL), one >> 1)
    tables = np.stack([np.arange(256, dtype=np.uint32) << np.uint32(8 * k) for k in range(4)])
    for _ in range(2 * units):
        tables = (tables >> np.uint32(8)) ^ one[tables & np.uint32(255)]
    return tables


def _opening() -> np.ndarray:
    """The two units that turn a checksum of zero into all ones, which every checksum starts from."""
    state = 0xFFFFFFFF
    for _ in range(32):
        state = ((state ^ POLYNOMIAL) << 1 | 1) if state >> 31 else state << 1
        state &= 0xFFFFFFFF
    return np.array([state], "<u4").view("<u2")


_NEXT_UNIT, _NEXT_ROW, _START = _byte_tables(1), _byte_tables(ROW), _opening()


def checksums(units: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """Masked CRC-32C of each run of units.

    Runs are padded in front with zeros, which leave a checksum of zero as it
    is, to whole rows; all rows are worked through side by side.
    """
    rows = -(-(lengths + 2) // ROW)
    first = np.cumsum(rows) - rows
    padded = np.zeros(int(rows.sum()) * ROW, np.uint16)
    begin = (first + rows) * ROW - lengths
    padded[ragged(begin, lengths)] = units[ragged(starts, lengths)]
    padded[begin - 2], padded[begin - 1] = _START
    crc = np.zeros(len(padded) // ROW, np.uint32)
    low, high = _NEXT_UNIT[:2]
    for column in np.ascontiguousarray(padded.reshape(-1, ROW).T):
        mixed = crc ^ column
        crc = low[mixed & 255] ^ high[(mixed >> 8) & 255] ^ (crc >> 16)
    out = crc[first]
    open_runs, step = np.flatnonzero(rows > 1), 1
    while open_runs.size:
        state = out[open_runs]
        moved = [table[(state >> np.uint32(8 * k)) & 255] for k, table in enumerate(_NEXT_ROW)]
        out[open_runs] = moved[0] ^ moved[1] ^ moved[2] ^ moved[3] ^ crc[first[open_runs] + step]
        step += 1
        open_runs = open_runs[rows[open_runs] > step]
    out ^= np.uint32(0xFFFFFFFF)
    return ((out >> np.uint32(15)) | (out << np.uint32(17))) + np.uint32(MASK)


def _put(out: np.ndarray, at: np.ndarray, numbers: np.ndarray) -> None:
    """Write 32-bit numbers at the given units."""
    out[at], out[at + 1] = numbers & 0xFFFF, numbers >> 16


def frame(units: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The records of the given runs, which lie one after the other in ``units``."""
    at = np.cumsum(lengths + FRAME) - lengths - FRAME
    out = np.zeros(len(units) + FRAME * len(lengths), np.uint16)
    _put(out, at, 2 * lengths)  # the upper half of a length stays 0
    _put(out, at + 4, checksums(out, at, np.full(len(at), 4)))
    out[ragged(at + HEAD, lengths)] = units
    _put(out, at + HEAD + lengths, checksums(units, np.cumsum(lengths) - lengths, lengths))
    return out


def unframe(records: np.ndarray, at: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The data of the records that begin at ``at``, one run after the other; raises if a record is damaged."""
    expected = np.zeros(4 * len(at), np.uint16)
    head = 4 * np.arange(len(at))
    _put(expected, head, 2 * lengths)

    def stored(where: np.ndarray) -> np.ndarray:
        return records[where] | records[where + 1].astype(np.uint32) << np.uint32(16)

    right = ((records[ragged(at, np.full(len(at), 4))] == expected).reshape(-1, 4).all(axis=1)
             & (stored(at + 4) == checksums(expected, head, np.full(len(at), 4)))
             & (stored(at + HEAD + lengths) == checksums(records, at + HEAD, lengths)))
    if not right.all():
        raise ValueError(f"{int((~right).sum())} of {len(at)} records are damaged")
    return records[ragged(at + HEAD, lengths)]
