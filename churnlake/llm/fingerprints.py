"""Fingerprints of texts by locally consistent parsing.

A text's bytes are grouped into phrases, those into longer phrases, and so on.
Where a phrase starts depends only on the few symbols around it: repeats are
folded, deterministic coin tossing shrinks neighbouring symbols to small labels
that still differ, and local minima of the labels are phrase starts. A phrase
is named by a hash of what it holds. Equal stretches of text therefore get the
same phrase names inside, wherever they stand.

The fingerprint keeps, for each of 64 slots, the smallest phrase name that
falls there; the share of equal slots estimates how much two texts have in
common. Null text has the fingerprint of empty text.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, StringType

from churnlake.llm import text_arrays as ta

SLOTS = 64
LEVELS = (2, 3)


def _labels(symbols: np.ndarray, starts: np.ndarray) -> np.ndarray:
    """Labels below 6 in which neighbours of a row differ, if their symbols do."""
    for _ in range(4):
        left = np.empty_like(symbols)
        left[1:] = symbols[:-1]
        left[starts] = symbols[starts] ^ symbols.dtype.type(1)
        low = symbols ^ left
        low &= ~low + low.dtype.type(1)
        bit = np.bitwise_count(low - low.dtype.type(1))
        symbols = (2 * bit + ((symbols & low) != 0)).astype(np.uint8)
    return symbols


def parse(symbols: np.ndarray, row: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Names of the phrases of every row, in order, and the row of each."""
    new = np.ones(len(symbols), dtype=bool)
    new[1:] = (symbols[1:] != symbols[:-1]) | (row[1:] != row[:-1])
    at = np.flatnonzero(new)
    times = np.diff(np.append(at, len(symbols))).astype(np.uint64)
    symbols, row = symbols[at] ^ ta.mix(times - np.uint64(1)), row[at]
    starts = np.ones(len(row), dtype=bool)
    starts[1:] = row[1:] != row[:-1]
    label = _labels(symbols, starts)
    low = np.zeros(len(row), dtype=bool)
    low[1:-1] = (label[1:-1] < label[:-2]) & (label[1:-1] < label[2:]) & ~starts[2:]
    begins = np.flatnonzero(starts | low)
    return ta.sequence_hash(symbols, begins, np.append(begins[1:], len(symbols))), row[begins]


def sketch(texts: pa.Array) -> np.ndarray:
    """One row of ``SLOTS`` 16-bit values per text."""
    out = [np.zeros((0, SLOTS), dtype=np.uint16)]
    for _, _, data, offsets in ta.text_slices(texts):
        n = len(offsets) - 1
        least = np.full(n * SLOTS, np.iinfo(np.uint64).max, dtype=np.uint64)
        row = np.repeat(np.arange(n), np.diff(offsets))
        symbols = ta.mix(data.astype(np.uint64) + np.uint64(1))
        for level in range(1, max(LEVELS) + 1):
            if len(symbols):
                symbols, row = parse(symbols, row)
            if level in LEVELS:
                slot = (symbols >> np.uint64(58)).astype(np.int64)
                np.minimum.at(least, row * SLOTS + slot, symbols & np.uint64((1 << 58) - 1))
        out.append(_filled(least.reshape(n, SLOTS)))
    return np.concatenate(out)


def _filled(least: np.ndarray) -> np.ndarray:
    """Empty slots take the value of the next full one, changed by the distance."""
    empty = least == np.iinfo(np.uint64).max
    some = ~empty.all(axis=1)
    values = np.where(empty, 0, ta.mix(least))
    for step in range(1, SLOTS):
        todo = empty & some[:, None]
        if not todo.any():
            break
        ahead = np.roll(values, -step, axis=1), np.roll(~(least == np.iinfo(np.uint64).max), -step, axis=1)
        take = todo & ahead[1]
        values[take] = ta.mix(ahead[0][take] + np.uint64(step))
        empty &= ~take
    return (values >> np.uint64(48)).astype(np.uint16)


def to_text(rows: np.ndarray) -> pa.Array:
    """Fingerprints as lower-case hexadecimal text."""
    return pa.array([r.tobytes().hex() for r in rows.astype(">u2")], pa.string())


def from_text(fingerprints: pa.Array) -> np.ndarray:
    whole = bytes.fromhex("".join(f or "0" * 4 * SLOTS for f in fingerprints.to_pylist()))
    return np.frombuffer(whole, dtype=">u2").reshape(-1, SLOTS)


def agreement(a: np.ndarray, b: np.ndarray) -> np.ndarray:
    """Share of equal slots, row by row."""
    return (a == b).mean(axis=1)


#: Column functions: text to fingerprint, and two fingerprints to their likeness.
fingerprint = F.arrow_udf(lambda texts: to_text(sketch(texts)), StringType())
likeness = F.arrow_udf(lambda a, b: pa.array(agreement(from_text(a), from_text(b))), DoubleType())
