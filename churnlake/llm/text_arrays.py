"""Words and lines of Arrow text columns as NumPy arrays.

Spark hands text to Python tasks as Arrow columns. The functions here work on
the column's UTF-8 bytes directly, a bounded slice at a time, so a task needs
no Python object per word. A word is a run of bytes other than ASCII white
space (space, tab, line feed, vertical tab, form feed, carriage return).

Hashes are 64 bits wide and the same in every process: a polynomial over a
fixed table of byte values, mixed at the end. Folding A-Z to a-z is part of the
byte table.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc

#: Text bytes that are worked on at once, and that make one batch of results.
SLICE_BYTES = 1 << 18
BATCH_BYTES = 8 << 20

_STEP = np.uint64(0x9E3779B97F4A7C15)
_BACK = np.uint64(pow(0x9E3779B97F4A7C15, -1, 1 << 64))
_MIX_A = np.uint64(0xBF58476D1CE4E5B9)
_MIX_B = np.uint64(0x94D049BB133111EB)

SPACE = np.zeros(256, dtype=bool)
SPACE[[0x20, *range(0x09, 0x0E)]] = True


def mix(h: np.ndarray) -> np.ndarray:
    """Spread every input bit over the whole 64-bit value."""
    h = (h ^ (h >> np.uint64(30))) * _MIX_A
    h = (h ^ (h >> np.uint64(27))) * _MIX_B
    return h ^ (h >> np.uint64(31))


@cache
def _byte_values(fold_case: bool) -> np.ndarray:
    values = mix(np.arange(1, 257, dtype=np.uint64) * _STEP)
    if fold_case:
        values[65:91] = values[97:123]
    return values


_POWERS: dict[str, np.ndarray] = {}


def _powers(n: int) -> tuple[np.ndarray, np.ndarray]:
    """The multiplier's powers 0..n-1 and their inverses, kept per process."""
    if len(_POWERS.get("up", ())) < n:
        size = max(n, SLICE_BYTES + 1)
        for name, step in (("up", _STEP), ("down", _BACK)):
            p = np.full(size, step, dtype=np.uint64)
            p[0] = 1
            _POWERS[name] = np.multiply.accumulate(p)
    return _POWERS["up"], _POWERS["down"]


def utf8(column: pa.Array | pa.ChunkedArray) -> tuple[np.ndarray, np.ndarray]:
    """The column's bytes and its n+1 row offsets into them; null reads as empty."""
    if isinstance(column, pa.ChunkedArray):
        column = column.combine_chunks()
    column = pc.fill_null(column.cast(pa.large_string()), "")
    _, ends, data = column.buffers()
    at = np.frombuffer(ends, dtype=np.int64)[column.offset : column.offset + len(column) + 1] if ends else np.zeros(1, np.int64)
    whole = np.frombuffer(data, dtype=np.uint8) if data else np.zeros(0, np.uint8)
    return whole[at[0] : at[-1]], at - at[0]


def row_slices(offsets: np.ndarray, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int]]:
    """Ranges of whole rows with at most ``limit`` bytes; a longer row is alone."""
    lo, n = 0, len(offsets) - 1
    while lo < n:
        hi = int(np.searchsorted(offsets, offsets[lo] + limit, side="right")) - 1
        hi = min(max(hi, lo + 1), n)
        yield lo, hi
        lo = hi


def text_slices(column: pa.Array, limit: int = SLICE_BYTES) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
    """(first row, end row, bytes, offsets) for bounded slices of the column."""
    data, offsets = utf8(column)
    for lo, hi in row_slices(offsets, limit):
        at = offsets[lo : hi + 1]
        yield lo, hi, data[at[0] : at[-1]], at - at[0]


class SpanHasher:
    """Hashes of any spans of one byte array, in constant time each."""

    def __init__(self, data: np.ndarray, fold_case: bool):
        up, self._down = _powers(len(data) + 1)
        self._sums = np.zeros(len(data) + 1, dtype=np.uint64)
        np.cumsum(_byte_values(fold_case)[data] * up[: len(data)], out=self._sums[1:])

    def __call__(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return mix((self._sums[ends] - self._sums[starts]) * self._down[starts])


def sequence_hash(symbols: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
    """Hashes of spans of a sequence of 64-bit symbols."""
    up, down = _powers(len(symbols) + 1)
    sums = np.zeros(len(symbols) + 1, dtype=np.uint64)
    np.cumsum(symbols * up[: len(symbols)], out=sums[1:])
    return mix((sums[ends] - sums[starts]) * down[starts])


def word_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every word, and for each row the index of its first
    word (n+1 entries)."""
    solid = ~SPACE[data]
    edge = np.zeros(len(data) + 1, dtype=bool)
    edge[offsets] = True
    starts = solid.copy()
    starts[1:] &= ~solid[:-1] | edge[1:-1]
    ends = solid.copy()
    ends[:-1] &= ~solid[1:] | edge[1:-1]
    first = np.flatnonzero(starts)
    return first, np.flatnonzero(ends) + 1, np.searchsorted(first, offsets)


def line_spans(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Start and end of every line (split at line feeds; an empty row has one
    empty line), and for each row the index of its first line (n+1 entries)."""
    feeds = np.flatnonzero(data == 10)
    row_starts, row_ends = offsets[:-1], offsets[1:]
    per_row = np.searchsorted(feeds, row_ends) - np.searchsorted(feeds, row_starts) + 1
    first = np.concatenate([[0], np.cumsum(per_row)])
    starts = np.empty(first[-1], dtype=np.int64)
    ends = np.empty(first[-1], dtype=np.int64)
    is_first = np.zeros(first[-1], dtype=bool)
    is_first[first[:-1]] = True
    is_last = np.zeros(first[-1], dtype=bool)
    is_last[first[1:] - 1] = True
    starts[is_first], starts[~is_first] = row_starts, feeds + 1
    ends[is_last], ends[~is_last] = row_ends, feeds
    return starts, ends, first


def strip_spans(data: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The spans without white space at either end; empty ones keep start = end."""
    solid = np.flatnonzero(~SPACE[data])
    lo, hi = np.searchsorted(solid, starts), np.searchsorted(solid, ends)
    full = hi > lo
    new_starts, new_ends = starts.copy(), starts.copy()
    new_starts[full], new_ends[full] = solid[lo[full]], solid[hi[full] - 1] + 1
    return new_starts, new_ends


def code_points(data: np.ndarray) -> np.ndarray:
    """Running count of code points before each byte position (n+1 entries)."""
    return np.concatenate([[0], np.cumsum((data & 0xC0) != 0x80)])


def shingles(words: np.ndarray, first: np.ndarray, width: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Hashes of all windows of ``width`` words that lie in one row, the row of
    each, and the index of its first word."""
    n = max(len(words) - width + 1, 0)
    if not n:
        return np.zeros(0, np.uint64), np.zeros(0, np.int64), np.zeros(0, np.int64)
    h = words[:n].copy()
    for k in range(1, width):
        h = (h ^ (h >> np.uint64(29))) * _STEP + words[k : k + n]
    row = np.repeat(np.arange(len(first) - 1), np.diff(first))
    at = np.flatnonzero(row[:n] == row[width - 1 :])
    return mix(h[at]), row[at], at


def repeated(values: np.ndarray) -> np.ndarray:
    """Whether each value occurs more than once."""
    order = np.argsort(values, kind="stable")
    v = values[order]
    same = np.zeros(len(v) + 1, dtype=bool)
    same[1:-1] = v[1:] == v[:-1]
    out = np.empty(len(v), dtype=bool)
    out[order] = same[1:] | same[:-1]
    return out


def per_batch(work: Callable[[pa.RecordBatch], pa.RecordBatch]) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    """Lift a function on record batches to the iterators that Spark passes;
    it gets batches of about ``BATCH_BYTES`` at most."""

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = max(1, batch.num_rows * BATCH_BYTES // max(batch.nbytes, BATCH_BYTES))
            for at in range(0, batch.num_rows, rows):
                yield work(batch.slice(at, rows))

    return run
