"""Many small entries as few rows: columns of 64-bit values packed per slot.

An entry has a 64-bit key, whose hash deals it to one of a number of slots. All
entries of a task that go to one slot travel as one row: the slot, and per column
one binary value with the entries' 64-bit values. Spark shuffles and groups these
rows by slot, and the slot's task works on whole NumPy arrays. With more slots for more
entries these stay small, but all entries of one key meet in one slot, so callers
add up a text's or a batch's equal entries first.
"""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

_SHIFT = np.uint64(32)


def schema(*names: str) -> str:
    return ", ".join(["slot int", *(f"{n} binary" for n in names)])


def deal(keys: np.ndarray, slots: int, columns: dict[str, np.ndarray]) -> pa.RecordBatch:
    """The entries with these columns as one row per slot of their keys."""
    slot = ((keys.view(np.uint64) >> _SHIFT) % np.uint64(slots)).astype(np.uint16 if slots <= 1 << 16 else np.uint32)
    order = np.argsort(slot, kind="stable")
    counts = np.bincount(slot, minlength=slots)
    used = np.flatnonzero(counts)
    ends = np.concatenate([[0], np.cumsum(counts[used])]) * 8
    offsets = pa.py_buffer(ends.astype(np.int32))
    packed = [pa.Array.from_buffers(pa.binary(), len(used), [None, offsets, pa.py_buffer(c[order])]) for c in columns.values()]
    return pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *packed], ["slot", *columns])


def entries(rows: pa.Table, name: str, kind: type = np.int64) -> np.ndarray:
    """All values of a packed column; rows without the column have none."""
    parts = [np.zeros(0, kind)]
    for chunk in rows.column(name).chunks:
        _, ends, data = chunk.buffers()
        if len(chunk) and data is not None:
            at = np.frombuffer(ends, np.int32)[chunk.offset : chunk.offset + len(chunk) + 1]
            parts.append(np.frombuffer(data, np.uint8)[at[0] : at[-1]].copy().view(kind))
    return np.concatenate(parts)


def meet(work: Callable[[pa.Table], list[pa.RecordBatch]], names: list[str], *sides: DataFrame) -> DataFrame:
    """Run ``work`` on all rows of each slot, from every side. It returns dealt
    entries; columns of ``names`` that some of these lack are null there."""
    every = sides[0]
    for side in sides[1:]:
        every = every.unionByName(side, allowMissingColumns=True)
    full = pa.schema([("slot", pa.int32()), *((n, pa.binary()) for n in names)])

    def run(rows: pa.Table) -> pa.Table:
        return pa.concat_tables([full.empty_table(), *(pa.Table.from_batches([b]) for b in work(rows))], promote_options="default")

    return every.groupBy("slot").applyInArrow(run, schema(*names))


def starts(values: np.ndarray) -> np.ndarray:
    """Where each run of equal values begins."""
    return np.flatnonzero(np.concatenate([[True], values[1:] != values[:-1]])) if len(values) else np.zeros(0, np.int64)


def sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of each run."""
    return np.add.reduceat(values, first) if len(first) else values[:0]


def find(known: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Of each key, an index into ``known`` and whether it is there."""
    if not len(known):
        return np.zeros(len(keys), np.int64), np.zeros(len(keys), bool)
    order = np.argsort(known)
    at = order[np.minimum(np.searchsorted(known, keys, sorter=order), len(known) - 1)]
    return at, known[at] == keys
