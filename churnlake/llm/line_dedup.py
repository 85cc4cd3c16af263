"""Removing lines that many documents share.

A line's key is the line without white space at either end, A-Z folded to
lower case. Keys of at least ``min_chars`` characters that occur in
``min_docs`` documents or more are dropped everywhere but in the document with
the largest id.

Two Bloom filters over all documents hold which keys were seen once and which
twice. Only lines that the second filter suspects are shuffled, as text, and
counted exactly; its false hits cost time, never a wrong result. The filters
have a fixed number of bits: on a corpus that fills them more lines are
shuffled, and the result stays the same.

Defined results for odd input: null text is one empty line; each row is a
document, rows that share an id keep or lose a line together, and a null id
comes before all others; an empty table gives an empty result.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm import text_arrays as ta
from churnlake.llm.joins import join_small
from churnlake.operators.ordering import scratch_table

FILTER_BITS = 1 << 26
BLOCK_BITS = 1 << 19


def line_keys(data: np.ndarray, offsets: np.ndarray, min_chars: int):
    """(row, start, end, hash) of every line's key that is long enough, and
    its index among all lines."""
    starts, ends, first = ta.line_spans(data, offsets)
    row = np.repeat(np.arange(len(offsets) - 1), np.diff(first))
    lo, hi = ta.strip_spans(data, starts, ends)
    chars = ta.code_points(data)
    long_enough = np.flatnonzero(chars[hi] - chars[lo] >= min_chars)
    lo, hi = lo[long_enough], hi[long_enough]
    return row[long_enough], lo, hi, ta.SpanHasher(data, fold_case=True)(lo, hi), long_enough


def _bits(h: np.ndarray, size: int) -> tuple[np.ndarray, np.ndarray]:
    """The filter's two positions for each hash."""
    return (h & np.uint64(size - 1)).astype(np.int64), ((h >> np.uint64(32)) & np.uint64(size - 1)).astype(np.int64)


def _has(bits: np.ndarray, at: np.ndarray) -> np.ndarray:
    return (bits[at >> 3] >> (7 - (at & 7)).astype(np.uint8)) & 1 == 1


def _set(bits: np.ndarray, at: np.ndarray) -> None:
    """Set the bits at sorted positions."""
    if len(at):
        where, begin = np.unique(at >> 3, return_index=True)
        bits[where] |= np.bitwise_or.reduceat(np.uint8(128) >> (at & 7).astype(np.uint8), begin)


def _once_per_row(row: np.ndarray, h: np.ndarray) -> np.ndarray:
    return np.unique(h ^ ta.mix(row.astype(np.uint64)), return_index=True)[1]


def seen_twice(texts: DataFrame, min_chars: int, size: int = FILTER_BITS) -> np.ndarray:
    """The second filter, as packed bits: at most ``size / 8`` bytes."""

    def set_bits(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        once, twice = np.zeros(size // 8, dtype=np.uint8), np.zeros(size // 8, dtype=np.uint8)
        for batch in batches:
            for _, _, data, offsets in ta.text_slices(batch.column(0)):
                row, _, _, h, _ = line_keys(data, offsets, min_chars)
                at = np.concatenate(_bits(h[_once_per_row(row, h)], size))
                at, n = np.unique(at, return_counts=True)
                _set(twice, at[_has(once, at) | (n > 1)])
                _set(once, at)
        for name, bits in (("once", once), ("twice", twice)):
            by_block = bits.reshape(-1, BLOCK_BITS // 8)
            blocks = np.flatnonzero(by_block.any(axis=1))
            parts = [np.flatnonzero(np.unpackbits(by_block[b])).astype(np.uint32).tobytes() for b in blocks]
            yield pa.RecordBatch.from_arrays(
                [pa.array(blocks, pa.int64()), pa.array([name == "twice"] * len(blocks), pa.bool_()), pa.array(parts, pa.binary())],
                ["block", "twice", "bits"],
            )

    def merge(table: pa.Table) -> pa.Table:
        once, twice = np.zeros(BLOCK_BITS, dtype=bool), np.zeros(BLOCK_BITS, dtype=bool)
        for again, part in zip(table["twice"].to_pylist(), table["bits"].to_pylist()):
            at = np.frombuffer(part, dtype=np.uint32)
            if again:
                twice[at] = True
            else:
                twice[at[once[at]]] = True
                once[at] = True
        return pa.table({"block": table["block"][:1], "bits": [np.packbits(twice).tobytes()]})

    parts = texts.mapInArrow(set_bits, "block bigint, twice boolean, bits binary")
    merged = parts.groupBy("block").applyInArrow(merge, "block bigint, bits binary").collect()
    out = np.zeros(size // 8, dtype=np.uint8)
    for r in merged:
        out[r["block"] * BLOCK_BITS // 8 : (r["block"] + 1) * BLOCK_BITS // 8] = np.frombuffer(r["bits"], dtype=np.uint8)
    return out


def _suspected(bits: np.ndarray, h: np.ndarray) -> np.ndarray:
    hit = np.ones(len(h), dtype=bool)
    for at in _bits(h, 8 * len(bits)):
        hit &= _has(bits, at)
    return hit


def _suspects(docs: DataFrame, bits, min_chars: int, with_text: bool) -> DataFrame:
    """Suspected lines of every document: (doc_id, hash), or per batch
    (key, hash, n_docs, keeper) with the key's text."""

    def lines(batch: pa.RecordBatch) -> pa.RecordBatch:
        ids = batch.column(0)
        rows, hashes, keys = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)], []
        for lo, _, data, offsets in ta.text_slices(batch.column(1)):
            row, start, end, h, _ = line_keys(data, offsets, min_chars)
            pick = _once_per_row(row, h)
            pick = pick[_suspected(bits.value, h[pick])]
            rows.append(row[pick] + lo)
            hashes.append(h[pick])
            if with_text:
                keys += [data[s:e].tobytes().lower().decode() for s, e in zip(start[pick].tolist(), end[pick].tolist())]
        row, h = np.concatenate(rows), np.concatenate(hashes).view(np.int64)
        out = {"doc_id": ids.take(pa.array(row)), "hash": pa.array(h)}
        if not with_text:
            return pa.RecordBatch.from_pydict(out)
        table = pa.table(out | {"key": pa.array(keys, pa.string())}).group_by(["key", "hash"])
        table = table.aggregate([([], "count_all"), ("doc_id", "max")]).combine_chunks()
        return pa.RecordBatch.from_arrays(
            [table[c].combine_chunks() for c in ("key", "hash", "count_all", "doc_id_max")], ["key", "hash", "n_docs", "keeper"]
        )

    schema = "key string, hash bigint, n_docs bigint, keeper bigint" if with_text else "doc_id bigint, hash bigint"
    return docs.mapInArrow(ta.per_batch(lines), schema)


def _drop_lines(min_chars: int) -> Callable[[pa.Array, pa.Array], pa.Array]:
    def drop(texts: pa.Array, hashes: pa.Array) -> pa.Array:
        gone_row = np.repeat(np.arange(len(hashes)), np.asarray(hashes.value_lengths().fill_null(0)))
        gone = np.asarray(hashes.flatten()).astype(np.int64).view(np.uint64) ^ ta.mix(gone_row.astype(np.uint64))
        out, n_lines, n_dropped = [], [], []
        for lo, _, data, offsets in ta.text_slices(texts):
            n = len(offsets) - 1
            starts, ends, first = ta.line_spans(data, offsets)
            line_row = np.repeat(np.arange(n), np.diff(first))
            row, _, _, h, line = line_keys(data, offsets, min_chars)
            kept = np.ones(len(starts), dtype=bool)
            kept[line[np.isin(h ^ ta.mix((row + lo).astype(np.uint64)), gone)]] = False
            # A line feed stays after a kept line if another kept line follows in its row.
            kept_before = np.concatenate([[0], np.cumsum(kept)])
            follows = kept_before[first[1:]][line_row] > kept_before[1:]
            edges = np.zeros(len(data) + 1, dtype=np.int32)
            np.add.at(edges, starts[~kept], 1)
            np.add.at(edges, ends[~kept], -1)
            stays = np.cumsum(edges[:-1]) == 0
            fed = np.ones(len(starts), dtype=bool)
            fed[first[1:] - 1] = False
            stays[ends[fed]] = (kept & follows)[fed]
            at = np.concatenate([[0], np.cumsum(stays)])[offsets]
            left = pa.LargeStringArray.from_buffers(n, pa.py_buffer(at.astype(np.int64)), pa.py_buffer(data[stays]))
            out.append(left.cast(pa.string()))
            n_lines.append(np.diff(first))
            n_dropped.append(np.bincount(line_row[~kept], minlength=n))
        return pa.StructArray.from_arrays(
            [
                pa.concat_arrays(out) if out else pa.array([], pa.string()),
                pa.array(np.concatenate([np.zeros(0, np.int64), *n_lines]).astype(np.int64)),
                pa.array(np.concatenate([np.zeros(0, np.int64), *n_dropped]).astype(np.int64)),
            ],
            names=["text", "n_lines", "n_dropped"],
        )

    return drop


def repeated_lines(docs: DataFrame, bits, min_chars: int, min_docs: int) -> DataFrame:
    """(hash, keeper) of every key found in ``min_docs`` documents or more."""
    counted = _suspects(docs, bits, min_chars, with_text=True).groupBy("key", "hash")
    return counted.agg(F.sum("n_docs").alias("n"), F.max("keeper").alias("keeper")).where(F.col("n") >= min_docs).select("hash", "keeper")


def drop_shared_lines(
    docs: DataFrame,
    doc_id: str = "doc_id",
    text: str = "text",
    min_chars: int = 20,
    min_docs: int = 3,
    out: str = "lines",
) -> DataFrame:
    """``docs`` with a struct column ``out``: the ``text`` that stays,
    ``n_lines`` before and ``n_dropped``. A column already called ``out`` is
    replaced."""
    spark = docs.sparkSession
    narrow = docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"))
    bits = spark.sparkContext.broadcast(seen_twice(narrow.select("text"), min_chars))
    shared = scratch_table(repeated_lines(narrow, bits, min_chars, min_docs), "shared-lines")
    found = join_small(_suspects(narrow, bits, min_chars, with_text=False), shared, "hash")
    drops = scratch_table(
        found.where(~F.col("doc_id").eqNullSafe(F.col("keeper"))).groupBy("doc_id").agg(F.collect_set("hash").alias("__gone")),
        "dropped-lines",
    )
    strip: Callable[..., Column] = F.arrow_udf(_drop_lines(min_chars), "struct<text:string,n_lines:bigint,n_dropped:bigint>")
    keyed = docs.withColumn("__id", F.col(doc_id).cast("long"))
    joined = join_small(keyed, drops.withColumnRenamed("doc_id", "__id"), "__id", how="left", size=8 * F.size("__gone"))
    return joined.withColumn(out, strip(F.col(text).cast("string"), F.col("__gone"))).select(
        *[F.col(f"`{c}`") for c in docs.columns if c != out], out
    )
