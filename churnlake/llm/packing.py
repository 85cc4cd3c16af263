"""Packing token sequences into windows of one length.

Every task tokenises its documents and packs them as they come, in blocks of
bounded size, so no rows are shuffled. Full windows are cut off long documents
first. What is left of each document in a block is dealt to windows by
Karmarkar-Karp multiway differencing: partial partitions with the largest
imbalance are merged so that the fullest window of one meets the emptiest of
the other. If a window passes the capacity, the block gets more windows. Only
where whole remainders leave more than ``max_padding`` of a block empty are
they cut into smaller pieces and dealt again.

Defined results for odd input: null text is an empty document and gives only
its end token; repeated rows are packed each; an empty table gives no pieces.
"""

from __future__ import annotations

import heapq
import json
import os
from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
import tiktoken
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, LongType, StructField, StructType

BLOCK_DOCS = 2048
#: The public split pattern of the byte-level vocabulary.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""


def byte_symbols() -> dict[str, int]:
    """The printable character that stands for each byte in a byte-level
    vocabulary file: the byte's own where printable, else one from U+0100 on."""
    own = [*range(0x21, 0x7F), *range(0xA1, 0xAD), *range(0xAE, 0x100)]
    rest = [b for b in range(256) if b not in own]
    return {chr(b): b for b in own} | {chr(256 + k): b for k, b in enumerate(rest)}


@cache
def encoder(vocabulary: str) -> tiktoken.Encoding:
    """Encoder for the JSON text of a byte-level BPE file; strings of special
    tokens are ordinary text."""
    spec = json.loads(vocabulary)
    special = {t["content"] for t in spec["added_tokens"]}
    to_byte = byte_symbols()
    ranks = {bytes(map(to_byte.__getitem__, t)): i for t, i in spec["model"]["vocab"].items() if t not in special}
    return tiktoken.Encoding("packing", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})


def difference(sizes: np.ndarray, k: int) -> np.ndarray:
    """Deal items to ``k`` windows with near-equal sums; the window of each item."""
    link = np.arange(len(sizes))  # items in one window form a tree
    heap = [(-int(s), i, np.array([s]), np.array([i])) for i, s in enumerate(sizes)]
    heapq.heapify(heap)
    while len(heap) > 1:
        _, tie, a, a_item = heapq.heappop(heap)
        _, _, b, b_item = heapq.heappop(heap)
        if len(a) < len(b):
            a, a_item, b, b_item = b, b_item, a, a_item
        free = k - len(a)
        if len(b) > free:  # the largest of b go to empty windows, the others onto the smallest of a
            over = len(b) - free
            onto = slice(len(a) - over, len(a))
            link[b_item[free:]] = a_item[onto][::-1]
            a = a.copy()
            a[onto] += b[free:][::-1]
            b, b_item = b[:free], b_item[:free]
        sums, items = np.concatenate([a, b]), np.concatenate([a_item, b_item])
        order = np.argsort(-sums, kind="stable")
        sums, items = sums[order], items[order]
        heapq.heappush(heap, (-int(sums[0] - (sums[-1] if len(sums) == k else 0)), tie, sums, items))
    while (link != link[link]).any():
        link = link[link]
    return np.unique(link, return_inverse=True)[1]


def deal(sizes: np.ndarray, capacity: int) -> tuple[np.ndarray, int]:
    """Window of each item, with as few windows as differencing can fill."""
    k = max(1, -(-int(sizes.sum()) // capacity))
    while True:
        window = difference(sizes, k) if k < len(sizes) else np.arange(len(sizes))
        if np.bincount(window, weights=sizes).max() <= capacity:
            return window, int(window.max()) + 1
        k += max(1, k // 100)


def cut(lengths: np.ndarray, piece: int) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """(item, start, length) of pieces no longer than ``piece``."""
    parts = -(-lengths // piece)
    item = np.repeat(np.arange(len(lengths)), parts)
    start = (np.arange(len(item)) - np.repeat(np.cumsum(parts) - parts, parts)) * piece
    return item, start, np.minimum(lengths[item] - start, piece)


def pack_block(lengths: np.ndarray, capacity: int, max_padding: float) -> tuple[np.ndarray, ...]:
    """(item, start, length, window) for items shorter than ``capacity``."""
    piece, best = capacity, None
    while piece >= 32:
        item, start, length = cut(lengths, piece)
        window, k = deal(length, capacity)
        if best is None or k < best[0]:
            best = (k, item, start, length, window)
        if best[0] * capacity * (1 - max_padding) <= lengths.sum() + capacity:
            break
        piece //= 2
    return best[1:]


class _Packer:
    """Packs one task's documents; numbers its sequences from ``first_id``."""

    def __init__(self, capacity: int, max_padding: float, first_id: int):
        self.capacity, self.max_padding, self.next_id = capacity, max_padding, first_id
        self.rest: list[tuple] = []
        self.rows: list[tuple] = []

    def add(self, doc_id: int | None, ids: np.ndarray) -> None:
        whole = len(ids) // self.capacity * self.capacity
        for start in range(0, whole, self.capacity):
            self._put(doc_id, ids, start, start + self.capacity, self.next_id, 0)
            self.next_id += 1
        if whole < len(ids):
            self.rest.append((doc_id, ids[whole:].copy(), whole, len(ids)))
        if len(self.rest) >= BLOCK_DOCS:
            self.close()

    def _put(self, doc_id, ids, start, end, sequence, offset, before=0, total=None) -> None:
        total = len(ids) if total is None else total
        self.rows.append((doc_id, before + start, end - start, total, sequence, offset, ids[start:end].tobytes()))

    def close(self) -> None:
        if not self.rest:
            return
        lengths = np.array([len(r[1]) for r in self.rest])
        item, start, length, window = pack_block(lengths, self.capacity, self.max_padding)
        filled = [0] * (int(window.max()) + 1)
        for i, s, n, w in zip(item.tolist(), start.tolist(), length.tolist(), window.tolist()):
            doc_id, ids, before, total = self.rest[i]
            self._put(doc_id, ids, s, s + n, self.next_id + w, filled[w], before, total)
            filled[w] += n
        self.next_id += len(filled)
        self.rest = []


PIECES = StructType(
    [StructField(c, LongType()) for c in ("doc_id", "start", "length", "doc_tokens", "sequence_id", "offset")]
    + [StructField("ids", BinaryType())]
)


def pack_documents(
    docs: DataFrame,
    tokenizer_file: str,
    doc_id: str = "doc_id",
    text: str = "text",
    capacity: int = 1024,
    end_id: int = 0,
    max_padding: float = 0.02,
) -> DataFrame:
    """One row per piece: where it lies in its document and in its sequence,
    and its token ids as little-endian unsigned 32-bit integers.

    ``tokenizer_file`` is a byte-level BPE vocabulary in JSON, read once on the
    driver. ``end_id`` ends every document."""
    with open(tokenizer_file, encoding="utf-8") as f:
        vocabulary = docs.sparkSession.sparkContext.broadcast(f.read())

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        encode = encoder(vocabulary.value).encode_to_numpy
        packer = _Packer(capacity, max_padding, TaskContext.get().partitionId() << 33)
        end = np.array([end_id], dtype=np.uint32)

        def take() -> pa.RecordBatch:
            columns = list(zip(*packer.rows)) or [()] * len(PIECES)
            packer.rows = []
            kinds = [pa.int64()] * 6 + [pa.binary()]
            return pa.RecordBatch.from_arrays([pa.array(c, k) for c, k in zip(columns, kinds)], PIECES.names)

        for batch in batches:
            for key, value in zip(batch.column(0).to_pylist(), batch.column(1)):
                ids = encode(value.as_py() or "", disallowed_special=())
                packer.add(key, np.concatenate([ids.astype(np.uint32), end]))
                if len(packer.rows) >= 4 * BLOCK_DOCS:
                    yield take()
        packer.close()
        yield take()

    return docs.select(F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text")).mapInArrow(
        pack, PIECES
    )


def tokenizer_path(folder: str | None = None) -> str:
    """The byte-level vocabulary in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
