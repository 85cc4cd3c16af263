"""Byte-level BPE encoding and decoding of whole text columns.

Texts are split into pre-tokens on their code points. Distinct pre-tokens of a
slice are then looked up in two tiers: a minimal perfect hash over the
vocabulary resolves those that are a token already; the others are merged pair
by pair with a heap over their linked bytes, and remembered. Pre-tokens are
compared by 64-bit hashes.

Defined results for odd input: null text encodes like empty text, to no ids;
null ids decode to no bytes; texts of any length are encoded whole.
"""

from __future__ import annotations

import base64
import heapq
import os
from array import array
from collections.abc import Callable
from functools import cache

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import Column, SparkSession
from pyspark.sql import functions as F

from churnlake.llm import text_arrays as ta

LETTER, NUMBER, SPACE = 1, 2, 3
#: Letters that form a token of their own with an apostrophe before them.
CONTRACTIONS = ("s", "t", "re", "ve", "m", "ll", "d")
#: Merged pre-tokens that are remembered; once there are as many new ones, those
#: not met since the last time are forgotten.
REMEMBERED = 400_000
#: Text bytes that are encoded at once: a pre-token is looked up once for all of them.
SLICE_BYTES = 1 << 20


@cache
def character_classes() -> np.ndarray:
    """Class of every code point: letter, number, white space or 0."""
    points = [*range(0xD800), *range(0xE000, 0x110000)]
    text, classes = "".join(map(chr, points)), np.zeros(0x110000, dtype=np.uint8)
    for kind, pattern in ((LETTER, r"\p{L}+"), (NUMBER, r"\p{N}+"), (SPACE, r"\s+")):
        for m in regex.finditer(pattern, text):
            classes[points[m.start()] : points[m.end() - 1] + 1] = kind
    classes[0xD800:0xE000] = 0
    return classes


def pre_tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Byte position where each pre-token starts, and each row's first one."""
    at = np.flatnonzero((data & 0xC0) != 0x80)
    point = np.frombuffer(data.tobytes().decode().encode("utf-32-le"), dtype=np.uint32)
    n = len(point)
    if not n:
        return np.zeros(0, np.int64), np.zeros(len(offsets), np.int64)
    kind = character_classes()[point]
    edge = np.zeros(n + 1, dtype=bool)
    edge[np.searchsorted(at, offsets)] = True
    begins = edge[:-1].copy()
    begins[1:] |= kind[1:] != kind[:-1]
    run = np.flatnonzero(begins)
    run_end = np.append(run[1:], n)
    # The last white space before a word is split off, and joins it if it is a space.
    blank = run_end[(kind[run] == SPACE) & ~edge[run_end]]
    begins[blank - 1] = True
    begins[blank[point[blank - 1] == 0x20]] = False
    quote = (point[run] == 0x27) & (run_end - run == 1) & begins[run] & ~edge[run_end]
    for i in np.flatnonzero(quote):
        start, end = int(run_end[i]), int(run_end[i + 1])
        letters = "".join(map(chr, point[start : min(start + 2, end)]))
        for c in CONTRACTIONS:
            if letters.startswith(c):
                begins[start] = False
                if start + len(c) < end:
                    begins[start + len(c)] = True
    first = np.flatnonzero(begins)
    return at[first], np.searchsorted(at[first], offsets)


class PerfectHash:
    """Minimal perfect hash over 64-bit keys: buckets of keys are displaced,
    largest first, until every key has a slot of its own; buckets of one key
    name their slot."""

    def __init__(self, keys: np.ndarray):
        n = len(keys)
        self.buckets = max(n // 4, 1)
        bucket = (keys % np.uint64(self.buckets)).astype(np.int64)
        self.moves = np.zeros(self.buckets, dtype=np.int64)
        slots, free = np.full(n, -1), np.ones(n, dtype=bool)
        order = np.argsort(bucket, kind="stable")
        ends = np.cumsum(np.bincount(bucket, minlength=self.buckets))
        sizes = np.diff(ends, prepend=0)
        singles = []
        for b in np.argsort(-sizes, kind="stable"):
            members = order[ends[b] - sizes[b] : ends[b]]
            if len(members) < 2:
                singles += [(b, m) for m in members]
                continue
            tries = np.arange(32, dtype=np.uint64)[:, None]
            while True:
                to = np.sort(self._slot(keys[members], tries, n), axis=1)
                good = np.flatnonzero(free[to].all(axis=1) & (to[:, 1:] != to[:, :-1]).all(axis=1))
                if len(good):
                    break
                tries = tries + np.uint64(len(tries))
            move = tries[good[0], 0]
            to = self._slot(keys[members], tries[good[0]], n)
            self.moves[b], slots[members], free[to] = move, to, False
        for (b, m), to in zip(singles, np.flatnonzero(free)):
            self.moves[b], slots[m] = -1 - to, to
        self.keys = np.empty_like(keys)
        self.keys[slots] = keys
        self.entry = np.empty(n, dtype=np.int64)
        self.entry[slots] = np.arange(n)

    @staticmethod
    def _slot(keys: np.ndarray, move: np.ndarray, n: int) -> np.ndarray:
        return (ta.mix(keys + move * np.uint64(0x9E3779B97F4A7C15)) % np.uint64(n)).astype(np.int64)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Index of each key among those given at first, or -1."""
        move = self.moves[(keys % np.uint64(self.buckets)).astype(np.int64)]
        slot = np.where(move < 0, -1 - move, self._slot(keys, np.maximum(move, 0).astype(np.uint64), len(self.keys)))
        return np.where(self.keys[slot] == keys, self.entry[slot], -1)


def pair_ranks(ranks: dict[bytes, int]) -> list[int | None]:
    """The rank of every pair of bytes, first byte times 256 plus second."""
    return [ranks.get(bytes(divmod(i, 256))) for i in range(1 << 16)]


def merge_bytes(piece: bytes, ranks: dict[bytes, int], pairs: list[int | None]) -> list[int]:
    """Ids of one pre-token: always merge the adjacent pair of lowest rank,
    the leftmost first. ``end[i]`` is where the symbol that starts at i ends,
    ``begin[j]`` where the one that ends at j starts. A heap entry holds rank,
    start and end of a pair in one integer."""
    n = len(piece)
    width = n.bit_length()
    mask = (1 << width) - 1
    find, push, pop = ranks.get, heapq.heappush, heapq.heappop
    end, begin = list(range(1, n + 1)) + [0], list(range(-1, n))
    heap = [
        ((rank << width | i) << width) | i + 2
        for i, (a, b) in enumerate(zip(piece, piece[1:]))
        if (rank := pairs[a << 8 | b]) is not None
    ]
    heapq.heapify(heap)
    while heap:
        entry = pop(heap)
        stop = entry & mask
        i = entry >> width & mask
        middle = end[i]
        if not middle or middle >= stop or end[middle] != stop:
            continue  # one of the two was merged with another since
        end[i], end[middle], begin[stop] = stop, 0, i
        if stop < n and (rank := find(piece[i : end[stop]])) is not None:
            push(heap, ((rank << width | i) << width) | end[stop])
        if i and (rank := find(piece[begin[i] : stop])) is not None:
            push(heap, ((rank << width | begin[i]) << width) | stop)
    out, i = [], 0
    while i < n:
        stop = end[i]
        out.append(ranks[piece[i:stop]])
        i = stop
    return out


class Vocabulary:
    """Encoder and decoder for the text of a rank file (base64 token, rank)."""

    def __init__(self, rank_file: bytes):
        pairs = [line.split() for line in rank_file.splitlines() if line]
        self.ranks = {base64.b64decode(token): int(rank) for token, rank in pairs}
        tokens = list(self.ranks)
        self.ids = np.fromiter(self.ranks.values(), dtype=np.int64)
        ends = np.cumsum([len(t) for t in tokens])
        data = np.frombuffer(b"".join(tokens), dtype=np.uint8)
        self.whole = PerfectHash(ta.SpanHasher(data, fold_case=False)(ends - [len(t) for t in tokens], ends))
        by_id = sorted(self.ranks, key=self.ranks.__getitem__)
        self.token_ends = np.zeros(int(self.ids.max()) + 2, dtype=np.int64)
        self.token_ends[1 + np.array([self.ranks[t] for t in by_id])] = [len(t) for t in by_id]
        self.token_ends = np.cumsum(self.token_ends)
        self.token_bytes = np.frombuffer(b"".join(by_id), dtype=np.uint8)
        self.pairs = pair_ranks(self.ranks)
        self.merged: dict[int, bytes] = {}
        self.merged_before: dict[int, bytes] = {}

    def _merged(self, keys: list[int], spans: zip, raw: bytes) -> list[bytes]:
        """Ids of pre-tokens that are no tokens, remembered by key, as 32-bit integers."""
        if len(self.merged) > REMEMBERED:
            self.merged, self.merged_before = {}, self.merged
        out, seen, before, ranks, pairs = [], self.merged, self.merged_before, self.ranks, self.pairs
        for key, (start, end) in zip(keys, spans):
            ids = seen.get(key)
            if ids is None:
                ids = before.get(key)
                if ids is None:
                    ids = array("I", merge_bytes(raw[start:end], ranks, pairs)).tobytes()
                seen[key] = ids
            out.append(ids)
        return out

    def encode(self, texts: pa.Array) -> pa.Array:
        """Each text's ids as little-endian unsigned 32-bit integers."""
        out = [pa.array([], pa.binary())]
        for _, _, data, offsets in ta.text_slices(texts, SLICE_BYTES):
            starts, first = pre_tokens(data, offsets)
            ends = np.append(starts[1:], len(data))[: len(starts)]
            keys, index, which = np.unique(
                ta.SpanHasher(data, fold_case=False)(starts, ends), return_index=True, return_inverse=True
            )
            entry = self.whole(keys)
            missing = np.flatnonzero(entry < 0)
            spans = zip(starts[index[missing]].tolist(), ends[index[missing]].tolist())
            pieces = self._merged(keys[missing].tolist(), spans, data.tobytes())
            sizes = np.ones(len(keys), dtype=np.int64)
            sizes[missing] = [len(p) // 4 for p in pieces]
            at = np.concatenate([[0], np.cumsum(sizes)])
            ids = np.empty(at[-1], dtype=np.uint32)
            ids[at[:-1]] = self.ids[np.maximum(entry, 0)]
            ids[_ranges(at[missing], sizes[missing])] = np.frombuffer(b"".join(pieces), dtype=np.uint32)
            n = sizes[which]
            token_at = np.concatenate([[0], np.cumsum(n)])
            out.append(_binary(ids[_ranges(at[which], n)], token_at[first] * 4))
        return pa.concat_arrays(out)

    def decode(self, ids: pa.Array) -> pa.Array:
        """The bytes that each row's ids stand for."""
        ids = ids.fill_null(b"").cast(pa.large_binary())
        at = np.frombuffer(ids.buffers()[1], dtype=np.int64)[ids.offset : ids.offset + len(ids) + 1]
        out = [pa.array([], pa.binary())]
        for lo, hi in ta.row_slices(at):
            token = np.frombuffer(ids.buffers()[2], dtype=np.uint32, count=(at[hi] - at[lo]) // 4, offset=at[lo]) if at[hi] > at[lo] else np.zeros(0, np.uint32)
            n = self.token_ends[token + 1] - self.token_ends[token]
            byte_at = np.concatenate([[0], np.cumsum(n)])
            out.append(_binary(self.token_bytes[_ranges(self.token_ends[token], n)], byte_at[(at[lo : hi + 1] - at[lo]) // 4]))
        return pa.concat_arrays(out)


def _ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """start, start + 1, ... for every range, one after another."""
    before = np.cumsum(sizes) - sizes
    return np.repeat(starts - before, sizes) + np.arange(int(sizes.sum()))


def _binary(values: np.ndarray, offsets: np.ndarray) -> pa.Array:
    data = pa.py_buffer(np.ascontiguousarray(values))
    whole = pa.Array.from_buffers(pa.large_binary(), len(offsets) - 1, [None, pa.py_buffer(offsets.astype(np.int64)), data])
    return whole.cast(pa.binary())


def byte_pair_codec(spark: SparkSession, rank_path: str) -> tuple[Callable[..., Column], Callable[..., Column]]:
    """(encode, decode) column functions for a rank file, which the session's
    own process reads once: text to ids as binary, and such ids to bytes."""
    with open(rank_path, "rb") as f:
        vocabulary = spark.sparkContext.broadcast(Vocabulary(f.read()))
    return (
        F.arrow_udf(lambda texts: vocabulary.value.encode(texts), "binary"),
        F.arrow_udf(lambda ids: vocabulary.value.decode(ids), "binary"),
    )


def rank_path(folder: str | None = None) -> str:
    """The byte-level rank file in ``folder``, by default ``$TOKENIZER_DIR``."""
    return os.path.join(folder or os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken")
