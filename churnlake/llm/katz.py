"""A Katz backoff language model over words, trained and applied as Spark jobs.

A text is its words, with A-Z folded to lower case, and one end token; before
its first word stand end tokens as context. Every word and n-gram of the
training texts is counted, whatever their number. Counts of n-grams are
discounted by Good-Turing. What that frees goes to unseen successors through
one backoff weight per context, set so that every context's distribution sums
to one. Scoring recurses per token: the longest n-gram if it was seen, else the
backoff weight times the probability by a shorter context, down to the word's
own add-one probability, in which all words never seen share one count.

N-grams are keyed by hashes of all their words, and travel in packed blocks (see
:mod:`churnlake.llm.blocks`). Only the counts of the most frequent words are
broadcast, to spare most tokens a join in the base score; the other words are
joined, with the same result.

There are about as many different n-grams as words in the texts, each several
times as large as a word. So, once it is known how many n-grams occur how often,
the model is built and met by the texts in slices, dealt by the last word but one.
An n-gram's context, what it backs off to, and the n-grams that share its context
are all in its slice. Texts are read again for every slice; its tables and shuffle
files go before the next.

Defined results for odd input: null text has only its end token; repeated rows
are scored and, in training, counted each; with an empty training set every
token is a word never seen, which then has probability one.
"""

from __future__ import annotations

from contextlib import ExitStack
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.llm import blocks
from churnlake.llm import text_arrays as ta
from churnlake.operators.ordering import passing_table, scratch_table
from churnlake.session import session_conf

#: Most words whose counts are broadcast.
COMMON_WORDS = 1 << 18
#: Counts above this are not discounted.
DISCOUNTED = 5
#: Slices of the n-grams, a power of two.
SLICES = 4
#: Most training tokens for each slot of n-grams; with few slots, so many are enough for one.
SLOT_TOKENS = 1 << 21
FEW_SLOTS, FEW_TOKENS = 64, 1 << 16

_CLEANUP = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"

_STEP = np.uint64(0x9E3779B97F4A7C15)
_END = np.uint64(0x5851F42D4C957F2D)


@dataclass
class CommonWords:
    """Hashes of the most frequent words, in order, and their counts."""

    hashes: np.ndarray
    counts: np.ndarray

    def count(self, words: np.ndarray) -> np.ndarray:
        """Each word's count; 0 if it is not among them."""
        if not len(self.hashes):
            return np.zeros(len(words), np.int64)
        at = np.minimum(np.searchsorted(self.hashes, words), len(self.hashes) - 1)
        return np.where(self.hashes[at] == words, self.counts[at], 0)


def _words(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    starts, ends, first = ta.word_spans(data, offsets)
    return ta.SpanHasher(data, fold_case=True)(starts, ends), first


def _grams(data: np.ndarray, offsets: np.ndarray, order: int, part: int | None = None) -> tuple[np.ndarray, list[np.ndarray], list[np.ndarray]]:
    """Of every token, end tokens included, or of those in one slice: its row; the
    hashes of the 1 to ``order`` tokens that end with it; and of the 1 to
    ``order - 1`` that end just before it."""
    words, first = _words(data, offsets)
    n = np.diff(first)
    length = n + order
    starts = np.cumsum(length) - length
    tokens = np.full(length.sum(), _END)
    tokens[np.repeat(starts + order - 1 - first[:-1], n) + np.arange(len(words))] = words
    real = np.ones(len(tokens), dtype=bool)
    for k in range(order - 1):
        real[starts + k] = False
    if part is not None:
        real[1:] &= tokens[:-1] & np.uint64(SLICES - 1) == part
    at = np.flatnonzero(real)
    # Hashes of k tokens that end so many tokens back, for each k in turn.
    back = [tokens[at - j] for j in range(order)]
    grams, before = [back[0]], back[1:2]
    for k in range(1, order):
        back = [_joined(back[j + 1], back[j]) for j in range(order - k)]
        grams.append(back[0])
        before += back[1:2]
    return np.repeat(np.arange(len(n)), length)[at], grams, before


def _joined(context: np.ndarray, shorter: np.ndarray) -> np.ndarray:
    """Hash of the n-gram with this context that backs off to ``shorter``."""
    return ta.mix(context * _STEP + shorter)


def count_words(texts: DataFrame) -> DataFrame:
    """(gram, n): every word, by its hash, with its count."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        tokens = [_grams(data, offsets, 1)[1][0] for _, _, data, offsets in ta.text_slices(batch.column(0))]
        gram, n = np.unique(np.concatenate([np.zeros(0, np.uint64), *tokens]), return_counts=True)
        return pa.RecordBatch.from_arrays([pa.array(gram.view(np.int64)), pa.array(n)], ["gram", "n"])

    return texts.mapInArrow(ta.per_batch(count), "gram bigint, n bigint").groupBy("gram").agg(F.sum("n").alias("n"))


def _distinct(texts: DataFrame, order: int, part: int | None, slots: int) -> DataFrame:
    """Blocks of the n-grams of ``order`` tokens, or of those in one slice, each
    with its count, once a task's batch. Whole, they are dealt by themselves, as
    (gram, n); those of a slice by what they back off to, as (shorter, context, n)."""

    def count(batch: pa.RecordBatch) -> pa.RecordBatch:
        found = [(np.zeros(0, np.uint64),) * 3]
        for _, _, data, offsets in ta.text_slices(batch.column(0)):
            _, grams, before = _grams(data, offsets, order, part)
            found.append((grams[-1], grams[-2], before[-1]))
        gram, shorter, context = (np.concatenate(x) for x in zip(*found))
        if part is None:
            gram, n = np.unique(gram, return_counts=True)
            return blocks.deal(gram, slots, {"gram": gram, "n": n})
        at = np.argsort(gram)
        first = blocks.starts(gram[at])
        n, at = np.diff(np.append(first, len(at))), at[first]
        return blocks.deal(shorter[at], slots, {"shorter": shorter[at], "context": context[at], "n": n})

    return texts.mapInArrow(ta.per_batch(count), blocks.schema(*(("gram", "n") if part is None else ("shorter", "context", "n"))))


def counts_of_counts(texts: DataFrame, order: int, slots: int) -> np.ndarray:
    """How many n-grams occur once, twice, up to one time more than is discounted."""

    def count(rows: pa.Table) -> pa.Table:
        gram, n = blocks.entries(rows, "gram"), blocks.entries(rows, "n")
        at = np.argsort(gram)
        n = blocks.sums(n[at], blocks.starts(gram[at]))
        often = np.bincount(n[n <= DISCOUNTED + 1], minlength=DISCOUNTED + 2)
        return pa.table({"n": np.arange(1, DISCOUNTED + 2), "grams": often[1:]})

    out = np.zeros(DISCOUNTED + 1)
    found = _distinct(texts, order, None, slots).groupBy("slot").applyInArrow(count, "n bigint, grams bigint")
    for r in found.groupBy("n").agg(F.sum("grams").alias("grams")).collect():
        out[r["n"] - 1] = r["grams"]
    return out


def _level(n: Column) -> Column:
    return F.floor(F.log2(n) * 16)


def common_words(words: DataFrame) -> tuple[CommonWords, int, int]:
    """The most frequent words, and the numbers of all and of distinct words.
    Words enter by frequency, whole levels at a time, while there is room."""
    levels = words.groupBy(_level(F.col("n")).alias("level")).agg(F.count(F.lit(1)).alias("words"), F.sum("n").alias("n")).collect()
    room, least = COMMON_WORDS, None
    for r in sorted(levels, key=lambda r: -r["level"]):
        room -= r["words"]
        if room < 0:
            break
        least = r["level"]
    known = words.where(F.lit(False) if least is None else _level(F.col("n")) >= least).toArrow()
    hashes = np.asarray(known["gram"]).view(np.uint64)
    order = np.argsort(hashes)
    return CommonWords(hashes[order], np.asarray(known["n"])[order]), sum(r["n"] for r in levels), sum(r["words"] for r in levels)


def discounts(often: np.ndarray) -> np.ndarray:
    """Good-Turing factor for every count up to one above the discounted ones,
    at which it is 1; ``often[r-1]`` n-grams occur r times. Where the counts of
    counts are too few to give a factor between 0 and 1, it is r / (r + 1)."""
    out = np.ones(DISCOUNTED + 2)
    n = np.append(np.nan, np.maximum(often, 0).astype(float))
    with np.errstate(all="ignore"):
        beyond = (DISCOUNTED + 1) * n[DISCOUNTED + 1] / n[1]
        for r in range(1, DISCOUNTED + 1):
            d = ((r + 1) * n[r + 1] / n[r] / r - beyond) / (1 - beyond)
            out[r] = d if 0 < d < 1 else r / (r + 1)
    return out


def weigh_grams(texts: DataFrame, below: DataFrame, order: int, part: int, factor: np.ndarray, slots: int) -> DataFrame:
    """Blocks of one slice's model: (gram, p) with each n-gram's probability after
    its context, and (context, weight) with the log10 weight of what was not seen
    there. ``below`` has the probabilities (gram, p) one order below."""

    def lower(rows: pa.Table) -> list[pa.RecordBatch]:
        """Whole counts of the n-grams, and the probabilities they back off to."""
        shorter, context = (blocks.entries(rows, c, np.uint64) for c in ("shorter", "context"))
        gram = _joined(context, shorter)
        at = np.argsort(gram)
        first = blocks.starts(gram[at])
        n, at = blocks.sums(blocks.entries(rows, "n")[at], first), at[first]
        where, _ = blocks.find(blocks.entries(rows, "gram", np.uint64), shorter[at])
        p = blocks.entries(rows, "p", np.float64)[where] if len(at) else np.zeros(0)
        return [blocks.deal(context[at], slots, {"context": context[at], "gram": gram[at], "n": n, "lower": p})]

    def weigh(rows: pa.Table) -> list[pa.RecordBatch]:
        context, gram = (blocks.entries(rows, c, np.uint64) for c in ("context", "gram"))
        at = np.argsort(context)
        context, gram, n = context[at], gram[at], blocks.entries(rows, "n")[at]
        first = blocks.starts(context)
        kept = n * factor[np.minimum(n, DISCOUNTED + 1)]
        total, left = blocks.sums(n, first), blocks.sums(kept, first)
        # Where nothing was discounted, leave one count for unseen words.
        total = total + (left >= total)
        rest = 1 - blocks.sums(blocks.entries(rows, "lower", np.float64)[at], first)
        weight = np.log10(np.maximum((1 - left / total) / np.maximum(rest, 1e-12), 1e-12))
        p = kept / np.repeat(total, np.diff(np.append(first, len(n))))
        return [
            blocks.deal(gram, slots, {"gram": gram, "p": p}),
            blocks.deal(context[first], slots, {"context": context[first], "weight": weight}),
        ]

    counted = blocks.meet(lower, ["context", "gram", "n", "lower"], _distinct(texts, order, part, slots), below)
    return blocks.meet(weigh, ["gram", "p", "context", "weight"], counted)


def text_grams(docs: DataFrame, order: int, backoff: bool, part: int | None = None, slots: int | None = None) -> DataFrame:
    """The distinct n-grams of every text (row, text), or those of one slice, with
    their counts there, as (row, n, gram<order>), and with ``backoff`` also the shorter ones and the
    contexts that scoring may need. With ``slots`` they are blocks, dealt by n-gram."""
    names = ["row", "n", f"gram{order}"]
    if backoff:
        names += [f"gram{k}" for k in range(1, order)] + [f"context{k}" for k in range(2, order + 1)]

    def split(batch: pa.RecordBatch) -> pa.RecordBatch:
        keys, parts = np.asarray(batch.column(0)), []
        for lo, _, data, offsets in ta.text_slices(batch.column(1)):
            row, grams, before = _grams(data, offsets, order, part)
            at = np.lexsort((grams[-1], row))
            new = np.flatnonzero(np.append(len(at) > 0, (np.diff(row[at]) != 0) | (np.diff(grams[-1][at]) != 0)))
            n, at = np.diff(np.append(new, len(at))), at[new]
            parts.append((keys[row[at] + lo], n, *[h[at] for h in [grams[-1], *([*grams[:-1], *before] if backoff else [])]]))
        columns = dict(zip(names, (np.concatenate(x).view(np.int64) for x in zip(*parts)))) if parts else {c: np.zeros(0, np.int64) for c in names}
        if slots is not None:
            return blocks.deal(columns[f"gram{order}"], slots, columns)
        return pa.RecordBatch.from_arrays([pa.array(c) for c in columns.values()], names)

    return docs.select("row", "text").mapInArrow(ta.per_batch(split), ", ".join(f"{c} bigint" for c in names) if slots is None else blocks.schema(*names))


def try_grams(some: DataFrame, model: DataFrame, order: int, slots: int, unseen: float | None = None) -> DataFrame:
    """Meet n-grams of texts with the model's. Those it has, and all if there is a
    probability for ``unseen`` ones, are scored, as blocks (scored, score) dealt by
    text. The others are dealt by their context, without their own hash."""
    key = f"gram{order}"
    given = [c for c in some.columns if c not in ("slot", key)]

    def score(rows: pa.Table) -> list[pa.RecordBatch]:
        at, seen = blocks.find(blocks.entries(rows, "gram"), blocks.entries(rows, key))
        p = np.full(len(at), np.nan if unseen is None else unseen)
        p[seen] = blocks.entries(rows, "p", np.float64)[at[seen]]
        left = {c: blocks.entries(rows, c, np.float64 if c == "weights" else np.int64) for c in given}
        done = ~np.isnan(p)
        value = np.log10(p[done]) + (left["weights"][done] if "weights" in left else 0)
        out = [_by_text(left["row"][done], left["n"][done] * value, slots)]
        if not done.all():
            out.append(blocks.deal(left[f"context{order}"][~done], slots, {c: v[~done] for c, v in left.items()}))
        return out

    return blocks.meet(score, ["scored", "score", *given], some, model)


def _by_text(row: np.ndarray, score: np.ndarray, slots: int) -> pa.RecordBatch:
    at = np.argsort(row)
    first = blocks.starts(row[at])
    return blocks.deal(row[at][first], slots, {"scored": row[at][first], "score": blocks.sums(score[at], first)})


def back_off(left: DataFrame, model: DataFrame, order: int, slots: int) -> DataFrame:
    """Add the weights of their contexts to n-grams that were not seen, and deal
    them by the n-gram one order below."""
    given = [c for c in left.columns if c not in ("slot", f"context{order}")]
    names = given if "weights" in given else [*given, "weights"]

    def weigh(rows: pa.Table) -> list[pa.RecordBatch]:
        at, seen = blocks.find(blocks.entries(rows, "context"), blocks.entries(rows, f"context{order}"))
        weights = np.zeros(len(at))
        weights[seen] = blocks.entries(rows, "weight", np.float64)[at[seen]]
        if "weights" in given:
            weights += blocks.entries(rows, "weights", np.float64)
        out = {c: blocks.entries(rows, c) for c in given if c != "weights"} | {"weights": weights}
        return [blocks.deal(out[f"gram{order - 1}"], slots, out)]

    return blocks.meet(weigh, names, left, model)


def text_sums(scored: DataFrame) -> DataFrame:
    """(row, score): the sum of every text's scores."""

    def add(rows: pa.Table) -> pa.Table:
        row, score = blocks.entries(rows, "scored"), blocks.entries(rows, "score", np.float64)
        at = np.argsort(row)
        first = blocks.starts(row[at])
        return pa.table({"row": row[at][first], "score": blocks.sums(score[at], first)})

    return scored.select("slot", "scored", "score").where("scored IS NOT NULL").groupBy("slot").applyInArrow(add, "row bigint, score double")


def score_texts(docs: DataFrame, train: Column, doc_id: str = "doc_id", text: str = "text", order: int = 3) -> DataFrame:
    """Train on the rows where ``train`` holds and score every row by n-grams of
    up to ``order`` (two or more) tokens.

    Returns (doc_id, trained, n_tokens, n_known, train_tokens, base_score,
    score): ``n_known`` tokens occur in training; ``base_score`` is the log10
    probability under add-one word counts, ``score`` under this model."""
    with session_conf(docs.sparkSession, _CLEANUP, "true"):
        return _score_texts(docs, train, doc_id, text, order)


def _score_texts(docs: DataFrame, train: Column, doc_id: str, text: str, order: int) -> DataFrame:
    docs = docs.select(
        F.col(doc_id).cast("long").alias("doc_id"), F.col(text).cast("string").alias("text"), F.coalesce(train, F.lit(False)).alias("trained")
    ).withColumn("row", F.xxhash64("doc_id", "text", "trained"))
    texts = docs.where("trained").select("text")
    words = scratch_table(count_words(texts), "grams-1")
    built, total, distinct = common_words(words)
    common = docs.sparkSession.sparkContext.broadcast(built)
    alone = total + distinct + 1
    slots = max(min(total // FEW_TOKENS + 1, FEW_SLOTS), total // SLOT_TOKENS)

    def single_part(batch: pa.RecordBatch) -> pa.RecordBatch:
        gram = np.asarray(batch.column(0))
        return blocks.deal(gram, slots, {"gram": gram, "p": (np.asarray(batch.column(1)) + 1) / alone})

    single = words.mapInArrow(ta.per_batch(single_part), blocks.schema("gram", "p"))
    factors = {k: discounts(counts_of_counts(texts, k, slots)) for k in range(2, order + 1)}

    def base_part(batch: pa.RecordBatch) -> pa.RecordBatch:
        """The base score but for the counts of words that are not common."""
        out = []
        for _, _, data, offsets in ta.text_slices(batch.column(1)):
            row, (tokens,), _ = _grams(data, offsets, 1)
            count, n = common.value.count(tokens), len(offsets) - 1
            length = np.bincount(row, minlength=n)
            base = np.bincount(row, weights=np.log10(count + 1.0), minlength=n) - length * np.log10(alone)
            out.append((length, np.bincount(row, weights=count > 0, minlength=n).astype(np.int64), base))
        length, known, base = (np.concatenate(x) for x in zip(*out))
        columns = [batch.column(3), batch.column(0), batch.column(2), pa.array(np.ones(len(length), np.int64)), pa.array(length), pa.array(known), pa.array(base)]
        return pa.RecordBatch.from_arrays(columns, ["row", "doc_id", "trained", "rows", "n_tokens", "n_known", "base_score"])

    def other_words(batch: pa.RecordBatch) -> pa.RecordBatch:
        rows, hashes = [np.zeros(0, np.int64)], [np.zeros(0, np.uint64)]
        for lo, _, data, offsets in ta.text_slices(batch.column(1)):
            row, (tokens,), _ = _grams(data, offsets, 1)
            at = np.flatnonzero(common.value.count(tokens) == 0)
            rows.append(row[at] + lo)
            hashes.append(tokens[at])
        at = pa.array(np.concatenate(rows))
        return pa.RecordBatch.from_arrays([batch.column(0).take(at), pa.array(np.concatenate(hashes).view(np.int64))], ["row", "gram"])

    schema = "row bigint, doc_id bigint, trained boolean, rows bigint, n_tokens bigint, n_known bigint, base_score double"
    parts = [
        docs.select("doc_id", "text", "trained", "row").mapInArrow(ta.per_batch(base_part), schema),
        docs.select("row", "text").mapInArrow(ta.per_batch(other_words), "row bigint, gram bigint")
        .join(words, "gram")
        .groupBy("row")
        .agg(F.count(F.lit(1)).alias("n_known"), F.sum(F.log10(F.col("n") + 1)).alias("base_score")),
    ]

    def add_scores(scored: DataFrame) -> None:
        parts.append(scratch_table(text_sums(scored), "scores"))

    for part in range(SLICES):
        with ExitStack() as tables:
            grams, contexts, below = {}, {}, single
            for k in range(2, order + 1):
                model = tables.enter_context(passing_table(weigh_grams(texts, below, k, part, factors[k], slots), f"model-{k}"))
                below = grams[k] = model.select("slot", "gram", "p").where("gram IS NOT NULL")
                contexts[k] = model.select("slot", "context", "weight").where("context IS NOT NULL")
            # All n-grams of a training text were seen; only other texts back off.
            add_scores(try_grams(text_grams(docs.where("trained"), order, False, part, slots), below, order, slots))
            left = text_grams(docs.where("NOT trained"), order, True, part, slots)
            for k in range(order, 1, -1):
                tried = tables.enter_context(passing_table(try_grams(left, grams[k], k, slots), f"tried-{k}"))
                add_scores(tried)
                left = back_off(tried.drop("scored", "score").where("row IS NOT NULL"), contexts[k], k, slots)
            add_scores(try_grams(left, single, 1, slots, unseen=1 / alone))

    every = parts[0]
    for part in parts[1:]:
        every = every.unionByName(part, allowMissingColumns=True)
    sums = every.groupBy("row").agg(
        F.max("doc_id").alias("doc_id"),
        F.max("trained").alias("trained"),
        *[F.sum(c).alias(c) for c in ("rows", "n_tokens", "n_known", "base_score", "score")],
    )
    # Equal rows were summed together: give each its part again.
    return sums.select(
        F.explode(F.sequence(F.lit(1).cast("long"), "rows")).alias("copy"), "*"
    ).select(
        "doc_id",
        "trained",
        *[(F.col(c) / F.col("rows")).cast("long").alias(c) for c in ("n_tokens", "n_known")],
        F.lit(int(total)).cast("long").alias("train_tokens"),
        *[(F.col(c) / F.col("rows")).alias(c) for c in ("base_score", "score")],
    )
