"""Quality rules judged per document and per host.

Each document is measured once over its whole text. Rule failures are summed by
host, and each host's failure rate is drawn towards the corpus by a beta prior
fitted to the hosts themselves (method of moments), so a host with few
documents is not condemned by chance. A host whose shrunk rate for any rule
passes ``max_host_rate`` is rejected with all its documents; otherwise a
document stands or falls by the base rules alone.

Defined results for odd input: null text counts as empty (and fails as too
short); documents with a null host form one host of their own; repeated rows
are judged and counted each; an empty table gives an empty result.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import LongType, StructField, StructType

from churnlake.llm import text_arrays as ta
from churnlake.operators.ordering import scratch_table

SYMBOLS = np.frombuffer(b"#*$%&|<>", dtype=np.uint8)
MEASURES = ("n_words", "word_chars", "n_symbols", "n_lines", "n_dup_lines", "n_repeat_words")


def _sums(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum of ``values`` over each row's range of entries."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


def measure_texts(texts: pa.Array) -> pa.Array:
    """Word, symbol, line and repetition counts of each text, as a struct."""
    parts: dict[str, list[np.ndarray]] = {m: [np.zeros(0, np.int64)] for m in MEASURES}
    for _, _, data, offsets in ta.text_slices(texts):
        starts, ends, first = ta.word_spans(data, offsets)
        words = ta.SpanHasher(data, fold_case=False)
        n = len(offsets) - 1
        solid = ~ta.SPACE[data]
        triples, row, at = ta.shingles(words(starts, ends), first, 3)
        again = ta.repeated(triples ^ ta.mix(row.astype(np.uint64)))
        in_repeat = np.zeros(len(starts), dtype=bool)
        for k in range(3):
            in_repeat[at[again] + k] = True
        line_starts, line_ends, first_line = ta.line_spans(data, offsets)
        line_row = np.repeat(np.arange(n), np.diff(first_line))
        has_word = np.searchsorted(starts, line_ends) > np.searchsorted(starts, line_starts)
        keys = words(line_starts, line_ends)[has_word] ^ ta.mix(line_row[has_word].astype(np.uint64))
        distinct = np.zeros(len(keys), dtype=bool)
        distinct[np.unique(keys, return_index=True)[1]] = True
        repeats = np.bincount(line_row[has_word][~distinct], minlength=n)
        for name, values in (
            ("n_words", np.diff(first)),
            ("word_chars", _sums(solid & ((data & 0xC0) != 0x80), offsets)),
            ("n_symbols", _sums(np.isin(data, SYMBOLS), offsets)),
            ("n_lines", np.diff(first_line)),
            ("n_dup_lines", repeats),
            ("n_repeat_words", _sums(in_repeat, first)),
        ):
            parts[name].append(values)
    return pa.StructArray.from_arrays(
        [pa.array(np.concatenate(parts[m]).astype(np.int64)) for m in MEASURES], names=list(MEASURES)
    )


measures = F.arrow_udf(measure_texts, StructType([StructField(m, LongType()) for m in MEASURES]))


def rule_failures(m: Column) -> dict[str, Column]:
    """What each rule rejects. The first two alone reject a document; the
    others only count towards its host."""
    return {
        "short": m["n_words"] < 50,
        "repetitive": 100 * m["n_repeat_words"] > 50 * m["n_words"],
        "symbols": m["n_symbols"] > m["n_words"],
        "duplicate_lines": 100 * m["n_dup_lines"] > 50 * m["n_lines"],
    }


BASE_RULES = ("short", "repetitive")


def host_verdicts(judged: DataFrame, host: str, failures: dict[str, Column], max_host_rate: float) -> DataFrame:
    """One row per host: documents, failures and shrunk failure rate per rule,
    and ``host_rejected``. Only the prior's sums (one row) reach the driver."""
    hosts = scratch_table(
        judged.groupBy(F.col(host).alias("host")).agg(
            F.count(F.lit(1)).alias("n"), *[F.sum(c.cast("long")).alias(r) for r, c in failures.items()]
        ),
        "hosts",
    )
    sums = hosts.agg(
        F.sum("n").alias("n"),
        F.count(F.lit(1)).alias("hosts"),
        *[F.sum(r).alias(r) for r in failures],
        *[F.sum(F.col(r) * F.col(r) / F.col("n")).alias(f"{r}_sq") for r in failures],
    ).first()
    shrunk = {}
    for r in failures:
        a, b = beta_prior(sums["n"] or 0, sums["hosts"], sums[r] or 0, sums[f"{r}_sq"] or 0.0)
        shrunk[f"{r}_rate"] = (F.col(r) + F.lit(a)) / (F.col("n") + F.lit(a + b))
    return hosts.withColumns(shrunk).withColumn(
        "host_rejected", F.greatest(*[F.col(c) for c in shrunk], F.lit(0.0)) > max_host_rate
    )


def beta_prior(n: float, hosts: int, failed: float, failed_sq_per_n: float) -> tuple[float, float]:
    """Beta parameters whose mean is the corpus rate and whose spread is what
    host rates show beyond sampling noise."""
    if not n:
        return 1.0, 1.0
    mean = (failed + 0.5) / (n + 1.0)
    noise = mean * (1 - mean)
    between = (failed_sq_per_n - failed * failed / n - (hosts - 1) * noise) / n
    strength = min(max(noise / between - 1, 1.0), 1e4) if between > 0 else 1e4
    return mean * strength, (1 - mean) * strength


def judge_documents(
    docs: DataFrame, text: str = "text", host: str = "source", max_host_rate: float = 0.5, out: str = "verdict"
) -> DataFrame:
    """``docs`` with a struct column ``out``: the measures, ``base_failed``,
    ``host_rejected`` and ``kept``. A column already called ``out`` is replaced."""
    judged = docs.withColumn(out, measures(F.col(text).cast("string")))
    narrow = docs.select(F.col(host).alias("host"), measures(F.col(text).cast("string")).alias("m"))
    hosts = host_verdicts(narrow, "host", rule_failures(F.col("m")), max_host_rate).select(
        F.col("host").alias("__host"), F.col("host_rejected").alias("__rejected")
    )
    m = F.col(out)
    failed = rule_failures(m)
    base_failed = failed[BASE_RULES[0]] | failed[BASE_RULES[1]]
    return (
        judged.join(hosts, judged[host].eqNullSafe(F.col("__host")), "left")
        .withColumn(
            out,
            F.struct(
                *[m[c].alias(c) for c in MEASURES],
                base_failed.alias("base_failed"),
                F.col("__rejected").alias("host_rejected"),
                (~base_failed & ~F.col("__rejected")).alias("kept"),
            ),
        )
        .select(*[F.col(f"`{c}`") for c in docs.columns if c != out], out)
    )
