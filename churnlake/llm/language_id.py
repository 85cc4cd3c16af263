"""The language of a text, from the average of its hashed subword embeddings.

A text's subwords are its windows of two to four letters; a window may start or
end at the edge of a word. Each is hashed into a fixed number of buckets, every
bucket has a small embedding, and a linear softmax over the average embedding
gives the languages' probabilities. Embeddings and softmax are trained together
by stochastic gradient descent in NumPy on a bounded sample of labelled texts.

* :func:`labelled_sample` draws about ``sample_rows`` texts, as many from each
  language as it has. Copies of a text are drawn once.
* Executors draw subwords from all over each sampled text, so what reaches the
  driver has one small, fixed size per text. Training averages changing numbers
  of them, which makes short texts work as well as long ones.
* A fifth of the sample is kept out of training. It is scored as a whole and
  gives the softmax its temperature, and the score under which predictions are
  rejected so that at most ``max_error`` of the accepted ones are wrong.
* To predict, embeddings and softmax fold into one table of a row per bucket.
  Every subword of the whole text is looked up, a bounded piece at a time.

Defined results for odd input: a text that is null or has no letter gets the
language ``und`` with score 0, and so do all texts if nothing was labelled.
Repeated rows get equal results; an empty table gives an empty result. Texts
that differ only in case, digits, signs or white space between words score alike.
"""

from __future__ import annotations

import zlib
from collections.abc import Callable, Iterator
from dataclasses import dataclass
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import BinaryType, BooleanType, DataType, DoubleType, StringType, StructField, StructType

from churnlake.operators.ordering import scratch_table

UNKNOWN = "und"
WIDTHS = (2, 3, 4)
BUCKETS = 1 << 16
#: Subwords drawn from each sampled text, and code points looked up at once.
DRAWS = 512
PIECE = 1 << 14

_STEP = np.uint32(0x9E3779B1)

PREDICTION = StructType([StructField("lang", StringType()), StructField("score", DoubleType()), StructField("accepted", BooleanType())])


@dataclass(frozen=True)
class LanguageModel:
    """``table`` holds every bucket's share of each language's logit, with a
    last row of zeros for windows that are no subword."""

    languages: tuple[str, ...]
    table: np.ndarray
    bias: np.ndarray
    temperature: float = 1.0
    least_score: float = 0.0


@cache
def _letters() -> np.ndarray:
    """For every code point its lower-case form, or 0 if it is no letter."""
    return np.array([ord(c.lower()[0]) if (c := chr(i)).isalpha() else 0 for i in range(0x110000)], dtype=np.uint32)


def subwords(text: str, piece: int = PIECE) -> Iterator[np.ndarray]:
    """Buckets of the windows that start at each place of the text, one row per
    width; ``BUCKETS`` where a window is no subword."""
    longest = max(WIDTHS)
    for at in range(0, len(text) + 1, piece):
        # The text stands between two gaps, so place 0 is the gap before it.
        codes = np.frombuffer(text[max(at - 1, 0) : at + piece + longest - 2].encode("utf-32-le", "surrogatepass"), dtype=np.uint32)
        places = min(piece, len(text) + 1 - at)
        s = np.zeros(places + longest, dtype=np.uint32)
        s[int(at == 0) : int(at == 0) + len(codes)] = _letters()[codes]
        yield _windows(s, places)


def _windows(s: np.ndarray, places: int) -> np.ndarray:
    out = np.empty((len(WIDTHS), places), dtype=np.intp)
    h, inner = s[:places] + np.uint32(1), np.ones(places, dtype=bool)
    for width in range(2, max(WIDTHS) + 1):
        last = s[width - 1 : width - 1 + places]
        if width > 2:
            inner = inner & (s[width - 2 : width - 2 + places] != 0)
        h = (h ^ (h >> np.uint32(15))) * _STEP + last
        if width in WIDTHS:
            valid = inner if width > 2 else (s[:places] | last) != 0
            mixed = (h ^ (h >> np.uint32(13))) * _STEP
            out[WIDTHS.index(width)] = np.where(valid, mixed >> np.uint32(16), BUCKETS)
    return out


def draw_subwords(texts: pa.Array) -> pa.Array:
    """``DRAWS`` subwords from all over each text as 32-bit integers; null for a
    text without any."""
    out = []
    for text in texts.to_pylist():
        found = [b[b < BUCKETS].astype(np.uint16) for b in subwords(text or "")]
        found = np.concatenate(found)
        rng = np.random.default_rng(zlib.crc32((text or "").encode("utf-8", "surrogatepass")))
        out.append(rng.choice(found, DRAWS).astype("<i4").tobytes() if len(found) else None)
    return pa.array(out, pa.binary())


def labelled_sample(docs: DataFrame, text: str, lang: str, sample_rows: int) -> DataFrame:
    """About ``sample_rows`` different labelled texts as (lang, text, held), the
    languages in equal numbers as far as they have them; stored, so that later
    steps don't read the corpus again. ``held`` marks a fifth for calibration."""
    labelled = docs.select(F.col(lang).cast("string").alias("lang"), F.col(text).cast("string").alias("text")).where("lang IS NOT NULL AND text IS NOT NULL")
    counts = docs.where(F.col(lang).isNotNull()).groupBy(F.col(lang).cast("string").alias("lang")).count().collect()  # a row per language
    quota = sample_rows / max(len(counts), 1)
    share = F.create_map(*[F.lit(x) for r in counts for x in (r["lang"], quota / r["count"])]) if counts else F.create_map()
    code = F.xxhash64("lang", "text")
    drawn = labelled.withColumn("code", code).where(F.shiftrightunsigned("code", 32) / F.lit(float(1 << 32)) < F.try_element_at(share, F.col("lang")))
    return scratch_table(drawn.dropDuplicates(["code"]).select("lang", "text", (F.pmod("code", F.lit(5)) == 0).alias("held")), "language-sample")


def fit_embeddings(
    draws: np.ndarray, labels: np.ndarray, languages: int, dim: int = 16, steps: int = 3000, batch: int = 16, rate: float = 1.0, seed: int = 42
) -> tuple[np.ndarray, np.ndarray]:
    """Train on rows of drawn subwords; returns (table, bias) of the model. The
    rate falls linearly to zero. Every batch averages 4 to ``DRAWS`` subwords."""
    rng = np.random.default_rng(seed)
    embedding = rng.uniform(-1 / dim, 1 / dim, (BUCKETS, dim))
    weights, bias = np.zeros((dim, languages)), np.zeros(languages)
    wanted = np.eye(languages)
    for step in range(steps):
        rows = rng.integers(0, len(draws), batch)
        width = int(np.exp(rng.uniform(np.log(4), np.log(draws.shape[1]))))
        first = rng.integers(0, draws.shape[1] - width + 1)
        buckets = draws[rows, first : first + width]
        hidden = embedding[buckets].mean(axis=1)
        error = softmax(hidden @ weights + bias) - wanted[labels[rows]]
        now = rate * (1 - step / steps) / batch
        back = np.repeat(error @ weights.T * now, width, axis=0)
        seen, place = np.unique(buckets.ravel(), return_inverse=True)
        embedding[seen] -= np.stack([np.bincount(place, back[:, d]) for d in range(dim)], axis=1)
        weights -= now * hidden.T @ error
        bias -= now * error.sum(axis=0)
    table = np.zeros((BUCKETS + 1, languages), dtype=np.float32)
    table[:-1] = embedding @ weights
    return table, bias


def softmax(logits: np.ndarray) -> np.ndarray:
    e = np.exp(logits - logits.max(axis=-1, keepdims=True))
    return e / e.sum(axis=-1, keepdims=True)


def text_logits(text: str | None, model: LanguageModel) -> np.ndarray | None:
    """The languages' logits for a whole text; None without a letter."""
    total, n = np.zeros(len(model.languages)), 0
    for buckets in subwords(text or ""):
        n += int(np.count_nonzero(buckets < BUCKETS))
        total += np.ones(buckets.size, np.float32) @ model.table.take(buckets.ravel(), axis=0, mode="clip")
    return total / n + model.bias if n else None


def calibrate(logits: np.ndarray, labels: np.ndarray, max_error: float) -> tuple[float, float]:
    """The temperature that makes held-out texts most likely, and the least
    score at which no more than ``max_error`` of the accepted are wrong. The
    labels are trusted a little less than wholly, so that a sample without any
    error doesn't give boundless confidence."""
    if not len(labels):
        return 1.0, 0.0
    languages = logits.shape[1]
    trust = (len(labels) + 1) / (len(labels) + languages)
    wanted = np.full(logits.shape, (1 - trust) / max(languages - 1, 1))
    wanted[np.arange(len(labels)), labels] = trust
    grid = np.geomspace(0.02, 20, 120)
    temperature = float(min(grid, key=lambda t: -(wanted * np.log(softmax(logits / t) + 1e-300)).sum()))
    p = softmax(logits / temperature)
    order = np.argsort(-p.max(axis=1), kind="stable")
    wrong = np.cumsum(p.argmax(axis=1)[order] != labels[order])
    within = np.flatnonzero(wrong <= max_error * np.arange(1, len(order) + 1))
    if not len(within):
        return temperature, 1.0
    return temperature, 0.0 if within[-1] == len(order) - 1 else float(p.max(axis=1)[order[within[-1]]])


def train_language_model(
    docs: DataFrame, text: str = "text", lang: str = "lang", sample_rows: int = 8000, max_error: float = 0.01
) -> LanguageModel:
    """Learn the languages in ``lang`` from about ``sample_rows`` of the texts."""
    sample = labelled_sample(docs, text, lang, sample_rows)
    draw = F.arrow_udf(draw_subwords, BinaryType())
    rows = sample.where("NOT held").select("lang", draw("text").alias("draws")).where("draws IS NOT NULL").orderBy("draws", "lang").toArrow()
    languages = tuple(sorted(set(rows["lang"].to_pylist())))
    if not languages:
        return LanguageModel((), np.zeros((BUCKETS + 1, 0), np.float32), np.zeros(0))
    at = {name: i for i, name in enumerate(languages)}
    draws = np.frombuffer(b"".join(rows["draws"].to_pylist()), dtype="<i4").reshape(-1, DRAWS)
    table, bias = fit_embeddings(draws, np.array([at[x] for x in rows["lang"].to_pylist()]), len(languages))
    model = LanguageModel(languages, table, bias)
    held = sample.where("held").where(F.col("lang").isin(*languages))
    logits = held.select("lang", _apply(model, _logit_bytes, BinaryType())("text").alias("z")).where("z IS NOT NULL").toArrow()
    z = np.frombuffer(b"".join(logits["z"].to_pylist()), dtype="<f8").reshape(-1, len(languages))
    return LanguageModel(languages, table, bias, *calibrate(z, np.array([at[x] for x in logits["lang"].to_pylist()], dtype=int), max_error))


def _apply(model: LanguageModel, work: Callable[[pa.Array, LanguageModel], pa.Array], result: DataType) -> Callable[[Column], Column]:
    """``work(texts, model)`` as a column function. Each executor gets the model
    once; its size is the number of buckets times that of languages."""
    shared = SparkSession.active().sparkContext.broadcast(model)

    def run(texts: pa.Array) -> pa.Array:
        return work(texts, shared.value)

    return F.arrow_udf(run, result)


def _logit_bytes(texts: pa.Array, model: LanguageModel) -> pa.Array:
    found = (text_logits(t.as_py(), model) for t in texts)
    return pa.array([None if z is None else z.astype("<f8").tobytes() for z in found], pa.binary())


def _predictions(texts: pa.Array, model: LanguageModel) -> pa.Array:
    out = []
    for text in texts:
        logits = text_logits(text.as_py(), model) if model.languages else None
        if logits is None:
            out.append((UNKNOWN, 0.0, False))
            continue
        p = softmax(logits / model.temperature)
        best = int(p.argmax())
        out.append((model.languages[best], float(p[best]), bool(p[best] >= model.least_score)))
    lang, score, accepted = zip(*out) if out else ((), (), ())
    return pa.StructArray.from_arrays(
        [pa.array(lang, pa.string()), pa.array(score, pa.float64()), pa.array(accepted, pa.bool_())], names=PREDICTION.names
    )


def identify_languages(docs: DataFrame, model: LanguageModel, text: str = "text", out: str = "language") -> DataFrame:
    """``docs`` with a struct column ``out``: the likeliest ``lang``, its
    ``score`` (a calibrated probability), and whether it is ``accepted``. A
    column already called ``out`` is replaced."""
    return docs.withColumn(out, _apply(model, _predictions, PREDICTION)(F.col(text).cast("string")))
