"""Language identification on texts made up from the letters of four languages."""

from __future__ import annotations

import random

import numpy as np
import pytest
from pyspark.sql import functions as F

from churnlake.llm import language_id
from churnlake.llm.language_id import BUCKETS, calibrate, identify_languages, softmax, subwords, text_logits, train_language_model

# Invented syllables for each made-up language.
SYLLABLES = {
    "aa": ["ka", "to", "mi", "ru"], "bb": ["sch", "en", "ver", "ung"], "cc": ["éa", "oux", "elle", "que"], "dd": ["мо", "ре", "ста", "ни"],
}


def invented(lang: str, words: int, rng: random.Random) -> str:
    return " ".join("".join(rng.choices(SYLLABLES[lang], k=rng.randint(1, 4))) for _ in range(words))


@pytest.fixture(scope="module")
def corpus(spark):
    rng = random.Random(3)
    rows = [(i, invented(lang, rng.randint(1, 60), rng), lang) for i in range(400) for lang in [rng.choice("abcd") * 2]]
    rows += [(900, None, "aa"), (901, "", "bb"), (902, "12 34 ?!", "cc"), (903, rows[0][1], None)] + [rows[1]] * 50
    return spark.createDataFrame(rows, "doc_id bigint, text string, lang string").withColumn("score", F.lit(9)).repartition(3)


def by_hand(text: str) -> list[str]:
    """Windows of two to four letters, where a gap may stand at either end."""
    s = "\0" + "".join(c.lower() if c.isalpha() else "\0" for c in text) + "\0"
    windows = (s[i : i + w] for w in (2, 3, 4) for i in range(len(s) - w + 1))
    return [w for w in windows if "\0" not in w[1:-1] and w.strip("\0")]


@pytest.mark.parametrize("text", ["", "a", "Ab c", "x1y  zz", "naïve Ünder", "one two three four five", "!?"])
@pytest.mark.parametrize("piece", [1, 2, 3, 7, 1 << 14])
def test_subwords_are_all_windows_of_the_text(text, piece):
    found = np.concatenate([b.ravel() for b in subwords(text, piece)])
    whole = np.concatenate([b.ravel() for b in subwords(text)])
    assert sorted(found[found < BUCKETS]) == sorted(whole[whole < BUCKETS])
    assert np.count_nonzero(found < BUCKETS) == len(by_hand(text))


def test_held_out_texts_and_odd_ones(spark, corpus):
    model = train_language_model(corpus)
    assert model.languages == ("aa", "bb", "cc", "dd")
    rng = random.Random(8)
    fresh = [(i, invented(lang, 1 + i % 20, rng), lang) for i, lang in enumerate(["aa", "bb", "cc", "dd"] * 50)]
    fresh_docs = spark.createDataFrame(fresh, "doc_id bigint, text string, truth string")
    got = identify_languages(fresh_docs, model).collect()
    assert np.mean([r["language"]["lang"] == r["truth"] for r in got]) > 0.97
    assert all(0 <= r["language"]["score"] <= 1 for r in got)

    named = identify_languages(corpus, model, out="score")
    assert named.columns == corpus.columns
    rows = named.collect()
    assert len(rows) == corpus.count()
    unknown = {r["doc_id"] for r in rows if r["score"]["lang"] == "und"}
    assert unknown == {900, 901, 902}
    assert len({tuple(r["score"]) for r in rows if r["doc_id"] == 1}) == 1


def test_without_labels_or_rows(corpus):
    model = train_language_model(corpus.where("lang IS NULL"))
    assert {r[0] for r in identify_languages(corpus, model).select("language.lang").collect()} == {"und"}
    assert identify_languages(corpus.where("false"), train_language_model(corpus.where("false"))).count() == 0


def test_very_long_text_scores_like_its_parts():
    rng = np.random.default_rng(0)
    table = np.vstack([rng.normal(size=(BUCKETS, 2)), np.zeros((1, 2))]).astype(np.float32)
    model = language_id.LanguageModel(("a", "b"), table, np.zeros(2))
    once, often = text_logits("some words here ", model), text_logits("some words here " * 20_000, model)
    assert np.allclose(once, often, atol=1e-3)


def test_calibration_rejects_what_is_often_wrong():
    rng = np.random.default_rng(5)
    labels = rng.integers(0, 2, 4000)
    strength = rng.exponential(2.0, 4000)
    right = rng.random(4000) < 1 / (1 + np.exp(-strength))  # true at the odds that the logits claim, once halved
    logits = np.zeros((4000, 2))
    logits[np.arange(4000), np.where(right, labels, 1 - labels)] = 2 * strength
    temperature, least = calibrate(logits, labels, max_error=0.05)
    assert 1.7 < temperature < 2.4
    p = softmax(logits / temperature)
    accepted = p.max(axis=1) >= least
    assert 0 < accepted.mean() < 1
    assert (p.argmax(axis=1) != labels)[accepted].mean() <= 0.05
