"""The corpus pipeline on a few documents made up for the test."""

from __future__ import annotations

import random

import corpus_pipeline


def test_each_stage_works_on_what_the_one_before_kept(spark, tmp_path):
    rng = random.Random(4)
    words = [f"w{i}" for i in range(3000)]
    fresh = lambda n: " ".join(rng.choices(words, k=n))
    shared = "This long line stands at the end of many documents."
    near = fresh(300)
    rows = [(i, f"{fresh(100)}\n{shared}", "en", "a", 7) for i in range(10)]
    rows += [(20 + i, near.replace(" w1", " W1") + f" tail{i}", "en", "b", 7) for i in range(3)]
    rows += [(30, "too short", "en", "a", 9), (31, None, None, None, None), (32, "again " * 80, "en", "a", 480)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string, source string, n_chars bigint")
    docs.write.parquet(str(tmp_path / "documents.parquet"))

    kept = docs
    left = {}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, kept, str(tmp_path))
        assert kept.schema.fieldNames() == docs.schema.fieldNames(), name
        left[name] = {r["doc_id"]: r for r in kept.collect()}
    assert set(left["quality_rules"]) == {*range(10), 20, 21, 22}
    lines = left["line_dedup"]
    assert [i for i, r in lines.items() if shared in r["text"]] == [9]
    assert all(r["n_chars"] == len(r["text"]) for r in lines.values())
    assert set(left["ngram_jaccard"]) == {*range(10), 20}
    pieces = corpus_pipeline.run(spark, str(tmp_path))
    assert {r["doc_id"] for r in pieces.collect()} == {*range(10), 20}
