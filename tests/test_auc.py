"""Exact and binned AUC against pair counting, including ties and skew."""

from __future__ import annotations

import datetime as dt
import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from churnlake.operators.auc import binned_auc, exact_auc
from churnlake.operators.auc_summary import auc_of_ranges
from churnlake.operators.profiles import segment_errors
from churnlake.plans.evaluation_jobs import store_auc_summaries


def brute_auc(rows):
    pos = [s for s, y in rows if y == 1]
    neg = [s for s, y in rows if y == 0]
    if not pos or not neg:
        return None
    w = sum(1.0 if p > n else 0.5 if p == n else 0.0 for p in pos for n in neg)
    return w / (len(pos) * len(neg))


def test_ties_count_half(spark):
    rows = [(0.1, 0), (0.4, 0), (0.4, 1), (0.8, 1), (0.8, 0), (0.9, 1)]
    df = spark.createDataFrame(rows, "score double, label int")
    r = exact_auc(df, "score", "label").first()
    assert (r["positives"], r["negatives"]) == (3, 3)
    assert abs(r["auc"] - 7 / 9) < 1e-12


def test_single_class_is_null(spark):
    df = spark.createDataFrame([(0.1, 1), (0.2, 1), (None, 0)], "score double, label int")
    r = exact_auc(df, "score", "label").first()
    assert r["auc"] is None and r["negatives"] == 0


@settings(max_examples=8, deadline=None)
@given(st.lists(st.tuples(st.integers(0, 6), st.integers(0, 1)), min_size=2, max_size=60))
def test_exact_equals_pair_counting(spark, rows):
    rows = [(float(s), y) for s, y in rows]
    df = spark.createDataFrame(rows, "score double, label int")
    r = exact_auc(df, "score", "label").first()
    want = brute_auc(rows)
    if want is None:
        assert r is None or r["auc"] is None
    else:
        assert abs(r["auc"] - want) < 1e-12


def test_grouped_and_hot_score(spark):
    rnd = random.Random(7)
    rows = []
    for g in ("a", "b"):
        for _ in range(400):
            # a third of the rows share one score value
            s = 5.0 if rnd.random() < 0.34 else float(rnd.randint(0, 40))
            rows.append((g, s, int(rnd.random() < 0.3 + s / 100)))
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r["g"]: r["auc"] for r in exact_auc(df, "score", "label", ["g"]).collect()}
    for g in ("a", "b"):
        want = brute_auc([(s, y) for gg, s, y in rows if gg == g])
        assert abs(got[g] - want) < 1e-12
    approx = binned_auc(df, "score", "label", bins=200).first()
    want_all = brute_auc([(s, y) for _, s, y in rows])
    assert abs(approx["auc"] - want_all) < 0.01


def test_feature_screening_matches_sql(spark, sf_mid):
    from churnlake.plans import evaluation_jobs
    from tests.oracle import assert_matches_sql

    assert_matches_sql(
        evaluation_jobs.feature_screening_auc(spark, sf_mid), sf_mid, evaluation_jobs.FEATURE_SCREENING_AUC_SQL
    )


def test_validation_auc_matches_sql(spark, sf_mid):
    from churnlake.plans import evaluation_jobs
    from tests.oracle import assert_matches_sql

    assert_matches_sql(evaluation_jobs.validation_auc(spark, sf_mid), sf_mid, evaluation_jobs.VALIDATION_AUC_SQL)


def test_binned_auc_within_bound_on_tables(spark, sf_mid):
    from churnlake.plans import evaluation_jobs
    from tests.oracle import duck_connect

    got = evaluation_jobs.approx_validation_auc(spark, sf_mid).first()
    exact = duck_connect(sf_mid).sql(evaluation_jobs.validation_pairs_sql("longten", by_date=False)).fetchall()[0]
    assert (got["positives"], got["negatives"]) == (exact[1], exact[2])
    assert abs(got["auc"] - exact[3]) < 0.01


def test_groups_without_usable_rows_are_reported(spark):
    rows = [("a", None, 1), ("a", 1.0, None), ("b", 1.0, 0), ("b", 2.0, 1), (None, float("nan"), 0)]
    df = spark.createDataFrame(rows, "g string, score double, label int")
    got = {r["g"]: tuple(r)[1:] for r in exact_auc(df, "score", "label", ["g"]).collect()}
    assert got == {"a": (0, 0, None), "b": (1, 1, 1.0), None: (0, 0, None)}
    assert tuple(exact_auc(df.where("false"), "score", "label").first()) == (0, 0, None)


def test_segment_errors(spark):
    rows = [(1.0, 0, 0.9), (1.0, 0, 0.1), (1.0, 1, 0.2), (None, 1, 0.7)]
    df = spark.createDataFrame(rows, "level double, churn int, probability double")
    got = {r["segment"]: tuple(r)[2:] for r in segment_errors(df, {"ed": "level"}, "churn").collect()}
    assert got[1.0][:2] == (3, 1) and got[1.0][3:] == (0.5, 1.0)
    assert got[None] == (1, 1, 0.7, None, 0.0)


def test_stored_summaries_give_the_auc_of_any_range(spark, tmp_path):
    rng = random.Random(6)
    days = [dt.date(2026, 1, d) for d in range(1, 6)]
    score = {0: lambda: rng.gauss(0, 1), 1: lambda: float(rng.randint(0, 2)), 2: lambda: rng.choice([math.inf, -math.inf, 0.0]), 3: lambda: rng.expovariate(1), 4: lambda: None}
    rows = [(days[d], s if s is None else s + label, label) for d in range(5) for _ in range([6000, 4000, 50, 3, 20][d]) for label in [rng.choice([0, 0, 1])] for s in [score[d]()]]
    rows += [(days[0], math.nan, 1), (days[0], 1.0, 7), (days[0], 1.0, None)]
    out = str(tmp_path / "summaries")
    frame = lambda chosen: spark.createDataFrame(chosen, "snapshot_date date, score double, label int")
    store_auc_summaries(frame([(day, 0.0, 1) for day in days[:2]]), out)  # replaced below
    store_auc_summaries(frame([r for r in rows if r[0] <= days[1]]), out)
    store_auc_summaries(frame([r for r in rows if r[0] > days[1]]), out)
    got = {(r["from_date"], r["to_date"]): r for r in auc_of_ranges(spark.read.parquet(out), "snapshot_date").collect()}
    assert len(got) == 15
    for (first, last), r in got.items():
        usable = [(s, label) for day, s, label in rows if first <= day <= last and s is not None and not math.isnan(s) and label in (0, 1)]
        ones, zeros = (np.array([s for s, label in usable if label == k]) for k in (1, 0))
        assert (r["positives"], r["negatives"]) == (len(ones), len(zeros))
        if not len(ones) or not len(zeros):
            assert r["auc"] is None
            continue
        order = np.sort(zeros)
        exact = (np.searchsorted(order, ones, "left") + np.searchsorted(order, ones, "right")).mean() / 2 / len(zeros)
        assert abs(r["auc"] - exact) <= 0.01 * exact, (first, last)
