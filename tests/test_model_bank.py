"""Many saved models in one pass score as each would alone."""

from __future__ import annotations

import random

import pytest
from pyspark.sql import functions as F

from churnlake.operators import model_bank
from churnlake.operators.model import TreeSettings, fit_churn_model


@pytest.fixture(scope="module")
def rows(spark):
    rng = random.Random(1)
    cell = lambda: rng.choice([None, float("nan"), float("inf"), 1e300, *[round(rng.uniform(-5, 5), 2) for _ in range(20)]])
    data = [(i, cell(), float(rng.randint(0, 4)), cell(), rng.randint(0, 1)) for i in range(600)]
    return spark.createDataFrame(data, "id bigint, a double, b double, c double, churn int")


@pytest.fixture(scope="module")
def saved(rows, tmp_path_factory):
    folder = str(tmp_path_factory.mktemp("models"))
    models = {
        f"{folder}/one": fit_churn_model(rows, ["a", "b", "c"], settings=TreeSettings(trees=7)),
        f"{folder}/two": fit_churn_model(rows.where("id < 200"), ["c", "b"], settings=TreeSettings(trees=3, depth=2)),
    }
    for path, model in models.items():
        model.save(path)
    return models


@pytest.mark.parametrize("limit", [model_bank.BANK_BYTES, 1])
def test_each_row_gets_its_own_model(rows, saved, monkeypatch, limit):
    monkeypatch.setattr(model_bank, "BANK_BYTES", limit)
    one, two = saved
    which = F.when(F.col("id") % 3 == 0, one).when(F.col("id") % 3 == 1, two)
    got = model_bank.score_by_model(rows.withColumn("model", which).withColumn("probability", F.lit("clash")), "model")
    assert got.columns == [*rows.columns, "model", "probability"]
    got = {r["id"]: r["probability"] for r in got.collect()}
    alone = [{r["id"]: r["probability"] for r in m.score(rows).collect()} for m in saved.values()]
    assert len(got) == 600
    for i, p in got.items():
        assert p == (None if i % 3 == 2 else pytest.approx(alone[i % 3][i], abs=1e-12))


def test_without_a_model(spark, rows, tmp_path):
    none = rows.withColumn("model", F.lit(None).cast("string"))
    assert {r[0] for r in model_bank.score_by_model(none, "model").select("probability").collect()} == {None}
    with pytest.raises(Exception, match="nothing"):
        model_bank.read_trees(spark, [str(tmp_path / "nothing")])
