"""Training, scoring and evaluation of the churn model on the sf0.01 tables."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from churnlake import config
from churnlake.sources.tables import read_table
from churnlake.plans import scoring_jobs, training_jobs
from churnlake.plans.prepare_jobs import prepare_snapshot
from tests.oracle import assert_matches_sql, duck_connect


@pytest.fixture(scope="module")
def trained(spark, sf_mid):
    return training_jobs.train_churn_model(spark, sf_mid).first()


def test_train_reports_and_reaches_quality(trained):
    assert trained["features"] == [*config.ATTRIBUTES, config.KEY]
    assert trained["train_rows"] > 0 and trained["validation_rows"] > 0
    assert trained["validation_auc"] >= 0.70


def test_fit_quality_on_train(spark, sf_mid, trained):
    r = training_jobs.fit_boosted_trees(spark, sf_mid).first()
    assert (r["trees"], r["max_depth"], r["num_features"]) == (300, 5, 28)
    assert r["train_rows"] == trained["train_rows"]
    assert r["train_auc"] > 0.75


def test_saved_model_scores_the_same(spark, sf_mid, trained):
    rows = training_jobs.save_load_model(spark, sf_mid).collect()
    assert rows and all(r["before"] == r["after"] for r in rows)
    assert {r["num_features"] for r in rows} == {28}


def test_loading_a_damaged_folder_fails(spark, scratch_dir):
    from churnlake.operators.model import ChurnModel

    with pytest.raises(ValueError):
        ChurnModel.load(scratch_dir + "/nothing-here")


def test_feature_list(spark, sf_mid, trained):
    got = [r["feature"] for r in training_jobs.model_feature_list(spark, sf_mid).orderBy("position").collect()]
    assert got == [*config.ATTRIBUTES, config.KEY]


def test_single_feature_recurrence(spark, sf_mid):
    assert_matches_sql(
        training_jobs.boost_single_feature(spark, sf_mid), sf_mid, training_jobs.BOOST_SINGLE_FEATURE_SQL
    )


def test_scores_and_classes(spark, sf_mid, trained):
    prep = prepare_snapshot(spark, sf_mid)
    scored = training_jobs.score_probability(spark, sf_mid)
    assert scored.count() == prep.prepared["test"].count()
    assert scored.where((F.col("probability") < 0) | (F.col("probability") > 1)).count() == 0
    pred = training_jobs.predict_class(spark, sf_mid, threshold=0.3).collect()
    assert all(r["prediction"] == int(r["probability"] > 0.3) for r in pred)


def test_missing_cells_are_scored(spark, sf_mid, trained):
    rows = training_jobs.fit_with_missing_values(spark, sf_mid).collect()
    assert rows and all(0.0 <= r["probability"] <= 1.0 for r in rows)
    assert any(r["missing_cells"] > 0 for r in rows)


def test_snapshot_customers_scored_once(spark, sf_mid, scratch_dir, trained):
    out = training_jobs.score_snapshot_customers(spark, sf_mid, out=scratch_dir + "/pred")
    con = duck_connect(sf_mid)
    want = con.sql(
        "SELECT count(DISTINCT customer_id) FROM churn_snapshots WHERE snapshot_date = DATE '2026-01-29'"
    ).fetchall()[0][0]
    assert out.count() == want == out.select("customer_id").distinct().count()


def test_batch_scoring(spark, sf_mid, scratch_dir, trained):
    out = scoring_jobs.batch_score_requests(spark, sf_mid, out=scratch_dir + "/resp").collect()
    con = duck_connect(sf_mid)
    assert len(out) == con.sql("SELECT count(DISTINCT request_id) FROM score_requests").fetchall()[0][0]
    for r in out:
        assert (r["probability"] is None) == (r["error"] is not None)
        if r["probability"] is not None:
            assert r["prediction"] == int(r["probability"] > 0.5)
            assert float(r["response"][1:-1]) == r["probability"]
    served = {r["model_group"] for r in scoring_jobs.serving_versions(read_table(spark, sf_mid, "model_versions")).collect()}
    for r in out:
        assert (r["version"] is None) == (r["model_group"] not in served)


def test_score_with_approved_model(spark, sf_mid, trained):
    rows = scoring_jobs.score_with_approved_model(spark, sf_mid).collect()
    assert rows and len({(r["model_group"], r["version"]) for r in rows}) == 1
    with pytest.raises(ValueError, match="no-such-group"):
        scoring_jobs.score_with_approved_model(spark, sf_mid, group="no-such-group")
