"""Landing files to a trained model, on small files made up for the test."""

from __future__ import annotations

import random

import pytest

from churnlake import config
from churnlake.operators.model import ChurnModel, TreeSettings
from churnlake.plans import landed_jobs

DAY = "2026-01-29"
COLUMNS = [c for c in config.ATTRIBUTES if c != "cardten"]


@pytest.fixture()
def landing(tmp_path):
    rng = random.Random(2)
    folder = tmp_path / "landing" / f"snapshot_date={DAY}"
    folder.mkdir(parents=True)
    for name in ("b", "a"):
        lines = [",".join([*COLUMNS, "churn"])]
        for _ in range(150):
            churn = rng.choice(["0", "1", " 1 ", "0.0", "yes"])
            cells = [str(rng.randint(0, 9) + 3 * ("1" in churn)) for _ in COLUMNS]
            lines.append(",".join([*cells, churn]))
        lines.append(lines[-1])  # a repeated line counts again
        (folder / f"{name}.csv").write_text("\n".join([*lines, "", ""]))
    return tmp_path


def test_every_step_reads_what_the_one_before_wrote(spark, landing):
    out = str(landing / "out")
    got = landed_jobs.train_landed_snapshot(spark, str(landing / "landing"), DAY, out=out, settings=TreeSettings(trees=5)).first()
    assert got["landed_rows"] == 302 == got["train_rows"] + got["validation_rows"] + got["test_rows"]
    assert got["features"] == [*COLUMNS, config.KEY]
    assert 0.8 < got["validation_auc"] <= 1
    keyed = spark.read.parquet(f"{out}/keyed").orderBy("source_file", "source_line").collect()
    assert [r["customer_id"] for r in keyed] == list(range(1, 303))
    by_class: dict = {}
    for r in keyed:
        label = {"0": 0, "0.0": 0, "1": 1, " 1 ": 1}.get(r["churn"])
        by_class.setdefault(label, []).append(r["customer_id"])
    train = {i for ids in by_class.values() for k, i in enumerate(ids, 1) if 100 * k <= 70 * len(ids)}
    written = spark.read.parquet(f"{out}/splits/train/snapshot_date={DAY}").collect()
    assert {r["customer_id"] for r in written} == train
    assert got["fitted_rows"] == sum(r["churn"] is not None for r in written)
    assert ChurnModel.load(f"{out}/models/snapshot_date={DAY}/model").features == got["features"]


def test_missing_files_raise(spark, landing):
    with pytest.raises(FileNotFoundError):
        landed_jobs.train_landed_snapshot(spark, str(landing / "landing"), "2026-02-28", out=str(landing / "out"))
    (landing / "empty").mkdir()
    with pytest.raises(Exception, match="empty"):
        landed_jobs.train_from_folders(spark, str(landing / "empty"), str(landing / "empty"), str(landing / "m"), DAY)
