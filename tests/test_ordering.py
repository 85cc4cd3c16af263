"""Exact positions under skew, against a brute-force numbering."""

from __future__ import annotations

import random
from collections import defaultdict

from pyspark.sql import functions as F

from churnlake.operators.ordering import ordered_positions
from churnlake.operators.split import stratified_split, tag_splits


def _rows():
    rnd = random.Random(3)
    rows = []
    for i in range(900):
        # a third of all rows are copies of one customer in one class
        if i % 3 == 0:
            rows.append((7, 1))
        else:
            rows.append((rnd.randint(1, 400), rnd.choice([0, 1, None])))
    return rows


def test_positions_match_brute_force(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "customer_id bigint, churn int")
    got = ordered_positions(df, ["churn"], ["customer_id"], num_partitions=8).collect()
    by_class = defaultdict(list)
    for cid, lab in rows:
        by_class[lab].append(cid)
    for lab in by_class:
        by_class[lab].sort()
    seen = defaultdict(list)
    for r in got:
        seen[r["churn"]].append((r["row_num"], r["customer_id"], r["group_total"]))
    assert set(seen) == set(by_class)
    for lab, ids in by_class.items():
        numbered = sorted(seen[lab])
        assert [n for n, _, _ in numbered] == list(range(1, len(ids) + 1))
        assert [c for _, c, _ in numbered] == ids
        assert {t for _, _, t in numbered} == {len(ids)}


def test_split_independent_of_partitioning(spark):
    rows = _rows()
    df = spark.createDataFrame(rows, "customer_id bigint, churn int")
    a = stratified_split(df.repartition(1)).groupBy("churn", "split").count().collect()
    b = stratified_split(df.repartition(7)).groupBy("churn", "split").count().collect()
    assert sorted(map(tuple, a), key=str) == sorted(map(tuple, b), key=str)
    counts = {(r["churn"], r["split"]): r["count"] for r in a}
    n = sum(v for (lab, _), v in counts.items() if lab == 1)
    assert counts[(1, "train")] == 70 * n // 100
    assert counts[(1, "train")] + counts.get((1, "validation"), 0) == 85 * n // 100


def test_small_classes(spark):
    for n, (tr, va, te) in {1: (0, 0, 1), 2: (1, 0, 1), 3: (2, 0, 1), 4: (2, 1, 1), 5: (3, 1, 1),
                            7: (4, 1, 2), 10: (7, 1, 2), 20: (14, 3, 3), 90: (63, 13, 14)}.items():
        df = spark.createDataFrame([(i, 0) for i in range(n)], "customer_id bigint, churn int")
        got = {r["split"]: r["count"] for r in stratified_split(df).groupBy("split").count().collect()}
        assert (got.get("train", 0), got.get("validation", 0), got.get("test", 0)) == (tr, va, te), n


def test_tags_equal_the_numbered_split(spark):
    """Also where a third of all rows share one key, which a cut runs through."""
    df = spark.createDataFrame(_rows(), "customer_id bigint, churn int").withColumn("note", F.lit("wide"))
    count = lambda split: sorted(map(tuple, split.groupBy("churn", "customer_id", "split").count().collect()), key=str)
    tagged = tag_splits(df.repartition(5))
    assert tagged.columns == ["customer_id", "churn", "note", "split"]
    assert count(tagged) == count(stratified_split(df))
    one_key = df.where("customer_id = 7 AND churn = 1")
    assert count(tag_splits(one_key)) == count(stratified_split(one_key))
    assert tag_splits(df.where("false")).count() == 0


def test_whole_rows_are_not_shuffled(spark):
    df = spark.range(500).select(F.col("id").alias("customer_id"), (F.col("id") % 2).cast("int").alias("churn"), F.lit("wide").alias("note"))
    plan = tag_splits(df)._jdf.queryExecution().executedPlan().toString()
    assert "BroadcastHashJoin" in plan and "hashpartitioning" not in plan and "rangepartitioning" not in plan
