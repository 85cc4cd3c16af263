"""Publications of splits: all or nothing, and old readers are left alone."""

from __future__ import annotations

import datetime as dt

from churnlake.sources.published_splits import PublishedSplits

DAY, OTHER = dt.date(2026, 1, 29), dt.date(2025, 12, 31)


def test_readers_see_one_publication_in_full(spark, tmp_path):
    def rows(day, *pairs):
        return spark.createDataFrame([(i, day, split) for i, split in pairs], "customer_id bigint, snapshot_date date, split string")

    def seen(df):
        return {(r["customer_id"], r["split"]) for r in df.collect()}

    old, new = [(1, "train"), (2, "validation"), (3, "test")], [(1, "train"), (2, "train"), (4, "test")]
    table = PublishedSplits(spark, str(tmp_path), rows(DAY, *old).schema)
    assert seen(table.read(DAY)) == set()
    table.publish(rows(DAY, *old), DAY)
    table.publish(rows(OTHER, *new), OTHER)
    started = table.read(DAY)
    table.stage(rows(DAY, *new[:1]))  # breaks off here
    (tmp_path / "manifest" / "commit=9" / "_temporary").mkdir(parents=True)  # and once more while it commits
    assert seen(table.read(DAY)) == set(old)
    table.publish(rows(DAY, *new), DAY)
    assert seen(table.read(DAY)) == set(new)
    assert seen(table.read(DAY).where("split = 'validation'")) == set()
    assert seen(started) == set(old)
    assert seen(table.read(OTHER)) == set(new)
    table.publish(rows(DAY), DAY)
    assert seen(table.read(DAY)) == set()
