"""How far two distributions lie apart, for many groups and features at once.

The distance is the largest difference, over all x, between the shares of values
at most x on either side (the Kolmogorov-Smirnov statistic). Values are counted
first; what is sorted are distinct values, range-partitioned by feature and value
with all groups together, so the busiest group and the commonest value are spread
like the rest. Each range takes running counts over its own values, and a small
table with a row per range, group and feature adds the counts of earlier ranges.

Between two values of a group only the baseline's share moves, and only upwards.
So the largest difference stands at one of the group's own values or just before
it, and the baseline's values need not be repeated for every group. Differences
are compared as exact integers: equal distributions have distance 0.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.operators.ordering import scratch_table

_DEC = "decimal(38,0)"


def _cells(rows: DataFrame, features: Sequence[str], group: str | None, usable: str | None = None) -> DataFrame:
    """(group, feature, value, n): how often each value occurs; null and NaN are missing."""
    value = lambda f: F.nanvl(F.col(f).cast("double"), F.lit(None).cast("double"))
    pairs = F.explode(F.array(*[F.struct(F.lit(f).alias("feature"), value(f).alias("value")) for f in features]))
    key = F.col(group) if group else F.lit(None).cast("string")
    counts = F.col(usable) if usable else F.lit(True)
    cells = rows.select(key.alias("grp"), counts.alias("counts"), pairs.alias("c")).groupBy("grp", "c.feature", "c.value")
    return cells.agg(F.count_if("counts").alias("n")).where("n > 0")


def feature_drift(baseline: DataFrame, live: DataFrame, features: Sequence[str], group: str, usable: str | None = None) -> DataFrame:
    """Per group of ``live`` and feature: the group's ``rows``, the share of
    missing values in the baseline (null if it has no rows) and in the group,
    and ``drift``, the distance in [0, 1], null if either has no value.

    Only rows of ``live`` where the boolean column ``usable`` holds are counted.
    The counting sees to that, as a filter on a column with a long derivation,
    like the error of a decoded request, would repeat the derivation in the plan
    at each of its uses."""
    cells = scratch_table(
        _cells(baseline, features, None).withColumn("live", F.lit(False))
        .unionByName(_cells(live, features, group, usable).withColumn("live", F.lit(True)))
        .repartitionByRange("feature", "value")
        .withColumn("part", F.spark_partition_id()),
        "drift-cells",
    )
    there = F.col("value").isNotNull()
    sizes = cells.groupBy("live", "grp", "feature").agg(
        F.sum("n").alias("rows"), F.coalesce(F.sum(F.when(there, F.col("n"))), F.lit(0)).alias("present")
    )
    before = sizes.where("NOT live").select("feature", F.col("rows").alias("base_rows"), F.col("present").alias("base_present"))
    groups = sizes.where("live").drop("live").join(before, "feature", "left")

    values = cells.where(there)
    to_here = lambda *keys: Window.partitionBy("part", *keys).orderBy("value").rangeBetween(Window.unboundedPreceding, Window.currentRow)
    own, base = F.when(F.col("live"), F.col("n")), F.when(~F.col("live"), F.col("n"))
    running = values.select(
        "part", "grp", "feature", "live", "n",
        F.sum(own).over(to_here("feature", "live", "grp")).alias("own"),
        F.coalesce(F.sum(base).over(to_here("feature")), F.lit(0)).alias("base"),
        F.coalesce(F.sum(base).over(Window.partitionBy("part", "feature", "value")), F.lit(0)).alias("base_here"),
    ).where("live")
    # Compared as own * base_present - base * present: the shares' difference times both totals.
    known = _same_group(running, groups.select("grp", "feature", "present", "base_present"))
    at = _apart("own", "base")
    just_before = _apart("own - n", "base - base_here")
    ranges = known.groupBy("part", "grp", "feature").agg(
        F.max(F.greatest(at, just_before)).alias("high"), F.min(F.least(at, just_before)).alias("low"),
        F.sum("n").alias("own"), F.first("present").alias("present"), F.first("base_present").alias("base_present"),
    )
    earlier = lambda *keys: Window.partitionBy(*keys).orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    base_before = (
        values.groupBy("feature", "part").agg(F.coalesce(F.sum(base), F.lit(0)).alias("b"))
        .select("feature", "part", F.coalesce(F.sum("b").over(earlier("feature")), F.lit(0)).alias("base_before"))
    )
    shifted = ranges.withColumn("own_before", F.coalesce(F.sum("own").over(earlier("grp", "feature")), F.lit(0))).join(base_before, ["feature", "part"])
    shift = _apart("own_before", "base_before")
    farthest = shifted.groupBy("grp", "feature").agg(F.max(F.greatest(F.abs(F.col("high") + shift), F.abs(F.col("low") + shift))).alias("apart"))

    both = F.col("present").cast("double") * F.col("base_present")
    return _same_group(groups, farthest, "left").select(
        F.col("grp").alias(group),
        "feature",
        "rows",
        (1 - F.col("base_present") / F.col("base_rows")).alias("baseline_missing"),
        (1 - F.col("present") / F.col("rows")).alias("live_missing"),
        F.when(both > 0, F.col("apart").cast("double") / both).alias("drift"),
    )


def _apart(own: str, base: str):
    return F.expr(f"CAST({own} AS {_DEC}) * base_present - CAST({base} AS {_DEC}) * present").cast(_DEC)


def _same_group(left: DataFrame, right: DataFrame, how: str = "inner") -> DataFrame:
    """Join on group and feature, a null group matching itself."""
    other = right.withColumnsRenamed({"grp": "__grp", "feature": "__feature"})
    on = left["grp"].eqNullSafe(other["__grp"]) & (left["feature"] == other["__feature"])
    return left.join(other, on, how).drop("__grp", "__feature")
