"""AUC of any date range from one small stored summary per date.

A summary holds a date's exact class counts and, for each class, a KLL sketch of
its scores: a bounded sample of weighted values from which any quantile can be
read. Sketches merge, so a range's are made from its dates' alone. The AUC is that
of evenly spaced quantiles of both classes, equal ones counting one half.

A class's share of scores up to a value is off by 0.05% from the spacing, and
beyond ``SKETCH_SIZE`` scores by about another 0.5% at worst. The AUC averages these
errors over all scores, so it is off by much less.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake.operators.auc import exact_auc

SKETCH_SIZE = 1000
QUANTILES = 1000


def summarise(rows: DataFrame, score: str, label: str, date: str) -> DataFrame:
    """(date, positives, negatives, ones, zeros) per date; the last two are the
    classes' sketches, null for an empty class. Rows with a null or NaN score or a
    label other than 0 and 1 count for nothing, but their date has a row."""
    usable = F.col(score).isNotNull() & ~F.isnan(score)
    of = lambda k: usable & (F.col(label) == k)
    sketch = lambda k: F.when(F.count_if(of(k)) > 0, F.kll_sketch_agg_double(F.when(of(k), F.col(score).cast("double")), F.lit(SKETCH_SIZE)))
    return rows.groupBy(date).agg(
        F.count_if(of(1)).alias("positives"), F.count_if(of(0)).alias("negatives"), sketch(1).alias("ones"), sketch(0).alias("zeros")
    )


def _merged(a: Column, b: Column) -> Column:
    return F.coalesce(F.kll_sketch_merge_double(a, b), a, b)


def _points(sketch: str, label: int) -> Column:
    """Evenly spaced quantiles as (score, label); none for an empty class."""
    places = F.array(*[F.lit((i + 0.5) / QUANTILES) for i in range(QUANTILES)])
    found = F.transform(F.kll_sketch_get_quantile_double(sketch, places), lambda q: F.struct(q.alias("score"), F.lit(label).alias("label")))
    return F.coalesce(found, F.array().cast("array<struct<score:double,label:int>>"))


def auc_of_ranges(summaries: DataFrame, date: str) -> DataFrame:
    """(from_date, to_date, positives, negatives, auc) for every pair of dates
    from the first to the second. Each first date's row adds its later dates one
    by one, so a range costs one merge."""
    starts = summaries.select(F.col(date).alias("from_date"))
    later = F.struct(F.col(date).alias("to_date"), "positives", "negatives", "ones", "zeros")
    by_start = starts.join(summaries, F.col("from_date") <= F.col(date)).groupBy("from_date").agg(F.sort_array(F.collect_list(later)).alias("days"))

    def add(ranges: Column, day: Column) -> Column:
        so_far = F.element_at(ranges, -1)
        longer = F.struct(
            day["to_date"].alias("to_date"),
            (so_far["positives"] + day["positives"]).alias("positives"),
            (so_far["negatives"] + day["negatives"]).alias("negatives"),
            _merged(so_far["ones"], day["ones"]).alias("ones"),
            _merged(so_far["zeros"], day["zeros"]).alias("zeros"),
        )
        return F.concat(ranges, F.array(longer))

    first = F.slice("days", 1, 1)
    ranges = by_start.select("from_date", F.explode(F.aggregate(F.slice("days", F.lit(2), F.size("days")), first, add)).alias("r")).select("from_date", "r.*")
    none = F.array(F.struct(F.lit(None).cast("double").alias("score"), F.lit(None).cast("int").alias("label")))  # reports ranges without scores
    keys = ["from_date", "to_date", "n_ones", "n_zeros"]
    points = ranges.withColumnsRenamed({"positives": "n_ones", "negatives": "n_zeros"}).select(
        *keys, F.explode(F.concat(_points("ones", 1), _points("zeros", 0), none)).alias("p")
    )
    return exact_auc(points.select(*keys, "p.*"), "score", "label", keys).select(
        "from_date", "to_date", F.col("n_ones").alias("positives"), F.col("n_zeros").alias("negatives"), "auc"
    )
