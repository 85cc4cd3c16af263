"""Work done for every row stays short enough for the JVM to compile."""

from __future__ import annotations

import re

import pytest
from pyspark.sql import functions as F

from churnlake import config
from churnlake.operators import requests
from churnlake.operators.model import MissingAwareEncoder
from churnlake.session import session_conf

# The JVM interprets longer methods (in bytes of bytecode), many times slower.
LONGEST_COMPILED = 8000


def _encoded(spark, scratch_dir):
    names = list(config.REQUEST_FEATURES)
    spark.range(3).select(*[F.col("id").cast("double").alias(n) for n in names]).write.parquet(scratch_dir + "/cells")
    return MissingAwareEncoder(inputCols=names, missingCols=names).transform(spark.read.parquet(scratch_dir + "/cells"))


def _decoded(spark, scratch_dir):
    text = F.col("id").cast("string")
    spark.range(3).select(F.col("id").alias("request_id"), text.alias("content_type"), text.alias("body")).write.parquet(scratch_dir + "/log")
    return requests.decode(spark.read.parquet(scratch_dir + "/log"))


@pytest.mark.parametrize("rows", [_encoded, _decoded])
def test_generated_methods_are_compiled(spark, scratch_dir, capsys, rows):
    with session_conf(spark, "spark.sql.adaptive.enabled", "false"):
        rows(spark, scratch_dir).explain(mode="codegen")
    sizes = [int(n) for n in re.findall(r"maxMethodCodeSize:(\d+)", capsys.readouterr().out)]
    assert sizes and max(sizes) <= LONGEST_COMPILED


def test_missing_cells_go_to_either_side(spark):
    rows = spark.createDataFrame([(0.1, None), (float("nan"), float("inf"))], "a double, b double")
    vectors = MissingAwareEncoder(inputCols=["a", "b"], missingCols=["b"]).transform(rows).select("features").collect()
    assert [list(r[0]) for r in vectors] == [[0.10000000149011612, -1e39, 1e39], [-1e39, -1e39, 1e39]]
