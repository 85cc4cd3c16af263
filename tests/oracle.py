"""Comparing a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as _dt
import glob
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame

_SPARK_TO_DUCK = {
    "string": "VARCHAR",
    "int": "INTEGER",
    "bigint": "BIGINT",
    "double": "DOUBLE",
    "float": "FLOAT",
    "boolean": "BOOLEAN",
    "date": "DATE",
    "timestamp": "TIMESTAMP",
    "timestamp_ntz": "TIMESTAMP",
    "array<double>": "DOUBLE[]",
    "array<string>": "VARCHAR[]",
}


def duck_connect(sf_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for path in sorted(glob.glob(os.path.join(sf_dir, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits):
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return v
        return round(v, digits)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None)
    return v


def rows_of(df: DataFrame, digits: int = 9) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in r) for r in df.collect())


def duck_rows(con, sql: str, digits: int = 9):
    rel = con.sql(sql)
    names = rel.columns
    types = [str(t) for t in rel.types]
    data = Counter(tuple(_norm(v, digits) for v in r) for r in rel.fetchall())
    return names, types, data


def assert_matches_sql(df: DataFrame, sf_dir: str, sql: str, digits: int = 9) -> None:
    con = duck_connect(sf_dir)
    names, types, expected = duck_rows(con, sql, digits)
    assert df.columns == names, (df.columns, names)
    spark_types = [_SPARK_TO_DUCK.get(t, t.upper()) for _, t in df.dtypes]
    assert spark_types == types, (
        spark_types,
        types,
    )
    got = rows_of(df, digits)
    missing = expected - got
    extra = got - expected
    assert not missing and not extra, (
        f"missing {sum(missing.values())} e.g. {list(missing)[:3]}; "
        f"extra {sum(extra.values())} e.g. {list(extra)[:3]}"
    )
