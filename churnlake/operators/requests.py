"""Request-log operators: retries, decoding, outcome counts.

Rows sharing a request_id are client retries, identical in every column.
Collapsing them is an aggregation by request_id whose partial (map-side)
step already merges the copies within each task, so a request retried a
million times costs one row per task before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from churnlake import config
from churnlake.functions.requests import decode_frame


def dedupe_requests(requests: DataFrame, key: str = "request_id") -> DataFrame:
    """One row per request_id with its columns and ``copies``, its row count.

    Retries are identical in every column, so grouping by all columns is
    grouping by request_id; with only a count as buffer it runs as a hash
    aggregate with map-side combining, instead of the sort that carrying
    text columns through ``first`` would need.
    """
    cols = [key, *[c for c in requests.columns if c != key]]
    return requests.groupBy(*cols).agg(F.count(F.lit(1)).alias("copies"))


def decode(requests: DataFrame, keep: tuple[str, ...] = ("request_id",)) -> DataFrame:
    """``keep`` columns, ``error`` and the 28 request features as DOUBLEs."""
    return decode_frame(requests, keep)


def outcome(requests: DataFrame) -> DataFrame:
    """Requests with ``outcome``: the decode error, or 'ok'."""
    decoded = decode_frame(requests, requests.columns, names=config.REQUEST_FEATURES)
    return decoded.select(*requests.columns, F.coalesce("error", F.lit("ok")).alias("outcome"))


def error_summary(requests: DataFrame) -> DataFrame:
    """Per model group and outcome: distinct requests and all rows.

    Retries are collapsed first, so each body is decoded once and the row
    count is the sum of copies.
    """
    distinct = outcome(dedupe_requests(requests))
    return distinct.groupBy("model_group", "outcome").agg(
        F.count(F.lit(1)).alias("requests"),
        F.sum("copies").alias("rows"),
    )

