"""Jobs over the scoring-request log: retries, decoding, outcome counts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from churnlake import config
from churnlake.operators import requests as rq
from churnlake.sources.tables import read_table


def dedupe_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """One row per distinct request_id with its columns and number of copies."""
    return rq.dedupe_requests(read_table(spark, sf_dir, "score_requests"))


DEDUPE_REQUESTS_SQL = """
SELECT request_id, any_value(received_at) AS received_at, any_value(model_group) AS model_group,
  any_value(content_type) AS content_type, any_value(body) AS body,
  CAST(count(*) AS BIGINT) AS copies
FROM score_requests GROUP BY request_id
"""


def decode_requests(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Each distinct request decoded into the 28 named features, or its error."""
    distinct = rq.dedupe_requests(read_table(spark, sf_dir, "score_requests"))
    return rq.decode(distinct)


def _element_sql(i: int, name: str) -> tuple[str, str]:
    """DuckDB JSON text and JSON type of one request feature."""
    pos = f"'$[{i}]'"
    key = f"'$.\"{name}\"'"
    value = f"(CASE WHEN is_array THEN json_extract(pl, {pos}) ELSE json_extract(pl, {key}) END)"
    typ = f"(CASE WHEN is_array THEN json_type(pl, {pos}) ELSE json_type(pl, {key}) END)"
    return value, typ


def _decode_sql() -> str:
    names = list(config.REQUEST_FEATURES)
    elems = [_element_sql(i, n) for i, n in enumerate(names)]
    numeric = "('BIGINT', 'UBIGINT', 'DOUBLE', 'HUGEINT')"
    bad = " OR ".join(f"({t} IS NOT NULL AND {t} <> 'NULL' AND {t} NOT IN {numeric})" for _, t in elems)
    values = ",\n  ".join(
        f"CASE WHEN error IS NULL THEN TRY_CAST(json_extract_string(pl, "
        f"CASE WHEN is_array THEN '$[{i}]' ELSE '$.\"{n}\"' END) AS DOUBLE) END AS {n}"
        for i, n in enumerate(names)
    )
    return f"""
WITH d AS (SELECT * FROM score_requests QUALIFY row_number() OVER (PARTITION BY request_id) = 1),
p AS (
  SELECT request_id, model_group, content_type,
    CASE WHEN body IS NOT NULL AND json_valid(body) THEN CAST(body AS JSON) END AS j
  FROM d),
q AS (
  SELECT *,
    CASE WHEN json_type(j) = 'OBJECT' AND json_exists(j, '$.features')
         THEN json_extract(j, '$.features') ELSE j END AS pl
  FROM p),
r AS (
  SELECT *, coalesce(json_type(pl) = 'ARRAY', false) AS is_array,
    coalesce(json_type(pl) = 'OBJECT', false) AS is_object
  FROM q),
e AS (
  SELECT *,
    CASE WHEN content_type IS NULL OR content_type <> 'application/json' THEN 'content_type'
         WHEN j IS NULL THEN 'malformed'
         WHEN json_type(j) <> 'OBJECT'
              OR NOT ((is_array AND json_array_length(pl) = {len(names)}) OR is_object) THEN 'shape'
         WHEN {bad} THEN 'non_numeric'
    END AS error
  FROM r)
SELECT request_id, error,
  {values}
FROM e
"""


DECODE_REQUESTS_SQL = _decode_sql()


def request_error_summary(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Per model group and decode outcome: distinct requests and all rows."""
    return rq.error_summary(read_table(spark, sf_dir, "score_requests"))


REQUEST_ERROR_SUMMARY_SQL = f"""
WITH dec AS ({DECODE_REQUESTS_SQL}),
rows AS (SELECT request_id, model_group FROM score_requests)
SELECT rows.model_group, coalesce(dec.error, 'ok') AS outcome,
  CAST(count(DISTINCT rows.request_id) AS BIGINT) AS requests, CAST(count(*) AS BIGINT) AS rows
FROM rows JOIN dec USING (request_id)
GROUP BY ALL
"""
