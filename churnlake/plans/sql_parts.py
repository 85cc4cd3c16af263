"""Shared fragments of the SQL statements that restate job results (DuckDB dialect).

The statements beside each job restate its result in plain SQL over the
source tables; these fragments keep the number and label rules and the split
rule written once.
"""

from __future__ import annotations

from churnlake import config

NUMERAL_RE = r"[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?"
INFINITY_RE = r"(?i)[+-]?inf(inity)?"


def number_sql(col: str, allow_infinity: bool = True) -> str:
    """A text column read as DOUBLE: numerals and, when allowed, signed
    infinities; anything else is NULL."""
    t = f"trim({col})"
    inf = (
        f"WHEN regexp_full_match({t}, '{INFINITY_RE}') THEN "
        f"(CASE WHEN starts_with({t}, '-') THEN CAST('-inf' AS DOUBLE) ELSE CAST('inf' AS DOUBLE) END) "
        if allow_infinity
        else ""
    )
    return f"(CASE WHEN regexp_full_match({t}, '{NUMERAL_RE}') THEN TRY_CAST({t} AS DOUBLE) {inf}END)"


def label_sql(col: str = "churn") -> str:
    """The label rule: a trimmed numeral truncated toward zero, else NULL."""
    t = f"trim({col})"
    return (
        f"(CASE WHEN regexp_full_match({t}, '{NUMERAL_RE}') "
        f"THEN TRY_CAST(trunc(TRY_CAST({t} AS DOUBLE)) AS INTEGER) END)"
    )


def split_rows_cte(day: str = config.DEFAULT_SNAPSHOT.isoformat(), name: str = "split_rows") -> str:
    """CTE ``name``: rows of one snapshot with the integer label and split."""
    return f"""{name} AS (
  SELECT * EXCLUDE (rn, n),
    CASE WHEN 100 * rn <= 70 * n THEN 'train'
         WHEN 100 * rn <= 85 * n THEN 'validation' ELSE 'test' END AS split
  FROM (
    SELECT *, row_number() OVER (PARTITION BY churn ORDER BY customer_id) AS rn,
           count(*) OVER (PARTITION BY churn) AS n
    FROM (SELECT * REPLACE ({label_sql()} AS churn) FROM churn_snapshots
          WHERE snapshot_date = DATE '{day}')))"""


# Columns of the text table read as numbers, in split column order.
COERCED_COLUMNS = [*config.ATTRIBUTES, config.NOTE, config.KEY]
# The same without the note, which holds no number on these tables.
FEATURES = [*config.ATTRIBUTES, config.KEY]


def coerced_select(columns: list[str] = COERCED_COLUMNS) -> str:
    parts = []
    for c in columns:
        if c == config.KEY:
            parts.append(f"CAST({c} AS DOUBLE) AS {c}")
        else:
            parts.append(f"{number_sql(c)} AS {c}")
    return ", ".join(parts)
