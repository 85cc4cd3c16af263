"""Decoding JSON scoring requests and encoding responses.

A body is parsed once into Spark's VARIANT type, which keeps each JSON
value's own type, so a number, a string that looks like a number, a JSON
null and an absent key stay distinguishable - all JVM-side.

A request is valid when its content type is exactly ``application/json`` and
its body is a JSON object whose ``features`` member - or, without that
member, the object itself - is an array of exactly 28 values (the 27
attributes, then customer_id) or an object keyed by those names. Absent
names and JSON nulls are missing; extra keys are ignored; of a repeated key
the last value counts; any other
non-number value is an error. The first failing check names the error:
``content_type``, ``malformed`` (null, empty or unparsable body), ``shape``,
``non_numeric``.

Decoding runs as a few narrow projections, each naming its intermediate
(parsed body, payload, array of the features' values), so the optimizer keeps
one copy of each instead of re-deriving the payload inside every feature's
expression. One function checks and reads all values of the array: written out
for each feature, the generated code is too long for the JVM to compile.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from churnlake import config
from churnlake.session import session_conf

_NUMERIC_TYPES = ("BIGINT", "INT", "SMALLINT", "TINYINT", "DOUBLE", "FLOAT", "DECIMAL")

_PAIR = "__req_pair"
_PARSED = "__req_parsed"
_MEMBER = "__req_member"
_PAYLOAD = "__req_payload"
_ARRAY = "__req_array"
_KIND = "__req_kind"
_CELLS = "__req_cells"

# Follows the body where both are parsed together.
_END = "<end of the request body>"


def _is_number(v: Column) -> Column:
    # Named once, as the type is worked out each time it is named.
    return F.substring_index(F.schema_of_variant(v), "(", 1).isin(*_NUMERIC_TYPES)


def _is_null(v: Column) -> Column:
    return v.isNull() | F.is_variant_null(v)


def _parse(df: DataFrame, keep: list[str], content_type: str, body: str) -> DataFrame:
    """``keep``, the content type, and the body as a VARIANT, null unless it is
    exactly one JSON value. The parser stops after the first value and ignores
    what follows, so the body is parsed as the first element of an array and
    a known text must be the second and last."""
    with session_conf(df.sparkSession, "spark.sql.variant.allowDuplicateKeys", "true"):
        both = F.try_parse_json(F.concat(F.lit("["), F.col(body), F.lit(f',"{_END}"]')))
        read = df.select(*keep, F.col(content_type).alias("__req_ct"), F.try_variant_get(both, "$", "array<variant>").alias(_PAIR))
    alone = (F.size(_PAIR) == 2) & (F.try_variant_get(F.try_element_at(_PAIR, F.lit(2)), "$", "string") == _END)
    return read.select(*keep, "__req_ct", F.when(alone, F.try_element_at(_PAIR, F.lit(1))).alias(_PARSED))


def decode_frame(
    df: DataFrame,
    keep: Sequence[str],
    body: str = "body",
    content_type: str = "content_type",
    names: Sequence[str] = config.REQUEST_FEATURES,
    error_col: str = "error",
) -> DataFrame:
    """``keep`` columns, the error column, and one DOUBLE per name (all null
    when the request has an error)."""
    keep = list(keep)
    step1 = _parse(df, keep, content_type, body)
    step2 = step1.select("*", F.try_variant_get(F.col(_PARSED), "$.features", "variant").alias(_MEMBER)).select(
        "*", F.coalesce(_MEMBER, _PARSED).alias(_PAYLOAD)
    )
    # The schema of a payload covers all its values, so only what is no array is asked for it.
    step3 = step2.select("*", F.try_variant_get(F.col(_PAYLOAD), "$", "array<variant>").alias(_ARRAY)).select(
        "*",
        F.when(F.col(_ARRAY).isNotNull(), F.lit("array"))
        .when(F.schema_of_variant(F.col(_PAYLOAD)).startswith("OBJECT"), F.lit("object"))
        .alias(_KIND),
    )
    is_array = F.col(_KIND) == "array"
    step4 = step3.select(
        *keep,
        "__req_ct",
        _PARSED,
        _KIND,
        F.col(_MEMBER).isNotNull().alias(_MEMBER),
        F.size(F.col(_ARRAY)).alias("__req_len"),
        F.when(is_array, F.col(_ARRAY))
        .otherwise(F.array(*[F.try_variant_get(F.col(_PAYLOAD), f"$.{name}", "variant") for name in names]))
        .alias(_CELLS),
    )
    non_numeric = F.exists(_CELLS, lambda e: ~_is_null(e) & ~_is_number(e))
    # An array counts only as the member of an object.
    shape_ok = F.coalesce(
        ((F.col(_KIND) == "array") & F.col(_MEMBER) & (F.col("__req_len") == len(names))) | (F.col(_KIND) == "object"),
        F.lit(False),
    )
    ct = F.col("__req_ct")
    error = (
        F.when(ct.isNull() | (ct != F.lit(config.ACCEPTED_CONTENT_TYPE)), F.lit(config.ERR_CONTENT_TYPE))
        .when(F.col(_PARSED).isNull(), F.lit(config.ERR_MALFORMED))
        .when(~shape_ok, F.lit(config.ERR_SHAPE))
        .when(non_numeric, F.lit(config.ERR_NON_NUMERIC))
    )
    step5 = step4.select("*", error.alias(error_col))
    numbers = F.transform(_CELLS, lambda e: F.try_variant_get(e, "$", "double"))
    step6 = step5.select(*keep, error_col, F.when(F.col(error_col).isNull(), numbers).alias(_CELLS))
    return step6.select(*keep, error_col, *[F.get(_CELLS, F.lit(i)).alias(name) for i, name in enumerate(names)])


def encode_response(probability: Column) -> Column:
    """The endpoint's response text: a JSON array holding only the
    probability; null when there is no probability."""
    return F.when(probability.isNotNull(), F.to_json(F.array(probability)))
