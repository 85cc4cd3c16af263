"""Resolving "not modified" revisit records of a web archive.

A revisit holds no payload: the server said that the page had not changed since
an earlier capture. Each revisit is joined, as of its time, to the latest
earlier full response of the same canonical URL. Its validators must agree with
that response's, and the headers that a 304 answer may update are merged in.

Records are put in (url, time, record) order by range partitioning, so captures
of one busy URL can lie in many partitions; the last response of each partition
is carried on to the next ones.

Defined results for odd input: a null URL matches only null; a null time comes
first; equal times are ordered by record id; repeated rows are resolved each;
an empty table gives an empty result.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from churnlake.operators.ordering import scratch_table

#: Headers that a 304 answer may bring up to date (RFC 9110, section 15.4.5).
UPDATED_HEADERS = ("cache-control", "content-location", "date", "etag", "expires", "last-modified", "vary")


def canonical_url(url: Column) -> Column:
    """Host in lower case, without scheme, user, default port and fragment;
    query parameters in order; an empty path is "/"."""
    part = lambda group: F.regexp_extract(url, r"^(?:[A-Za-z][A-Za-z0-9+.-]*:)?//(?:[^/?#@]*@)?([^/?#]*)([^?#]*)\??([^#]*)", group)
    host = F.regexp_replace(F.lower(part(1)), r":(80|443)$", "")
    path = F.when(part(2) == "", "/").otherwise(part(2))
    query = F.array_join(F.array_sort(F.split(part(3), "&")), "&")
    return F.when(part(1) == "", url).otherwise(F.concat(host, path, F.when(query != "", F.concat(F.lit("?"), query)).otherwise("")))


def _header(name: str) -> Column:
    return F.col("headers")[name]


def resolve_revisits(records: DataFrame) -> DataFrame:
    """One row per revisit of ``records`` (record_id, url, captured_at, kind,
    headers): the ``response_id`` whose payload it stands for, a ``status``,
    and the merged ``headers``. ``kind`` is "response" or "revisit"; header
    names are in lower case.

    Status: ``resolved``; ``changed`` where a validator differs; ``unverified``
    where the two share no validator; ``missing`` without an earlier response.
    Only resolved revisits take over headers."""
    order = [F.col(c).asc_nulls_first() for c in ("site", "captured_at", "record_id", "tie")]
    headers = F.coalesce(F.col("headers"), F.create_map().cast("map<string,string>"))
    # Written once: range bounds come from a sample and must not be drawn twice.
    placed = scratch_table(
        records.select(
            "record_id", "url", "captured_at", "kind", headers.alias("headers"),
            canonical_url(F.col("url")).alias("site"), F.monotonically_increasing_id().alias("tie"),
        )
        .repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .withColumns({"part": F.spark_partition_id(), "seq": F.monotonically_increasing_id()})
        .drop("tie"),
        "captures",
    ).withColumn("full", F.when(F.col("kind") == "response", F.struct("record_id", "headers")))

    before = Window.partitionBy("part", "site").orderBy("seq").rowsBetween(Window.unboundedPreceding, -1)
    slices = placed.groupBy("part", "site").agg(F.max_by("full", F.when(F.col("full").isNotNull(), F.col("seq"))).alias("full"))
    spread = slices.groupBy("site").agg(F.count(F.lit(1)).alias("parts")).where("parts > 1").select(F.col("site").alias("wide"))
    earlier = Window.partitionBy("site").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    # At most one site runs on from each partition into the next.
    carried = slices.join(F.broadcast(spread), F.col("site").eqNullSafe(F.col("wide"))).select(
        F.col("part").alias("at"), F.col("site").alias("of"), F.last("full", ignorenulls=True).over(earlier).alias("carried")
    )
    found = (
        placed.withColumn("here", F.last("full", ignorenulls=True).over(before))
        .where("kind = 'revisit'")
        .join(F.broadcast(carried), (F.col("part") == F.col("at")) & F.col("site").eqNullSafe(F.col("of")), "left")
        .withColumn("match", F.coalesce("here", "carried"))
    )
    # A 304 answer compares entity tags weakly: "v1" and W/"v1" are the same.
    strong = lambda tag: F.regexp_replace(tag, "^W/", "")
    same = [
        strong(_header("etag")) == strong(F.col("match.headers")["etag"]),
        _header("last-modified") == F.col("match.headers")["last-modified"],
    ]
    status = (
        F.when(F.col("match").isNull(), "missing")
        .when(same[0] | (same[0].isNull() & same[1]), "resolved")
        .when(same[0].isNull() & same[1].isNull(), "unverified")
        .otherwise("changed")
    )
    updates = F.map_filter("headers", lambda name, _: name.isin(*UPDATED_HEADERS))
    kept = F.map_filter("match.headers", lambda name, _: ~F.map_contains_key(updates, name))
    return found.withColumn("status", status).select(
        "record_id",
        "url",
        "captured_at",
        "status",
        F.when(F.col("status") == "resolved", F.col("match.record_id")).alias("response_id"),
        F.when(F.col("status") == "resolved", F.map_concat(kept, updates)).otherwise(F.col("headers")).alias("headers"),
    )
