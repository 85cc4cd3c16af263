"""Contiguous shards of near-equal byte size.

Rows are put in key order by range partitioning, each partition's bytes are
summed, and prefix sums over those totals give every row its position in one
byte sequence over the whole table. Cutting that sequence at equal targets
gives contiguous shards that differ by about one row. Only key, size and
checksum move; no partition holds more than its range, and ties are spread.

Defined results for odd input: null text has no bytes; null keys come first;
repeated rows are placed each; an empty table gives an empty result. A row
larger than a shard's target can leave a neighbouring shard empty.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from churnlake.operators.ordering import scratch_table

ROW_OVERHEAD = 16


def shard_by_bytes(docs: DataFrame, shards: int, doc_id: str = "doc_id", text: str = "text") -> DataFrame:
    """(doc_id, size, text_crc32, shard, slot) for every row; ``slot`` counts a
    shard's rows from 0 in key order."""
    body = F.coalesce(F.col(text).cast("string"), F.lit(""))
    rows = docs.select(
        F.col(doc_id).alias("doc_id"),
        (F.octet_length(body) + F.lit(ROW_OVERHEAD)).cast("long").alias("size"),
        F.crc32(body.cast("binary")).alias("text_crc32"),
        F.monotonically_increasing_id().alias("tie"),
    )
    order = [F.col("doc_id").asc_nulls_first(), F.col("tie")]
    # Written once: range bounds come from a sample and must not be drawn twice.
    placed = scratch_table(
        rows.repartitionByRange(*order)
        .sortWithinPartitions(*order)
        .select("doc_id", "size", "text_crc32", F.spark_partition_id().alias("part"), F.monotonically_increasing_id().alias("seq")),
        "byte-ranges",
    )
    totals = placed.groupBy("part").agg(F.sum("size").alias("bytes"), F.count(F.lit(1)).alias("rows"))
    earlier = Window.orderBy("part").rowsBetween(Window.unboundedPreceding, -1)  # one row per partition
    before = totals.select(
        "part",
        F.coalesce(F.sum("bytes").over(earlier), F.lit(0)).alias("bytes_before"),
        F.coalesce(F.sum("rows").over(earlier), F.lit(0)).alias("rows_before"),
        F.sum("bytes").over(Window.partitionBy()).alias("all_bytes"),
    )
    here = Window.partitionBy("part").orderBy("seq").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    middle = F.col("bytes_before") + F.sum("size").over(here) - F.col("size") / 2
    dealt = placed.join(F.broadcast(before), "part").select(
        "doc_id",
        "size",
        "text_crc32",
        F.least(F.floor(middle * shards / F.col("all_bytes")), F.lit(shards - 1)).cast("int").alias("shard"),
        (F.col("rows_before") + F.count(F.lit(1)).over(here) - 1).alias("position"),
    )
    firsts = dealt.groupBy("shard").agg(F.min("position").alias("first"))  # one row per shard
    return dealt.join(F.broadcast(firsts), "shard").select(
        "doc_id", "size", "text_crc32", "shard", (F.col("position") - F.col("first")).alias("slot")
    )
