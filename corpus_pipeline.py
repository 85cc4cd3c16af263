"""From raw documents to packed training sequences.

Each stage takes (spark, docs, sf_dir) and returns the documents that it keeps,
with their columns; the last returns the pieces of packed sequences. ``run``
writes every stage's result as Parquet and hands it to the next one.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.host_rules import judge_documents
from churnlake.llm.jaccard_join import keep_one_of_each
from churnlake.llm.line_dedup import drop_shared_lines
from churnlake.llm.packing import pack_documents, tokenizer_path
from churnlake.operators.ordering import scratch_table


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that the quality rules reject, alone or with their host."""
    return judge_documents(docs, out="__verdict").where("__verdict.kept").drop("__verdict")


def remove_shared_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Take out lines that many documents share, and count characters anew."""
    cleaned = drop_shared_lines(docs, out="__lines").withColumn("text", F.col("__lines.text"))
    if "n_chars" in docs.columns:
        cleaned = cleaned.withColumn("n_chars", F.length("text").cast(docs.schema["n_chars"].dataType))
    return cleaned.select(*[F.col(f"`{c}`") for c in docs.columns])


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near copies."""
    return keep_one_of_each(docs)


def pack_sequences(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Pack the tokens of what is left into sequences of at most 1024."""
    return pack_documents(docs, tokenizer_path())


STAGES = [
    ("quality_rules", keep_good_documents),
    ("line_dedup", remove_shared_lines),
    ("ngram_jaccard", drop_near_duplicates),
    ("packing", pack_sequences),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents table in ``sf_dir``."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        docs = scratch_table(stage(spark, docs, sf_dir), name)
    return docs
