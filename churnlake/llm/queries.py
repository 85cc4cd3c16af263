"""Jobs that apply the operators of this subpackage to whole source tables.

Each takes a Spark session and the folder of the source tables. Results carry
counts, digests and positions that identify the operators' outputs.
"""

from __future__ import annotations

import hashlib

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from churnlake.llm.byte_pairs import byte_pair_codec, rank_path
from churnlake.llm.centroids import fit_centroids, nearest_centroid
from churnlake.llm.host_rules import judge_documents
from churnlake.llm.jaccard_join import jaccard_components
from churnlake.llm.katz import score_texts
from churnlake.llm.language_id import identify_languages, train_language_model
from churnlake.llm.line_dedup import drop_shared_lines
from churnlake.llm.packing import pack_documents, tokenizer_path
from churnlake.llm.sharding import shard_by_bytes
from churnlake.llm.vectors import scaled_vector
from churnlake.llm.whitening import fit_whitening, identity_error, whiten
from churnlake.llm.wrappers import extract_main_text
from churnlake.operators.ordering import scratch_table

DIMENSIONS = 64


def documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    return spark.read.parquet(f"{sf_dir}/documents.parquet")


def quality_verdicts(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Quality measures of every document and whether it is kept."""
    judged = judge_documents(documents(spark, sf_dir).select("doc_id", "source", "text"))
    return judged.select("doc_id", "verdict.*")


def packed_sequences(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Every document's tokens packed into sequences of at most 1024."""
    pieces = pack_documents(documents(spark, sf_dir), tokenizer_path())
    return pieces.withColumn("ids_crc32", F.crc32("ids")).drop("ids")


def byte_shards(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All documents in 40 contiguous shards of near-equal size."""
    return shard_by_bytes(documents(spark, sf_dir), shards=40).select(
        "*", F.lit("bytes").alias("law"), F.lit(None).cast("int").alias("grown_shard")
    )


def shared_line_removal(spark: SparkSession, sf_dir: str) -> DataFrame:
    """What removing lines shared by three documents or more leaves of each."""
    cleaned = drop_shared_lines(documents(spark, sf_dir).select("doc_id", "text"))
    return cleaned.select("doc_id", "lines.n_lines", "lines.n_dropped", F.sha2("lines.text", 256).alias("kept_sha256"))


def similar_documents(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Groups of documents whose 5-word shingles are 80% alike or more."""
    return jaccard_components(documents(spark, sf_dir))


def byte_pair_ids(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Digests of every document's token ids and of the text decoded from them."""
    encode, decode = byte_pair_codec(spark, rank_path())
    coded = documents(spark, sf_dir).select("doc_id", encode("text").alias("ids"))
    return coded.select(
        "doc_id",
        (F.octet_length("ids") / 4).cast("long").alias("n_tokens"),
        F.sha2("ids", 256).alias("ids_sha256"),
        F.sha2(decode("ids"), 256).alias("decoded_sha256"),
    )


def page_main_text(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The article of every web page as plain text."""
    pages = spark.read.parquet(f"{sf_dir}/pages.parquet").select("page_id", "url", "html")
    texts = extract_main_text(pages, out="text")
    return texts.select("page_id", "url", "text", F.length("text").cast("long").alias("n_chars"))


def language_model_scores(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Log probability of every document under a model trained on six sevenths
    of them, chosen by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 7 == 2
    scored = score_texts(documents(spark, sf_dir), train=~held_out)
    return scored.withColumn("held_out", ~F.col("trained")).drop("trained")


def document_languages(spark: SparkSession, sf_dir: str) -> DataFrame:
    """The language of every document, learnt from three quarters of the
    labelled ones, chosen by a checksum of the id."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    docs = documents(spark, sf_dir).select("doc_id", "text", "lang")
    model = train_language_model(docs.where(~held_out))
    found = identify_languages(docs.select("doc_id", "text", held_out.alias("held_out")), model)
    return found.select("doc_id", "held_out", F.col("language.lang").alias("lang_pred"), "language.score", "language.accepted")


def embeddings(spark: SparkSession, sf_dir: str, scale: int, add: int = 0) -> DataFrame:
    """(vec_id, vector) of every usable embedding, as integers; stored."""
    rows = spark.read.parquet(f"{sf_dir}/embeddings.parquet")
    scaled = rows.select("vec_id", scaled_vector(F.col("embedding"), DIMENSIONS, scale, add).alias("vector"))
    return scratch_table(scaled.where("vector IS NOT NULL"), "vectors")


def embedding_clusters(spark: SparkSession, sf_dir: str, clusters: int = 16, rounds: int = 3) -> DataFrame:
    """Every embedding's cluster after three rounds, starting from the vectors
    whose ids have the smallest digests."""
    vectors = embeddings(spark, sf_dir, scale=64)
    start = vectors.orderBy(F.sha2(F.concat(F.lit("1:"), F.col("vec_id")), 256).asc_nulls_last(), "vector").limit(clusters)
    start = np.array([r["vector"] for r in start.collect()], dtype=np.int64).reshape(-1, DIMENSIONS)
    centroids = fit_centroids(vectors, start, rounds)
    assigned = scratch_table(
        vectors.select("vec_id", nearest_centroid(F.col("vector"), centroids).alias("a")).select("vec_id", "a.*"), "clusters"
    )
    inertia = {r["cluster"]: r["s"] for r in assigned.groupBy("cluster").agg(F.sum("distance").alias("s")).collect()}
    digests = [hashlib.sha256(",".join(map(str, c.tolist())).encode()).hexdigest() for c in centroids]
    about = spark.createDataFrame(
        [(c, s, sum(inertia.values()), digests[c]) for c, s in inertia.items()],
        "cluster int, cluster_inertia long, inertia long, centroid_sha256 string",
    )
    return assigned.join(F.broadcast(about), "cluster").select("vec_id", "cluster", "distance", "cluster_inertia", "inertia", "centroid_sha256")


def whitened_embeddings(spark: SparkSession, sf_dir: str, components: int = 8) -> DataFrame:
    """Every embedding's first whitened components, a row for each."""
    vectors = embeddings(spark, sf_dir, scale=1024, add=100_000)
    fitted = fit_whitening(vectors, DIMENSIONS, components)
    whitened = scratch_table(
        vectors.select("vec_id", whiten(F.col("vector"), fitted).alias("w")).select("vec_id", "w.*"), "whitened"
    )
    error = identity_error(whitened, len(fitted.variances))
    explained = F.array(*[F.lit(float(v / fitted.total_variance)) for v in fitted.variances]).cast("array<double>")
    return whitened.select("vec_id", "deviation", F.posexplode("values").alias("at", "whitened")).select(
        "vec_id",
        (F.col("at") + 1).alias("component"),
        F.lit(fitted.n).cast("long").alias("n"),
        "deviation",
        "whitened",
        F.get(explained, F.col("at")).alias("explained"),
        F.lit(float(error)).alias("identity_error"),
    )
