"""Continuous scoring of JSON requests with Structured Streaming.

Requests arrive as Parquet files in a folder. The stream:

1. scores each micro-batch in ``foreachBatch`` with the serving versions of
   its model groups, read from the registry when the batch first runs;
2. records the versions it chose under ``_choices/batch_id=N`` and writes
   the responses to ``responses/batch_id=N`` with overwrite.

The stream keeps no state, so a request is answered however late it arrives. A
batch replayed after a failure finds its recorded choice and rewrites its own
folder with the same rows: no response is lost or written twice. Reading the
table keeps the earliest batch's response per request_id, which collapses client
retries. A newly approved version is picked up by the next batch, without
restarting the stream, and each response carries the version it used.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.operators import requests as rq
from churnlake.plans.scoring_jobs import RESPONSE_COLUMNS, ModelCache, respond, score_decoded, serving_versions
from churnlake.session import is_written, join_path

RESPONSE_SCHEMA = (
    "request_id bigint, model_group string, version int, probability double, prediction int, "
    "response string, error string, received_at timestamp_ntz"
)


def request_stream(
    spark: SparkSession,
    source_dir: str,
    schema,
    files_per_trigger: int | None = None,
) -> DataFrame:
    """Requests read from ``source_dir`` as a stream, retries included."""
    reader = spark.readStream.schema(schema)
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(source_dir)


class ScoringSink:
    """The ``foreachBatch`` body: score a batch, record its versions, write."""

    def __init__(self, sink_dir: str, registry: Callable[[], DataFrame], models: ModelCache):
        self.sink_dir = sink_dir
        self.registry = registry
        self.models = models

    def choices(self, spark: SparkSession, batch_id: int) -> DataFrame:
        """The versions recorded for this batch. A record that was broken off
        is made anew: no response can have been written with it."""
        path = join_path(self.sink_dir, "_choices", f"batch_id={batch_id}")
        if not is_written(spark, path):
            serving_versions(self.registry()).write.mode("overwrite").parquet(path)
        return spark.read.parquet(path)

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        serving = self.choices(spark, batch_id)
        decoded = rq.decode(rq.dedupe_requests(batch), keep=("request_id", "model_group", "received_at"))
        responses = respond(score_decoded(decoded, serving, self.models), extra=("received_at",))
        responses.write.mode("overwrite").parquet(
            join_path(self.sink_dir, "responses", f"batch_id={batch_id}")
        )


def start_scoring(
    requests: DataFrame,
    sink_dir: str,
    checkpoint_dir: str,
    registry: Callable[[], DataFrame],
    models: ModelCache,
    available_now: bool = True,
    processing_time: str | None = None,
) -> StreamingQuery:
    """Start the scoring stream over ``requests`` (see :func:`request_stream`).
    """
    writer = (
        requests.writeStream.foreachBatch(ScoringSink(sink_dir, registry, models))
        .option("checkpointLocation", checkpoint_dir)
    )
    if available_now:
        writer = writer.trigger(availableNow=True)
    elif processing_time:
        writer = writer.trigger(processingTime=processing_time)
    return writer.start()


def read_responses(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The response table written so far: one row per request_id.

    A retry that arrives in a later batch is scored again there, so the reader
    keeps the response of the earliest batch for each request_id.
    """
    root = join_path(sink_dir, "responses")
    written = spark.read.schema(RESPONSE_SCHEMA + ", batch_id bigint").parquet(root)
    others = [c for c in RESPONSE_COLUMNS if c != "request_id"]
    first = written.groupBy("request_id").agg(
        F.min_by(F.struct(*others), F.col("batch_id")).alias("r")
    )
    return first.select("request_id", *[F.col(f"r.{c}").alias(c) for c in others])


def response_stream(spark: SparkSession, sink_dir: str) -> DataFrame:
    """The response table read as a stream (files of every batch folder)."""
    return spark.readStream.schema(RESPONSE_SCHEMA).parquet(join_path(sink_dir, "responses", "batch_id=*"))
