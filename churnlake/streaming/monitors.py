"""Running counts over the request and response streams.

Which request ids were counted is the stream's own state, kept in RocksDB and in
its checkpoint, so a retry is left out however late it comes, also after a
restart. It grows with the number of ids. Every micro-batch adds up what is new
and writes these few rows to a folder of its own, with overwrite, so a replayed
batch changes nothing. Now and then a batch also writes the totals up to itself.
A reader takes the latest totals and the batches after them; its work depends on
the size of the result, not on how many requests there were.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from churnlake.operators import requests as rq
from churnlake.session import join_path, session_conf

#: Batches from one writing of the totals to the next.
TOTALS_EVERY = 100
_STATE_STORE = "spark.sql.streaming.stateStore.providerClass"
_ROCKSDB = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"


def request_outcomes(requests: DataFrame) -> DataFrame:
    """request_id, hour of arrival (no time-zone shift) and outcome per row."""
    rows = rq.outcome(requests.select("request_id", "received_at", "content_type", "body"))
    into_hour = F.make_dt_interval(mins=F.minute("received_at"), secs=F.extract(F.lit("SECOND"), F.col("received_at")))
    return rows.select("request_id", (F.col("received_at") - into_hour).alias("hour"), "outcome")


def response_scores(responses: DataFrame) -> DataFrame:
    """What the counts per version need of each scored response (no error)."""
    return responses.where(F.col("error").isNull()).select("request_id", "model_group", "version", "prediction", "probability")


@dataclass(frozen=True)
class Monitor:
    """Sums per key over the rows of a stream, one row for each request_id. Also
    the ``foreachBatch`` body that keeps them in ``folder``."""

    folder: str
    keys: Sequence[str]
    sums: Mapping[str, str]
    totals_every: int = TOTALS_EVERY

    def __call__(self, batch: DataFrame, batch_id: int) -> None:
        self._write(batch.groupBy(*self.keys).agg(*[F.expr(f"sum({e})").alias(c) for c, e in self.sums.items()]), "batches", batch_id)
        if batch_id % self.totals_every == 0:
            self._write(self._so_far(batch.sparkSession, batch_id), "totals", batch_id)

    def _write(self, rows: DataFrame, kind: str, batch_id: int) -> None:
        # One file appears at once, so readers never see half of a batch. Only the
        # sums meet in its task: coalesced, it would also add up every partition.
        rows.repartition(1).write.mode("overwrite").parquet(join_path(self.folder, kind, f"batch_id={batch_id}"))

    def _so_far(self, spark: SparkSession, batch_id: int | None = None) -> DataFrame:
        """Sums up to the given batch, from the totals before it; or up to the latest."""
        batches, since = spark.read.parquet(join_path(self.folder, "batches")), -1
        if batch_id is not None:
            batches, since = batches.where(F.col("batch_id") <= batch_id), batch_id - self.totals_every
        if since >= 0 or batch_id is None:
            totals = spark.read.parquet(join_path(self.folder, "totals"))
            since = since if batch_id is not None else totals.agg(F.max("batch_id")).first()[0]
            batches = batches.where(F.col("batch_id") > since).unionByName(totals.where(F.col("batch_id") == since))
        return batches.groupBy(*self.keys).agg(*[F.sum(c).alias(c) for c in self.sums])

    def start(self, rows: DataFrame, checkpoint_dir: str, available_now: bool = True) -> StreamingQuery:
        """Start counting ``rows``, a stream with a request_id."""
        writer = rows.dropDuplicates(["request_id"]).writeStream.foreachBatch(self).option("checkpointLocation", checkpoint_dir)
        with session_conf(rows.sparkSession, _STATE_STORE, _ROCKSDB):
            return (writer.trigger(availableNow=True) if available_now else writer).start()

    def read(self, spark: SparkSession) -> DataFrame:
        """The sums so far, a row for each combination of keys."""
        return self._so_far(spark)


def outcomes_per_hour(folder: str, totals_every: int = TOTALS_EVERY) -> Monitor:
    """Of :func:`request_outcomes`: ``requests`` per hour of arrival and outcome."""
    return Monitor(folder, ("hour", "outcome"), {"requests": "1"}, totals_every)


def scores_per_version(folder: str) -> Monitor:
    """Of :func:`response_scores`: how many were ``scored`` per model group and
    version, how many predict churn, and the sum of their probabilities."""
    sums = {"scored": "1", "predicted_churn": "CASE WHEN prediction = 1 THEN 1 ELSE 0 END", "probabilities": "probability"}
    return Monitor(folder, ("model_group", "version"), sums)
