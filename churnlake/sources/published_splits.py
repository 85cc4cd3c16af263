"""Splits of a snapshot that become visible together.

    <root>/data/<publication>/snapshot_date=D/split=<name>/    rows of one publication
    <root>/manifest/commit=<time>/                             one row: date and publication

A publication first writes all its rows to a folder of its own. Then one manifest
file, a single row, makes it the current one for its date. Writers that break off
before that leave a folder that nobody reads; the next publication needs no
repair. Folders of earlier publications stay, so whoever started to read them
still gets them in full. There is one writer at a time.
"""

from __future__ import annotations

import datetime as _dt
import time
import uuid
from collections.abc import Sequence

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from churnlake.session import join_path

_MANIFEST = "snapshot_date date, publication string, commit string"


class PublishedSplits:
    def __init__(self, spark: SparkSession, root: str, schema: StructType):
        """``schema``: columns of the rows, with ``snapshot_date`` and ``split``."""
        self.spark, self.root, self.schema = spark, root, schema

    def stage(self, labelled: DataFrame) -> str:
        """Write rows where no reader looks; returns the publication's name."""
        publication = uuid.uuid4().hex
        rows = labelled.select(*self.schema.fieldNames())
        rows.write.partitionBy("snapshot_date", "split").parquet(join_path(self.root, "data", publication))
        return publication

    def commit(self, publication: str, days: Sequence[_dt.date]) -> None:
        """Make a staged publication the current one for ``days``, all at once."""
        rows = self.spark.createDataFrame([(day, publication) for day in days], "snapshot_date date, publication string")
        rows.coalesce(1).write.parquet(join_path(self.root, "manifest", f"commit={time.time_ns():020d}"))

    def publish(self, labelled: DataFrame, day: _dt.date) -> None:
        """Replace all splits of one date by ``labelled``'s rows, which are of
        that date and may leave a split, or all, empty."""
        self.commit(self.stage(labelled), [day])

    def read(self, day: _dt.date) -> DataFrame:
        """The rows last published for a date; empty if there are none."""
        try:
            manifest = self.spark.read.schema(_MANIFEST).parquet(join_path(self.root, "manifest"))
            current = manifest.where(F.col("snapshot_date") == F.lit(day)).agg(F.max_by("publication", "commit")).first()[0]
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            current = None
        if current is None:
            return self.spark.createDataFrame([], self.schema)
        rows = self.spark.read.schema(self.schema).parquet(join_path(self.root, "data", current))
        return rows.where(F.col("snapshot_date") == F.lit(day))
