"""An append-only model-version table in a folder of commits.

Each append writes its rows to a new ``commit=<id>`` subfolder, ids sorting
by time, and returns exactly those rows read back; readers see every commit.
Nothing is rewritten, so a reader never sees a half-replaced table. The table
assumes a single writer at a time, like the registry it replaces.
"""

from __future__ import annotations

import time
import uuid

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession

from churnlake.operators.registry import VERSION_SCHEMA, as_version_rows
from churnlake.session import join_path


class VersionTable:
    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path

    def read(self) -> DataFrame:
        """All rows of all commits (empty, with the schema, when new)."""
        try:
            df = self.spark.read.schema(VERSION_SCHEMA).parquet(self.path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return self.spark.createDataFrame([], VERSION_SCHEMA)
        return df.select(*VERSION_SCHEMA.fieldNames())

    def append(self, rows: DataFrame) -> DataFrame:
        """Write ``rows`` as a new commit and return them as written."""
        commit = f"{time.time_ns():020d}-{uuid.uuid4().hex[:8]}"
        target = join_path(self.path, f"commit={commit}")
        as_version_rows(rows).write.parquet(target)
        return self.spark.read.schema(VERSION_SCHEMA).parquet(target)

    def is_empty(self) -> bool:
        return self.read().limit(1).count() == 0

    @classmethod
    def seeded(cls, spark: SparkSession, path: str, history: DataFrame) -> "VersionTable":
        """A table at ``path`` that starts from ``history`` when it is new."""
        table = cls(spark, path)
        if table.is_empty():
            table.append(history)
        return table
