"""Catalog registration of the split folders.

One database, and one external Parquet table per split whose location is
that split's folder, partitioned by ``snapshot_date``. Column types are taken
from the written files, so the catalog and the data cannot disagree, and the
key and the partition column are declared. Existing databases and tables are
kept; partitions are re-discovered on every run, so a newly written date
becomes queryable by name.
"""

from __future__ import annotations

from pyspark.sql import SparkSession
from pyspark.sql import types as T


def _quote(name: str) -> str:
    return "`" + name.replace("`", "``") + "`"


def _literal(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def create_database(spark: SparkSession, name: str, comment: str) -> None:
    spark.sql(f"CREATE DATABASE IF NOT EXISTS {_quote(name)} COMMENT {_literal(comment)}")


def table_location(spark: SparkSession, database: str, table: str) -> str | None:
    """Location of an existing table, or None when there is no such table."""
    if not spark.catalog.tableExists(f"{database}.{table}"):
        return None
    rows = spark.sql(f"DESCRIBE TABLE EXTENDED {_quote(database)}.{_quote(table)}").collect()
    for r in rows:
        if r["col_name"] == "Location":
            return r["data_type"]
    return None


def _same_place(a: str, b: str) -> bool:
    def norm(p: str) -> str:
        for prefix in ("file://", "file:"):
            if p.startswith(prefix):
                p = p[len(prefix):]
        return p.rstrip("/")

    return norm(a) == norm(b)


def register_partitioned_table(
    spark: SparkSession,
    database: str,
    table: str,
    location: str,
    schema: T.StructType,
    partition_col: str = "snapshot_date",
    partition_type: str = "DATE",
) -> None:
    """Create ``database.table`` over ``location`` if absent, then discover
    its partitions. An existing table is kept; if it points elsewhere the
    call raises, since its partitions would not be the ones just written."""
    existing = table_location(spark, database, table)
    if existing is not None and not _same_place(existing, location):
        raise ValueError(
            f"table {database}.{table} already exists at {existing}, not at {location}"
        )
    cols = [
        f"{_quote(f.name)} {f.dataType.simpleString().upper()}"
        for f in schema.fields
        if f.name != partition_col
    ]
    cols.append(f"{_quote(partition_col)} {partition_type}")
    name = f"{_quote(database)}.{_quote(table)}"
    spark.sql(
        f"CREATE TABLE IF NOT EXISTS {name} ({', '.join(cols)}) USING parquet "
        f"PARTITIONED BY ({_quote(partition_col)}) LOCATION {_literal(location)}"
    )
    spark.catalog.recoverPartitions(f"{database}.{table}")
