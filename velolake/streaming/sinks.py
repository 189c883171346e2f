"""Idempotent micro-batch sinks over catalog tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.plans.sizing import insert_overwrite_partitions, materialize


def create_table_like(spark: SparkSession, table: str, schema, partition_col: str) -> None:
    """Create an empty managed Parquet table partitioned by ``partition_col`` unless it exists."""
    if spark.catalog.tableExists(table):
        return
    cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
    spark.sql(f"CREATE TABLE {table} ({cols}) USING parquet PARTITIONED BY (`{partition_col}`)")


def overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions of ``table`` that ``df`` has rows for."""
    insert_overwrite_partitions(df, table)


def merge_by_key(updates: DataFrame, table: str, keys: list[str], partition_col: str) -> None:
    """Upsert rows into ``table`` by ``keys``, rewriting only the partitions the updates touch.

    The merged partitions are checkpointed before the write so the write does
    not read the table it overwrites.
    """
    spark = updates.sparkSession
    spark.catalog.refreshTable(table)
    updates = materialize(updates)
    parts = [r[0] for r in updates.select(partition_col).distinct().collect()]
    if not parts:
        return
    current = spark.table(table).where(F.col(partition_col).isin(*parts))
    kept = current.join(updates.select(*keys), keys, "left_anti")
    merged = materialize(kept.unionByName(updates.select(*current.columns)))
    overwrite_partitions(merged, table)


def finish(spark: SparkSession, query, *tables: str) -> None:
    """Wait for a stream to stop, raise its failure, and refresh the tables it wrote.

    A stream runs on a clone of the session; refreshing makes the caller's
    session list the files the stream wrote.
    """
    query.awaitTermination()
    failure = query.exception()
    if failure is not None:
        raise failure
    for t in tables:
        spark.catalog.refreshTable(t)
