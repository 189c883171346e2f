"""Merge the many small files that repeated loads leave in a partitioned table."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.plans.sizing import insert_overwrite_partitions, materialize
from velolake.plans.versions import own_version

FILE_BYTES = 128 * 1024 * 1024


def partition_files(spark: SparkSession, version: str, partition_by: str) -> DataFrame:
    """Rows, data files and bytes per partition value; only file footers and folder names are read."""
    spark.catalog.refreshTable(version)
    files = spark.table(version).groupBy(partition_by, F.col("_metadata.file_path").alias("_path")).agg(
        F.count(F.lit(1)).alias("_rows"), F.first("_metadata.file_size").alias("_bytes")
    )
    return files.groupBy(partition_by).agg(
        F.sum("_rows").alias("row_count"), F.count(F.lit(1)).alias("files"), F.sum("_bytes").alias("bytes")
    )


def _contents(rows: DataFrame, partition_by: str) -> dict:
    """Number of rows and a sum over hashes of all their columns, per partition value."""
    digest = F.sum(F.xxhash64(*rows.columns).cast("decimal(38,0)"))
    return {r[0]: (r[1], r[2]) for r in rows.groupBy(partition_by).agg(F.count(F.lit(1)), digest).collect()}


def compact(spark: SparkSession, table: str, partition_by: str, file_bytes: int = FILE_BYTES) -> DataFrame:
    """Merge files within each partition of ``table`` until none has more than its size needs; no row changes.

    Only partitions with files to merge are rewritten. Their rows are first copied and
    compared with the stored ones; then the copy replaces the old files. If that
    stops halfway, the copy still holds every row. Returns per partition value the rows and the number of files
    before and after.
    """
    version = own_version(spark, table, partition_by)
    before = materialize(partition_files(spark, version, partition_by))
    sizes = before
    while True:
        needed = F.greatest(F.ceil(F.col("bytes") / file_bytes), F.lit(1)).cast("int")
        plan = sizes.select(F.col(partition_by).alias("_value"), "files", needed.alias("_needed")).where("files > _needed").drop("files")
        if plan.isEmpty():
            break
        stored = spark.table(version)
        chosen = stored.join(F.broadcast(plan), F.col(partition_by).eqNullSafe(F.col("_value")))
        copy = materialize(chosen.withColumn("_file", F.pmod(F.xxhash64(*stored.columns), "_needed")).drop("_value", "_needed"))
        was = _contents(chosen.select(*stored.columns), partition_by)
        if _contents(copy.select(*stored.columns), partition_by) != was:
            raise RuntimeError(f"the copy of {version} differs from its stored rows; nothing was replaced")
        insert_overwrite_partitions(copy.repartition(partition_by, "_file"), version)
        sizes = materialize(partition_files(spark, version, partition_by))
    after = sizes.select(F.col(partition_by).alias("_value"), F.col("files").alias("files_after"))
    both = before.join(after, F.col(partition_by).eqNullSafe(F.col("_value")))
    return both.select(partition_by, "row_count", F.col("files").alias("files_before"), "files_after")
