"""Write-mode helpers, stored intermediate results and the spreading of narrow inputs."""

from __future__ import annotations

import uuid
from collections.abc import Callable
from contextlib import contextmanager

from pyspark.sql import DataFrame


@contextmanager
def dynamic_partition_overwrite(spark):
    """Make ``insertInto(..., overwrite=True)`` replace only the partitions written.

    Table inserts take the overwrite mode from the session, not from writer
    options, so the setting is switched for the duration of the insert.
    """
    key = "spark.sql.sources.partitionOverwriteMode"
    before = spark.conf.get(key, "static")
    spark.conf.set(key, "dynamic")
    try:
        yield
    finally:
        spark.conf.set(key, before)


def insert_overwrite_partitions(df: DataFrame, table: str) -> None:
    """Replace exactly the partitions of ``table`` that ``df`` has rows for (columns matched by name)."""
    spark = df.sparkSession
    target = spark.table(table).columns
    with dynamic_partition_overwrite(spark):
        df.select(*target).write.insertInto(table, overwrite=True)


def spread(df: DataFrame) -> DataFrame:
    """Round-robin ``df`` over the cluster's cores when it arrives in fewer partitions than cores.

    Used before CPU-heavy per-row work such as parsing CSV lines. A large
    input already comes in many more file splits than there are cores, so
    there this changes nothing; a small input held in one Parquet row group
    would otherwise be parsed by a single task.
    """
    try:
        cores = df.sparkSession.sparkContext.defaultParallelism
        narrow = df.rdd.getNumPartitions() < cores
    except Exception:
        # Sessions without a local SparkContext (Spark Connect) keep the input as it is.
        return df
    return df.repartition(cores) if narrow else df


_temporary: list[list[str]] = []  # folders written inside each open ``temporary_tables``


def materialize(df: DataFrame) -> DataFrame:
    """``df`` written once as Parquet under the checkpoint folder and read back.

    The write runs under adaptive execution (small shuffles are coalesced),
    the plan is computed once, and the result's lineage starts at the stored
    files in shared storage, so a lost executor never recomputes what came
    before. Each call writes a fresh folder of its own.
    """
    from velolake.session import checkpoint_root

    spark = df.sparkSession
    path = f"{checkpoint_root(spark)}/velolake-stage-{uuid.uuid4().hex}"
    if _temporary:
        _temporary[-1].append(path)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def with_temporary_tables(make: Callable[[], DataFrame]) -> DataFrame:
    """The stored result of ``make()``; the tables that it stored on the way are removed."""
    inside: list[str] = []
    _temporary.append(inside)
    try:
        made = make()
    finally:
        _temporary.pop()
    result = materialize(made)
    spark = result.sparkSession
    for path in inside:
        folder = spark._jvm.org.apache.hadoop.fs.Path(path)
        folder.getFileSystem(spark._jsc.hadoopConfiguration()).delete(folder, True)
    return result
