"""Continuously maintained trip counts: daily volume and 15-minute station windows."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake.operators.quality import quarantine_invalid_trips
from velolake.operators.reports import filter_analysis_period
from velolake.plans.sizing import insert_overwrite_partitions
from velolake.schema import LAKE_COLUMNS, LAKE_SCHEMA, struct_of
from velolake.streaming.sinks import create_table_like, merge_by_key


def lake_stream(spark: SparkSession, folder: str, file_glob: str | None = None, max_files: int | None = None) -> DataFrame:
    """Lake rows as a stream of the Parquet files arriving in ``folder``."""
    reader = spark.readStream.schema(LAKE_SCHEMA)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def stream_daily_volume(stream: DataFrame, table: str, checkpoint: str, available_now: bool = True):
    """Keep ``table`` equal to the daily trip counts of the analysis period over all rows seen.

    No watermark: a row for any date, however late, updates that date. The
    state holds one counter per date, so it stays small; each micro-batch
    replaces the few rows of the result table, which is idempotent on replay.
    """
    counts = filter_analysis_period(stream).groupBy("started_at_date").agg(F.count(F.lit(1)).alias("trip_count"))
    spark = stream.sparkSession
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} (started_at_date date, trip_count bigint) USING parquet")

    def write(batch: DataFrame, batch_id: int) -> None:
        # The table keeps its definition; each batch replaces its rows.
        batch.select("started_at_date", "trip_count").write.insertInto(table, overwrite=True)

    writer = counts.writeStream.outputMode("complete").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


WINDOW_SCHEMA = T.StructType(
    [
        T.StructField("start_station_id", T.StringType()),
        T.StructField("window_start", T.TimestampNTZType()),
        T.StructField("trip_count", T.LongType()),
        T.StructField("window_date", T.DateType()),
    ]
)


def stream_station_window_counts(
    stream: DataFrame, table: str, checkpoint: str, minutes: int = 15, available_now: bool = True
):
    """Keep ``table`` equal to departures per start station and aligned ``minutes``-long window.

    Counts live in the streaming state (no watermark, so no row is dropped as
    late); each micro-batch emits only the windows it changed and merges them
    into the table by key, rewriting just the dates those windows fall on.
    """
    spark = stream.sparkSession
    create_table_like(spark, table, WINDOW_SCHEMA, "window_date")
    counts = (
        stream.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
        .groupBy("start_station_id", F.window("started_at", f"{minutes} minutes").alias("w"))
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .select(
            "start_station_id",
            F.col("w.start").cast("timestamp_ntz").alias("window_start"),
            "trip_count",
        )
        .withColumn("window_date", F.to_date("window_start"))
    )

    def write(batch: DataFrame, batch_id: int) -> None:
        merge_by_key(batch, table, ["start_station_id", "window_start"], "window_date")

    writer = counts.writeStream.outputMode("update").option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


# Reference SQL (DuckDB dialect) of the final sink contents after the whole input is read.

STREAM_DAILY_VOLUME_SQL = """
SELECT started_at_date, count(*) AS trip_count FROM trips_raw
WHERE started_at_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-31' GROUP BY 1
"""

STREAM_STATION_WINDOW_COUNTS_SQL = """
SELECT start_station_id, time_bucket(INTERVAL 15 MINUTE, started_at) AS window_start, count(*) AS trip_count
FROM trips_raw WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY ALL
"""


def stream_quarantine_trips(stream: DataFrame, clean_table: str, quarantine_table: str, checkpoint: str, available_now: bool = True):
    """Split arriving lake rows into usable trips and quarantined rows with the first failing reason.

    Both tables are partitioned by the micro-batch that wrote the rows: a
    replayed batch reads the same input files and replaces exactly its own
    partition, so a restart neither loses nor repeats rows, however the input
    files split a source file.
    """
    spark = stream.sparkSession
    batch_col = T.StructField("micro_batch", T.LongType())
    create_table_like(spark, clean_table, T.StructType(struct_of(LAKE_COLUMNS).fields + [batch_col]), "micro_batch")
    held_schema = T.StructType(struct_of(LAKE_COLUMNS).fields + [T.StructField("reason", T.StringType()), batch_col])
    create_table_like(spark, quarantine_table, held_schema, "micro_batch")

    def write(batch: DataFrame, batch_id: int) -> None:
        checked = quarantine_invalid_trips(batch).withColumn("micro_batch", F.lit(batch_id).cast("bigint")).persist()
        insert_overwrite_partitions(checked.where(F.col("reason").isNull()).drop("reason"), clean_table)
        insert_overwrite_partitions(checked.where(F.col("reason").isNotNull()), quarantine_table)
        checked.unpersist()

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(write)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
