"""Continuously applied file re-deliveries and archive deliveries."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from velolake.plans.ingest import fresh_member_versions, ingest_into_table, log_member_versions
from velolake.plans.sizing import insert_overwrite_partitions
from velolake.plans.warehouse import latest_versions, publish_raw_zone
from velolake.schema import INGEST_SCHEMA, LAKE_COLUMNS, LAKE_SCHEMA
from velolake.streaming.sinks import create_table_like

UPDATE_SCHEMA = T.StructType(LAKE_SCHEMA.fields + [T.StructField("delivered_at", T.TimestampNTZType())])

MEMBER_SCHEMA = T.StructType(
    [
        T.StructField("delivery_id", T.LongType()),
        T.StructField("archive_name", T.StringType()),
        T.StructField("landed_at", T.TimestampNTZType()),
        T.StructField("member_path", T.StringType()),
        T.StructField("is_directory", T.BooleanType()),
        T.StructField("uncompressed_bytes", T.LongType()),
        T.StructField("compressed_bytes", T.LongType()),
        T.StructField("modified_at", T.TimestampNTZType()),
    ]
)


def _file_stream(spark: SparkSession, folder: str, schema, file_glob: str | None, max_files: int | None) -> DataFrame:
    reader = spark.readStream.schema(schema)
    if file_glob:
        reader = reader.option("pathGlobFilter", file_glob)
    if max_files:
        reader = reader.option("maxFilesPerTrigger", str(max_files))
    return reader.parquet(folder)


def updates_stream(spark, folder, file_glob=None, max_files=None) -> DataFrame:
    return _file_stream(spark, folder, UPDATE_SCHEMA, file_glob, max_files)


def members_stream(spark, folder, file_glob=None, max_files=None) -> DataFrame:
    return _file_stream(spark, folder, MEMBER_SCHEMA, file_glob, max_files)


def _versions_table(spark: SparkSession, table: str, schema_sql: str) -> None:
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({schema_sql}) USING parquet")


def stream_upsert_latest_delivery(stream: DataFrame, lake_path: str, staging_table: str, checkpoint: str, available_now: bool = True):
    """Apply re-delivered file versions to the raw zone as they arrive, newest version per file only.

    Each micro-batch first stages its rows in ``staging_table``, partitioned
    by (source_file, micro_batch) and replaced by a replay of the same batch.
    Then every file the batch touched is rebuilt from the newest version among
    all its staged rows, which replaces the file's partition wholly. A version
    split over several arriving files is complete once its last part has
    arrived; a version older than one already staged never wins.
    """
    spark = stream.sparkSession
    schema = T.StructType(UPDATE_SCHEMA.fields + [T.StructField("micro_batch", T.LongType())])
    if not spark.catalog.tableExists(staging_table):
        cols = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)
        spark.sql(f"CREATE TABLE {staging_table} ({cols}) USING parquet PARTITIONED BY (source_file, micro_batch)")

    def apply(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        insert_overwrite_partitions(batch.withColumn("micro_batch", F.lit(batch_id).cast("bigint")), staging_table)
        # Files named by one batch are bounded by the batch, so they may come to the driver.
        files = [r[0] for r in batch.select("source_file").distinct().collect()]
        if not files:
            return
        session.catalog.refreshTable(staging_table)
        staged = session.table(staging_table).where(F.col("source_file").isin(*files))
        publish_raw_zone(latest_versions(staged).select(*LAKE_COLUMNS), lake_path)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()


def stream_ingest_trip_files(
    stream: DataFrame,
    lines: DataFrame,
    raw_table: str,
    versions_table: str,
    report_table: str,
    checkpoint: str,
    available_now: bool = True,
):
    """Ingest archive deliveries as their listings land, keeping ``raw_table`` at the newest member versions.

    Per micro-batch: the newest version of each CSV member in the batch is
    compared with the version already applied (latest landed_at, then larger
    delivery_id); newer ones are scanned against the member lines, good ones
    replace their source_file partition and bad ones drop it, since the newer
    version gives no rows. Each considered member gets a report row with its
    delivery. The raw table is written before the versions are logged.
    """
    spark = stream.sparkSession
    create_table_like(spark, raw_table, INGEST_SCHEMA, "source_file")
    _versions_table(spark, versions_table, "source_file string, landed_at timestamp_ntz, delivery_id bigint")
    _versions_table(
        spark, report_table, "delivery_id bigint, source_file string, status string, row_count bigint, reason string"
    )

    def apply(batch: DataFrame, batch_id: int) -> None:
        batch.sparkSession.catalog.refreshTable(raw_table)
        fresh = fresh_member_versions(batch, versions_table)
        if fresh.isEmpty():
            return
        entries = batch.join(fresh.select("delivery_id", "member_path"), ["delivery_id", "member_path"], "left_semi")
        # A batch names few deliveries: filtering the lines on their ids as
        # literals pushes the filter into the Parquet scan, so row groups of
        # other deliveries are skipped instead of read every batch.
        ids = [r[0] for r in fresh.select("delivery_id").distinct().collect()]
        # Lines that landed after the stream began are read too; a listing lands after its lines.
        batch_lines = (lines() if callable(lines) else lines).where(F.col("delivery_id").isin(*ids))
        member_report = ingest_into_table(entries, batch_lines, raw_table)
        report = member_report.join(fresh.select("source_file", "delivery_id"), "source_file")
        report.select("delivery_id", "source_file", "status", "row_count", "reason").write.mode("append").saveAsTable(report_table)
        log_member_versions(fresh, versions_table)

    writer = stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(apply)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime="1 minute")
    return writer.start()
