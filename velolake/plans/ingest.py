"""Ingest of delivered archives into the raw zone, with a report of bad members."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.plans.sizing import insert_overwrite_partitions, materialize
from velolake.plans.warehouse import publish_raw_zone
from velolake.schema import INGEST_COLUMNS
from velolake.sources.archives import discover_csv_members, scan_members


def ingest_trip_archives(members: DataFrame, lines: DataFrame, lake_path: str, columns=INGEST_COLUMNS) -> DataFrame:
    """Load every current good CSV member into the raw zone at ``lake_path``; return the bad-file report.

    The report (one row per considered member) is computed first and
    checkpointed; it is small and decides which members are written. Each
    member's rows then replace that member's source_file partition, so a
    rerun or a later delivery of the same member replaces instead of adding,
    and partitions of other files stay untouched. Members whose path escapes
    the archive or sits in a folder are never considered.
    """
    scan = scan_members(members, lines, store_lines=True)
    scan.report = materialize(scan.report)
    rows = scan.rows()
    publish_raw_zone(rows, lake_path, columns)
    return scan.report


def ingest_into_table(members: DataFrame, lines: DataFrame, raw_table: str, report_table: str | None = None, all_columns: bool = False) -> DataFrame:
    """Like ``ingest_trip_archives``, into a managed catalog table partitioned by source_file.

    Good members replace their partitions. A member whose newest version is
    bad or holds no data lines gives no rows, so its partition is dropped: rows of an older version
    loaded by an earlier run do not survive. The table is created where it is
    missing. With ``all_columns`` the columns that a member adds are kept as
    text in ``extra_columns``. Returns the bad-file report; ``report_table``
    keeps that of the last ingest.
    """
    spark = members.sparkSession
    scan = scan_members(members, lines, store_lines=True)
    scan.report = materialize(scan.report)
    rows = scan.rows_with_all_columns() if all_columns else scan.rows()
    if not spark.catalog.tableExists(raw_table):
        spark.createDataFrame([], rows.schema).write.partitionBy("source_file").saveAsTable(raw_table)
    insert_overwrite_partitions(rows.hint("rebalance", "source_file"), raw_table)
    if report_table:
        scan.report.write.mode("overwrite").saveAsTable(report_table)
    drop_partitions(spark, raw_table, "source_file", scan.report.where((F.col("status") == "failed") | (F.coalesce("row_count", F.lit(0)) == 0)).select("source_file"))
    return scan.report


def drop_partitions(spark, table: str, column: str, values: DataFrame) -> None:
    """Drop the partitions of ``table`` named by the one-column DataFrame ``values``.

    The values are members of one ingest (bounded by the listing), so they
    come to the driver to issue the DDL.
    """
    for (value,) in values.distinct().collect():
        quoted = value.replace("\\", "\\\\").replace("'", "\\'")
        spark.sql(f"ALTER TABLE {table} DROP IF EXISTS PARTITION ({column} = '{quoted}')")


LOAD_LOG_DDL = (
    "delivery_id bigint, member_path string, source_file string, landed_at timestamp_ntz, status string, reason string, row_count bigint"
)


def load_with_log(members: DataFrame, lines: DataFrame, raw_table: str, log_table: str) -> DataFrame:
    """Load all deliveries into the raw zone and log what each member version held; return the log.

    Every version is read once: those that the log names already are passed over, and
    the raw zone gets the rows of the new ones that are their file's latest. A latest
    version that is bad or without rows leaves no rows of its file. The log is written
    last, so a load that stops halfway is repeated by the next one.
    """
    spark = members.sparkSession
    ensure_table(spark, log_table, LOAD_LOG_DDL)
    spark.catalog.refreshTable(log_table)
    logged = spark.table(log_table)
    new = members.join(logged, ["delivery_id", "member_path"], "left_anti")
    # Under its delivery's number each version is a file of its own.
    apart = new.withColumn("archive_name", F.concat_ws("/", F.col("delivery_id").cast("string"), "archive_name"))
    scan = scan_members(apart, lines, store_lines=True)
    scan.report = materialize(scan.report)
    version = F.col("source_file").alias("_version")
    name = F.regexp_replace("source_file", "^[^/]*/", "").alias("source_file")
    found = scan.considered.select("delivery_id", "member_path", name, "landed_at", version)
    found = materialize(found.join(scan.report.withColumnRenamed("source_file", "_version"), "_version"))
    if found.isEmpty():
        return load_log(logged)
    known = found.select("source_file", "landed_at", "delivery_id").unionByName(logged.select("source_file", "landed_at", "delivery_id"))
    latest = known.groupBy("source_file").agg(F.max(F.struct("landed_at", "delivery_id")).alias("_latest"))
    current = found.join(latest, "source_file").where(F.struct("landed_at", "delivery_id") == F.col("_latest"))
    rows = scan.rows().withColumnRenamed("source_file", "_version").join(current.select("_version", "source_file"), "_version").drop("_version")
    if not spark.catalog.tableExists(raw_table):
        rows.limit(0).write.partitionBy("source_file").saveAsTable(raw_table)
    insert_overwrite_partitions(rows.hint("rebalance", "source_file"), raw_table)
    drop_partitions(spark, raw_table, "source_file", current.where("row_count = 0").select("source_file"))
    found.select(*logged.columns).write.insertInto(log_table)
    spark.catalog.refreshTable(log_table)
    return load_log(spark.table(log_table))


def load_log(logged: DataFrame) -> DataFrame:
    """The logged member versions with the rows that each one replaced and whether it is its file's latest."""
    order = Window.partitionBy("source_file").orderBy("landed_at", "delivery_id")
    return logged.withColumns({
        "replaced_rows": F.coalesce(F.lag("row_count").over(order), F.lit(0)),
        "is_current": F.lead("delivery_id").over(order).isNull(),
    })


MEMBER_VERSIONS_DDL = "source_file string, landed_at timestamp_ntz, delivery_id bigint"
FILE_VERSIONS_DDL = "source_file string, delivered_at timestamp_ntz"


def ensure_table(spark, table: str, ddl: str) -> None:
    if not spark.catalog.tableExists(table):
        spark.sql(f"CREATE TABLE {table} ({ddl}) USING parquet")


def fresh_member_versions(members: DataFrame, versions_table: str) -> DataFrame:
    """Newest version of each CSV member in ``members`` that is newer than the one logged as applied.

    One row per member: source_file, archive_name, member_path, delivery_id,
    landed_at. Stored once (small: one row per member).
    """
    spark = members.sparkSession
    ensure_table(spark, versions_table, MEMBER_VERSIONS_DDL)
    spark.catalog.refreshTable(versions_table)
    offered = discover_csv_members(members)
    applied = spark.table(versions_table).groupBy("source_file").agg(
        F.max(F.struct("landed_at", "delivery_id")).alias("_applied")
    )
    return materialize(
        offered.join(applied, "source_file", "left")
        .where(F.col("_applied").isNull() | (F.struct("landed_at", "delivery_id") > F.col("_applied")))
        .select("source_file", "archive_name", "member_path", "delivery_id", "landed_at")
    )


def log_member_versions(fresh: DataFrame, versions_table: str) -> None:
    fresh.select("source_file", "landed_at", "delivery_id").write.mode("append").saveAsTable(versions_table)


def fresh_file_versions(updates: DataFrame, versions_table: str) -> DataFrame:
    """(source_file, delivered_at) of the newest version of each file, where newer than the logged one."""
    spark = updates.sparkSession
    ensure_table(spark, versions_table, FILE_VERSIONS_DDL)
    spark.catalog.refreshTable(versions_table)
    newest = updates.groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at"))
    applied = spark.table(versions_table).groupBy("source_file").agg(F.max("delivered_at").alias("_applied"))
    return materialize(
        newest.join(applied, "source_file", "left")
        .where(F.col("_applied").isNull() | (F.col("delivered_at") > F.col("_applied")))
        .select("source_file", "delivered_at")
    )


def log_file_versions(fresh: DataFrame, versions_table: str) -> None:
    fresh.select("source_file", "delivered_at").write.mode("append").saveAsTable(versions_table)


def ingest_new_members(members: DataFrame, lines: DataFrame, raw_table: str, versions_table: str, fresh=None):
    """Ingest only members whose newest version is not applied yet; log them after the write.

    ``fresh`` may pass in the result of ``fresh_member_versions`` when the
    caller has it already. Returns the bad-file report of the members
    ingested now (empty when nothing is new; the raw zone is then left as it is).
    """
    if fresh is None:
        fresh = fresh_member_versions(members, versions_table)
    entries = members.join(fresh.select("delivery_id", "member_path"), ["delivery_id", "member_path"], "left_semi")
    report = ingest_into_table(entries, lines, raw_table)
    log_member_versions(fresh, versions_table)
    return report
