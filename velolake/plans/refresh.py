"""The six report views and the whole warehouse refresh."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.plans.ingest import fresh_file_versions, fresh_member_versions, ingest_new_members, log_file_versions
from velolake.plans.sizing import insert_overwrite_partitions, materialize
from velolake.plans.warehouse import dates_of_files, load_partitioned_trips, rewrite_dates
from velolake.schema import LAKE_COLUMNS

_PERIOD = "started_at_date BETWEEN DATE'2024-12-30' AND DATE'2025-01-31'"
_DURATION = "timestampdiff(MILLISECOND, started_at, ended_at)"
_HAV = (
    "(pow(sin(radians(end_lat - start_lat) / 2), 2)"
    " + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2))"
)
_DISTANCE = f"CAST(floor(2.0 * 6371000.0 * asin(sqrt(CASE WHEN {_HAV} > 1.0 THEN 1.0 ELSE {_HAV} END)) + 0.5) AS BIGINT)"

# The six business-question views (Spark SQL), each over the partitioned trip table.
REPORT_VIEWS = {
    "total_trips": "SELECT count(*) AS trip_count FROM {table} WHERE " + _PERIOD,
    "top_start_stations": (
        "SELECT start_station_id, start_station_name, count(*) AS trip_count FROM {table} "
        "WHERE " + _PERIOD + " AND start_station_id IS NOT NULL GROUP BY start_station_id, start_station_name "
        "ORDER BY trip_count DESC, start_station_id ASC, start_station_name ASC NULLS LAST LIMIT 10"
    ),
    "ride_efficiency": (
        "SELECT rideable_type, count(*) AS trip_count, "
        "CAST(sum(d) AS DOUBLE) / CAST(count(*) AS DOUBLE) / 60000.0 AS avg_duration_min, "
        "CAST(sum(m) AS DOUBLE) / CAST(count(*) AS DOUBLE) / 1000.0 AS avg_distance_km, "
        "CAST(sum(m) AS DOUBLE) * 3600.0 / CAST(sum(d) AS DOUBLE) AS speed_kmh "
        f"FROM (SELECT rideable_type, {_DURATION} AS d, {_DISTANCE} AS m FROM {{table}} WHERE {_PERIOD}) t "
        "WHERE d > 0 AND m IS NOT NULL GROUP BY rideable_type"
    ),
    "duration_distribution": (
        "SELECT CASE WHEN d IS NULL OR d <= 0 THEN 'unknown' WHEN d < 600000 THEN 'short' "
        "WHEN d < 1800000 THEN 'medium' ELSE 'long' END AS duration_category, count(*) AS trip_count "
        f"FROM (SELECT {_DURATION} AS d FROM {{table}} WHERE {_PERIOD}) t GROUP BY 1"
    ),
    "daily_trip_volume": (
        "SELECT started_at_date, count(*) AS trip_count FROM {table} WHERE " + _PERIOD + " GROUP BY started_at_date"
    ),
    "member_vs_casual": (
        "SELECT member_casual, count(*) AS trip_count, "
        "try_divide(CAST(count(*) AS DOUBLE), CAST(sum(count(*)) OVER () AS DOUBLE)) AS trip_share, "
        "try_divide(CAST(sum(CASE WHEN d > 0 THEN d END) AS DOUBLE), "
        "CAST(count(CASE WHEN d > 0 THEN 1 END) AS DOUBLE)) / 60000.0 AS avg_duration_min "
        f"FROM (SELECT member_casual, {_DURATION} AS d FROM {{table}} WHERE {_PERIOD}) t GROUP BY member_casual"
    ),
}


def publish_report_views(spark: SparkSession, table: str, database: str) -> DataFrame:
    """Create or replace the six catalog views over ``table`` in ``database``; return each view's row count."""
    counts = []
    for name, sql in REPORT_VIEWS.items():
        spark.sql(f"CREATE OR REPLACE VIEW {database}.{name} AS {sql.format(table=table)}")
        counts.append(spark.table(f"{database}.{name}").agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit(name).alias("view_name"), "row_count"
        ))
    return reduce(DataFrame.unionAll, counts)


def refresh_trip_warehouse(
    spark: SparkSession,
    raw_table: str,
    database: str,
    updates: DataFrame,
    members: DataFrame,
    lines: DataFrame,
    table: str = "trips",
    incremental: bool = False,
) -> DataFrame:
    """Ingest new archive members, apply new re-deliveries, rebuild the partitioned table and publish the views.

    ``raw_table`` is the raw zone, a catalog table partitioned by source_file. A
    member whose newest version is bad or without rows leaves no rows in it.

    Members and file versions already applied are logged in ``database``, so a
    run ingests and upserts only what is new; every write replaces what it
    covers, so a second run with the same inputs leaves the lake, the table
    and the views as they were; when nothing is new the table is not rebuilt
    at all. With ``incremental`` and an existing table, only the dates that
    changed files had or have are rewritten, instead of the whole table. Returns a
    run report: one row per member ingested now, file version applied now, the
    table and each view.
    """
    target = f"{database}.{table}"
    date_by_date = incremental and spark.catalog.tableExists(target)
    fresh_members = fresh_member_versions(members, f"{database}.applied_members")
    fresh = fresh_file_versions(updates, f"{database}.applied_files")
    changed_files = fresh_members.select("source_file").unionByName(fresh.select("source_file"))
    old_dates = dates_of_files(spark.table(raw_table), changed_files) if date_by_date else []
    report = ingest_new_members(members, lines, raw_table, f"{database}.applied_members", fresh_members)
    newest = updates.join(fresh, ["source_file", "delivered_at"], "left_semi")
    replaced = materialize(newest.groupBy("source_file").agg(F.count(F.lit(1)).alias("row_count")))
    insert_overwrite_partitions(newest.select(*LAKE_COLUMNS).hint("rebalance", "source_file"), raw_table)
    log_file_versions(fresh, f"{database}.applied_files")
    # With nothing new ingested or applied, the lake is as the table was built
    # from, so the rebuild (the costly step) is skipped and the table stays.
    changed = not spark.catalog.tableExists(target) or not report.isEmpty() or not fresh.isEmpty()
    if changed and date_by_date:
        new_dates = dates_of_files(spark.table(raw_table), changed_files)
        rewrite_dates(target, spark.table(raw_table), list(set(old_dates) | set(new_dates)))
        rebuilt = spark.table(target)
    elif changed:
        rebuilt = load_partitioned_trips(spark.table(raw_table), target)
    else:
        rebuilt = spark.table(target)
    views = publish_report_views(spark, target, database)
    parts = [
        report.select(F.lit("ingest").alias("stage"), F.col("source_file").alias("name"), "status", "row_count"),
        replaced.select(F.lit("upsert").alias("stage"), F.col("source_file").alias("name"), F.lit("replaced").alias("status"), "row_count"),
        rebuilt.agg(F.count(F.lit(1)).alias("row_count")).select(
            F.lit("table").alias("stage"),
            F.lit(target).alias("name"),
            F.lit("rebuilt" if changed else "unchanged").alias("status"),
            "row_count",
        ),
        views.select(F.lit("view").alias("stage"), F.col("view_name").alias("name"), F.lit("published").alias("status"), "row_count"),
    ]
    return reduce(DataFrame.unionByName, parts)


def _count_sql(name: str, sql: str) -> str:
    return f"SELECT '{name}' AS view_name, count(*) AS row_count FROM ({sql}) v"


def _report_view_counts_sql() -> str:
    from velolake.operators import reports

    sources = {
        "total_trips": reports.TOTAL_TRIPS_SQL,
        "top_start_stations": reports.TOP_START_STATIONS_SQL,
        "ride_efficiency": reports.RIDE_EFFICIENCY_SQL,
        "duration_distribution": reports.DURATION_DISTRIBUTION_SQL,
        "daily_trip_volume": reports.DAILY_TRIP_VOLUME_SQL,
        "member_vs_casual": reports.MEMBER_VS_CASUAL_SQL,
    }
    return "\nUNION ALL\n".join(_count_sql(n, s) for n, s in sources.items())


# Reference SQL (DuckDB dialect) of the published views' row counts.
REPORT_VIEW_COUNTS_SQL = _report_view_counts_sql()
