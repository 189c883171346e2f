"""Runnable jobs: each takes a session and the folder holding the input tables.

A job reads the tables it needs (``trips_raw``, ``trip_updates``,
``archive_members``, ``trip_lines``), runs one operator or plan over them and
returns the result as a DataFrame. Jobs that write do so under a fresh run
folder inside the session's checkpoint folder, so runs never share state.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.operators import approx, durations, fleet, flows, graph, planning, quality, reports, station_times, stations, undocked, volume
from velolake.plans import versions, warehouse
from velolake.plans.ingest import ingest_into_table, load_with_log
from velolake.plans.refresh import publish_report_views as run_publish_views
from velolake.plans.refresh import refresh_trip_warehouse as run_refresh
from velolake.schema import INGEST_COLUMNS, LAKE_COLUMNS, TRIP_COLUMNS
from velolake.session import new_database, new_run_folder
from velolake.sources import archives
from velolake.sources.lake import read_lake, read_table, stream_path, table_path
from velolake.streaming import deliveries
from velolake.streaming.sinks import finish
from velolake.streaming import volume as stream_volume


def trips(spark: SparkSession, data_dir: str) -> DataFrame:
    return read_table(spark, data_dir, "trips_raw")


def _scan(spark: SparkSession, data_dir: str, store_lines: bool = False) -> archives.MemberScan:
    return archives.scan_members(read_table(spark, data_dir, "archive_members"), read_table(spark, data_dir, "trip_lines"), store_lines)


# Reports over the lake.


def filter_analysis_period(spark, data_dir):
    return reports.filter_analysis_period(trips(spark, data_dir)).select(*LAKE_COLUMNS)


def total_trips(spark, data_dir):
    return reports.total_trips(trips(spark, data_dir))


def top_start_stations(spark, data_dir):
    return reports.top_start_stations(trips(spark, data_dir))


def top_end_stations(spark, data_dir):
    return reports.top_end_stations(trips(spark, data_dir))


def ride_efficiency(spark, data_dir):
    return reports.ride_efficiency(trips(spark, data_dir))


def duration_distribution(spark, data_dir):
    return reports.duration_distribution(trips(spark, data_dir))


def daily_trip_volume(spark, data_dir):
    return reports.daily_trip_volume(trips(spark, data_dir))


def member_vs_casual(spark, data_dir):
    return reports.member_vs_casual(trips(spark, data_dir))


def trip_durations(spark, data_dir):
    return reports.trip_durations(trips(spark, data_dir))


def hourly_trip_volume(spark, data_dir):
    return volume.hourly_trip_volume(trips(spark, data_dir))


def weekday_weekend_volume(spark, data_dir):
    return volume.weekday_weekend_volume(trips(spark, data_dir))


def daily_volume_by_rider_type(spark, data_dir):
    return volume.daily_volume_by_rider_type(trips(spark, data_dir))


def rolling_7day_volume(spark, data_dir):
    return volume.rolling_7day_volume(trips(spark, data_dir))


def electric_share_by_day(spark, data_dir):
    return volume.electric_share_by_day(trips(spark, data_dir))


def midnight_crossing_trips(spark, data_dir):
    return volume.midnight_crossing_trips(trips(spark, data_dir))


def avg_speed_by_hour(spark, data_dir):
    return volume.avg_speed_by_hour(trips(spark, data_dir))


def round_trip_share(spark, data_dir):
    return volume.round_trip_share(trips(spark, data_dir))


def dockless_end_share(spark, data_dir):
    return volume.dockless_end_share(trips(spark, data_dir))


def trip_distance_histogram(spark, data_dir):
    return volume.trip_distance_histogram(trips(spark, data_dir))


def rider_type_duration_mix(spark, data_dir):
    return volume.rider_type_duration_mix(trips(spark, data_dir))


def station_weekly_summary(spark, data_dir):
    return durations.station_weekly_summary(trips(spark, data_dir))


def station_directory(spark, data_dir):
    return stations.station_directory(trips(spark, data_dir))


def station_name_changes(spark, data_dir):
    return stations.station_name_changes(trips(spark, data_dir))


def station_daily_departures(spark, data_dir):
    return stations.station_daily_departures(trips(spark, data_dir))


def station_daily_rank(spark, data_dir):
    return stations.station_daily_rank(trips(spark, data_dir))


def station_first_last_seen(spark, data_dir):
    return stations.station_first_last_seen(trips(spark, data_dir))


def peak_hour_by_station(spark, data_dir):
    return stations.peak_hour_by_station(trips(spark, data_dir))


def member_share_by_station(spark, data_dir):
    return stations.member_share_by_station(trips(spark, data_dir))


def top_station_pairs(spark, data_dir):
    return stations.top_station_pairs(trips(spark, data_dir))


def station_id_format_audit(spark, data_dir):
    return stations.station_id_format_audit(trips(spark, data_dir))


def bikes_in_use(spark, data_dir):
    return fleet.bikes_in_use(trips(spark, data_dir))


def station_hourly_availability(spark, data_dir):
    return fleet.station_hourly_availability(trips(spark, data_dir))


def trip_summary_cube(spark, data_dir):
    """The dashboard's summary, written as a table and read back."""
    db = new_database(spark, new_run_folder(spark, "summary"), "summary")
    fleet.trip_summary_cube(trips(spark, data_dir)).write.mode("overwrite").saveAsTable(f"{db}.trip_summary")
    return spark.table(f"{db}.trip_summary")


def bike_relocations(spark, data_dir):
    return fleet.bike_relocations(_scan(spark, data_dir, store_lines=True).rows())


def repair_station_ids(spark, data_dir):
    return stations.repair_station_ids(trips(spark, data_dir)).select(*LAKE_COLUMNS)


def station_history(spark, data_dir):
    """Build the station dimension as a table and read it back."""
    db = new_database(spark, new_run_folder(spark, "stations"), "stations")
    station_times.station_history(repair_station_ids(spark, data_dir)).write.saveAsTable(f"{db}.station_history")
    return spark.table(f"{db}.station_history")


def station_silences(spark, data_dir):
    return station_times.station_silences(repair_station_ids(spark, data_dir))


def locate_undocked_ends(spark, data_dir):
    return undocked.locate_undocked_ends(repair_station_ids(spark, data_dir))


def station_net_flow(spark, data_dir):
    return flows.station_net_flow(trips(spark, data_dir))


def rebalancing_stock(spark, data_dir):
    return flows.rebalancing_stock(trips(spark, data_dir))


def rebalancing_plan(spark, data_dir):
    return planning.rebalancing_plan(trips(spark, data_dir))


def station_usage_clusters(spark, data_dir):
    return planning.station_usage_clusters(trips(spark, data_dir))


def station_demand_forecast(spark, data_dir):
    """Departures in the last week of the analysis period, as forecast just before it."""
    return planning.station_demand_forecast(trips(spark, data_dir), dt.date(2025, 1, 25))


def duration_percentiles(spark, data_dir):
    return durations.duration_percentiles(trips(spark, data_dir))


def station_pair_duration(spark, data_dir):
    return durations.station_pair_duration(trips(spark, data_dir))


def long_trip_outliers(spark, data_dir):
    return durations.long_trip_outliers(trips(spark, data_dir))


def speed_outliers(spark, data_dir):
    return durations.speed_outliers(trips(spark, data_dir))


def data_quality_profile(spark, data_dir):
    return quality.data_quality_profile(trips(spark, data_dir))


def drop_duplicate_trips(spark, data_dir):
    return quality.drop_duplicate_trips(trips(spark, data_dir))


def duplicate_ride_ids(spark, data_dir):
    return quality.duplicate_ride_ids(trips(spark, data_dir))


def late_arriving_trips(spark, data_dir):
    return quality.late_arriving_trips(trips(spark, data_dir))


def archive_month_summary(spark, data_dir):
    return quality.archive_month_summary(trips(spark, data_dir))


def partition_row_counts(spark, data_dir):
    return quality.partition_row_counts(trips(spark, data_dir))


def approx_distinct_stations(spark, data_dir):
    return approx.approx_distinct_stations(trips(spark, data_dir))


def approx_distinct_station_pairs(spark, data_dir):
    return approx.approx_distinct_station_pairs(trips(spark, data_dir))


def approx_duration_quantiles(spark, data_dir):
    return approx.approx_duration_quantiles(trips(spark, data_dir))


def approx_top_stations(spark, data_dir):
    return approx.approx_top_stations(trips(spark, data_dir))


def station_components(spark, data_dir):
    return graph.station_components(trips(spark, data_dir))


def station_flow_rank(spark, data_dir):
    return graph.station_flow_rank(trips(spark, data_dir))


# Archive members and their lines.


def expand_archive_members(spark, data_dir):
    return archives.expand_archive_members(read_table(spark, data_dir, "archive_members"))


def discover_csv_members(spark, data_dir):
    return archives.discover_csv_members(read_table(spark, data_dir, "archive_members"))


def member_line_stats(spark, data_dir):
    return archives.member_line_stats(read_table(spark, data_dir, "trip_lines"), read_table(spark, data_dir, "archive_members"))


def normalize_header_names(spark, data_dir):
    return archives.normalize_header_names(_scan(spark, data_dir))


def header_layouts(spark, data_dir):
    return archives.header_layouts(_scan(spark, data_dir))


def schema_drift_by_file(spark, data_dir):
    return archives.schema_drift_by_file(_scan(spark, data_dir))


def null_token_census(spark, data_dir):
    return archives.null_token_census(_scan(spark, data_dir, store_lines=True))


def parse_trip_timestamps(spark, data_dir):
    return archives.parse_trip_timestamps(_scan(spark, data_dir, store_lines=True))


def bad_file_report(spark, data_dir):
    return _scan(spark, data_dir).report


def _ingest(spark, data_dir, label, all_columns=False):
    db = new_database(spark, new_run_folder(spark, label), label)
    members, lines = read_table(spark, data_dir, "archive_members"), read_table(spark, data_dir, "trip_lines")
    ingest_into_table(members, lines, f"{db}.raw_zone", f"{db}.member_reports", all_columns)
    return spark.table(f"{db}.raw_zone")


def ingest_trip_archives(spark, data_dir):
    """Ingest every delivered archive into a fresh raw zone, store the bad-file report and read the rows back."""
    return _ingest(spark, data_dir, "ingest").select(*INGEST_COLUMNS)


def ingest_all_columns(spark, data_dir):
    """Like ``ingest_trip_archives``, keeping whatever columns a member adds."""
    return _ingest(spark, data_dir, "ingest_all", all_columns=True).select(*LAKE_COLUMNS, "extra_columns")


def archive_load_log(spark, data_dir):
    """Load every delivery into a fresh raw zone and read the log of all member versions."""
    db = new_database(spark, new_run_folder(spark, "load_log"), "load_log")
    log = load_with_log(read_table(spark, data_dir, "archive_members"), read_table(spark, data_dir, "trip_lines"), f"{db}.raw_zone", f"{db}.load_log")
    return log.select("delivery_id", "member_path", "source_file", "landed_at", "status", "reason", "row_count", "replaced_rows", "is_current")


# Warehouse tables.


def _external(spark, data_dir, label):
    run = new_run_folder(spark, label)
    db = new_database(spark, run, label)
    ext = warehouse.create_external_trip_table(spark, f"{db}.trips_external", table_path(data_dir, "trips_raw"))
    return run, db, ext


def create_external_trip_table(spark, data_dir):
    _, _, ext = _external(spark, data_dir, "external")
    return ext


def load_partitioned_trips(spark, data_dir):
    _, db, ext = _external(spark, data_dir, "partitioned")
    return warehouse.load_partitioned_trips(ext, f"{db}.trips")


def create_clustered_trip_table(spark, data_dir):
    _, db, ext = _external(spark, data_dir, "clustered")
    return warehouse.create_clustered_trip_table(ext, f"{db}.trips_clustered")


def upsert_raw_zone(spark, data_dir):
    run = new_run_folder(spark, "upsert")
    lake = f"{run}/raw"
    warehouse.publish_raw_zone(trips(spark, data_dir), lake)
    warehouse.upsert_raw_zone(read_table(spark, data_dir, "trip_updates"), lake)
    return read_lake(spark, lake)


def restore_trip_table(spark, data_dir):
    """The warehouse table after all re-deliveries, put back to how it stood when 2025-02-08 began."""
    db = new_database(spark, new_run_folder(spark, "restore"), "restore")
    warehouse.publish_deliveries(f"{db}.trips", trips(spark, data_dir), read_table(spark, data_dir, "trip_updates"))
    return versions.restore(spark, f"{db}.trips", dt.datetime(2025, 2, 8)).select(*TRIP_COLUMNS)


def curate_trip_facts(spark, data_dir):
    db = new_database(spark, new_run_folder(spark, "curate"), "curate")
    lake = warehouse.lake_at(trips(spark, data_dir), read_table(spark, data_dir, "trip_updates"), dt.datetime.max)
    return warehouse.curate_trip_facts(lake, f"{db}.trip_facts", f"{db}.invalid_trips")


def warehouse_drift(spark, data_dir):
    """Rows that the warehouse table, built before the re-deliveries, holds wrongly or lacks."""
    table = load_partitioned_trips(spark, data_dir)
    return quality.table_drift(table, upsert_raw_zone(spark, data_dir))


def delivery_diff(spark, data_dir):
    return warehouse.delivery_diff(trips(spark, data_dir), read_table(spark, data_dir, "trip_updates"))


def incremental_partition_refresh(spark, data_dir):
    run = new_run_folder(spark, "incremental")
    db = new_database(spark, run, "incremental")
    lake = f"{run}/raw"
    warehouse.publish_raw_zone(trips(spark, data_dir), lake)
    warehouse.load_partitioned_trips(read_lake(spark, lake), f"{db}.trips")
    warehouse.incremental_partition_refresh(spark, f"{db}.trips", lake, read_table(spark, data_dir, "trip_updates"))
    return spark.table(f"{db}.trips").select(*TRIP_COLUMNS)


def publish_report_views(spark, data_dir):
    _, db, ext = _external(spark, data_dir, "views")
    warehouse.load_partitioned_trips(ext, f"{db}.trips")
    return run_publish_views(spark, f"{db}.trips", db)


def refresh_trip_warehouse(spark, data_dir):
    db = new_database(spark, new_run_folder(spark, "refresh"), "refresh")
    warehouse.create_raw_zone(trips(spark, data_dir), f"{db}.raw_zone")
    inputs = dict(
        updates=read_table(spark, data_dir, "trip_updates"),
        members=read_table(spark, data_dir, "archive_members"),
        lines=read_table(spark, data_dir, "trip_lines"),
    )
    run_refresh(spark, f"{db}.raw_zone", db, **inputs)
    return spark.table(f"{db}.trips").select(*TRIP_COLUMNS)


def quarantine_invalid_trips(spark, data_dir):
    run = new_run_folder(spark, "quarantine")
    db = new_database(spark, run, "quarantine")
    checked = quality.quarantine_invalid_trips(trips(spark, data_dir))
    clean, held = quality.write_quarantine(checked, f"{db}.trips_clean", f"{db}.trips_quarantine")
    return clean.withColumn("reason", F.lit(None).cast("string")).unionByName(held)



# Streams. Each job starts its stream twice on one checkpoint: the second
# start resumes where the first stopped and finds nothing left to apply, so
# the returned sink is the state after a restart.


def _run_twice(spark, start, *tables) -> None:
    for _ in range(2):
        finish(spark, start(), *tables)


def stream_daily_volume(spark, data_dir):
    run = new_run_folder(spark, "stream-daily")
    db = new_database(spark, run, "stream_daily")
    table = f"{db}.daily_volume"
    _run_twice(
        spark,
        lambda: stream_volume.stream_daily_volume(
            stream_volume.lake_stream(spark, stream_path(data_dir, "trips_raw")), table, f"{run}/checkpoint"
        ),
        table,
    )
    return spark.table(table).select("started_at_date", "trip_count")


def stream_station_window_counts(spark, data_dir):
    run = new_run_folder(spark, "stream-windows")
    db = new_database(spark, run, "stream_windows")
    table = f"{db}.station_windows"
    _run_twice(
        spark,
        lambda: stream_volume.stream_station_window_counts(
            stream_volume.lake_stream(spark, stream_path(data_dir, "trips_raw")), table, f"{run}/checkpoint"
        ),
        table,
    )
    return spark.table(table).select("start_station_id", "window_start", "trip_count")


def stream_upsert_latest_delivery(spark, data_dir):
    run = new_run_folder(spark, "stream-upsert")
    db = new_database(spark, run, "stream_upsert")
    lake = f"{run}/raw"
    warehouse.publish_raw_zone(trips(spark, data_dir), lake)
    _run_twice(
        spark,
        lambda: deliveries.stream_upsert_latest_delivery(
            deliveries.updates_stream(spark, stream_path(data_dir, "trip_updates")),
            lake,
            f"{db}.staged_updates",
            f"{run}/checkpoint",
        )
    )
    return read_lake(spark, lake)


def stream_ingest_trip_files(spark, data_dir):
    run = new_run_folder(spark, "stream-ingest")
    db = new_database(spark, run, "stream_ingest")
    _run_twice(
        spark,
        lambda: deliveries.stream_ingest_trip_files(
            deliveries.members_stream(spark, stream_path(data_dir, "archive_members")),
            lambda: read_table(spark, data_dir, "trip_lines"),
            f"{db}.raw_zone",
            f"{db}.applied_members",
            f"{db}.member_reports",
            f"{run}/checkpoint",
        ),
        f"{db}.raw_zone",
    )
    return spark.table(f"{db}.raw_zone").select(*INGEST_COLUMNS)


def stream_quarantine_trips(spark, data_dir):
    run = new_run_folder(spark, "stream-quarantine")
    db = new_database(spark, run, "stream_quarantine")
    clean, held = f"{db}.trips_clean", f"{db}.trips_quarantine"
    _run_twice(
        spark,
        lambda: stream_volume.stream_quarantine_trips(
            stream_volume.lake_stream(spark, stream_path(data_dir, "trips_raw")), clean, held, f"{run}/checkpoint"
        ),
        clean,
        held,
    )
    kept = spark.table(clean).select(*LAKE_COLUMNS).withColumn("reason", F.lit(None).cast("string"))
    return kept.unionByName(spark.table(held).select(*LAKE_COLUMNS, "reason"))
