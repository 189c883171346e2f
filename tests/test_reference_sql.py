"""Every job that has reference SQL returns what that SQL returns in DuckDB over the same tables."""

from __future__ import annotations

import pytest
from conftest import assert_same_rows, data_dir, duckdb_for

from velolake import jobs
from velolake.operators import durations, fleet, flows, quality, reports, station_times, stations, undocked, volume
from velolake.plans import refresh, warehouse
from velolake.sources import archives
from velolake.streaming import volume as stream_volume

CASES = {
    "filter_analysis_period": reports.FILTER_ANALYSIS_PERIOD_SQL,
    "total_trips": reports.TOTAL_TRIPS_SQL,
    "top_start_stations": reports.TOP_START_STATIONS_SQL,
    "top_end_stations": reports.TOP_END_STATIONS_SQL,
    "ride_efficiency": reports.RIDE_EFFICIENCY_SQL,
    "duration_distribution": reports.DURATION_DISTRIBUTION_SQL,
    "daily_trip_volume": reports.DAILY_TRIP_VOLUME_SQL,
    "member_vs_casual": reports.MEMBER_VS_CASUAL_SQL,
    "trip_durations": reports.TRIP_DURATIONS_SQL,
    "hourly_trip_volume": volume.HOURLY_TRIP_VOLUME_SQL,
    "weekday_weekend_volume": volume.WEEKDAY_WEEKEND_VOLUME_SQL,
    "daily_volume_by_rider_type": volume.DAILY_VOLUME_BY_RIDER_TYPE_SQL,
    "rolling_7day_volume": volume.ROLLING_7DAY_VOLUME_SQL,
    "electric_share_by_day": volume.ELECTRIC_SHARE_BY_DAY_SQL,
    "midnight_crossing_trips": volume.MIDNIGHT_CROSSING_TRIPS_SQL,
    "avg_speed_by_hour": volume.AVG_SPEED_BY_HOUR_SQL,
    "round_trip_share": volume.ROUND_TRIP_SHARE_SQL,
    "dockless_end_share": volume.DOCKLESS_END_SHARE_SQL,
    "trip_distance_histogram": volume.TRIP_DISTANCE_HISTOGRAM_SQL,
    "station_directory": stations.STATION_DIRECTORY_SQL,
    "station_name_changes": stations.STATION_NAME_CHANGES_SQL,
    "station_daily_departures": stations.STATION_DAILY_DEPARTURES_SQL,
    "station_daily_rank": stations.STATION_DAILY_RANK_SQL,
    "station_first_last_seen": stations.STATION_FIRST_LAST_SEEN_SQL,
    "peak_hour_by_station": stations.PEAK_HOUR_BY_STATION_SQL,
    "member_share_by_station": stations.MEMBER_SHARE_BY_STATION_SQL,
    "top_station_pairs": stations.TOP_STATION_PAIRS_SQL,
    "station_id_format_audit": stations.STATION_ID_FORMAT_AUDIT_SQL,
    "station_net_flow": flows.STATION_NET_FLOW_SQL,
    "rebalancing_stock": flows.REBALANCING_STOCK_SQL,
    "duration_percentiles": durations.DURATION_PERCENTILES_SQL,
    "station_pair_duration": durations.STATION_PAIR_DURATION_SQL,
    "long_trip_outliers": durations.LONG_TRIP_OUTLIERS_SQL,
    "speed_outliers": durations.SPEED_OUTLIERS_SQL,
    "data_quality_profile": quality.DATA_QUALITY_PROFILE_SQL,
    "drop_duplicate_trips": quality.DROP_DUPLICATE_TRIPS_SQL,
    "duplicate_ride_ids": quality.DUPLICATE_RIDE_IDS_SQL,
    "late_arriving_trips": quality.LATE_ARRIVING_TRIPS_SQL,
    "archive_month_summary": quality.ARCHIVE_MONTH_SUMMARY_SQL,
    "partition_row_counts": quality.PARTITION_ROW_COUNTS_SQL,
    "quarantine_invalid_trips": quality.QUARANTINE_INVALID_TRIPS_SQL,
    "create_external_trip_table": warehouse.EXTERNAL_TRIP_TABLE_SQL,
    "load_partitioned_trips": warehouse.PARTITIONED_TRIPS_SQL,
    "create_clustered_trip_table": warehouse.PARTITIONED_TRIPS_SQL,
    "upsert_raw_zone": warehouse.UPSERTED_LAKE_SQL,
    "delivery_diff": warehouse.DELIVERY_DIFF_SQL,
    "incremental_partition_refresh": warehouse.REFRESHED_PARTITIONED_TRIPS_SQL,
    "publish_report_views": refresh.REPORT_VIEW_COUNTS_SQL,
    "stream_daily_volume": stream_volume.STREAM_DAILY_VOLUME_SQL,
    "stream_station_window_counts": stream_volume.STREAM_STATION_WINDOW_COUNTS_SQL,
    "stream_upsert_latest_delivery": warehouse.UPSERTED_LAKE_SQL,
    "discover_csv_members": archives.DISCOVER_CSV_MEMBERS_SQL,
    "expand_archive_members": archives.EXPAND_ARCHIVE_MEMBERS_SQL,
    "member_line_stats": archives.MEMBER_LINE_STATS_SQL,
    "rider_type_duration_mix": volume.RIDER_TYPE_DURATION_MIX_SQL,
    "station_weekly_summary": durations.STATION_WEEKLY_SUMMARY_SQL,
    "stream_quarantine_trips": quality.QUARANTINE_INVALID_TRIPS_SQL,
    "bikes_in_use": fleet.BIKES_IN_USE_SQL,
    "station_hourly_availability": fleet.STATION_HOURLY_AVAILABILITY_SQL,
    "trip_summary_cube": fleet.TRIP_SUMMARY_CUBE_SQL,
    "repair_station_ids": stations.REPAIR_STATION_IDS_SQL,
    "restore_trip_table": warehouse.RESTORED_TRIPS_SQL,
    "curate_trip_facts": warehouse.CURATED_TRIPS_SQL,
    "locate_undocked_ends": undocked.LOCATE_UNDOCKED_ENDS_SQL,
    "station_history": station_times.STATION_HISTORY_SQL,
    "station_silences": station_times.STATION_SILENCES_SQL,
    "warehouse_drift": warehouse.WAREHOUSE_DRIFT_SQL,
}


@pytest.fixture(scope="module", params=["odd", "sf0.001"])
def folder(request):
    return data_dir(request.param)


@pytest.fixture(scope="module")
def con(folder):
    return duckdb_for(folder)


@pytest.mark.parametrize("name", sorted(CASES))
def test_job_matches_reference_sql(spark, folder, con, name):
    actual = getattr(jobs, name)(spark, folder).toPandas()
    expected = con.sql(CASES[name]).df()
    assert_same_rows(actual, expected)
