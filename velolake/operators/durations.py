"""Ride durations: percentiles, station-pair travel times and outliers."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions.trips import distance_m, duration_ms, ratio, speed_kmh
from velolake.operators.quantiles import exact_percentiles
from velolake.operators.reports import filter_analysis_period
from velolake.operators.sql_common import DISTANCE_M, DURATION_MS, PERIOD_TRIPS

DAY_MS = 86400000


def positive_durations(trips: DataFrame, *keep: str) -> DataFrame:
    return filter_analysis_period(trips).select(*keep, duration_ms().alias("duration_ms")).where(F.col("duration_ms") > 0)


def duration_percentiles(trips: DataFrame) -> DataFrame:
    """Exact nearest-rank median, 90th and 99th percentile of positive durations per bike type."""
    p = exact_percentiles(
        positive_durations(trips, "rideable_type"),
        ["rideable_type"],
        "duration_ms",
        {"p50_ms": 50, "p90_ms": 90, "p99_ms": 99},
    )
    return p.select("rideable_type", F.col("n").alias("trip_count"), "p50_ms", "p90_ms", "p99_ms")


def station_pair_duration(trips: DataFrame) -> DataFrame:
    """Per (start, end) station pair: trips, nearest-rank median, shortest and longest positive duration."""
    t = positive_durations(trips, "start_station_id", "end_station_id").where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    keys = ["start_station_id", "end_station_id"]
    med = exact_percentiles(t, keys, "duration_ms", {"median_ms": 50})
    ext = t.groupBy(*keys).agg(F.min("duration_ms").alias("min_ms"), F.max("duration_ms").alias("max_ms"))
    return med.join(ext, keys).select(*keys, F.col("n").alias("trip_count"), "median_ms", "min_ms", "max_ms")


def long_trip_outliers(trips: DataFrame, min_ms: int = DAY_MS) -> DataFrame:
    """Trip rows lasting at least ``min_ms`` (a day by default), whole lake."""
    return trips.select("source_file", "ride_id", "started_at", "ended_at", duration_ms().alias("duration_ms")).where(
        F.col("duration_ms") >= min_ms
    )


def speed_outliers(trips: DataFrame, max_kmh: float = 40.0) -> DataFrame:
    """Trip rows whose straight-line speed exceeds ``max_kmh``, whole lake."""
    t = trips.select("source_file", "ride_id", distance_m().alias("distance_m"), duration_ms().alias("duration_ms"))
    t = t.where((F.col("duration_ms") > 0) & F.col("distance_m").isNotNull())
    return t.withColumn("speed_kmh", speed_kmh()).where(F.col("speed_kmh") > max_kmh)


DURATION_PERCENTILES_SQL = f"""
WITH d AS (SELECT rideable_type, {DURATION_MS} AS v FROM {PERIOD_TRIPS} t WHERE {DURATION_MS} > 0),
r AS (SELECT rideable_type, v, row_number() OVER (PARTITION BY rideable_type ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY rideable_type) AS n FROM d)
SELECT rideable_type, max(n) AS trip_count,
  max(CASE WHEN rn = (n * 50 + 99) // 100 THEN v END) AS p50_ms,
  max(CASE WHEN rn = (n * 90 + 99) // 100 THEN v END) AS p90_ms,
  max(CASE WHEN rn = (n * 99 + 99) // 100 THEN v END) AS p99_ms
FROM r GROUP BY rideable_type
"""

STATION_PAIR_DURATION_SQL = f"""
WITH d AS (SELECT start_station_id, end_station_id, {DURATION_MS} AS v FROM {PERIOD_TRIPS} t
           WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL AND {DURATION_MS} > 0),
r AS (SELECT *, row_number() OVER (PARTITION BY start_station_id, end_station_id ORDER BY v) AS rn,
             count(*) OVER (PARTITION BY start_station_id, end_station_id) AS n FROM d)
SELECT start_station_id, end_station_id, max(n) AS trip_count,
       max(CASE WHEN rn = (n * 50 + 99) // 100 THEN v END) AS median_ms, min(v) AS min_ms, max(v) AS max_ms
FROM r GROUP BY ALL
"""

LONG_TRIP_OUTLIERS_SQL = f"""
SELECT source_file, ride_id, started_at, ended_at, {DURATION_MS} AS duration_ms
FROM trips_raw WHERE {DURATION_MS} >= 86400000
"""

SPEED_OUTLIERS_SQL = f"""
SELECT * FROM (
  SELECT source_file, ride_id, m AS distance_m, d AS duration_ms, CAST(m AS DOUBLE) * 3600.0 / CAST(d AS DOUBLE) AS speed_kmh
  FROM (SELECT source_file, ride_id, {DISTANCE_M} AS m, {DURATION_MS} AS d FROM trips_raw) x
  WHERE d > 0 AND m IS NOT NULL) y
WHERE speed_kmh > 40
"""


def station_weekly_summary(trips: DataFrame) -> DataFrame:
    """Per start station and ISO week (its Monday) of the period: trips, member share and median positive duration.

    The median is the exact nearest-rank median over trips with a positive
    duration (null when the week has none).
    """
    t = filter_analysis_period(trips).where(F.col("start_station_id").isNotNull()).select(
        "start_station_id",
        F.date_trunc("week", F.col("started_at_date")).cast("date").alias("week_start"),
        "member_casual",
        duration_ms().alias("duration_ms"),
    )
    keys = ["start_station_id", "week_start"]
    counts = t.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.count(F.when(F.col("member_casual") == "member", 1)).alias("_members"),
    )
    med = exact_percentiles(t.where(F.col("duration_ms") > 0), keys, "duration_ms", {"median_ms": 50})
    return counts.join(med.drop("n"), keys, "left").select(
        *keys, "trip_count", ratio("_members", "trip_count").alias("member_share"), "median_ms"
    )


STATION_WEEKLY_SUMMARY_SQL = f"""
WITH t AS (SELECT start_station_id, CAST(date_trunc('week', started_at_date) AS DATE) AS week_start,
                  member_casual, {DURATION_MS} AS d
           FROM {PERIOD_TRIPS} x WHERE start_station_id IS NOT NULL),
c AS (SELECT start_station_id, week_start, count(*) AS trip_count,
             CAST(count(CASE WHEN member_casual = 'member' THEN 1 END) AS DOUBLE) / count(*) AS member_share
      FROM t GROUP BY ALL),
r AS (SELECT start_station_id, week_start, d,
             row_number() OVER (PARTITION BY start_station_id, week_start ORDER BY d) AS rn,
             count(*) OVER (PARTITION BY start_station_id, week_start) AS n
      FROM t WHERE d > 0),
m AS (SELECT start_station_id, week_start, max(CASE WHEN rn = (n * 50 + 99) // 100 THEN d END) AS median_ms
      FROM r GROUP BY ALL)
SELECT c.start_station_id, c.week_start, c.trip_count, c.member_share, m.median_ms
FROM c LEFT JOIN m USING (start_station_id, week_start)
"""
