"""The six business questions asked of the trips in the analysis period.

Each report is one pruned scan, a partial (map-side) aggregate, a shuffle of
the small partial results and a final aggregate; top-k reports end in a
bounded ``TakeOrderedAndProject``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.trips import distance_m, duration_category, duration_ms, in_period, ratio
from velolake.operators.sql_common import DISTANCE_M, DURATION_MS, PERIOD_TRIPS


def filter_analysis_period(trips: DataFrame, date_col: str = "started_at_date", first=None, last=None) -> DataFrame:
    """Rows whose start date lies in the analysis period; null dates are left out."""
    kwargs = {k: v for k, v in (("first", first), ("last", last)) if v is not None}
    return trips.where(in_period(date_col, **kwargs))


def total_trips(trips: DataFrame) -> DataFrame:
    """One row: the number of trip rows in the period (rows, not distinct ride ids)."""
    return filter_analysis_period(trips).agg(F.count(F.lit(1)).alias("trip_count"))


def _top_stations(trips: DataFrame, side: str, k: int) -> DataFrame:
    sid, sname = f"{side}_station_id", f"{side}_station_name"
    counts = (
        filter_analysis_period(trips)
        .where(F.col(sid).isNotNull())
        .groupBy(sid, sname)
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )
    return counts.orderBy(F.col("trip_count").desc(), F.col(sid).asc(), F.col(sname).asc_nulls_last()).limit(k)


def top_start_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest (start_station_id, start_station_name) groups in the period."""
    return _top_stations(trips, "start", k)


def top_end_stations(trips: DataFrame, k: int = 10) -> DataFrame:
    """The k busiest (end_station_id, end_station_name) groups in the period."""
    return _top_stations(trips, "end", k)


def with_trip_measures(trips: DataFrame) -> DataFrame:
    """Adds duration_ms and distance_m to each trip row."""
    return trips.withColumn("duration_ms", duration_ms()).withColumn("distance_m", distance_m())


def ride_efficiency(trips: DataFrame) -> DataFrame:
    """Per bike type: trips, mean duration, mean straight-line distance and speed.

    Uses trips with a positive duration and all four coordinates. Speed is a
    ratio of sums, so long trips weigh by their length.
    """
    t = with_trip_measures(filter_analysis_period(trips)).where(
        (F.col("duration_ms") > 0) & F.col("distance_m").isNotNull()
    )
    agg = t.groupBy("rideable_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum("duration_ms").alias("_d"),
        F.sum("distance_m").alias("_m"),
    )
    n = F.col("trip_count").cast("double")
    return agg.select(
        "rideable_type",
        "trip_count",
        (F.col("_d").cast("double") / n / F.lit(60000.0)).alias("avg_duration_min"),
        (F.col("_m").cast("double") / n / F.lit(1000.0)).alias("avg_distance_km"),
        (F.col("_m").cast("double") * F.lit(3600.0) / F.col("_d").cast("double")).alias("speed_kmh"),
    )


def trip_durations(trips: DataFrame) -> DataFrame:
    """Every trip row with its duration in milliseconds and duration category."""
    return trips.select(
        "source_file",
        "ride_id",
        "started_at",
        duration_ms().alias("duration_ms"),
    ).withColumn("duration_category", duration_category("duration_ms"))


def duration_distribution(trips: DataFrame) -> DataFrame:
    """Trips in the period per duration category; the counts add up to total_trips."""
    return (
        filter_analysis_period(trips)
        .select(duration_category(duration_ms()).alias("duration_category"))
        .groupBy("duration_category")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def daily_trip_volume(trips: DataFrame) -> DataFrame:
    """Trips per start date in the period, in date order; days without trips are absent."""
    return (
        filter_analysis_period(trips)
        .groupBy("started_at_date")
        .agg(F.count(F.lit(1)).alias("trip_count"))
        .orderBy("started_at_date")
    )


def member_vs_casual(trips: DataFrame) -> DataFrame:
    """Per rider type: trips, share of the period's trips and mean positive duration."""
    t = filter_analysis_period(trips).withColumn("duration_ms", duration_ms())
    positive = F.col("duration_ms") > 0
    agg = t.groupBy("member_casual").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.sum(F.when(positive, F.col("duration_ms"))).alias("_d"),
        F.count(F.when(positive, F.lit(1))).alias("_n"),
    )
    # The window runs over the few aggregated rows (one per rider type), not trips.
    total = F.sum("trip_count").over(Window.partitionBy())
    return agg.select(
        "member_casual",
        "trip_count",
        ratio(F.col("trip_count"), total).alias("trip_share"),
        (F.try_divide(F.col("_d").cast("double"), F.col("_n").cast("double")) / F.lit(60000.0)).alias(
            "avg_duration_min"
        ),
    )


# Reference SQL of the reports above (DuckDB dialect, tables under their names).

FILTER_ANALYSIS_PERIOD_SQL = f"SELECT * FROM {PERIOD_TRIPS} t"

TOTAL_TRIPS_SQL = f"SELECT count(*) AS trip_count FROM {PERIOD_TRIPS} t"

TOP_START_STATIONS_SQL = f"""
SELECT start_station_id, start_station_name, count(*) AS trip_count
FROM {PERIOD_TRIPS} t WHERE start_station_id IS NOT NULL
GROUP BY ALL ORDER BY trip_count DESC, start_station_id, start_station_name NULLS LAST LIMIT 10
"""

TOP_END_STATIONS_SQL = f"""
SELECT end_station_id, end_station_name, count(*) AS trip_count
FROM {PERIOD_TRIPS} t WHERE end_station_id IS NOT NULL
GROUP BY ALL ORDER BY trip_count DESC, end_station_id, end_station_name NULLS LAST LIMIT 10
"""

RIDE_EFFICIENCY_SQL = f"""
SELECT rideable_type, count(*) AS trip_count,
  CAST(sum(d) AS DOUBLE) / count(*) / 60000.0 AS avg_duration_min,
  CAST(sum(m) AS DOUBLE) / count(*) / 1000.0 AS avg_distance_km,
  CAST(sum(m) AS DOUBLE) * 3600.0 / CAST(sum(d) AS DOUBLE) AS speed_kmh
FROM (SELECT rideable_type, {DURATION_MS} AS d, {DISTANCE_M} AS m FROM {PERIOD_TRIPS} t) x
WHERE d > 0 AND m IS NOT NULL GROUP BY rideable_type
"""

TRIP_DURATIONS_SQL = f"""
SELECT source_file, ride_id, started_at, {DURATION_MS} AS duration_ms,
  CASE WHEN {DURATION_MS} IS NULL OR {DURATION_MS} <= 0 THEN 'unknown'
       WHEN {DURATION_MS} < 600000 THEN 'short'
       WHEN {DURATION_MS} < 1800000 THEN 'medium' ELSE 'long' END AS duration_category
FROM trips_raw
"""

DURATION_DISTRIBUTION_SQL = f"""
SELECT CASE WHEN d IS NULL OR d <= 0 THEN 'unknown' WHEN d < 600000 THEN 'short'
            WHEN d < 1800000 THEN 'medium' ELSE 'long' END AS duration_category,
       count(*) AS trip_count
FROM (SELECT {DURATION_MS} AS d FROM {PERIOD_TRIPS} t) x GROUP BY 1
"""

DAILY_TRIP_VOLUME_SQL = f"""
SELECT started_at_date, count(*) AS trip_count FROM {PERIOD_TRIPS} t GROUP BY 1 ORDER BY 1
"""

MEMBER_VS_CASUAL_SQL = f"""
SELECT member_casual, count(*) AS trip_count,
  CAST(count(*) AS DOUBLE) / CAST(sum(count(*)) OVER () AS DOUBLE) AS trip_share,
  CAST(sum(CASE WHEN d > 0 THEN d END) AS DOUBLE) / count(CASE WHEN d > 0 THEN 1 END) / 60000.0 AS avg_duration_min
FROM (SELECT member_casual, {DURATION_MS} AS d FROM {PERIOD_TRIPS} t) x GROUP BY member_casual
"""
