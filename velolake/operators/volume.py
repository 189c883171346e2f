"""Trip volume over time: by hour, weekday, day type, rider type and bike type."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.trips import (
    days_of_type,
    distance_m,
    duration_category,
    duration_ms,
    is_weekend,
    iso_day_of_week,
    ratio,
    speed_kmh,
)
from velolake.operators.reports import filter_analysis_period
from velolake.operators.sql_common import DISTANCE_M, DURATION_MS, PERIOD_TRIPS
from velolake.schema import PERIOD_FIRST, PERIOD_LAST

def _rows():
    return F.count(F.lit(1))


def hourly_trip_volume(trips: DataFrame) -> DataFrame:
    """Trips in the period per ISO weekday (1 = Monday) and wall-clock start hour."""
    return (
        filter_analysis_period(trips)
        .select(iso_day_of_week().alias("day_of_week"), F.hour("started_at").cast("int").alias("hour"))
        .groupBy("day_of_week", "hour")
        .agg(_rows().alias("trip_count"))
    )


def weekday_weekend_volume(trips: DataFrame, first=PERIOD_FIRST, last=PERIOD_LAST) -> DataFrame:
    """Average trips per calendar day of each day type, by rider type.

    The divisor counts every date of that type in the period, with trips or not.
    """
    weekdays, weekends = days_of_type(first, last, False), days_of_type(first, last, True)
    t = filter_analysis_period(trips, first=first, last=last).select(
        F.when(is_weekend(), F.lit("weekend")).otherwise(F.lit("weekday")).alias("day_type"), "member_casual"
    )
    agg = t.groupBy("day_type", "member_casual").agg(_rows().alias("trip_count"))
    days = F.when(F.col("day_type") == "weekend", F.lit(weekends)).otherwise(F.lit(weekdays))
    return agg.withColumn("avg_per_day", ratio(F.col("trip_count"), days))


def daily_volume_by_rider_type(trips: DataFrame) -> DataFrame:
    """Trips per start date and rider type (null rider type its own group)."""
    return filter_analysis_period(trips).groupBy("started_at_date", "member_casual").agg(_rows().alias("trip_count"))


def rolling_7day_volume(trips: DataFrame, days: int = 7) -> DataFrame:
    """Daily trips with a trailing total over the day and the six before it.

    Daily counts are aggregated first; each day's count is then spread to the
    dates whose window it falls in, so no global window or self-join is needed.
    """
    daily = filter_analysis_period(trips).groupBy("started_at_date").agg(_rows().alias("trip_count"))
    spread = daily.select(
        "started_at_date", "trip_count", F.explode(F.sequence(F.lit(0), F.lit(days - 1))).alias("_k")
    ).select(F.date_add("started_at_date", F.col("_k")).alias("started_at_date"), "trip_count")
    window_totals = spread.groupBy("started_at_date").agg(F.sum("trip_count").alias("trips_7d"))
    return daily.join(window_totals, "started_at_date", "left").select(
        "started_at_date", "trip_count", F.col("trips_7d").cast("bigint").alias("trips_7d")
    )


def electric_share_by_day(trips: DataFrame) -> DataFrame:
    """Per start date: trips, electric-bike trips and the electric share."""
    agg = (
        filter_analysis_period(trips)
        .groupBy("started_at_date")
        .agg(_rows().alias("trip_count"), F.count(F.when(F.col("rideable_type") == "electric_bike", 1)).alias("electric_trips"))
    )
    return agg.withColumn("electric_share", ratio("electric_trips", "trip_count"))


def midnight_crossing_trips(trips: DataFrame) -> DataFrame:
    """Per start date: trips ending on a later calendar day, and the most days crossed."""
    t = filter_analysis_period(trips).select(
        "started_at_date", F.datediff(F.to_date("ended_at"), F.col("started_at_date")).alias("days")
    )
    return (
        t.where(F.col("days") > 0)
        .groupBy("started_at_date")
        .agg(_rows().alias("crossing_trips"), F.max("days").cast("int").alias("max_days"))
    )


def avg_speed_by_hour(trips: DataFrame) -> DataFrame:
    """Straight-line speed (ratio of sums) by start hour and bike type."""
    t = filter_analysis_period(trips).select(
        F.hour("started_at").cast("int").alias("hour"),
        "rideable_type",
        duration_ms().alias("duration_ms"),
        distance_m().alias("distance_m"),
    )
    agg = (
        t.where((F.col("duration_ms") > 0) & F.col("distance_m").isNotNull())
        .groupBy("hour", "rideable_type")
        .agg(_rows().alias("trip_count"), F.sum("distance_m").alias("_m"), F.sum("duration_ms").alias("_d"))
    )
    return agg.select("hour", "rideable_type", "trip_count", speed_kmh("_m", "_d").alias("speed_kmh"))


def round_trip_share(trips: DataFrame) -> DataFrame:
    """Per bike type: docked trips and how many return to their start station."""
    t = filter_analysis_period(trips).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    agg = t.groupBy("rideable_type").agg(
        _rows().alias("docked_trips"),
        F.count(F.when(F.col("start_station_id") == F.col("end_station_id"), 1)).alias("round_trips"),
    )
    return agg.withColumn("round_share", ratio("round_trips", "docked_trips"))


def dockless_end_share(trips: DataFrame) -> DataFrame:
    """Per bike type: trips and the share that ended away from any station."""
    agg = (
        filter_analysis_period(trips)
        .groupBy("rideable_type")
        .agg(_rows().alias("trip_count"), F.count(F.when(F.col("end_station_id").isNull(), 1)).alias("no_end_station"))
    )
    return agg.withColumn("share", ratio("no_end_station", "trip_count"))


def trip_distance_histogram(trips: DataFrame, bin_m: int = 500) -> DataFrame:
    """Trips per straight-line distance bin of ``bin_m`` metres."""
    d = filter_analysis_period(trips).select(distance_m().alias("distance_m")).where(F.col("distance_m").isNotNull())
    return (
        d.select((F.floor(F.col("distance_m") / F.lit(bin_m)) * F.lit(bin_m)).cast("bigint").alias("bin_start_m"))
        .groupBy("bin_start_m")
        .agg(_rows().alias("trip_count"))
    )


HOURLY_TRIP_VOLUME_SQL = f"""
SELECT CAST(isodow(started_at_date) AS INTEGER) AS day_of_week, CAST(hour(started_at) AS INTEGER) AS hour,
       count(*) AS trip_count
FROM {PERIOD_TRIPS} t GROUP BY ALL
"""

WEEKDAY_WEEKEND_VOLUME_SQL = f"""
SELECT day_type, member_casual, count(*) AS trip_count,
       CAST(count(*) AS DOUBLE) / CASE WHEN day_type = 'weekend' THEN 8 ELSE 25 END AS avg_per_day
FROM (SELECT CASE WHEN isodow(started_at_date) >= 6 THEN 'weekend' ELSE 'weekday' END AS day_type,
             member_casual FROM {PERIOD_TRIPS} t) x
GROUP BY day_type, member_casual
"""

DAILY_VOLUME_BY_RIDER_TYPE_SQL = f"""
SELECT started_at_date, member_casual, count(*) AS trip_count FROM {PERIOD_TRIPS} t GROUP BY ALL
"""

ROLLING_7DAY_VOLUME_SQL = f"""
WITH d AS (SELECT started_at_date, count(*) AS trip_count FROM {PERIOD_TRIPS} t GROUP BY 1)
SELECT a.started_at_date, a.trip_count, CAST(sum(b.trip_count) AS BIGINT) AS trips_7d
FROM d a JOIN d b ON b.started_at_date BETWEEN a.started_at_date - INTERVAL 6 DAY AND a.started_at_date
GROUP BY a.started_at_date, a.trip_count
"""

ELECTRIC_SHARE_BY_DAY_SQL = f"""
SELECT started_at_date, count(*) AS trip_count,
       count(CASE WHEN rideable_type = 'electric_bike' THEN 1 END) AS electric_trips,
       CAST(count(CASE WHEN rideable_type = 'electric_bike' THEN 1 END) AS DOUBLE) / count(*) AS electric_share
FROM {PERIOD_TRIPS} t GROUP BY 1
"""

MIDNIGHT_CROSSING_TRIPS_SQL = f"""
SELECT started_at_date, count(*) AS crossing_trips, CAST(max(days) AS INTEGER) AS max_days
FROM (SELECT started_at_date, date_diff('day', started_at_date, CAST(ended_at AS DATE)) AS days FROM {PERIOD_TRIPS} t) x
WHERE days > 0 GROUP BY 1
"""

AVG_SPEED_BY_HOUR_SQL = f"""
SELECT CAST(hour(started_at) AS INTEGER) AS hour, rideable_type, count(*) AS trip_count,
       CAST(sum(m) AS DOUBLE) * 3600.0 / CAST(sum(d) AS DOUBLE) AS speed_kmh
FROM (SELECT started_at, rideable_type, {DURATION_MS} AS d, {DISTANCE_M} AS m FROM {PERIOD_TRIPS} t) x
WHERE d > 0 AND m IS NOT NULL GROUP BY ALL
"""

ROUND_TRIP_SHARE_SQL = f"""
SELECT rideable_type, count(*) AS docked_trips,
       count(CASE WHEN start_station_id = end_station_id THEN 1 END) AS round_trips,
       CAST(count(CASE WHEN start_station_id = end_station_id THEN 1 END) AS DOUBLE) / count(*) AS round_share
FROM {PERIOD_TRIPS} t WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL GROUP BY 1
"""

DOCKLESS_END_SHARE_SQL = f"""
SELECT rideable_type, count(*) AS trip_count,
       count(CASE WHEN end_station_id IS NULL THEN 1 END) AS no_end_station,
       CAST(count(CASE WHEN end_station_id IS NULL THEN 1 END) AS DOUBLE) / count(*) AS share
FROM {PERIOD_TRIPS} t GROUP BY 1
"""

TRIP_DISTANCE_HISTOGRAM_SQL = f"""
SELECT CAST(500 * floor(m / 500) AS BIGINT) AS bin_start_m, count(*) AS trip_count
FROM (SELECT {DISTANCE_M} AS m FROM {PERIOD_TRIPS} t) x WHERE m IS NOT NULL GROUP BY 1
"""


def rider_type_duration_mix(trips: DataFrame) -> DataFrame:
    """Per rider type and duration category: trips in the period and their share of that rider type's trips."""
    t = filter_analysis_period(trips).select("member_casual", duration_category(duration_ms()).alias("duration_category"))
    agg = t.groupBy("member_casual", "duration_category").agg(_rows().alias("trip_count"))
    # The window runs over the aggregated rows of one rider type (at most four).
    total = F.sum("trip_count").over(Window.partitionBy("member_casual"))
    return agg.withColumn("share", ratio(F.col("trip_count"), total))


RIDER_TYPE_DURATION_MIX_SQL = f"""
SELECT member_casual, duration_category, count(*) AS trip_count,
       CAST(count(*) AS DOUBLE) / sum(count(*)) OVER (PARTITION BY member_casual) AS share
FROM (SELECT member_casual,
             CASE WHEN d IS NULL OR d <= 0 THEN 'unknown' WHEN d < 600000 THEN 'short'
                  WHEN d < 1800000 THEN 'medium' ELSE 'long' END AS duration_category
      FROM (SELECT member_casual, {DURATION_MS} AS d FROM {PERIOD_TRIPS} t) x) y
GROUP BY member_casual, duration_category
"""
