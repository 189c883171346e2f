"""Bikes on the road, hourly station stock, moved bikes and the dashboard's summary table."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.trips import duration_ms, in_period
from velolake.schema import PERIOD_FIRST, PERIOD_LAST


def _midnight(day: dt.date) -> Column:
    return F.lit(day.isoformat()).cast("timestamp_ntz")


def _hour_of(at: str) -> Column:
    """The whole wall-clock hour of a time; no time zone is involved."""
    return F.to_date(at).cast("timestamp_ntz") + F.make_dt_interval(F.lit(0), F.hour(at))


def bikes_in_use(trips: DataFrame, first=PERIOD_FIRST, last=PERIOD_LAST) -> DataFrame:
    """Per hour of the period: bikes in use at its start, the most in use at one instant, and the earliest such instant.

    Starts count up and ends count down. Changes are summed per instant, the
    running sum is taken within each hour, and only the hours' totals are summed
    over the whole period (one row per hour of the calendar).
    """
    begin, end = _midnight(first), _midnight(last + dt.timedelta(days=1))
    rides = trips.where((F.col("ended_at") > F.col("started_at")) & (F.col("started_at") < end) & (F.col("ended_at") > begin))
    started = F.struct(F.greatest(F.col("started_at"), begin).alias("at"), F.lit(1).alias("change"))
    ended = F.struct(F.col("ended_at").alias("at"), F.lit(-1).alias("change"))
    changes = rides.select(F.inline(F.array(started, ended))).where(F.col("at") < end)
    hour = F.expr("interval 1 hour")
    hours = trips.sparkSession.range(1).select(F.explode(F.sequence(begin, end - hour, hour)).alias("at"), F.lit(0).alias("change"))
    instants = changes.union(hours).groupBy("at").agg(F.sum("change").alias("change")).withColumn("hour_start", _hour_of("at"))
    earlier = Window.orderBy("hour_start").rowsBetween(Window.unboundedPreceding, -1)
    totals = instants.groupBy("hour_start").agg(F.sum("change").alias("_total"))
    before = totals.select("hour_start", F.coalesce(F.sum("_total").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("hour_start").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    used = instants.withColumn("_within", F.sum("change").over(within)).join(before, "hour_start")
    used = used.withColumn("in_use", F.col("_before") + F.col("_within"))
    peak = F.min(F.struct((-F.col("in_use")).alias("less"), "at"))
    found = used.groupBy("hour_start").agg(F.max(F.when(F.col("at") == F.col("hour_start"), F.col("in_use"))).alias("in_use_at_start"), peak.alias("_peak"))
    return found.select("hour_start", "in_use_at_start", (-F.col("_peak.less")).alias("peak_in_use"), F.col("_peak.at").alias("peak_at"))


def station_hourly_availability(trips: DataFrame, first=PERIOD_FIRST, last=PERIOD_LAST) -> DataFrame:
    """Per station, date with any flow and hour 0 to 23: departures, arrivals and the net inflow since midnight."""
    begin, end = _midnight(first), _midnight(last + dt.timedelta(days=1))
    event = lambda station, date, at, out: F.struct(
        F.col(station).alias("station_id"), date.alias("flow_date"), F.hour(at).alias("hour"), F.lit(out).alias("dep"), F.lit(1 - out).alias("arr")
    )
    events = F.array(
        event("start_station_id", F.col("started_at_date"), "started_at", 1),
        event("end_station_id", F.to_date("ended_at"), "ended_at", 0),
    )
    flows = (
        trips.where(in_period("started_at_date", first, last) | ((F.col("ended_at") >= begin) & (F.col("ended_at") < end)))
        .select(F.inline(events))
        .where(F.col("station_id").isNotNull() & F.col("hour").isNotNull() & in_period("flow_date", first, last))
        .groupBy("station_id", "flow_date", "hour")
        .agg(F.sum("dep").alias("dep"), F.sum("arr").alias("arr"))
    )
    # At most 24 entries a day.
    days = flows.groupBy("station_id", "flow_date").agg(F.map_from_entries(F.collect_list(F.struct("hour", F.struct("dep", "arr")))).alias("_flow"))
    hours = days.select("station_id", "flow_date", "_flow", F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    count = lambda name: F.coalesce(F.try_element_at("_flow", F.col("hour"))[name], F.lit(0)).cast("bigint")
    hours = hours.select("station_id", "flow_date", "hour", count("dep").alias("departures"), count("arr").alias("arrivals"))
    upto = Window.partitionBy("station_id", "flow_date").orderBy("hour").rowsBetween(Window.unboundedPreceding, 0)
    return hours.withColumn("cumulative_flow", F.sum(F.col("arrivals") - F.col("departures")).over(upto))


def trip_summary_cube(trips: DataFrame, first=PERIOD_FIRST, last=PERIOD_LAST) -> DataFrame:
    """Trips and ride time by date, rider type and bike type, with every subtotal; flags tell totals from missing values."""
    keys = {"started_at_date": "all_dates", "member_casual": "all_rider_types", "rideable_type": "all_bike_types"}
    timed = F.when(F.col("_ms") > 0, F.col("_ms"))
    return (
        trips.where(in_period("started_at_date", first, last))
        .select(*keys, duration_ms().alias("_ms"))
        .cube(*keys)
        .agg(
            *[(F.grouping(key) == 1).alias(flag) for key, flag in keys.items()],
            F.count(F.lit(1)).alias("trip_count"),
            F.count(timed).alias("timed_trips"),
            F.coalesce(F.sum(timed), F.lit(0)).cast("bigint").alias("total_duration_ms"),
        )
    )


def bike_relocations(rides: DataFrame) -> DataFrame:
    """Bikes whose next ride starts at another station than the one where the last ended; repeated rows count once."""
    order = ("started_at", "ended_at", "ride_id", "start_station_id", "end_station_id")
    known = rides.where("bike_number is not null and started_at is not null").distinct()
    by_bike = Window.partitionBy("bike_number").orderBy(*[F.asc_nulls_first(c) for c in order])
    return (
        known.withColumn("from_station_id", F.lag("end_station_id").over(by_bike))
        .withColumn("left_at", F.lag("ended_at").over(by_bike))
        .where("from_station_id <> start_station_id")
        .select("bike_number", "from_station_id", "left_at", F.col("start_station_id").alias("to_station_id"), F.col("started_at").alias("found_at"))
    )


BIKES_IN_USE_SQL = """
WITH rides AS (SELECT started_at, ended_at FROM trips_raw WHERE ended_at > started_at),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-12-30', TIMESTAMP '2025-01-31 23:00', INTERVAL 1 HOUR)) AS instant),
instants AS (SELECT instant FROM hours UNION
             SELECT started_at FROM rides WHERE started_at >= TIMESTAMP '2024-12-30' AND started_at < TIMESTAMP '2025-02-01'),
used AS (SELECT i.instant, date_trunc('hour', i.instant) AS hour_start, count(r.started_at) AS n
         FROM instants i LEFT JOIN rides r ON r.started_at <= i.instant AND i.instant < r.ended_at GROUP BY ALL)
SELECT hour_start, max(CASE WHEN instant = hour_start THEN n END) AS in_use_at_start, max(n) AS peak_in_use,
       first(instant ORDER BY n DESC, instant) AS peak_at
FROM used GROUP BY hour_start
"""

STATION_HOURLY_AVAILABILITY_SQL = """
WITH e AS (SELECT start_station_id AS station_id, started_at_date AS flow_date, hour(started_at) AS hour, 1 AS dep, 0 AS arr
           FROM trips_raw WHERE started_at IS NOT NULL
           UNION ALL SELECT end_station_id, CAST(ended_at AS DATE), hour(ended_at), 0, 1 FROM trips_raw WHERE ended_at IS NOT NULL),
k AS (SELECT * FROM e WHERE station_id IS NOT NULL AND flow_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-31'),
g AS (SELECT DISTINCT station_id, flow_date, h.hour FROM k, (SELECT unnest(range(24)) AS hour) h),
n AS (SELECT g.station_id, g.flow_date, CAST(g.hour AS INT) AS hour, CAST(coalesce(sum(dep), 0) AS BIGINT) AS departures,
             CAST(coalesce(sum(arr), 0) AS BIGINT) AS arrivals
      FROM g LEFT JOIN k USING (station_id, flow_date, hour) GROUP BY ALL)
SELECT *, CAST(sum(arrivals - departures) OVER (PARTITION BY station_id, flow_date ORDER BY hour) AS BIGINT) AS cumulative_flow FROM n
"""

TRIP_SUMMARY_CUBE_SQL = """
WITH t AS (SELECT started_at_date, member_casual, rideable_type, date_diff('millisecond', started_at, ended_at) AS ms
           FROM trips_raw WHERE started_at_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-31')
SELECT started_at_date, member_casual, rideable_type, grouping(started_at_date) = 1 AS all_dates,
       grouping(member_casual) = 1 AS all_rider_types, grouping(rideable_type) = 1 AS all_bike_types, count(*) AS trip_count,
       count(*) FILTER (ms > 0) AS timed_trips, CAST(coalesce(sum(ms) FILTER (ms > 0), 0) AS BIGINT) AS total_duration_ms
FROM t GROUP BY CUBE (started_at_date, member_casual, rideable_type)
"""
