"""Station bike flows: daily arrivals, departures and cumulative net inflow."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.trips import in_period
from velolake.schema import PERIOD_FIRST, PERIOD_LAST


def flow_events(trips: DataFrame, first=PERIOD_FIRST, last=PERIOD_LAST) -> DataFrame:
    """Each trip as up to two events: a departure on its start date, an arrival on its end date.

    Trips that neither start nor end in the period are left out by the scan.
    """
    midnight = lambda day: F.lit(day.isoformat()).cast("timestamp_ntz")
    ended = (F.col("ended_at") >= midnight(first)) & (F.col("ended_at") < midnight(last + dt.timedelta(days=1)))
    events = F.array(
        F.struct(
            F.col("start_station_id").alias("station_id"),
            F.col("started_at_date").alias("flow_date"),
            F.lit(1).alias("dep"),
            F.lit(0).alias("arr"),
        ),
        F.struct(
            F.col("end_station_id").alias("station_id"),
            F.to_date("ended_at").alias("flow_date"),
            F.lit(0).alias("dep"),
            F.lit(1).alias("arr"),
        ),
    )
    return (
        trips.where(in_period("started_at_date", first, last) | ended)
        .select(F.explode(events).alias("_e"))
        .select("_e.*")
        .where(F.col("station_id").isNotNull() & in_period("flow_date", first, last))
    )


def station_net_flow(trips: DataFrame, first=PERIOD_FIRST, last=PERIOD_LAST) -> DataFrame:
    """Per station and date with any flow: departures, arrivals and net inflow."""
    agg = (
        flow_events(trips, first, last)
        .groupBy("station_id", "flow_date")
        .agg(F.sum("dep").cast("bigint").alias("departures"), F.sum("arr").cast("bigint").alias("arrivals"))
    )
    return agg.withColumn("net_flow", F.col("arrivals") - F.col("departures"))


def rebalancing_stock(trips: DataFrame, first=PERIOD_FIRST, last=PERIOD_LAST) -> DataFrame:
    """Per station with any flow and every date of the period: net flow, running total and running minimum.

    Each station row generates its own calendar (one row per period date), so
    the station-by-date grid comes from a generator, not a cross join. The
    running sums are windows over one station's dates.
    """
    flows = station_net_flow(trips, first, last).select("station_id", "flow_date", "net_flow")
    grid = (
        flows.select("station_id")
        .distinct()
        .select("station_id", F.explode(F.sequence(F.lit(first), F.lit(last))).alias("flow_date"))
    )
    filled = grid.join(flows, ["station_id", "flow_date"], "left").select(
        "station_id", "flow_date", F.coalesce("net_flow", F.lit(0)).cast("bigint").alias("net_flow")
    )
    upto = Window.partitionBy("station_id").orderBy("flow_date").rowsBetween(Window.unboundedPreceding, 0)
    cumulative = filled.withColumn("cumulative_flow", F.sum("net_flow").over(upto).cast("bigint"))
    return cumulative.withColumn("min_cumulative", F.min("cumulative_flow").over(upto))


_EVENTS_SQL = """
(SELECT start_station_id AS station_id, started_at_date AS flow_date, 1 AS dep, 0 AS arr FROM trips_raw
 UNION ALL
 SELECT end_station_id, CAST(ended_at AS DATE), 0, 1 FROM trips_raw)
"""

STATION_NET_FLOW_SQL = f"""
SELECT station_id, flow_date, CAST(sum(dep) AS BIGINT) AS departures, CAST(sum(arr) AS BIGINT) AS arrivals,
       CAST(sum(arr) - sum(dep) AS BIGINT) AS net_flow
FROM {_EVENTS_SQL} e
WHERE station_id IS NOT NULL AND flow_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-31'
GROUP BY ALL
"""

REBALANCING_STOCK_SQL = f"""
WITH f AS ({STATION_NET_FLOW_SQL}),
g AS (SELECT s.station_id, CAST(d.flow_date AS DATE) AS flow_date
      FROM (SELECT DISTINCT station_id FROM f) s,
           (SELECT unnest(generate_series(DATE '2024-12-30', DATE '2025-01-31', INTERVAL 1 DAY)) AS flow_date) d),
n AS (SELECT g.station_id, g.flow_date, CAST(coalesce(f.net_flow, 0) AS BIGINT) AS net_flow
      FROM g LEFT JOIN f USING (station_id, flow_date)),
c AS (SELECT *, CAST(sum(net_flow) OVER (PARTITION BY station_id ORDER BY flow_date) AS BIGINT) AS cumulative_flow FROM n)
SELECT *, min(cumulative_flow) OVER (PARTITION BY station_id ORDER BY flow_date) AS min_cumulative FROM c
"""
