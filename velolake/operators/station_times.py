"""Stations over time: the names they had, and the stretches in which nobody used them."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.operators.stations import REPAIR_STATION_IDS_SQL
from velolake.schema import PERIOD_FIRST, PERIOD_LAST


def station_history(trips: DataFrame) -> DataFrame:
    """One row per station and period of days in which it had the same name.

    A day's name is the one most used that day at starts and ends (ties: the
    smallest). Periods leave no gaps: each lasts until the day before the next one,
    the last one is open. ``uses`` counts all named starts and ends of the period.
    """
    ends = [
        F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(f"{end}_station_name").alias("station_name"), day.alias("day"))
        for end, day in (("start", F.col("started_at_date")), ("end", F.to_date("ended_at")))
    ]
    named = trips.select(F.inline(F.array(*ends))).where("station_id is not null and station_name is not null and day is not null")
    counts = named.groupBy("station_id", "day", "station_name").agg(F.count(F.lit(1)).alias("n"))
    most_used = F.min(F.struct((-F.col("n")).alias("less"), "station_name"))["station_name"]
    # From here on there is one row per station and day, however many trips there are.
    days = counts.groupBy("station_id", "day").agg(most_used.alias("station_name"), F.sum("n").alias("n"))
    by_day = Window.partitionBy("station_id").orderBy("day")
    renamed = ~F.col("station_name").eqNullSafe(F.lag("station_name").over(by_day))
    periods = (
        days.withColumn("_renamed", renamed.cast("int"))
        .withColumn("_period", F.sum("_renamed").over(by_day))
        .groupBy("station_id", "_period")
        .agg(F.min("station_name").alias("station_name"), F.min("day").alias("valid_from"), F.sum("n").alias("uses"))
    )
    next_from = F.lead("valid_from").over(Window.partitionBy("station_id").orderBy("valid_from"))
    return periods.select("station_id", "station_name", "valid_from", F.date_sub(next_from, 1).alias("valid_to"), "uses")


def station_silences(trips: DataFrame, first: dt.date = PERIOD_FIRST, last: dt.date = PERIOD_LAST) -> DataFrame:
    """Each station's stretch of whole hours without a start or end that is least like its usual traffic.

    An hour's usual traffic is the station's mean at that hour of day over all dates
    from ``first`` to ``last``, so hours that are always quiet add nothing. Of all
    silences the one that would usually have seen the most traffic is returned (ties:
    the earliest).
    """
    days = (last - first).days + 1
    begin = F.lit(first).cast("timestamp_ntz")
    ends = [F.struct(F.col(f"{end}_station_id").alias("station_id"), F.col(at).alias("at")) for end, at in (("start", "started_at"), ("end", "ended_at"))]
    events = trips.select(F.inline(F.array(*ends))).where(
        F.col("station_id").isNotNull() & (F.col("at") >= begin) & (F.col("at") < F.lit(last + dt.timedelta(days=1)).cast("timestamp_ntz"))
    )
    hours = events.groupBy("station_id", F.timestamp_diff("HOUR", begin, F.col("at")).cast("int").alias("hour")).agg(F.count(F.lit(1)).alias("n"))
    # One entry per hour of the period at most.
    by_hour_of_day = [F.coalesce(F.sum(F.when(F.col("hour") % 24 == h, F.col("n"))), F.lit(0)) for h in range(24)]
    stations = hours.groupBy("station_id").agg(F.sort_array(F.collect_list("hour")).alias("busy"), F.array(*by_hour_of_day).alias("usual"))

    def silence(start: Column, end: Column) -> Column:
        # Whole counts, so that equal silences tie exactly.
        missed = F.aggregate(F.sequence(start, end - 1), F.lit(0).cast("bigint"), lambda total, h: total + F.get("usual", h % 24))
        return F.when(start < end, F.struct(missed.alias("missed"), (-start).alias("earlier"), end.alias("end")))

    starts = F.concat(F.array(F.lit(0)), F.transform("busy", lambda h: h + 1))
    silences = F.zip_with(starts, F.concat("busy", F.array(F.lit(24 * days))), silence)
    at = lambda hour: F.timestamp_add("HOUR", hour, begin)
    return (
        stations.select("station_id", F.array_max(silences).alias("_s"))
        .where("_s is not null")
        .select(
            "station_id", at(-F.col("_s.earlier")).alias("silent_from"), at(F.col("_s.end")).alias("silent_until"), (F.col("_s.missed") / days).alias("expected_events")
        )
    )


STATION_HISTORY_SQL = f"""
WITH t AS ({REPAIR_STATION_IDS_SQL}),
o AS (SELECT start_station_id AS station_id, start_station_name AS station_name, started_at_date AS day FROM t
      UNION ALL SELECT end_station_id, end_station_name, CAST(ended_at AS DATE) FROM t),
c AS (SELECT station_id, station_name, day, count(*) AS n FROM o
      WHERE station_id IS NOT NULL AND station_name IS NOT NULL AND day IS NOT NULL GROUP BY ALL),
d AS (SELECT station_id, day, first(station_name ORDER BY n DESC, station_name) AS station_name, sum(n) AS n FROM c GROUP BY ALL),
f AS (SELECT station_id, station_name, day AS valid_from FROM d
      QUALIFY station_name IS DISTINCT FROM lag(station_name) OVER (PARTITION BY station_id ORDER BY day)),
p AS (SELECT *, lead(valid_from) OVER (PARTITION BY station_id ORDER BY valid_from) AS next_from FROM f)
SELECT station_id, p.station_name, valid_from, CAST(next_from - INTERVAL 1 DAY AS DATE) AS valid_to, CAST(sum(n) AS BIGINT) AS uses
FROM p JOIN d USING (station_id) WHERE day >= valid_from AND (next_from IS NULL OR day < next_from) GROUP BY ALL
"""

STATION_SILENCES_SQL = f"""
WITH t AS ({REPAIR_STATION_IDS_SQL}),
e AS (SELECT start_station_id AS station_id, started_at AS moment FROM t UNION ALL SELECT end_station_id, ended_at FROM t),
k AS (SELECT station_id, date_trunc('hour', moment) AS h, count(*) AS n FROM e
      WHERE station_id IS NOT NULL AND moment >= TIMESTAMP '2024-12-30' AND moment < TIMESTAMP '2025-02-01' GROUP BY ALL),
hours AS (SELECT unnest(generate_series(TIMESTAMP '2024-12-30', TIMESTAMP '2025-01-31 23:00', INTERVAL 1 HOUR)) AS h),
g AS (SELECT s.station_id, hours.h, coalesce(n, 0) AS n FROM (SELECT DISTINCT station_id FROM k) s CROSS JOIN hours LEFT JOIN k USING (station_id, h)),
u AS (SELECT *, sum(n) OVER (PARTITION BY station_id, hour(h)) AS usual,
             count(*) FILTER (n > 0) OVER (PARTITION BY station_id ORDER BY h) AS run FROM g),
r AS (SELECT station_id, min(h) AS silent_from, max(h) + INTERVAL 1 HOUR AS silent_until, sum(usual) AS missed
      FROM u WHERE n = 0 GROUP BY station_id, run)
SELECT station_id, silent_from, silent_until, CAST(missed AS DOUBLE) / 33 AS expected_events FROM r
QUALIFY row_number() OVER (PARTITION BY station_id ORDER BY missed DESC, silent_from) = 1
"""
