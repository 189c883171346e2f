"""Sketch-based estimates: distinct counts, quantiles and heavy hitters.

Each estimate is a mergeable sketch aggregated map-side (HyperLogLog++,
Greenwald-Khanna, frequent items), so only the sketches are shuffled and the
cost stays one scan however skewed the keys are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions.trips import duration_ms
from velolake.operators.reports import filter_analysis_period

# Relative standard error of the distinct-count sketches; 1 % keeps the
# estimates well inside 5 % of the exact counts.
DISTINCT_RSD = 0.01
# Greenwald-Khanna accuracy: rank error at most n / QUANTILE_ACCURACY.
QUANTILE_ACCURACY = 10000
# Items tracked by the frequent-items sketch; its count error is about
# 3.5 / HEAVY_TRACKED of all trips.
HEAVY_TRACKED = 100000


def approx_distinct_stations(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """Per start date in the period, the estimated number of distinct start stations."""
    return (
        filter_analysis_period(trips)
        .groupBy("started_at_date")
        .agg(F.approx_count_distinct("start_station_id", rsd).cast("double").alias("active_stations"))
    )


def approx_distinct_station_pairs(trips: DataFrame, rsd: float = DISTINCT_RSD) -> DataFrame:
    """One row: the estimated number of distinct (start, end) station pairs ridden in the period."""
    t = filter_analysis_period(trips).where(
        F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull()
    )
    return t.agg(
        F.approx_count_distinct(F.struct("start_station_id", "end_station_id"), rsd).cast("double").alias("est_pairs")
    )


def approx_duration_quantiles(trips: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Per bike type: positive-duration trips and approximate 50th, 90th and 99th percentiles."""
    t = filter_analysis_period(trips).select("rideable_type", duration_ms().alias("d")).where(F.col("d") > 0)
    agg = t.groupBy("rideable_type").agg(
        F.count(F.lit(1)).alias("trip_count"),
        F.percentile_approx("d", [0.5, 0.9, 0.99], accuracy).alias("_q"),
    )
    return agg.select(
        "rideable_type",
        "trip_count",
        *[F.col("_q")[i].cast("bigint").alias(name) for i, name in enumerate(("p50_ms", "p90_ms", "p99_ms"))],
    )


def approx_top_stations(trips: DataFrame, min_share: float = 0.01, tracked: int = HEAVY_TRACKED) -> DataFrame:
    """Start stations holding at least ``min_share`` of the period's trips, with estimated trip counts.

    A frequent-items sketch keeps the candidates; a station is reported when
    its estimate reaches 90 % of the threshold, which admits every true heavy
    hitter and no station below 80 % of it given the sketch's error bound.
    """
    k = int(2 / min_share)
    t = filter_analysis_period(trips).where(F.col("start_station_id").isNotNull())
    agg = t.agg(
        F.count(F.lit(1)).alias("_n"),
        F.expr(f"approx_top_k(start_station_id, {k}, {tracked})").alias("_top"),
    )
    items = agg.select("_n", F.explode("_top").alias("_i")).select(
        "_n", F.col("_i.item").alias("start_station_id"), F.col("_i.count").cast("double").alias("est_trips")
    )
    return items.where(F.col("est_trips") >= F.lit(0.9 * min_share) * F.col("_n")).select("start_station_id", "est_trips")
