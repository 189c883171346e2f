"""Data quality of the raw lake: profiles, duplicates, late rows and invalid trips."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from velolake.functions.trips import duration_ms
from velolake.operators.sql_common import DURATION_MS
from velolake.schema import LAKE_COLUMNS, TRIP_COLUMNS

def _rows():
    return F.count(F.lit(1))

# Reasons a lake row is unusable, checked in this order; the first that applies is kept.
QUARANTINE_REASONS = (
    "no_start_time",
    "no_end_time",
    "non_positive_duration",
    "no_start_station",
    "bad_coordinates",
)


def _bad_coordinates():
    c = None
    for name, bound in (("start_lat", 90), ("start_lng", 180), ("end_lat", 90), ("end_lng", 180)):
        x = F.col(name)
        bad = x.isNull() | (x == 0) | (x < -bound) | (x > bound)
        c = bad if c is None else (c | bad)
    return c


def invalid_reason():
    """The first quarantine reason that applies to a lake row, or null when the row is usable."""
    d = duration_ms()
    return (
        F.when(F.col("started_at").isNull(), F.lit("no_start_time"))
        .when(F.col("ended_at").isNull(), F.lit("no_end_time"))
        .when(d <= 0, F.lit("non_positive_duration"))
        .when(F.col("start_station_id").isNull(), F.lit("no_start_station"))
        .when(_bad_coordinates(), F.lit("bad_coordinates"))
    )


def quarantine_invalid_trips(lake: DataFrame) -> DataFrame:
    """Every lake row with the first reason it fails, null for a usable trip."""
    return lake.select(*LAKE_COLUMNS, invalid_reason().alias("reason"))


def write_quarantine(checked: DataFrame, clean_table: str, quarantine_table: str) -> tuple[DataFrame, DataFrame]:
    """Write usable rows (without reason) to ``clean_table`` and failing rows with their reason to ``quarantine_table``."""
    checked.where(F.col("reason").isNull()).drop("reason").write.mode("overwrite").saveAsTable(clean_table)
    checked.where(F.col("reason").isNotNull()).write.mode("overwrite").saveAsTable(quarantine_table)
    spark = checked.sparkSession
    return spark.table(clean_table), spark.table(quarantine_table)


def one_row_per_ride(lake: DataFrame) -> DataFrame:
    """Lake rows of which each ride id keeps one: the one that ended last, then the first by all columns.

    Rows without a ride id all stay, but equal ones only once.
    """
    latest_first = F.timestamp_diff("MICROSECOND", F.col("ended_at"), F.lit("2000-01-01").cast("timestamp_ntz")).alias("_order")
    # Nearly all ride ids are unique, so rows are dealt out first: merging them before that would sort every input split and save nothing.
    named = lake.where(F.col("ride_id").isNotNull()).repartition("ride_id").groupBy(F.col("ride_id").alias("_ride"))
    kept = named.agg(F.min(F.struct(latest_first, *LAKE_COLUMNS)).alias("_row")).select("_row.*").drop("_order")
    return kept.unionByName(lake.where(F.col("ride_id").isNull()).select(*LAKE_COLUMNS).distinct())


def data_quality_profile(lake: DataFrame) -> DataFrame:
    """Per source file and trip column: rows and nulls (empty strings are not null).

    One pass: a single aggregate per file counts the nulls of all fourteen
    columns at once, then the wide row is unpivoted.
    """
    cols = list(TRIP_COLUMNS)
    wide = lake.groupBy("source_file").agg(
        _rows().alias("row_count"), *[F.count(F.when(F.col(c).isNull(), 1)).alias(c) for c in cols]
    )
    return wide.unpivot(["source_file", "row_count"], cols, "column_name", "null_count").select(
        "source_file", "column_name", "row_count", "null_count"
    )


def drop_duplicate_trips(lake: DataFrame) -> DataFrame:
    """Distinct lake rows over all fifteen columns, nulls equal to nulls."""
    return lake.select(*LAKE_COLUMNS).distinct()


def duplicate_ride_ids(lake: DataFrame) -> DataFrame:
    """Ride ids in two or more rows: rows, distinct rows and files among them.

    Rows of one ride are told apart by two hashes (96 bits) instead of all their
    columns, so only the id, the file and the hashes are shuffled.
    """
    # The hashes skip nulls, so where the nulls stand is hashed as well.
    content = [*LAKE_COLUMNS, F.concat(*(F.when(F.col(c).isNull(), "0").otherwise("1") for c in LAKE_COLUMNS))]
    rows = lake.where(F.col("ride_id").isNotNull()).select("ride_id", "source_file", F.xxhash64(*content).alias("_h"), F.hash(*content).alias("_g"))
    distinct_rows = rows.groupBy("ride_id", "source_file", "_h", "_g").agg(_rows().alias("_n"))
    return (
        distinct_rows.groupBy("ride_id")
        .agg(
            F.sum("_n").cast("bigint").alias("row_count"),
            _rows().alias("distinct_rows"),
            F.count_distinct("source_file").alias("file_count"),
        )
        .where(F.col("row_count") >= 2)
    )


def file_month_start(source_file="source_file"):
    """First day of the month named by the leading yyyyMM of a source file name, null if it has none."""
    ym = F.substring(F.col(source_file), 1, 6)
    return F.when(ym.rlike(r"^[0-9]{6}$"), F.try_to_date(F.concat(ym, F.lit("01")), "yyyyMMdd"))


def late_arriving_trips(lake: DataFrame) -> DataFrame:
    """Rows that started before the month of the file that holds them, with how many days early."""
    t = lake.select(
        "source_file", "ride_id", "started_at", "started_at_date", file_month_start().alias("_m")
    ).where(F.col("started_at_date") < F.col("_m"))
    return t.select("source_file", "ride_id", "started_at", F.datediff("_m", "started_at_date").cast("int").alias("days_early"))


def archive_month_summary(lake: DataFrame) -> DataFrame:
    """Per lake file: rows, distinct rides, start-time range and rows without a start time."""
    return lake.groupBy("source_file").agg(
        _rows().alias("row_count"),
        F.count_distinct("ride_id").alias("distinct_rides"),
        F.min("started_at").alias("first_start"),
        F.max("started_at").alias("last_start"),
        F.count(F.when(F.col("started_at").isNull(), 1)).alias("null_starts"),
    )


def partition_row_counts(lake: DataFrame) -> DataFrame:
    """Rows and source files per start date, the null date as its own row."""
    per_file = lake.groupBy("started_at_date", "source_file").agg(_rows().alias("_n"))
    return per_file.groupBy("started_at_date").agg(
        F.sum("_n").cast("bigint").alias("row_count"), _rows().alias("file_count")
    )


_ALL = ", ".join(LAKE_COLUMNS)

QUARANTINE_INVALID_TRIPS_SQL = f"""
SELECT {_ALL},
  CASE WHEN started_at IS NULL THEN 'no_start_time'
       WHEN ended_at IS NULL THEN 'no_end_time'
       WHEN {DURATION_MS} <= 0 THEN 'non_positive_duration'
       WHEN start_station_id IS NULL THEN 'no_start_station'
       WHEN start_lat IS NULL OR start_lng IS NULL OR end_lat IS NULL OR end_lng IS NULL
         OR start_lat = 0 OR start_lng = 0 OR end_lat = 0 OR end_lng = 0
         OR start_lat NOT BETWEEN -90 AND 90 OR end_lat NOT BETWEEN -90 AND 90
         OR start_lng NOT BETWEEN -180 AND 180 OR end_lng NOT BETWEEN -180 AND 180 THEN 'bad_coordinates'
  END AS reason
FROM trips_raw
"""

def table_drift(table: DataFrame, lake: DataFrame) -> DataFrame:
    """Per start date: rows of each side, rows that only ``table`` holds and rows that it lacks; repeats count."""
    side = lambda df, held, wanted: df.select(*TRIP_COLUMNS, F.lit(held).alias("_held"), F.lit(wanted).alias("_wanted"))
    rows = side(table, 1, 0).union(side(lake, 0, 1)).groupBy(*TRIP_COLUMNS).agg(F.sum("_held").alias("_held"), F.sum("_wanted").alias("_wanted"))
    more = F.col("_held") - F.col("_wanted")
    return rows.groupBy("started_at_date").agg(
        F.sum("_held").alias("table_rows"),
        F.sum("_wanted").alias("lake_rows"),
        F.sum(F.greatest(more, F.lit(0))).alias("stale_rows"),
        F.sum(F.greatest(-more, F.lit(0))).alias("missing_rows"),
    )


DATA_QUALITY_PROFILE_SQL = f"""
SELECT source_file, column_name, row_count, null_count FROM (
  SELECT source_file, count(*) AS row_count,
    {", ".join(f"count(*) - count({c}) AS {c}" for c in TRIP_COLUMNS)}
  FROM trips_raw GROUP BY source_file)
UNPIVOT (null_count FOR column_name IN ({", ".join(TRIP_COLUMNS)}))
"""

DROP_DUPLICATE_TRIPS_SQL = f"SELECT DISTINCT {_ALL} FROM trips_raw"

DUPLICATE_RIDE_IDS_SQL = f"""
SELECT ride_id, CAST(sum(n) AS BIGINT) AS row_count, count(*) AS distinct_rows, count(DISTINCT source_file) AS file_count
FROM (SELECT {_ALL}, count(*) AS n FROM trips_raw WHERE ride_id IS NOT NULL GROUP BY ALL) x
GROUP BY ride_id HAVING sum(n) >= 2
"""

LATE_ARRIVING_TRIPS_SQL = """
SELECT source_file, ride_id, started_at, CAST(date_diff('day', started_at_date, m) AS INTEGER) AS days_early
FROM (SELECT *, try_strptime(substr(source_file, 1, 6) || '01', '%Y%m%d')::DATE AS m FROM trips_raw) x
WHERE started_at_date < m
"""

ARCHIVE_MONTH_SUMMARY_SQL = """
SELECT source_file, count(*) AS row_count, count(DISTINCT ride_id) AS distinct_rides,
       min(started_at) AS first_start, max(started_at) AS last_start,
       count(*) - count(started_at) AS null_starts
FROM trips_raw GROUP BY 1
"""

PARTITION_ROW_COUNTS_SQL = """
SELECT started_at_date, count(*) AS row_count, count(DISTINCT source_file) AS file_count
FROM trips_raw GROUP BY 1
"""
