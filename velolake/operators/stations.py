"""Station reports: directory, name changes, rankings, pairs and departures.

A station occurrence is a start or end of a trip row. Reports that need both
sides read the table once and unpivot each row into its two occurrences
before aggregating, rather than scanning twice and unioning.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.trips import ratio
from velolake.operators.reports import filter_analysis_period
from velolake.operators.sql_common import PERIOD_TRIPS
from velolake.plans.sizing import materialize

def _rows():
    return F.count(F.lit(1))


def station_occurrences(trips: DataFrame, *carry: str) -> DataFrame:
    """One row per non-null start or end station of each trip: station_id, station_name, side, carried columns."""
    sides = F.array(
        F.struct(
            F.lit("start").alias("side"),
            F.col("start_station_id").alias("station_id"),
            F.col("start_station_name").alias("station_name"),
        ),
        F.struct(
            F.lit("end").alias("side"),
            F.col("end_station_id").alias("station_id"),
            F.col("end_station_name").alias("station_name"),
        ),
    )
    return (
        trips.select(*carry, F.explode(sides).alias("_o"))
        .select("_o.station_id", "_o.station_name", "_o.side", *carry)
        .where(F.col("station_id").isNotNull())
    )


def station_directory(trips: DataFrame) -> DataFrame:
    """Each station id with its most used name (ties: smallest), uses and distinct names."""
    by_name = station_occurrences(trips).groupBy("station_id", "station_name").agg(_rows().alias("uses"))
    named = F.col("station_name").isNotNull()
    return by_name.groupBy("station_id").agg(
        F.min_by(
            F.when(named, F.col("station_name")), F.when(named, F.struct((-F.col("uses")).alias("u"), "station_name"))
        ).alias("station_name"),
        F.sum("uses").cast("bigint").alias("uses"),
        F.count("station_name").alias("name_count"),
    )


def station_name_changes(trips: DataFrame) -> DataFrame:
    """Names of stations seen under two or more names, with uses and time span of each."""
    occ = station_occurrences(trips, "started_at").where(F.col("station_name").isNotNull())
    per_name = occ.groupBy("station_id", "station_name").agg(
        _rows().alias("uses"), F.min("started_at").alias("first_seen"), F.max("started_at").alias("last_seen")
    )
    # Partitioned by station id over aggregated rows: a station holds only its few names.
    names = F.count(F.lit(1)).over(Window.partitionBy("station_id"))
    return per_name.withColumn("_names", names).where(F.col("_names") >= 2).drop("_names")


def station_daily_departures(trips: DataFrame) -> DataFrame:
    """Departures per start station and start date in the period."""
    return (
        filter_analysis_period(trips)
        .where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id", "started_at_date")
        .agg(_rows().alias("trip_count"))
    )


def station_daily_rank(trips: DataFrame, top: int = 3) -> DataFrame:
    """Per day, the start stations ranked in the top ``top`` by departures, ties included."""
    daily = station_daily_departures(trips)
    rank = F.rank().over(Window.partitionBy("started_at_date").orderBy(F.col("trip_count").desc()))
    return (
        daily.withColumn("rank", rank.cast("int"))
        .where(F.col("rank") <= top)
        .select("started_at_date", "start_station_id", "trip_count", "rank")
    )


def station_first_last_seen(trips: DataFrame) -> DataFrame:
    """First and last start time and trip count of every start station, whole lake."""
    return (
        trips.where(F.col("start_station_id").isNotNull() & F.col("started_at").isNotNull())
        .groupBy("start_station_id")
        .agg(F.min("started_at").alias("first_start"), F.max("started_at").alias("last_start"), _rows().alias("trip_count"))
    )


def peak_hour_by_station(trips: DataFrame) -> DataFrame:
    """Each start station's busiest wall-clock hour in the period (ties: earliest hour)."""
    hourly = (
        filter_analysis_period(trips)
        .where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id", F.hour("started_at").cast("int").alias("hour"))
        .agg(_rows().alias("n"))
    )
    # A trip without a start time has no hour: it counts for the station, not for any hour.
    timed = F.col("hour").isNotNull()
    return hourly.groupBy("start_station_id").agg(
        F.min_by("hour", F.when(timed, F.struct((-F.col("n")).alias("k"), F.col("hour")))).alias("peak_hour"),
        F.max(F.when(timed, F.col("n"))).alias("peak_trips"),
        F.sum("n").cast("bigint").alias("trip_count"),
    )


def member_share_by_station(trips: DataFrame) -> DataFrame:
    """Per start station: trips in the period, member trips and the member share."""
    agg = (
        filter_analysis_period(trips)
        .where(F.col("start_station_id").isNotNull())
        .groupBy("start_station_id")
        .agg(_rows().alias("trip_count"), F.count(F.when(F.col("member_casual") == "member", 1)).alias("member_trips"))
    )
    return agg.withColumn("member_share", ratio("member_trips", "trip_count"))


def top_station_pairs(trips: DataFrame, k: int = 20) -> DataFrame:
    """The k most frequent (start, end) station pairs in the period; a station to itself counts."""
    counts = (
        filter_analysis_period(trips)
        .where(F.col("start_station_id").isNotNull() & F.col("end_station_id").isNotNull())
        .groupBy("start_station_id", "end_station_id")
        .agg(_rows().alias("trip_count"))
    )
    return counts.orderBy(F.col("trip_count").desc(), "start_station_id", "end_station_id").limit(k)


# Textual forms of station ids. A float round trip turns 5329.10 into 5329.1
# and 6000 into 6000.0, which shows up as the one-decimal form.
ID_FORMS = (
    ("dotted2", r"^[0-9]+\.[0-9]{2}$"),
    ("dotted1", r"^[0-9]+\.[0-9]$"),
    ("digits", r"^[0-9]+$"),
    ("letters_digits", r"^[A-Z]+[0-9]+$"),
)


def id_form(col: str = "station_id"):
    expr = None
    for name, pattern in ID_FORMS:
        cond = F.col(col).rlike(pattern)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr.otherwise(F.lit("other"))


def station_id_format_audit(trips: DataFrame) -> DataFrame:
    """Station id occurrences classified by textual form: distinct ids, uses and files per form."""
    occ = station_occurrences(trips, "source_file")
    # Shrink to distinct (id, file) first; the per-form distinct counts then run on few rows.
    per_id_file = occ.groupBy("station_id", "source_file").agg(_rows().alias("n"))
    return (
        per_id_file.withColumn("form", id_form())
        .groupBy("form")
        .agg(
            F.count_distinct("station_id").alias("distinct_ids"),
            F.sum("n").cast("bigint").alias("occurrences"),
            F.count_distinct("source_file").alias("files"),
        )
    )


def repair_station_ids(trips: DataFrame) -> DataFrame:
    """Trips whose station ids are restored where a float round trip mangled them.

    An id that looks like a printed float (5329.1, 42.0) becomes the one known id
    of equal value that does not (5329.10, 0042); with none or several it stays.
    """
    ids = trips.select(F.explode(F.array_distinct(F.array("start_station_id", "end_station_id"))).alias("_id")).distinct()
    whole, decimals = F.substring_index("_id", ".", 1), F.regexp_extract("_id", r"\.([0-9]+)\z", 1)
    value = F.concat_ws(".", F.regexp_replace(whole, "^0+", ""), F.regexp_replace(decimals, r"0+\z", ""))
    numeric = ids.where(F.col("_id").rlike(r"^[0-9]+(\.[0-9]+)?\z")).withColumn("_value", value)
    printed = F.col("_id").rlike(r"^(0|[1-9][0-9]*)\.(0|[0-9]*[1-9])\z")
    true_ids = numeric.where(~printed).groupBy("_value").agg(F.min("_id").alias("_true"), F.count(F.lit(1)).alias("_n")).where("_n = 1")
    repairs = materialize(numeric.where(printed).join(true_ids, "_value").select("_id", "_true"))
    for c in ("start_station_id", "end_station_id"):
        trips = trips.join(repairs, F.col(c) == F.col("_id"), "left").withColumn(c, F.coalesce("_true", c)).drop("_id", "_true")
    return trips


REPAIR_STATION_IDS_SQL = r"""
WITH ids AS (SELECT start_station_id AS id FROM trips_raw UNION SELECT end_station_id FROM trips_raw),
n AS (SELECT id, CAST(id AS DECIMAL(38, 12)) AS v, regexp_full_match(id, '(0|[1-9][0-9]*)\.(0|[0-9]*[1-9])') AS printed
      FROM ids WHERE regexp_full_match(id, '[0-9]+(\.[0-9]+)?')),
r AS (SELECT p.id, min(t.id) AS good FROM n p JOIN n t ON p.v = t.v AND p.printed AND NOT t.printed GROUP BY p.id HAVING count(*) = 1)
SELECT t.* REPLACE (coalesce(a.good, start_station_id) AS start_station_id, coalesce(b.good, end_station_id) AS end_station_id)
FROM trips_raw t LEFT JOIN r a ON a.id = start_station_id LEFT JOIN r b ON b.id = end_station_id
"""

_OCCURRENCES_SQL = """
(SELECT start_station_id AS station_id, start_station_name AS station_name, started_at, source_file
   FROM trips_raw WHERE start_station_id IS NOT NULL
 UNION ALL
 SELECT end_station_id, end_station_name, started_at, source_file
   FROM trips_raw WHERE end_station_id IS NOT NULL)
"""

STATION_DIRECTORY_SQL = f"""
WITH o AS {_OCCURRENCES_SQL},
n AS (SELECT station_id, station_name, count(*) AS c FROM o GROUP BY ALL)
SELECT station_id,
  (SELECT station_name FROM n n2 WHERE n2.station_id = n.station_id AND station_name IS NOT NULL
    ORDER BY c DESC, station_name LIMIT 1) AS station_name,
  CAST(sum(c) AS BIGINT) AS uses, count(station_name) AS name_count
FROM n GROUP BY station_id
"""

STATION_NAME_CHANGES_SQL = f"""
WITH o AS {_OCCURRENCES_SQL},
n AS (SELECT station_id, station_name, count(*) AS uses, min(started_at) AS first_seen, max(started_at) AS last_seen
      FROM o WHERE station_name IS NOT NULL GROUP BY ALL)
SELECT * FROM n WHERE station_id IN (SELECT station_id FROM n GROUP BY 1 HAVING count(*) >= 2)
"""

STATION_DAILY_DEPARTURES_SQL = f"""
SELECT start_station_id, started_at_date, count(*) AS trip_count
FROM {PERIOD_TRIPS} t WHERE start_station_id IS NOT NULL GROUP BY ALL
"""

STATION_DAILY_RANK_SQL = f"""
SELECT * FROM (
  SELECT started_at_date, start_station_id, count(*) AS trip_count,
         CAST(rank() OVER (PARTITION BY started_at_date ORDER BY count(*) DESC) AS INTEGER) AS rank
  FROM {PERIOD_TRIPS} t WHERE start_station_id IS NOT NULL GROUP BY started_at_date, start_station_id) x
WHERE rank <= 3
"""

STATION_FIRST_LAST_SEEN_SQL = """
SELECT start_station_id, min(started_at) AS first_start, max(started_at) AS last_start, count(*) AS trip_count
FROM trips_raw WHERE start_station_id IS NOT NULL AND started_at IS NOT NULL GROUP BY 1
"""

PEAK_HOUR_BY_STATION_SQL = f"""
WITH h AS (SELECT start_station_id, CAST(hour(started_at) AS INTEGER) AS hour, count(*) AS n
           FROM {PERIOD_TRIPS} t WHERE start_station_id IS NOT NULL GROUP BY ALL)
SELECT start_station_id, arg_min(hour, (-n, hour)) FILTER (WHERE hour IS NOT NULL) AS peak_hour,
       max(n) FILTER (WHERE hour IS NOT NULL) AS peak_trips,
       CAST(sum(n) AS BIGINT) AS trip_count
FROM h GROUP BY 1
"""

MEMBER_SHARE_BY_STATION_SQL = f"""
SELECT start_station_id, count(*) AS trip_count, count(CASE WHEN member_casual = 'member' THEN 1 END) AS member_trips,
       CAST(count(CASE WHEN member_casual = 'member' THEN 1 END) AS DOUBLE) / count(*) AS member_share
FROM {PERIOD_TRIPS} t WHERE start_station_id IS NOT NULL GROUP BY 1
"""

TOP_STATION_PAIRS_SQL = f"""
SELECT start_station_id, end_station_id, count(*) AS trip_count
FROM {PERIOD_TRIPS} t WHERE start_station_id IS NOT NULL AND end_station_id IS NOT NULL
GROUP BY ALL ORDER BY trip_count DESC, start_station_id, end_station_id LIMIT 20
"""

STATION_ID_FORMAT_AUDIT_SQL = f"""
WITH o AS {_OCCURRENCES_SQL}
SELECT CASE WHEN regexp_full_match(station_id, '[0-9]+\\.[0-9]{{2}}') THEN 'dotted2'
            WHEN regexp_full_match(station_id, '[0-9]+\\.[0-9]') THEN 'dotted1'
            WHEN regexp_full_match(station_id, '[0-9]+') THEN 'digits'
            WHEN regexp_full_match(station_id, '[A-Z]+[0-9]+') THEN 'letters_digits'
            ELSE 'other' END AS form,
       count(DISTINCT station_id) AS distinct_ids, count(*) AS occurrences, count(DISTINCT source_file) AS files
FROM o GROUP BY 1
"""
