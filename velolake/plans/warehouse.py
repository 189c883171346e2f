"""The raw zone and the warehouse tables over it.

Raw zone: Parquet partitioned by source_file. Writing a file's rows replaces
that file's partition only (dynamic partition overwrite), so re-deliveries
and reruns replace rather than append, and other files stay untouched.

Warehouse: a table partitioned by started_at_date, rebuilt wholly or refreshed
date by date after re-deliveries. Either way its readers see the old state until
the new one is complete (see ``versions``), and every earlier state can be restored.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from velolake.operators import quality, stations
from velolake.plans.sizing import materialize
from velolake.plans.versions import FIRST_MOMENT, publish, publish_states
from velolake.schema import LAKE_COLUMNS, LAKE_SCHEMA, TRIP_COLUMNS
from velolake.sources.lake import read_lake

PARTITION_COLUMN = "started_at_date"
CLUSTER_COLUMNS = ("start_station_id", "started_at")


def publish_raw_zone(df: DataFrame, lake_path: str, columns=LAKE_COLUMNS) -> None:
    """Write rows into the raw zone, replacing only the source_file partitions they carry.

    The rebalance hint gathers each file's rows into few tasks (one Parquet
    file per source file when it is small) and lets adaptive execution split
    a source file that is very large.
    """
    (
        df.select(*columns)
        .hint("rebalance", "source_file")
        .write.mode("overwrite")
        .option("partitionOverwriteMode", "dynamic")
        .partitionBy("source_file")
        .parquet(lake_path)
    )


def create_raw_zone(df: DataFrame, table: str) -> None:
    """Start a raw zone as a managed catalog table partitioned by source_file, from which files can also be dropped."""
    df.select(*LAKE_COLUMNS).hint("rebalance", "source_file").write.partitionBy("source_file").saveAsTable(table)


def _ddl_columns(schema) -> str:
    return ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in schema.fields)


def create_external_trip_table(
    spark: SparkSession, table: str, lake_path: str, partitioned_by_file: bool = False
) -> DataFrame:
    """Define (or redefine) a catalog table over the raw zone without copying data.

    Dropping or re-creating the table changes only its definition; the files
    stay. New files appear after ``refresh_external_table``.
    """
    spark.sql(f"DROP TABLE IF EXISTS {table}")
    if partitioned_by_file:
        data_cols = [f for f in LAKE_SCHEMA.fields if f.name != "source_file"]
        spark.sql(
            f"CREATE TABLE {table} ({_ddl_columns(LAKE_SCHEMA.__class__(data_cols))}, `source_file` string) "
            f"USING parquet PARTITIONED BY (source_file) LOCATION '{lake_path}'"
        )
        spark.catalog.recoverPartitions(table)
    else:
        spark.catalog.createTable(table, path=lake_path, source="parquet", schema=LAKE_SCHEMA)
    return spark.table(table).select(*LAKE_COLUMNS)


def refresh_external_table(spark: SparkSession, table: str, partitioned_by_file: bool = False) -> None:
    if partitioned_by_file:
        spark.catalog.recoverPartitions(table)
    spark.catalog.refreshTable(table)


def load_partitioned_trips(df: DataFrame, table: str, as_of: dt.datetime | None = None) -> DataFrame:
    """Replace ``table`` by the lake rows in ``df``, partitioned by start date, in one step.

    Dates absent from the input have no partition afterwards; rows without a start
    date go to the default (null) partition. The rebalance hint spreads a busy date
    over several tasks while keeping small dates in one file.
    """
    rows = df.select(*TRIP_COLUMNS).hint("rebalance", PARTITION_COLUMN)
    return publish(rows, table, PARTITION_COLUMN, as_of=as_of).select(*TRIP_COLUMNS)


def create_clustered_trip_table(df: DataFrame, table: str, cluster_by=CLUSTER_COLUMNS) -> DataFrame:
    """Like ``load_partitioned_trips``, with each date's files ordered by the cluster columns.

    Range partitioning on (date, cluster columns) gives each task a contiguous
    key range, so a busy date spans several non-overlapping sorted files and
    Parquet min/max statistics can skip by station.
    """
    keys = [F.col(k).asc_nulls_first() for k in (PARTITION_COLUMN, *cluster_by)]
    rows = df.select(*TRIP_COLUMNS).repartitionByRange(*keys).sortWithinPartitions(*keys)
    return publish(rows, table, PARTITION_COLUMN).select(*TRIP_COLUMNS)


def latest_versions(updates: DataFrame) -> DataFrame:
    """The rows of the newest delivered version of each re-delivered source file."""
    newest = updates.groupBy("source_file").agg(F.max("delivered_at").alias("delivered_at"))
    return updates.join(newest, ["source_file", "delivered_at"], "left_semi")


def delivery_diff(lake: DataFrame, updates: DataFrame) -> DataFrame:
    """Per re-delivered file version: rows before and after, dates dropped and added, rides dropped.

    Versions of a file are numbered by delivered_at; version 0 is the file's
    rows in the lake. Each version is compared with the one numbered just
    before it. Dates and rides are reduced to distinct (file, version, value)
    keys first, and the comparisons are joins on those unique keys, so a file
    holding a third of all rows is no hot spot.
    """
    versions = updates.select("source_file", "delivered_at").distinct()
    # Numbering runs over the few versions of one file, not over rows.
    numbered = versions.withColumn("seq", F.row_number().over(Window.partitionBy("source_file").orderBy("delivered_at")))
    files = versions.select("source_file").distinct()
    base = lake.join(files, "source_file", "left_semi").select("source_file", F.lit(0).alias("seq"), "started_at_date", "ride_id")
    newer = updates.join(numbered, ["source_file", "delivered_at"]).select("source_file", "seq", "started_at_date", "ride_id")
    # Narrow rows (file, version, date, ride) are stored once and read by all three comparisons.
    rows = materialize(base.unionByName(newer))
    key = ["source_file", "seq"]
    counts = rows.groupBy(*key).agg(F.count(F.lit(1)).alias("n"))
    dates = rows.where(F.col("started_at_date").isNotNull()).select(*key, "started_at_date").distinct()
    rides = rows.where(F.col("ride_id").isNotNull()).select(*key, "ride_id").distinct()

    def shifted(df):
        return df.withColumn("seq", F.col("seq") + 1)

    date_cmp = (
        shifted(dates).withColumn("_prev", F.lit(1))
        .join(dates.withColumn("_new", F.lit(1)), [*key, "started_at_date"], "full_outer")
        .groupBy(*key)
        .agg(
            F.count(F.when(F.col("_new").isNull(), 1)).alias("dates_dropped"),
            F.count(F.when(F.col("_prev").isNull(), 1)).alias("dates_added"),
        )
    )
    ride_cmp = shifted(rides).join(rides, [*key, "ride_id"], "left_anti").groupBy(*key).agg(
        F.count(F.lit(1)).alias("rides_dropped")
    )
    prev_counts = shifted(counts).withColumnRenamed("n", "previous_rows")
    out = (
        numbered.join(prev_counts, key, "left")
        .join(counts.withColumnRenamed("n", "new_rows"), key, "left")
        .join(date_cmp, key, "left")
        .join(ride_cmp, key, "left")
    )
    zero = F.lit(0).cast("bigint")
    return out.select(
        "source_file",
        "delivered_at",
        F.coalesce("previous_rows", zero).alias("previous_rows"),
        F.coalesce("new_rows", zero).alias("new_rows"),
        F.coalesce("dates_dropped", zero).alias("dates_dropped"),
        F.coalesce("dates_added", zero).alias("dates_added"),
        F.coalesce("rides_dropped", zero).alias("rides_dropped"),
    )


def upsert_raw_zone(updates: DataFrame, lake_path: str) -> None:
    """Replace every re-delivered file of the raw zone wholly by its newest version.

    Rows are not matched by ride id: the version's rows become the file's
    rows. Files without a re-delivery keep their partitions; applying the
    same updates again rewrites the same partitions with the same rows.
    """
    publish_raw_zone(latest_versions(updates).select(*LAKE_COLUMNS), lake_path)


def _date_filter(dates) -> F.Column:
    known = [d for d in dates if d is not None]
    cond = F.col(PARTITION_COLUMN).isin(*[F.lit(d) for d in known]) if known else F.lit(False)
    if any(d is None for d in dates):
        cond = cond | F.col(PARTITION_COLUMN).isNull()
    return cond


def dates_of_files(lake: DataFrame, files: DataFrame) -> list:
    """Distinct start dates (null included) of the lake rows of ``files``; bounded by calendar days."""
    rows = lake.join(files.select("source_file").distinct(), "source_file", "left_semi")
    return [r[0] for r in rows.select(PARTITION_COLUMN).distinct().collect()]


def rewrite_dates(table: str, lake: DataFrame, dates: list, as_of: dt.datetime | None = None) -> None:
    """Bring the given dates of ``table`` to what the lake rows in ``lake`` say, in one step; other dates keep their files.

    The date filter is pushed into the Parquet scan of the lake, so files
    whose statistics show other dates are skipped.
    """
    if dates:
        rows = lake.where(_date_filter(dates)).select(*TRIP_COLUMNS).hint("rebalance", PARTITION_COLUMN)
        publish(rows, table, PARTITION_COLUMN, dates, as_of)


def incremental_partition_refresh(spark: SparkSession, table: str, lake_path: str, updates: DataFrame) -> list:
    """Apply re-deliveries to the raw zone and rewrite only the table dates they touch.

    A date is touched when the replaced or the replacing version of a file has
    rows on it; touched dates are rebuilt from the lake and those left without
    rows are dropped. Returns the touched dates.
    """
    new_rows = latest_versions(updates)
    files = new_rows.select("source_file").distinct()
    old = dates_of_files(read_lake(spark, lake_path), files)
    new = [r[0] for r in new_rows.select(PARTITION_COLUMN).distinct().collect()]
    touched = list(set(old) | set(new))
    upsert_raw_zone(updates, lake_path)
    rewrite_dates(table, read_lake(spark, lake_path), touched)
    return touched


def _moment(moment: dt.datetime):
    return F.lit(moment.isoformat()).cast("timestamp_ntz")


def lake_at(lake: DataFrame, updates: DataFrame, moment: dt.datetime) -> DataFrame:
    """The lake's rows as they stood at ``moment``: of each file the newest version delivered until then, else its first rows."""
    known = latest_versions(updates.where(F.col("delivered_at") <= _moment(moment)))
    first = lake.join(known.select("source_file").distinct(), "source_file", "left_anti")
    return first.select(*LAKE_COLUMNS).unionByName(known.select(*LAKE_COLUMNS))


def publish_deliveries(table: str, lake: DataFrame, updates: DataFrame) -> None:
    """Build ``table`` from the lake and bring it up to date delivery by delivery, one version for each moment.

    A file version counts until the next one of its file arrives. With that span
    every row is written once, so the work does not grow with the number of moments.
    """
    deliveries = updates.select("source_file", "delivered_at").distinct()
    # Numbers of files and moments are small beside those of rows; stored, their sizes are known to the joins.
    spans = materialize(deliveries.withColumn("_until", F.lead("delivered_at").over(Window.partitionBy("source_file").orderBy("delivered_at"))))
    replaced = materialize(spans.groupBy("source_file").agg(F.min("delivered_at").alias("_until")))
    first = lake.join(replaced, "source_file", "left").withColumn("_from", _moment(FIRST_MOMENT))
    later = updates.join(spans, ["source_file", "delivered_at"]).withColumnRenamed("delivered_at", "_from")
    columns = [*TRIP_COLUMNS, "_from", "_until"]
    rows = first.select(*columns).unionByName(later.select(*columns)).hint("rebalance", PARTITION_COLUMN)
    moments = [r[0] for r in spans.select("delivered_at").distinct().orderBy("delivered_at").collect()]
    publish_states(rows, table, PARTITION_COLUMN, [FIRST_MOMENT, *moments])


def curate_trip_facts(lake: DataFrame, table: str, quarantine_table: str) -> DataFrame:
    """Build the table analysts query: usable trips, each ride once, each station under one id.

    Invalid rows go to ``quarantine_table`` with their reason. Both tables are
    partitioned by start date and replaced wholly, each in one step.
    """
    checked = quality.quarantine_invalid_trips(stations.repair_station_ids(lake))
    publish(checked.where(F.col("reason").isNotNull()).hint("rebalance", PARTITION_COLUMN), quarantine_table, PARTITION_COLUMN)
    facts = quality.one_row_per_ride(checked.where(F.col("reason").isNull()))
    return publish(facts.hint("rebalance", PARTITION_COLUMN), table, PARTITION_COLUMN).select(*LAKE_COLUMNS)


# Reference SQL (DuckDB dialect, tables under their names) of what the tables hold.

_TRIP_COLS = ", ".join(TRIP_COLUMNS)
_LAKE_COLS = ", ".join(LAKE_COLUMNS)

EXTERNAL_TRIP_TABLE_SQL = f"SELECT {_LAKE_COLS} FROM trips_raw"

PARTITIONED_TRIPS_SQL = f"SELECT {_TRIP_COLS} FROM trips_raw"

UPSERTED_LAKE_SQL = f"""
WITH latest AS (SELECT source_file, max(delivered_at) AS delivered_at FROM trip_updates GROUP BY source_file)
SELECT {_LAKE_COLS} FROM trips_raw WHERE source_file NOT IN (SELECT source_file FROM latest)
UNION ALL
SELECT {", ".join("u." + c for c in LAKE_COLUMNS)}
FROM trip_updates u JOIN latest l ON u.source_file = l.source_file AND u.delivered_at = l.delivered_at
"""

# The lake as it stood at 2025-02-08 00:00:00.
RESTORED_TRIPS_SQL = f"""
WITH known AS (SELECT * FROM trip_updates WHERE delivered_at <= TIMESTAMP '2025-02-08 00:00:00'),
latest AS (SELECT source_file, max(delivered_at) AS delivered_at FROM known GROUP BY source_file)
SELECT {_TRIP_COLS} FROM trips_raw WHERE source_file NOT IN (SELECT source_file FROM latest)
UNION ALL
SELECT {", ".join("k." + c for c in TRIP_COLUMNS)}
FROM known k JOIN latest l ON k.source_file = l.source_file AND k.delivered_at = l.delivered_at
"""

REFRESHED_PARTITIONED_TRIPS_SQL = f"SELECT {_TRIP_COLS} FROM ({UPSERTED_LAKE_SQL}) x"

DELIVERY_DIFF_SQL = """
WITH v AS (SELECT DISTINCT source_file, delivered_at FROM trip_updates),
s AS (SELECT source_file, delivered_at, row_number() OVER (PARTITION BY source_file ORDER BY delivered_at) AS seq FROM v),
r AS (SELECT source_file, 0 AS seq, started_at_date, ride_id FROM trips_raw WHERE source_file IN (SELECT source_file FROM v)
      UNION ALL
      SELECT u.source_file, s.seq, u.started_at_date, u.ride_id FROM trip_updates u JOIN s USING (source_file, delivered_at)),
n AS (SELECT source_file, seq, count(*) AS c FROM r GROUP BY ALL),
d AS (SELECT DISTINCT source_file, seq, started_at_date FROM r WHERE started_at_date IS NOT NULL),
i AS (SELECT DISTINCT source_file, seq, ride_id FROM r WHERE ride_id IS NOT NULL)
SELECT s.source_file, s.delivered_at,
  coalesce(p.c, 0) AS previous_rows, coalesce(q.c, 0) AS new_rows,
  (SELECT count(*) FROM d a WHERE a.source_file = s.source_file AND a.seq = s.seq - 1
     AND NOT EXISTS (SELECT 1 FROM d b WHERE b.source_file = a.source_file AND b.seq = s.seq AND b.started_at_date = a.started_at_date)) AS dates_dropped,
  (SELECT count(*) FROM d a WHERE a.source_file = s.source_file AND a.seq = s.seq
     AND NOT EXISTS (SELECT 1 FROM d b WHERE b.source_file = a.source_file AND b.seq = s.seq - 1 AND b.started_at_date = a.started_at_date)) AS dates_added,
  (SELECT count(*) FROM i a WHERE a.source_file = s.source_file AND a.seq = s.seq - 1
     AND NOT EXISTS (SELECT 1 FROM i b WHERE b.source_file = a.source_file AND b.seq = s.seq AND b.ride_id = a.ride_id)) AS rides_dropped
FROM s
LEFT JOIN n p ON p.source_file = s.source_file AND p.seq = s.seq - 1
LEFT JOIN n q ON q.source_file = s.source_file AND q.seq = s.seq
"""

CURATED_TRIPS_SQL = f"""
WITH lake AS ({UPSERTED_LAKE_SQL}),
repaired AS ({stations.REPAIR_STATION_IDS_SQL.replace("trips_raw", "lake")}),
usable AS (SELECT * FROM ({quality.QUARANTINE_INVALID_TRIPS_SQL.replace("trips_raw", "repaired")}) q WHERE reason IS NULL),
ordered AS (SELECT *, row_number() OVER (PARTITION BY ride_id ORDER BY ended_at DESC, {", ".join(c + " NULLS FIRST" for c in LAKE_COLUMNS)}) AS place
            FROM usable WHERE ride_id IS NOT NULL)
SELECT {_LAKE_COLS} FROM ordered WHERE place = 1
UNION ALL
SELECT DISTINCT {_LAKE_COLS} FROM usable WHERE ride_id IS NULL
"""

WAREHOUSE_DRIFT_SQL = f"""
WITH t AS ({PARTITIONED_TRIPS_SQL}), l AS ({REFRESHED_PARTITIONED_TRIPS_SQL}),
sides AS (SELECT started_at_date, 1 AS t, 0 AS l, 0 AS s, 0 AS m FROM t
          UNION ALL SELECT started_at_date, 0, 1, 0, 0 FROM l
          UNION ALL SELECT started_at_date, 0, 0, 1, 0 FROM (SELECT * FROM t EXCEPT ALL SELECT * FROM l)
          UNION ALL SELECT started_at_date, 0, 0, 0, 1 FROM (SELECT * FROM l EXCEPT ALL SELECT * FROM t))
SELECT started_at_date, sum(t) AS table_rows, sum(l) AS lake_rows, sum(s) AS stale_rows, sum(m) AS missing_rows
FROM sides GROUP BY started_at_date
"""
