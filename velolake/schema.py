"""Column names, types and fixed values shared by every job."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import types as T

# The analysis period of the reports, both days included.
PERIOD_FIRST = dt.date(2024, 12, 30)
PERIOD_LAST = dt.date(2025, 1, 31)

# The thirteen trip fields of a monthly CSV export, in export order.
STANDARD_COLUMNS = (
    "ride_id",
    "rideable_type",
    "started_at",
    "ended_at",
    "start_station_name",
    "start_station_id",
    "end_station_name",
    "end_station_id",
    "start_lat",
    "start_lng",
    "end_lat",
    "end_lng",
    "member_casual",
)

TIME_COLUMNS = ("started_at", "ended_at")
COORDINATE_COLUMNS = ("start_lat", "start_lng", "end_lat", "end_lng")
STATION_ID_COLUMNS = ("start_station_id", "end_station_id")

# Field texts that a CSV member uses for "no value".
NULL_TOKENS = ("", "NA", "N/A", "NULL", "null", "NaN", "None")

# Extra CSV columns that the raw zone keeps when a member carries them.
EXTRA_COLUMNS = ("bike_number",)

# The fourteen cleaned trip columns, sorted by name as the converter stores them.
TRIP_COLUMNS = tuple(sorted(STANDARD_COLUMNS + ("started_at_date",)))

# The raw lake: the trip columns plus the file each row came from.
LAKE_COLUMNS = ("source_file",) + TRIP_COLUMNS


def column_type(name: str) -> T.DataType:
    """Spark type of a trip column; unknown columns are text."""
    if name in TIME_COLUMNS:
        return T.TimestampNTZType()
    if name in COORDINATE_COLUMNS:
        return T.DoubleType()
    if name == "started_at_date":
        return T.DateType()
    return T.StringType()


def struct_of(names) -> T.StructType:
    return T.StructType([T.StructField(n, column_type(n), True) for n in names])


TRIP_SCHEMA = struct_of(TRIP_COLUMNS)
LAKE_SCHEMA = struct_of(LAKE_COLUMNS)
INGEST_COLUMNS = LAKE_COLUMNS + EXTRA_COLUMNS
INGEST_SCHEMA = struct_of(INGEST_COLUMNS)
