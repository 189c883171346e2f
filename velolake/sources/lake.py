"""Reading the trip tables with their declared schemas.

Every reader selects only what the caller asks for, so Catalyst prunes the
Parquet scan and pushes filters into it.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from velolake.functions.text import parse_trip_time
from velolake.schema import LAKE_COLUMNS, TIME_COLUMNS, TRIP_COLUMNS, struct_of


def table_path(data_dir: str, name: str) -> str:
    return os.path.join(data_dir, f"{name}.parquet")


def stream_path(data_dir: str, name: str) -> str:
    """A pattern that a file stream accepts whether the table is one Parquet file or a folder of them."""
    return os.path.join(data_dir, f"{name}.{{parquet}}")


def read_table(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """One of the Parquet tables in a data folder, by name."""
    return spark.read.parquet(table_path(data_dir, name))


def read_lake(spark: SparkSession, path: str, columns=LAKE_COLUMNS) -> DataFrame:
    """The raw zone at ``path`` (a file, a folder or a source_file-partitioned folder).

    The schema is given, so partition values are never re-typed and a folder
    written by ``publish_raw_zone`` reads back with the stored columns.
    """
    return spark.read.schema(struct_of(columns)).parquet(path).select(*columns)


def trip_columns(df: DataFrame) -> DataFrame:
    """The fourteen trip columns in stored order (drops source_file and extras)."""
    return df.select(*TRIP_COLUMNS)


def sort_columns(df: DataFrame) -> DataFrame:
    """The same rows with columns ordered by name (code-point order), as the converter stores them."""
    return df.select(*[df[f"`{c}`"] for c in sorted(df.columns)])


def parse_time_columns(texts: DataFrame, formats: tuple[str, ...]) -> DataFrame:
    """Start and end times parsed from text, each by the ISO form or the first of ``formats`` that fits it.

    A text that fits none gives null and its row stays. The start date follows as ``started_at_date``.
    """
    parsed = texts.withColumns({c: parse_trip_time(F.col(c), formats) for c in TIME_COLUMNS})
    return parsed.withColumn("started_at_date", F.to_date("started_at"))
