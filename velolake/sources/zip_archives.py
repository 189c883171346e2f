"""Delivered ZIP archives read into the two tables the ingest jobs consume.

``archive_listing`` gives one row per archive entry (the ``archive_members``
layout) and ``archive_lines`` one row per physical line of every member (the
``trip_lines`` layout). Spark lists the archives; each archive is opened by
one task straight from its file system (a ZIP cannot be split), and only the
central directory is read for the listing. Lines are streamed member by
member in Arrow batches, so no archive is held in memory whole.
"""

from __future__ import annotations

import datetime as dt
import io
import zipfile

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

LISTING_SCHEMA = (
    "delivery_id bigint, archive_name string, landed_at timestamp_ntz, member_path string, "
    "is_directory boolean, uncompressed_bytes bigint, compressed_bytes bigint, modified_at timestamp_ntz"
)
LINES_SCHEMA = "delivery_id bigint, member_path string, line_no bigint, line string"
BATCH_ROWS = 10000


def _deliveries(spark: SparkSession, path: str) -> DataFrame:
    """One row per archive file: its path, a stable delivery id and when it landed."""
    files = spark.read.format("binaryFile").option("pathGlobFilter", "*.zip").load(path).select("path", "modificationTime")
    return files.select(
        "path",
        F.abs(F.xxhash64("path", "modificationTime")).alias("delivery_id"),
        F.element_at(F.split("path", "/"), -1).alias("archive_name"),
        F.col("modificationTime").cast("timestamp_ntz").alias("landed_at"),
    )


def _open(path: str):
    from pyarrow import fs

    filesystem, inner = fs.FileSystem.from_uri(path)
    return filesystem.open_input_file(inner)


def _list(batches):
    for pdf in batches:
        rows = []
        for path, did, name, landed in zip(pdf.path, pdf.delivery_id, pdf.archive_name, pdf.landed_at):
            with _open(path) as handle, zipfile.ZipFile(handle) as archive:
                for info in archive.infolist():
                    rows.append(
                        (did, name, landed, info.filename, info.is_dir(), info.file_size, info.compress_size, dt.datetime(*info.date_time))
                    )
        yield pd.DataFrame(rows, columns=[c.split()[0] for c in LISTING_SCHEMA.split(", ")])


def _lines(batches):
    cols = [c.split()[0] for c in LINES_SCHEMA.split(", ")]
    for pdf in batches:
        for path, did in zip(pdf.path, pdf.delivery_id):
            with _open(path) as handle, zipfile.ZipFile(handle) as archive:
                for info in archive.infolist():
                    if info.is_dir():
                        continue
                    rows = []
                    with archive.open(info) as member:
                        text = io.TextIOWrapper(member, encoding="utf-8", errors="replace", newline="\n")
                        for n, line in enumerate(text, start=1):
                            rows.append((did, info.filename, n, line[:-1] if line.endswith("\n") else line))
                            if len(rows) >= BATCH_ROWS:
                                yield pd.DataFrame(rows, columns=cols)
                                rows = []
                    if rows:
                        yield pd.DataFrame(rows, columns=cols)


def archive_listing(spark: SparkSession, path: str) -> DataFrame:
    """Every entry of every ZIP archive under ``path`` (a folder or glob), one row each."""
    return _deliveries(spark, path).mapInPandas(_list, LISTING_SCHEMA)


def archive_lines(spark: SparkSession, path: str) -> DataFrame:
    """Every line of every member of every ZIP archive under ``path``, without its line break."""
    return _deliveries(spark, path).select("path", "delivery_id").mapInPandas(_lines, LINES_SCHEMA)
