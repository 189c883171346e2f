"""Reading real ZIP archives built by the test (members and lines are made up)."""

from __future__ import annotations

import os
import tempfile
import zipfile

from velolake.plans.ingest import ingest_trip_archives
from velolake.schema import INGEST_COLUMNS
from velolake.sources.lake import read_lake
from velolake.sources.zip_archives import archive_lines, archive_listing

HEADER = "ride_id,started_at,member_casual"


def test_zip_round_trip_into_raw_zone(spark):
    folder = tempfile.mkdtemp(prefix="zip-case-")
    path = os.path.join(folder, "202502-tripdata-r07.zip")
    with zipfile.ZipFile(path, "w") as z:
        z.writestr("a.csv", HEADER + "\r\nR1,2025-02-03 08:00:00,member\r\nR2,2025-02-04 08:00:00,casual\r\n")
        z.writestr("b.csv", HEADER + "\nR3,2025-02-05 08:00:00,member")
        z.writestr("empty.csv", "")
        z.writestr("sub/", "")
        z.writestr("sub/c.csv", HEADER + "\nR4,2025-02-06 08:00:00,member\n")
        z.writestr("notes.txt", "hello\n")
    listing = archive_listing(spark, folder)
    entries = {r.member_path: (r.is_directory, r.uncompressed_bytes) for r in listing.collect()}
    assert entries["sub/"][0] is True and entries["empty.csv"] == (False, 0)
    assert set(entries) == {"a.csv", "b.csv", "empty.csv", "sub/", "sub/c.csv", "notes.txt"}
    lines = archive_lines(spark, folder)
    got = sorted((r.member_path, r.line_no, r.line) for r in lines.collect())
    assert ("a.csv", 2, "R1,2025-02-03 08:00:00,member\r") in got
    assert ("b.csv", 2, "R3,2025-02-05 08:00:00,member") in got
    assert not [g for g in got if g[0] == "empty.csv"]
    lake = os.path.join(folder, "raw")
    report = {r.source_file: r.status for r in ingest_trip_archives(listing, lines, lake).collect()}
    name = "202502-tripdata-r07.zip"
    assert report == {f"{name}/a.csv": "ok", f"{name}/b.csv": "ok", f"{name}/empty.csv": "failed"}
    assert sorted(r.ride_id for r in read_lake(spark, lake, INGEST_COLUMNS).collect()) == ["R1", "R2", "R3"]
