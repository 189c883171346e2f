"""A plain-Python reading of the archive rules, used only to check the Spark jobs on small tables."""

from __future__ import annotations

import csv
import datetime as dt
import re

import pandas as pd

NULL_TOKENS = {"", "NA", "N/A", "NULL", "null", "NaN", "None"}
STANDARD = [
    "ride_id", "rideable_type", "started_at", "ended_at", "start_station_name", "start_station_id",
    "end_station_name", "end_station_id", "start_lat", "start_lng", "end_lat", "end_lng", "member_casual",
]
ISO = re.compile(r"^(\d{4})-(\d{2})-(\d{2})[ T](\d{2}):(\d{2}):(\d{2})(?:\.(\d{1,6}))?$")
US = re.compile(r"^(\d{2})/(\d{2})/(\d{4}) (\d{2}):(\d{2})$")


def split_line(line: str) -> list[str]:
    return next(csv.reader([line])) if line != "" else [""]


def normalize(name: str) -> str:
    return name.strip().lower().replace(" ", "_").replace("-", "_")


def parse_time(text):
    if text is None:
        return None
    m = ISO.match(text)
    try:
        if m:
            y, mo, d, h, mi, s, frac = m.groups()
            us = int((frac or "").ljust(6, "0")) if frac else 0
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi), int(s), us)
        m = US.match(text)
        if m:
            mo, d, y, h, mi = m.groups()
            return dt.datetime(int(y), int(mo), int(d), int(h), int(mi))
    except ValueError:
        return None
    return None


def considered(members: pd.DataFrame) -> pd.DataFrame:
    m = members[~members.is_directory & ~members.member_path.str.contains("/") & members.member_path.str.endswith(".csv")]
    m = m.sort_values(["landed_at", "delivery_id"]).groupby(["archive_name", "member_path"]).tail(1)
    m = m.assign(source_file=m.archive_name + "/" + m.member_path)
    return m


def member_texts(members: pd.DataFrame, lines: pd.DataFrame) -> dict:
    """source_file -> list of (line_no, text with trailing CR removed), considered members only."""
    cons = considered(members)
    key = dict(zip(zip(cons.delivery_id, cons.member_path), cons.source_file))
    out = {sf: [] for sf in cons.source_file}
    for d, p, n, line in zip(lines.delivery_id, lines.member_path, lines.line_no, lines.line):
        sf = key.get((d, p))
        if sf is not None:
            out[sf].append((int(n), line[:-1] if line.endswith("\r") else line))
    return {sf: sorted(v) for sf, v in out.items()}


def scan(members: pd.DataFrame, lines: pd.DataFrame):
    """(report rows, header rows, good data: source_file -> (names, list of field lists))."""
    report, headers, good = [], {}, {}
    for sf, items in member_texts(members, lines).items():
        if not items:
            report.append((sf, "failed", 0, "empty"))
            continue
        head = items[0][1]
        if head.startswith("﻿"):
            head = head[1:]
        raw = split_line(head)
        names = [normalize(x) for x in raw]
        headers[sf] = (raw, names)
        data = [split_line(t) for n, t in items[1:]]
        if len(set(names)) < len(names):
            report.append((sf, "failed", 0, "duplicate_column"))
        elif any(any(f != "" for f in row[len(names):]) for row in data):
            report.append((sf, "failed", 0, "surplus_value"))
        else:
            report.append((sf, "ok", len(data), None))
            good[sf] = (names, data)
    return report, headers, good


def trip_rows(good: dict) -> list[dict]:
    rows = []
    for sf, (names, data) in good.items():
        for fields in data:
            rec = {"source_file": sf}
            for c in STANDARD + ["bike_number"]:
                v = fields[names.index(c)] if c in names and names.index(c) < len(fields) else None
                v = None if v is None or v in NULL_TOKENS else v
                if c in ("started_at", "ended_at"):
                    v = parse_time(v)
                elif c in ("start_lat", "start_lng", "end_lat", "end_lng"):
                    try:
                        v = float(v) if v is not None else None
                    except ValueError:
                        v = None
                rec[c] = v
            rec["started_at_date"] = rec["started_at"].date() if rec["started_at"] else None
            rows.append(rec)
    return rows
