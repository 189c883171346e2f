"""Station names over time and silent stretches, on small made-up trips."""

from __future__ import annotations

import datetime as dt

from velolake.operators.station_times import station_history, station_silences

COLUMNS = (
    "start_station_id string, start_station_name string, started_at timestamp_ntz, started_at_date date, "
    "end_station_id string, end_station_name string, ended_at timestamp_ntz"
)


def trips(spark, *starts, ends=()):
    rows = [(i, name, at, at and at.date(), None, None, None) for i, name, at in starts]
    return spark.createDataFrame(rows + [(None, None, None, None, i, name, at) for i, name, at in ends], COLUMNS)


def test_station_history(spark):
    day = lambda d: dt.datetime(2025, 1, d, 12)
    starts = [("A", "Old", day(1)), ("A", "New", day(1)), ("A", "Old", day(1)), ("A", "Old", day(4)), ("A", None, day(5)), ("A", "New", None), (None, "New", day(2))]
    ends = [("A", "New", day(6)), ("A", "Old", day(9)), ("A", "New", day(9)), ("B", "b", day(2))]
    found = [tuple(r) for r in station_history(trips(spark, *starts, ends=ends)).orderBy("station_id", "valid_from").collect()]
    date = lambda d: dt.date(2025, 1, d)
    # On the 9th both names are used once: the smaller one counts, as before.
    assert found == [("A", "Old", date(1), date(5), 4), ("A", "New", date(6), None, 3), ("B", "b", date(2), None, 1)]
    assert station_history(trips(spark)).count() == 0


def test_station_silences(spark):
    at = lambda d, h: dt.datetime(2025, 1, d, h, 30)
    busy = [("A", None, at(d, h)) for d in (1, 2, 3) for h in (8, 9) if (d, h) != (2, 9)]
    always = [("B", None, at(d, h)) for d in (1, 2, 3) for h in range(24)]
    found = {r[0]: tuple(r)[1:] for r in station_silences(trips(spark, *busy, *always), dt.date(2025, 1, 1), dt.date(2025, 1, 3)).collect()}
    # A was quiet from 9:00 on the second to 8:00 on the third, when two starts in three days are usual at nine; B never was.
    assert found == {"A": (dt.datetime(2025, 1, 2, 9), dt.datetime(2025, 1, 3, 8), 2 / 3)}
    assert station_silences(trips(spark)).count() == 0
