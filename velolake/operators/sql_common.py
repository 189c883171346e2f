"""SQL fragments shared by the reference SQL of the reports (DuckDB dialect).

Each report module keeps, beside its DataFrame code, a SQL statement that
states the same result over tables registered under their own names; the
tests run it in DuckDB and compare.
"""

PERIOD_FILTER = "started_at_date BETWEEN DATE '2024-12-30' AND DATE '2025-01-31'"

DURATION_MS = "date_sub('millisecond', started_at, ended_at)"

_HAV = (
    "(pow(sin(radians(end_lat - start_lat) / 2), 2)"
    " + cos(radians(start_lat)) * cos(radians(end_lat)) * pow(sin(radians(end_lng - start_lng) / 2), 2))"
)

DISTANCE_M = (
    f"CAST(floor(2 * 6371000.0 * asin(sqrt(CASE WHEN {_HAV} > 1 THEN 1.0 ELSE {_HAV} END)) + 0.5) AS BIGINT)"
)

PERIOD_TRIPS = f"(SELECT * FROM trips_raw WHERE {PERIOD_FILTER})"
