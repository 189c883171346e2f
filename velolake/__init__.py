"""velolake: a Spark-native ELT and reporting engine for bike-share trip data.

The package unpacks delivered trip archives, cleans their CSV members into a
Parquet raw zone, keeps the raw zone current as corrected files arrive, builds
date-partitioned warehouse tables and answers the business questions asked of
the trips, all as DataFrame and SQL plans that Spark distributes.
"""

__all__ = ["schema", "session"]
