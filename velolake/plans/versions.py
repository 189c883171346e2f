"""Tables that are replaced in one step and can be put back to an earlier state.

Such a table is a catalog view over one of its version tables. A new version
is written beside the others; then one catalog call (``ALTER VIEW``) points the view
at it. Readers see the old table or the new one, never a part, and a publish that
stops halfway leaves the table as it was. Partitions that a version does not
change are taken over by location, without copying their files. Many states known
at once share one stored table, from which each version selects its rows.

Versions are kept, as a later one may use files of an earlier one.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid
from dataclasses import dataclass
from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

FIRST_MOMENT = dt.datetime(1900, 1, 1)  # for states that have always counted
_PROPERTY = "velolake.version."
_NULL_PARTITION = "__HIVE_DEFAULT_PARTITION__"


@dataclass(frozen=True, order=True)
class Version:
    """A published state of a table: valid from ``as_of`` on; later numbers win where moments tie."""

    as_of: dt.datetime
    number: int
    table: str


def _quoted(value: str) -> str:
    return "'" + value.replace("\\", "\\\\").replace("'", "\\'") + "'"


def current_version(spark: SparkSession, table: str) -> str | None:
    """The name of the partitioned table that ``table`` shows now."""
    if not spark.catalog.tableExists(table):
        return None
    info = {r[0]: r[1] for r in spark.sql(f"DESCRIBE TABLE EXTENDED {table}").collect()}
    if info.get("Type") != "VIEW":
        raise ValueError(f"{table} is a table of its own, not a view over versions")
    return info["View Text"].rsplit(" FROM ", 1)[1]


def history(spark: SparkSession, table: str) -> list[Version]:
    """All published versions of ``table``, oldest first."""
    current = current_version(spark, table)
    if current is None:
        return []
    found = set()
    for key, value in spark.sql(f"SHOW TBLPROPERTIES {table}").collect():
        if key.startswith(_PROPERTY):
            found.add(_read_name(value))
    # A publish may have stopped between the switch and its note.
    return sorted(found | {_read_name(current)})


def _read_name(name: str) -> Version:
    _, number, moment, _ = name.rsplit("__", 3)
    return Version(dt.datetime.strptime(moment, "%Y%m%dt%H%M%S%f"), int(number), name)


def _new_name(table: str, past: list[Version], as_of: dt.datetime) -> str:
    number = max((v.number for v in past), default=0) + 1
    # The last part keeps clear of what a stopped publish may have left.
    return f"{table}__{number}__{as_of:%Y%m%d}t{as_of:%H%M%S%f}__{uuid.uuid4().hex[:8]}"


def _show(spark: SparkSession, table: str, version: str) -> None:
    columns = ", ".join(f"`{c}`" for c in spark.table(version).columns)
    how = "ALTER VIEW" if spark.catalog.tableExists(table) else "CREATE VIEW"
    spark.sql(f"{how} {table} AS SELECT {columns} FROM {version}")
    spark.sql(f"ALTER VIEW {table} SET TBLPROPERTIES ({_quoted(_PROPERTY + str(_read_name(version).number))} = {_quoted(version)})")


def partition_folders(spark: SparkSession, version: str) -> dict[str | None, str]:
    """The folder of each partition value that holds files (one partition column)."""
    folders = {unquote(os.path.dirname(f)) for f in spark.table(version).inputFiles()}
    values = {f: unquote(os.path.basename(f).split("=", 1)[1]) for f in folders}
    return {None if v == _NULL_PARTITION else v: f for f, v in values.items()}


def publish(rows: DataFrame, table: str, partition_by: str, replaced: list | None = None, as_of: dt.datetime | None = None) -> DataFrame:
    """Make ``rows``, partitioned by one column, the new state of ``table``.

    With ``replaced`` only those partition values change: ``rows`` holds their new
    rows, those without rows vanish, and all others stay as they are. ``as_of`` is
    the moment from which the state counts, by default now.
    """
    spark = rows.sparkSession
    if replaced is not None:
        own_version(spark, table, partition_by)
    past = history(spark, table)
    version = _new_name(table, past, as_of or dt.datetime.now(dt.UTC).replace(tzinfo=None))
    rows.write.partitionBy(partition_by).saveAsTable(version)
    if replaced is not None and past:
        gone = {None if v is None else str(v) for v in replaced}
        kept = {v: f for v, f in partition_folders(spark, current_version(spark, table)).items() if v not in gone}
        clauses = [f"PARTITION (`{partition_by}` = {'NULL' if v is None else _quoted(v)}) LOCATION {_quoted(f)}" for v, f in kept.items()]
        for i in range(0, len(clauses), 500):
            spark.sql(f"ALTER TABLE {version} ADD {' '.join(clauses[i : i + 500])}")
    _show(spark, table, version)
    return spark.table(table)


def publish_states(rows: DataFrame, table: str, partition_by: str, moments: list[dt.datetime]) -> DataFrame:
    """Publish the states that ``table`` had at each of ``moments``, one after the other.

    Each of ``rows`` counts from the moment ``_from`` until just before ``_until``
    (null: for good). Rows are written once, however many states there are; a state
    is a selection from them.
    """
    spark = rows.sparkSession
    stored = f"{table}__states__{uuid.uuid4().hex[:8]}"
    rows.write.partitionBy(partition_by).saveAsTable(stored)
    columns = ", ".join(f"`{c}`" for c in spark.table(stored).columns if c not in ("_from", "_until"))
    for moment in moments:
        version, at = _new_name(table, history(spark, table), moment), f"TIMESTAMP_NTZ {_quoted(str(moment))}"
        spark.sql(f"CREATE VIEW {version} AS SELECT {columns} FROM {stored} WHERE _from <= {at} AND (_until IS NULL OR _until > {at})")
        _show(spark, table, version)
    return spark.table(table)


def own_version(spark: SparkSession, table: str, partition_by: str) -> str | None:
    """``current_version``, first written to files of its own if it selects from rows that other states share."""
    version = current_version(spark, table)
    if version is None or spark.catalog.getTable(version).tableType != "VIEW":
        return version
    publish(spark.table(version).hint("rebalance", partition_by), table, partition_by, as_of=_read_name(version).as_of)
    return current_version(spark, table)


def restore(spark: SparkSession, table: str, moment: dt.datetime) -> DataFrame:
    """Put ``table`` back to the last version that was valid at ``moment``; no file is written."""
    valid = [v for v in history(spark, table) if v.as_of <= moment]
    if not valid:
        raise ValueError(f"{table} has no version from {moment} or before")
    _show(spark, table, valid[-1].table)
    return spark.table(table)
