"""Delivered ZIP archives, seen through their member listing and the lines of their members.

``archive_members`` lists every entry of every archive delivery;
``trip_lines`` holds every physical line of every member. Unpacking is
therefore a relational job: choose the current version of each member, join
its header to its data lines and split fields with built-in expressions.
Nothing about a member is collected to the driver.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from velolake.functions.text import (
    csv_fields,
    is_null_token,
    normalize_name,
    null_if_token,
    parse_number,
    parse_trip_time,
    strip_bom,
    strip_line_end,
)
from velolake.plans.sizing import materialize, spread
from velolake.schema import (
    COORDINATE_COLUMNS,
    EXTRA_COLUMNS,
    INGEST_COLUMNS,
    NULL_TOKENS,
    STANDARD_COLUMNS,
    TIME_COLUMNS,
)

MEMBER_KEY = ["delivery_id", "member_path"]


def _is_rejected_path(path: Column) -> Column:
    return path.startswith("/") | F.array_contains(F.split(path, "/"), "..")


def _with_newest_flag(m: DataFrame) -> DataFrame:
    """Adds ``_newest``: true for the newest delivery of each (archive_name, member_path).

    Newest is the latest landed_at, then the larger delivery_id. The newest
    version is found by an aggregate (combined map-side, so a member delivered
    very many times is no hot spot) and joined back on the full version key.
    """
    newest = m.groupBy("archive_name", "member_path").agg(F.max(F.struct("landed_at", "delivery_id")).alias("_v"))
    newest = newest.select(
        "archive_name", "member_path", F.col("_v.landed_at").alias("landed_at"), F.col("_v.delivery_id").alias("delivery_id"),
        F.lit(True).alias("_newest"),
    )
    keys = ["archive_name", "member_path", "landed_at", "delivery_id"]
    return m.join(newest, keys, "left").withColumn("_newest", F.coalesce("_newest", F.lit(False)))


def expand_archive_members(members: DataFrame) -> DataFrame:
    """What unpacking every delivery into staging gives, entry by entry.

    status: 'directory'; 'rejected' for absolute paths or paths with a '..'
    segment (they would escape the staging folder); 'superseded' when a later
    delivery of the same archive holds the same path; else 'extracted'.
    Each archive stages under its own name, so equal member names of
    different archives never collide.
    """
    m = members.select("delivery_id", "archive_name", "member_path", "is_directory", "landed_at", "uncompressed_bytes")
    m = _with_newest_flag(m)
    status = (
        F.when(F.col("is_directory"), F.lit("directory"))
        .when(_is_rejected_path(F.col("member_path")), F.lit("rejected"))
        .when(~F.col("_newest"), F.lit("superseded"))
        .otherwise(F.lit("extracted"))
    )
    m = m.withColumn("status", status)
    staged = F.when(
        F.col("status").isin("extracted", "superseded"), F.concat_ws("/", "archive_name", "member_path")
    )
    return m.select("delivery_id", "archive_name", "member_path", "status", staged.alias("staged_path"), "uncompressed_bytes")


def discover_csv_members(members: DataFrame) -> DataFrame:
    """The CSV members to load: top-level files ending in '.csv' (case-sensitive), newest version of each."""
    m = members.where(
        ~F.col("is_directory") & ~F.col("member_path").contains("/") & F.col("member_path").endswith(".csv")
    ).select("delivery_id", "archive_name", "member_path", "uncompressed_bytes", "landed_at")
    m = _with_newest_flag(m).where("_newest")
    return m.select(
        F.concat_ws("/", "archive_name", "member_path").alias("source_file"),
        "archive_name",
        "member_path",
        "delivery_id",
        "uncompressed_bytes",
        "landed_at",
    )


@dataclass
class MemberScan:
    """The lazily built pieces of one ingest over a member listing and its lines.

    headers: one row per considered member that has a header line, with its
    normalised names and the 1-based position of every output column.
    parsed: one row per data line of those members, fields split, with a flag
    for a non-empty value beyond the header.
    report: one row per considered member with its load status.
    """

    considered: DataFrame
    headers: DataFrame
    parsed: DataFrame
    report: DataFrame

    def good_lines(self) -> DataFrame:
        ok = self.report.where(F.col("status") == "ok").select("source_file")
        return self.parsed.join(ok, "source_file", "left_semi")

    def rows(self) -> DataFrame:
        """Clean trip rows of every good member: one per data line, repeats kept."""
        return trip_rows(self.good_lines())

    def texts(self) -> DataFrame:
        """Every data line of every good member as ``texts``: a map from column name to text, null markers as null."""
        entries = F.transform("names", lambda name, i: F.struct(name, null_if_token(F.try_element_at("fields", i + 1))))
        return self.good_lines().select("source_file", F.map_from_entries(entries).alias("texts"))

    def rows_with_all_columns(self) -> DataFrame:
        """Like ``rows``, with every non-standard column of a row's member as text in ``extra_columns``."""
        return trip_rows(self.good_lines(), extra_columns()).drop(*EXTRA_COLUMNS)


def scan_members(members: DataFrame, lines: DataFrame, store_lines: bool = False) -> MemberScan:
    """Plan one ingest: current members, their headers, their parsed data lines and the load report.

    The member list and the header table (one row each per member) are
    checkpointed, so every later step reads them instead of re-scanning the
    listing and the lines. With ``store_lines`` the split lines are stored too:
    each line is then parsed once, however often the report and the rows are read.
    """
    considered = materialize(discover_csv_members(members))
    keys = considered.select(*MEMBER_KEY, "source_file")
    lines = lines.select(*MEMBER_KEY, "line_no", "line")

    # Header lines are few (one per member): read them without spreading.
    header_lines = lines.where(F.col("line_no") == 1).join(keys, MEMBER_KEY).drop(*MEMBER_KEY)
    header_lines = header_lines.withColumn("line", strip_line_end(F.col("line")))
    header_names = F.transform(csv_fields(strip_bom(F.col("line"))), normalize_name)
    headers = header_lines.select(
        "source_file",
        csv_fields(strip_bom(F.col("line"))).alias("raw_names"),
        header_names.alias("names"),
    )
    headers = headers.withColumn("n_fields", F.size("names")).withColumn(
        "duplicate_names", F.size(F.array_distinct("names")) < F.col("n_fields")
    )
    for c in STANDARD_COLUMNS + EXTRA_COLUMNS:
        headers = headers.withColumn(f"_pos_{c}", F.array_position("names", F.lit(c)).cast("int"))
    headers = materialize(headers)

    data_lines = spread(lines.where(F.col("line_no") > 1)).join(keys, MEMBER_KEY).drop(*MEMBER_KEY)
    fields = csv_fields(strip_line_end(F.col("line")))
    data = data_lines.select("source_file", "line_no", fields.alias("fields"))
    if store_lines:
        data = materialize(data)
    hdr = headers.drop("raw_names")
    parsed = data.join(hdr, "source_file")
    beyond = F.slice("fields", F.col("n_fields") + 1, F.greatest(F.size("fields") - F.col("n_fields"), F.lit(0)))
    parsed = parsed.withColumn("surplus", F.size(F.array_remove(beyond, F.lit(""))) > 0)

    per_member = parsed.groupBy("source_file").agg(
        F.count(F.lit(1)).alias("_data_lines"), F.max(F.col("surplus").cast("int")).alias("_surplus")
    )
    status = considered.select("source_file").join(
        headers.select("source_file", "duplicate_names"), "source_file", "left"
    ).join(per_member, "source_file", "left")
    reason = (
        F.when(F.col("duplicate_names").isNull(), F.lit("empty"))
        .when(F.col("duplicate_names"), F.lit("duplicate_column"))
        .when(F.coalesce(F.col("_surplus"), F.lit(0)) == 1, F.lit("surplus_value"))
    )
    report = status.select(
        "source_file",
        F.when(reason.isNull(), F.lit("ok")).otherwise(F.lit("failed")).alias("status"),
        F.when(reason.isNull(), F.coalesce("_data_lines", F.lit(0))).otherwise(F.lit(0)).cast("bigint").alias("row_count"),
        reason.alias("reason"),
    )
    return MemberScan(considered, headers, parsed, report)


def field_of(name: str) -> Column:
    """The text of one output column in a parsed line, null when absent or a null token."""
    pos = F.col(f"_pos_{name}")
    return null_if_token(F.when(pos > 0, F.try_element_at("fields", pos)))


def extra_columns() -> Column:
    """Names and texts of a parsed line's columns beyond the standard ones, by name; empty where there are none."""
    fields = F.transform("names", lambda name, i: F.struct(name.alias("name"), null_if_token(F.try_element_at("fields", i + 1)).alias("value")))
    return F.array_sort(F.filter(fields, lambda field: ~field["name"].isin(*STANDARD_COLUMNS))).alias("extra_columns")


def trip_rows(parsed: DataFrame, *more: Column) -> DataFrame:
    """Typed trip rows from parsed lines: times parsed, coordinates as doubles, the rest as text; ``more`` columns follow."""
    out = []
    for c in INGEST_COLUMNS:
        if c == "source_file":
            out.append(F.col("source_file"))
        elif c == "started_at_date":
            out.append(F.to_date(parse_trip_time(field_of("started_at"))).alias(c))
        elif c in TIME_COLUMNS:
            out.append(parse_trip_time(field_of(c)).alias(c))
        elif c in COORDINATE_COLUMNS:
            out.append(parse_number(field_of(c)).alias(c))
        else:
            out.append(field_of(c).alias(c))
    return parsed.select(*out, *more)


def member_line_stats(lines: DataFrame, members: DataFrame) -> DataFrame:
    """Per member of each delivery: lines, repeated lines, widest line in code points, CRLF lines.

    Repeats are counted by grouping each member's lines on a SHA-256 digest of
    the text, so the shuffle carries 32-byte keys instead of whole lines.
    """
    per_text = lines.groupBy(*MEMBER_KEY, F.sha2(F.col("line"), 256).alias("_h")).agg(
        F.count(F.lit(1)).alias("_c"),
        F.max(F.length("line")).alias("_len"),
        F.max(F.col("line").endswith("\r").cast("int")).alias("_cr"),
    )
    stats = per_text.groupBy(*MEMBER_KEY).agg(
        F.sum("_c").cast("bigint").alias("lines"),
        F.sum(F.col("_c") - 1).cast("bigint").alias("repeated_lines"),
        F.max("_len").cast("int").alias("max_chars"),
        F.sum(F.col("_c") * F.col("_cr")).cast("bigint").alias("crlf_lines"),
    )
    names = members.select(*MEMBER_KEY, "archive_name").distinct()
    return stats.join(names, MEMBER_KEY, "left").select(
        "delivery_id", "member_path", "archive_name", "lines", "repeated_lines", "max_chars", "crlf_lines"
    )


def normalize_header_names(scan: MemberScan) -> DataFrame:
    """Every header field of every considered member with a header: raw and normalised name and sort rank."""
    h = scan.headers.select("source_file", F.posexplode("raw_names").alias("_p", "raw_name"))
    h = h.select("source_file", (F.col("_p") + 1).cast("int").alias("position"), "raw_name").withColumn(
        "column_name", normalize_name(F.col("raw_name"))
    )
    rank = F.rank().over(Window.partitionBy("source_file").orderBy("column_name"))
    return h.withColumn("sorted_position", rank.cast("int"))


def header_layouts(scan: MemberScan) -> DataFrame:
    """Good members grouped by normalised header layout: member count, data lines and the members."""
    ok = scan.report.where(F.col("status") == "ok").select("source_file", "row_count")
    h = scan.headers.select("source_file", F.array_join("names", ",").alias("layout")).join(ok, "source_file")
    return h.groupBy("layout").agg(
        F.count(F.lit(1)).alias("member_count"),
        F.sum("row_count").cast("bigint").alias("data_lines"),
        F.array_sort(F.collect_list("source_file")).alias("members"),
    )


def schema_drift_by_file(scan: MemberScan) -> DataFrame:
    """Per considered member with a header: field count, standard columns it lacks and extra ones it adds."""
    std = F.array(*[F.lit(c) for c in STANDARD_COLUMNS])
    return scan.headers.select(
        "source_file",
        F.col("n_fields").cast("int").alias("column_count"),
        F.array_sort(F.array_except(std, F.col("names"))).alias("missing_columns"),
        F.array_sort(F.array_except(F.col("names"), std)).alias("extra_columns"),
    )


def null_token_census(scan: MemberScan) -> DataFrame:
    """Per good member, column and null marker: how many fields hold it ('<missing>' for absent trailing fields)."""
    good = scan.good_lines()
    idx = F.sequence(F.lit(1), F.col("n_fields"))
    tokens = F.array(*[F.lit(t) for t in NULL_TOKENS])

    def marker(i):
        value = F.try_element_at("fields", i)
        return F.struct(
            F.try_element_at("names", i).alias("column_name"),
            F.when(i > F.size("fields"), F.lit("<missing>"))
            .when(F.array_contains(tokens, value), value)
            .alias("token"),
        )

    marks = good.select("source_file", F.explode(F.filter(F.transform(idx, marker), lambda s: s["token"].isNotNull())).alias("_m"))
    return (
        marks.select("source_file", "_m.column_name", "_m.token")
        .groupBy("source_file", "column_name", "token")
        .agg(F.count(F.lit(1)).alias("field_count"))
    )


def parse_trip_timestamps(scan: MemberScan) -> DataFrame:
    """Every distinct start or end time text of good members, how often it occurs and what it parses to."""
    good = scan.good_lines()
    texts = good.select(
        F.explode(
            F.array(
                F.when(F.col("_pos_started_at") > 0, F.try_element_at("fields", F.col("_pos_started_at"))),
                F.when(F.col("_pos_ended_at") > 0, F.try_element_at("fields", F.col("_pos_ended_at"))),
            )
        ).alias("raw_value")
    ).where(F.col("raw_value").isNotNull() & ~is_null_token(F.col("raw_value")))
    return texts.groupBy("raw_value").agg(F.count(F.lit(1)).alias("uses")).select(
        "raw_value", parse_trip_time(F.col("raw_value")).alias("parsed"), "uses"
    )


# Reference SQL (DuckDB dialect, tables under their names) of the listing jobs.

_NEWEST = "row_number() OVER (PARTITION BY archive_name, member_path ORDER BY landed_at DESC, delivery_id DESC)"

DISCOVER_CSV_MEMBERS_SQL = f"""
SELECT archive_name || '/' || member_path AS source_file, archive_name, member_path, delivery_id, uncompressed_bytes, landed_at
FROM archive_members
WHERE NOT is_directory AND strpos(member_path, '/') = 0 AND ends_with(member_path, '.csv')
QUALIFY {_NEWEST} = 1
"""

EXPAND_ARCHIVE_MEMBERS_SQL = f"""
SELECT delivery_id, archive_name, member_path, status,
       CASE WHEN status IN ('extracted', 'superseded') THEN archive_name || '/' || member_path END AS staged_path,
       uncompressed_bytes
FROM (SELECT *, CASE WHEN is_directory THEN 'directory'
                     WHEN starts_with(member_path, '/') OR list_contains(string_split(member_path, '/'), '..') THEN 'rejected'
                     WHEN {_NEWEST} > 1 THEN 'superseded' ELSE 'extracted' END AS status
      FROM archive_members) m
"""

MEMBER_LINE_STATS_SQL = """
SELECT s.delivery_id, s.member_path, m.archive_name, s.lines, s.repeated_lines, s.max_chars, s.crlf_lines
FROM (SELECT delivery_id, member_path, count(*) AS lines, count(*) - count(DISTINCT line) AS repeated_lines,
             CAST(max(length(line)) AS INTEGER) AS max_chars,
             count(CASE WHEN ends_with(line, chr(13)) THEN 1 END) AS crlf_lines
      FROM trip_lines GROUP BY delivery_id, member_path) s
LEFT JOIN (SELECT DISTINCT delivery_id, member_path, archive_name FROM archive_members) m
  USING (delivery_id, member_path)
"""
