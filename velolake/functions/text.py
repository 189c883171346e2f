"""Text expressions for raw CSV lines: field splitting, unquoting, null tokens, names and times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from velolake.schema import NULL_TOKENS

# One CSV field: either a double-quoted field (with "" for a quote inside) and
# what follows its closing quote, or a run of non-comma characters, starting at
# the line start or after a comma. Quoted text is matched possessively, so that
# a field of any length needs no stack. Every field is found by one
# left-to-right scan of the line.
CSV_FIELD_PATTERN = r'(?<=^|,)("(?:[^"]++|"")*+"[^,]*|[^,]*)'
QUOTED_PATTERN = r'^"((?:[^"]++|"")*+)"'

# Timestamp texts accepted from CSV members: ISO date and time with an optional
# fraction of up to six digits (space or T between), or month-first US form.
ISO_TIME_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}[ T][0-9]{2}:[0-9]{2}:[0-9]{2}(\.[0-9]{1,6})?$"
US_TIME_PATTERN = r"^([0-9]{2})/([0-9]{2})/([0-9]{4}) ([0-9]{2}):([0-9]{2})$"

# Plain decimal numbers; a cast alone would also take forms such as 40.7d.
NUMBER_PATTERN = r"^[+-]?([0-9]+(\.[0-9]*)?|\.[0-9]+)([eE][+-]?[0-9]+)?\z"


def strip_line_end(line: Column) -> Column:
    """The line without one trailing carriage return."""
    return F.regexp_replace(line, r"\r\z", "")


def strip_bom(line: Column) -> Column:
    """The line without a leading byte order mark (U+FEFF)."""
    return F.regexp_replace(line, "^\ufeff", "")


def unquote(field: Column) -> Column:
    """Text of one CSV field: the quoted part without its quotes and with "" turned into ", then any text after it."""
    inner = F.regexp_extract(field, QUOTED_PATTERN, 1)
    rest = field.substr(F.length(inner) + F.lit(3), F.length(field))
    return F.when(field.rlike(QUOTED_PATTERN), F.concat(F.replace(inner, F.lit('""'), F.lit('"')), rest)).otherwise(field)


def csv_fields(line: Column) -> Column:
    """All fields of a CSV line, unquoted, as array<string> (an empty line is one empty field).

    A line without any double quote is split on commas directly (generated
    code, no regex). Only lines with quotes take the field pattern and the
    per-field unquoting.
    """
    raw = F.regexp_extract_all(line, F.lit(CSV_FIELD_PATTERN), F.lit(1))
    return F.when(line.contains('"'), F.transform(raw, unquote)).otherwise(F.split(line, ",", -1))


def normalize_name(name: Column) -> Column:
    """Header name to lake column name: trimmed, lower-cased, each space and hyphen made '_'."""
    trimmed = F.regexp_replace(name, r"(?U)^\s+|\s+\z", "")
    return F.translate(F.lower(trimmed), " -", "__")


def is_null_token(value: Column) -> Column:
    return value.isin(*NULL_TOKENS)


def null_if_token(value: Column) -> Column:
    """Null for the null markers of the exports ('', NA, N/A, NULL, null, NaN, None), else the text."""
    return F.when(is_null_token(value) | value.isNull(), F.lit(None).cast("string")).otherwise(value)


def parse_trip_time(text: Column, formats: tuple[str, ...] | None = None) -> Column:
    """Wall-clock timestamp_ntz of a CSV time text, or null when it fits no accepted form.

    The ISO form is tried first, then the month-first form of the exports or,
    where given, each of ``formats`` (Spark datetime patterns) in order.

    Impossible dates or times (2025-02-30, 24:00) give null; blanks around the
    text make it unparsable. No time zone is involved.
    """
    if formats is not None:
        parsed = F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))
        for pattern in map(F.lit, formats):
            # to_timestamp_ntz fails on other texts, so only texts that fit reach it.
            parsed = F.coalesce(parsed, F.when(F.try_to_timestamp(text, pattern).isNotNull(), F.to_timestamp_ntz(text, pattern)))
        return parsed
    us = F.regexp_replace(text, US_TIME_PATTERN, "$3-$1-$2 $4:$5:00")
    return (
        F.when(text.rlike(ISO_TIME_PATTERN), text.try_cast("timestamp_ntz"))
        .when(text.rlike(US_TIME_PATTERN), us.try_cast("timestamp_ntz"))
    )


def parse_number(text: Column) -> Column:
    """The text as a double, or null when it is no plain decimal number."""
    return F.when(text.rlike(NUMBER_PATTERN), text.try_cast("double"))


def fits_type(text: Column) -> dict[str, Column]:
    """Whether a text can be stored as each type and read back with the same value.

    Numbers with leading zeros or more digits than the type holds do not fit, so
    that codes such as 007 stay text.
    """
    digits = F.length(F.regexp_replace(F.regexp_replace(text, "[eE].*", ""), "[^0-9]", ""))
    return {
        "bigint": text.rlike(r"^(0|-?[1-9][0-9]*)\z") & text.try_cast("bigint").isNotNull(),
        "double": text.rlike(r"^-?(0|[1-9][0-9]*)(\.[0-9]+)?([eE][+-]?[0-9]+)?\z") & (digits <= 17),
        "boolean": F.lower(text).isin("true", "false"),
    }
