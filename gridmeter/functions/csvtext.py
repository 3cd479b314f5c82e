"""CSV text handling inside Spark: splitting quoted lines and parsing cells.

Upload files arrive as one row per raw line.  A line is cut into fields by
one tokenising regular expression (a quoted field may hold commas); only
the cells a job reads are unquoted (enclosing quotes removed, a doubled
quote made one).  All of it is built-in expressions, so parsing stays
JVM-side with no per-row Python.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# One CSV field and its closing comma: a double-quoted field (doubled quotes
# inside) or a run of non-commas.  The line gets a trailing comma appended,
# so every field, empty ones included, is one non-empty match.  Possessive
# quantifiers keep the matcher's stack flat, however long a cell is; a quoted
# field must be closed right before its comma, else the cell counts as plain.
_FIELD = r'("[^"]*+(?:""[^"]*+)*+"|[^,]*+),'


def strip_cr(column) -> Column:
    """The line without a trailing carriage return."""
    c = F.col(column) if isinstance(column, str) else column
    return F.regexp_replace(c, "\r$", "")


def raw_fields(line: Column) -> Column:
    """Array of the line's fields, still quoted as written."""
    quoted = F.regexp_extract_all(F.concat(line, F.lit(",")), F.lit(_FIELD), 1)
    return F.when(line.contains('"'), quoted).otherwise(F.split(line, ",", -1))


def unquote(cell: Column) -> Column:
    """A field's value: enclosing double quotes removed and doubled quotes undone."""
    return F.when(
        cell.startswith('"') & cell.endswith('"') & (F.length(cell) >= 2),
        F.replace(cell.substr(F.lit(2), F.length(cell) - 2), F.lit('""'), F.lit('"')),
    ).otherwise(cell)


def split_csv(line: Column) -> Column:
    """Array of the line's field values (for short lines such as headers)."""
    return F.transform(raw_fields(line), unquote)


def field(fields: Column, position: Column) -> Column:
    """Value of the 1-based raw field at ``position``; null when 0 or past the end."""
    return F.when(
        (position > 0) & (position <= F.size(fields)),
        unquote(F.try_element_at(fields, position.cast("int"))),
    )


def last_position(names: Column, name: str) -> Column:
    """1-based position of the last occurrence of ``name`` in ``names``, 0 if absent."""
    rev = F.array_position(F.reverse(names), F.lit(name))
    return F.when(rev > 0, F.size(names) - rev + 1).otherwise(F.lit(0)).cast("int")


# ---------------------------------------------------------------- time cells


def _wall_clock(cell: Column, pattern: str) -> Column:
    """``timestamp_ntz`` from a cell matching ``pattern``, else null.

    ``pattern`` captures year, month, day, hour, minute, second and the
    fraction as groups 1 to 7 (missing parts are 0).  One regular-expression
    replacement lays the groups out as ``y|m|d|h|mi|s|f``; the value is then
    built from its parts with ``try_make_timestamp_ntz``, so no session time
    zone is involved and impossible dates or times give null.  Fractions are
    cut to microseconds; a second of 60 is refused.
    """
    parts = F.split(F.regexp_replace(cell, pattern, "$1|$2|$3|$4|$5|$6|$7"), r"\|", -1)

    def part(i: int) -> Column:
        return F.coalesce(F.nullif(F.try_element_at(parts, F.lit(i)), F.lit("")), F.lit("0")).try_cast("int")

    frac = F.rpad(F.substring(F.try_element_at(parts, F.lit(7)), 1, 6), 6, "0")
    sec = part(6)
    seconds = F.concat(sec.cast("string"), F.lit("."), frac).try_cast("decimal(8,6)")
    stamp = F.try_make_timestamp_ntz(part(1), part(2), part(3), part(4), part(5), seconds)
    return F.when(cell.rlike(pattern), F.when(sec < 60, stamp))


# Measurement uploads: a date, optionally with a space or 'T' and HH:MM, with
# optional seconds and fraction; nothing else.
STRICT_TIME = r"^(?!0000)\d{4}-\d\d-\d\d(?:[ T]\d\d:\d\d(?::\d\d(?:\.\d+)?)?)?\z"
# Measurement uploads: optional sign, digits with at most one point anywhere,
# optional exponent.
STRICT_DECIMAL = r"^[+-]?(?:\d+\.?\d*|\.\d+)(?:[eE][+-]?\d+)?$"


def strict_time(cell: Column) -> Column:
    """Timestamp of a strictly formatted time cell (a date alone is midnight), else null."""
    return F.when(cell.rlike(STRICT_TIME), cell.try_cast("timestamp_ntz"))


def strict_decimal(cell: Column) -> Column:
    """Finite double of a strictly formatted number (surrounding white space removed), else null."""
    t = F.btrim(cell, F.lit(" \t\r\n"))
    v = F.when(t.rlike(STRICT_DECIMAL), t.try_cast("double"))
    return F.when(~F.isnan(v) & (F.abs(v) < F.lit(float("inf"))), v)


# Test-measurement uploads follow the ISO-8601 reading of the legacy parser:
# date, optional 'T' or space and a time of hours, minutes, seconds and a
# fraction (point or comma), in extended or compact form, optional offset or
# 'Z' (dropped: the written clock time is kept).
ISO_DATE_TIME = (
    r"^(?!0000)(?=\d{4}-\d{2}-\d{2}|\d{8})(\d{4})-?(\d{2})-?(\d{2})"
    r"(?:[T ](\d{2})(?::?(\d{2})(?::?(\d{2})(?:[.,](\d+))?)?)?"
    r"(?:Z|[+-]\d{2}(?::?\d{2}(?::?\d{2}(?:[.,]\d+)?)?)?)?)?$"
)


# A date given by its week and, unless it is Monday, day of the week.
ISO_WEEK_DATE = r"^(?!0000)(\d{4})(?:-W(\d{2})(?:-([1-7]))?|W(\d{2})([1-7])?)(?=$|[T ])"


def _week_date(cell: Column) -> Column:
    """The cell with its week date written as a calendar date, null if there is no such week."""

    def part(*groups: int) -> Column:
        return F.concat(*[F.regexp_extract(cell, ISO_WEEK_DATE, g) for g in groups]).try_cast("int")

    week, day = part(2, 4), F.coalesce(part(3, 5), F.lit(1))
    # 4 January is always in the year's first week.
    fourth = F.make_date(part(1), F.lit(1), F.lit(4))
    date = F.date_add(fourth, (week - 1) * 7 + day - 1 - F.weekday(fourth))
    return F.when(F.weekofyear(date) == week, F.regexp_replace(cell, ISO_WEEK_DATE, date.cast("string")))


def iso_time(cell: Column) -> Column:
    """Timestamp of an ISO-8601 date or date-time cell, week dates included, else null."""
    other = F.when(cell.contains("W"), _week_date(cell)).otherwise(cell)
    return F.when(cell.rlike(STRICT_TIME), cell.try_cast("timestamp_ntz")).otherwise(_wall_clock(other, ISO_DATE_TIME))


# Float text as the legacy parser's float(): optional sign, digits with
# single underscores between them, optional point and fraction, optional
# exponent, or nan / inf / infinity in any case; surrounding white space.
PY_FLOAT = (
    r"^[+-]?(?:(?:\d(?:_?\d)*(?:\.(?:\d(?:_?\d)*)?)?|\.\d(?:_?\d)*)(?:[eE][+-]?\d(?:_?\d)*)?"
    r"|(?i:nan|inf|infinity))$"
)


def py_float(cell: Column) -> Column:
    """Double of a float cell in the legacy parser's grammar, else null (NaN and infinities kept)."""
    t = F.btrim(cell, F.lit(" \t\r\n\f\u000b"))
    low = F.lower(F.regexp_replace(t, "^[+]", ""))
    special = (
        F.when(low.isin("nan", "-nan"), F.lit(float("nan")))
        .when(low.isin("inf", "infinity"), F.lit(float("inf")))
        .when(low.isin("-inf", "-infinity"), F.lit(float("-inf")))
    )
    number = F.regexp_replace(t, "_", "").try_cast("double")
    return F.when(t.rlike(PY_FLOAT), F.coalesce(special, number))
