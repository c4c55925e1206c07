"""The time rule: how every job turns start and end text into wall-clock time.

Accepted after trimming white space and dropping a trailing ``Z`` or
``+HH:MM`` / ``-HH:MM`` offset (the wall-clock time is kept as written,
never converted):

* ``yyyy-MM-dd`` alone, or followed by a space or ``T`` and ``H:mm``,
  ``H:mm:ss`` or ``H:mm:ss`` with a 1- to 6-digit fraction;
* ``yyyyMMdd``;
* ``M/d/yyyy`` (month first) and ``yyyy/M/d``, each optionally followed by a
  space and ``H:mm`` or ``H:mm:ss``;
* ``Mon d yyyy`` with an English three-letter month in any case, optionally
  followed by a space and a time.

A missing time of day is midnight.  Anything else, including impossible
dates (Feb 30, month 13, year 0) and out-of-range clock values, gives NULL.

The rule is one Spark SQL expression.  The cleaned text and its digit and
letter tokens are bound once through a one-element ``transform`` lambda, so
each row runs a handful of regex tests instead of re-cleaning the text for
every part; the shape regex decides how the tokens map to year, month, day
and clock.  ISO text goes to the built-in NTZ cast.  The expression is built
once per input column and reused.
"""

from __future__ import annotations

from functools import lru_cache

from pyspark.sql import Column
from pyspark.sql import functions as F

# English three-letter month names, January to December.
MONTH_ABBREVIATIONS = ["jan", "feb", "mar", "apr", "may", "jun", "jul", "aug", "sep", "oct", "nov", "dec"]

OFFSET_PATTERN = r"(Z|[+-][0-9]{2}:[0-9]{2})$"
ISO_PATTERN = r"^[0-9]{4}-[0-9]{2}-[0-9]{2}([ T][0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?$"
COMPACT_PATTERN = r"^[0-9]{8}$"
MONTH_FIRST_PATTERN = r"^[0-9]{1,2}/[0-9]{1,2}/[0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
YEAR_FIRST_PATTERN = r"^[0-9]{4}/[0-9]{1,2}/[0-9]{1,2}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2})?)?$"
MONTH_NAME_PATTERN = r"^[A-Za-z]{3} [0-9]{1,2} [0-9]{4}( [0-9]{1,2}:[0-9]{2}(:[0-9]{2}([.][0-9]{1,6})?)?)?$"


def _sql_str(text: str) -> str:
    return "'" + text.replace("\\", "\\\\").replace("'", "\\'") + "'"


def _cleaned(expr: str) -> str:
    trimmed = f"regexp_replace({expr}, {_sql_str(r'^\s+|\s+$')}, '')"
    return f"regexp_replace({trimmed}, {_sql_str(OFFSET_PATTERN)}, '')"


def _part(i: int) -> str:
    return f"try_element_at(p, {i})"


def _assemble(y: str, m: str, d: str, h: str | None, mi: str | None, s: str | None, frac: str | None) -> str:
    h = f"coalesce(CAST({h} AS INT), 0)" if h else "0"
    mi = f"coalesce(CAST({mi} AS INT), 0)" if mi else "0"
    s_txt = f"coalesce({s}, '0')" if s else "'0'"
    f_txt = f"coalesce({frac}, '0')" if frac else "'0'"
    sec = f"CAST(concat({s_txt}, '.', {f_txt}) AS DECIMAL(16,6))"
    return (
        f"CASE WHEN CAST({y} AS INT) >= 1 AND {h} <= 23 AND {mi} <= 59 AND CAST({s_txt} AS INT) <= 59 "
        f"THEN try_make_timestamp_ntz(CAST({y} AS INT), CAST({m} AS INT), CAST({d} AS INT), {h}, {mi}, {sec}) END"
    )


def _rule_body() -> str:
    months = "array(" + ", ".join(_sql_str(m) for m in MONTH_ABBREVIATIONS) + ")"
    month_no = f"nullif(array_position({months}, lower({_part(1)})), 0)"
    return (
        "CASE "
        f"WHEN t RLIKE {_sql_str(ISO_PATTERN)} THEN "
        "CASE WHEN substr(t, 1, 4) <> '0000' THEN try_cast(t AS TIMESTAMP_NTZ) END "
        f"WHEN t RLIKE {_sql_str(COMPACT_PATTERN)} THEN "
        + _assemble("substr(t, 1, 4)", "substr(t, 5, 2)", "substr(t, 7, 2)", None, None, None, None)
        + f" WHEN t RLIKE {_sql_str(MONTH_FIRST_PATTERN)} THEN "
        + _assemble(_part(3), _part(1), _part(2), _part(4), _part(5), _part(6), None)
        + f" WHEN t RLIKE {_sql_str(YEAR_FIRST_PATTERN)} THEN "
        + _assemble(_part(1), _part(2), _part(3), _part(4), _part(5), _part(6), None)
        + f" WHEN t RLIKE {_sql_str(MONTH_NAME_PATTERN)} THEN "
        + _assemble(_part(3), month_no, _part(2), _part(4), _part(5), _part(6), _part(7))
        + " END"
    )


def _bind(expr: str, body: str, result_type: str) -> str:
    tokens = f"regexp_extract_all(t, {_sql_str('[0-9]+|[A-Za-z]+')}, 0)"
    inner = f"transform(array({tokens}), p -> CAST({body} AS {result_type}))[0]"
    return f"transform(array({_cleaned(expr)}), t -> {inner})[0]"


@lru_cache(maxsize=None)
def parse_time_sql(expr: str) -> str:
    """The time rule as Spark SQL text, applied to the SQL expression ``expr``."""
    return _bind(expr, _rule_body(), "TIMESTAMP_NTZ")


@lru_cache(maxsize=None)
def _parse_time_column(expr: str) -> Column:
    return F.expr(parse_time_sql(expr))


def parse_time(text: Column | str) -> Column:
    """Parse time text under the time rule; returns TIMESTAMP_NTZ or NULL.

    ``text`` is a column name or SQL expression; passing a Column whose name
    is known works as well.
    """
    if isinstance(text, Column):
        text = _column_name(text)
    return _parse_time_column(text)


def _column_name(col: Column) -> str:
    name = col._jc.toString()
    return name if name.replace("_", "").isalnum() else f"`{name}`"


def parse_date(text: Column | str) -> Column:
    """Calendar date of :func:`parse_time`."""
    return parse_time(text).cast("date")


@lru_cache(maxsize=None)
def _shape_column(expr: str) -> Column:
    trimmed = f"regexp_replace({expr}, {_sql_str(r'^\s+|\s+$')}, '')"
    return F.expr(
        f"CASE WHEN {expr} IS NULL THEN 'null' "
        f"WHEN {trimmed} = '' THEN 'empty' "
        f"WHEN ({parse_time_sql(expr)}) IS NULL THEN 'unparsed' "
        f"WHEN {_cleaned(expr)} RLIKE {_sql_str(ISO_PATTERN)} AND {trimmed} RLIKE {_sql_str(OFFSET_PATTERN)} "
        "THEN 'iso_offset' "
        f"WHEN {_cleaned(expr)} RLIKE {_sql_str(ISO_PATTERN)} THEN 'iso' "
        f"WHEN {_cleaned(expr)} RLIKE {_sql_str(COMPACT_PATTERN)} THEN 'compact' "
        f"WHEN {_cleaned(expr)} RLIKE {_sql_str(MONTH_FIRST_PATTERN)} "
        f"OR {_cleaned(expr)} RLIKE {_sql_str(YEAR_FIRST_PATTERN)} THEN 'slash' "
        "ELSE 'month_name' END"
    )


def time_shape(text: Column | str) -> Column:
    """Name the shape of time text, for format monitoring.

    ``null``, ``empty``, then for text the time rule accepts: ``iso_offset``
    (ISO with a trailing Z or offset), ``iso``, ``compact``, ``slash``,
    ``month_name``; everything else, impossible dates included, is
    ``unparsed``.
    """
    if isinstance(text, Column):
        text = _column_name(text)
    return _shape_column(text)


def duration_micros(start: Column, end: Column) -> Column:
    """Whole microseconds from start to end (NTZ), sign kept; NULL if either is NULL."""
    return F.timestamp_diff("MICROSECOND", start, end)
