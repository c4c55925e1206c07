"""Values of document-store exports, which wrap ids, dates and long numbers in type objects.

An export writes ``{"$oid": "..."}``, ``{"$numberLong": "7"}`` and ``{"$date": ...}``
where JSON has no such type.  The functions here take the SQL text of a VARIANT
expression and give the plain value, whether it came wrapped or not.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from sessionlake.functions.timeparse import parse_time_sql


def _is_text(value: str) -> str:
    return f"schema_of_variant({value}) = 'STRING'"


def _inside(value: str, name: str, kind: str = "string") -> str:
    return f"""try_variant_get({value}, "$['{name}']", '{kind}')"""


def id_text(value: str) -> Column:
    """An object id as text; any other value as JSON writes it."""
    return F.expr(f"coalesce({_inside(value, '$oid')}, try_variant_get({value}, '$', 'string'))")


def long_number(value: str) -> Column:
    """A whole number; NULL for text and for numbers beyond 64 bits."""
    wrapped = f"coalesce({_inside(value, '$numberLong')}, {_inside(value, '$numberInt')})"
    return F.expr(f"CASE WHEN {_is_text(value)} THEN NULL ELSE "
                  f"coalesce(try_cast({wrapped} AS BIGINT), try_variant_get({value}, '$', 'bigint')) END")


def wall_clock_text(value: str) -> Column:
    """Time text as written, or a date object as ``yyyy-MM-dd HH:mm:ss`` with six more digits if it has a fraction.

    A date object holds ISO text or milliseconds since 1970, themselves plain or
    wrapped.  Text in it that is no time stays as it is.  A bare number is no
    time, so it gives NULL.
    """
    milliseconds = (f"coalesce(try_cast({_inside(_inside(value, '$date', 'variant'), '$numberLong')} AS BIGINT), "
                    f"CASE WHEN schema_of_variant({_inside(value, '$date', 'variant')}) != 'STRING' "
                    f"THEN {_inside(value, '$date', 'bigint')} END)")
    time = (f"coalesce(timestampadd(MILLISECOND, {milliseconds}, TIMESTAMP_NTZ'1970-01-01 00:00:00'), "
            f"({parse_time_sql(_inside(value, '$date'))}))")
    text = (f"date_format({time}, CASE WHEN date_format({time}, 'SSSSSS') = '000000' "
            "THEN 'yyyy-MM-dd HH:mm:ss' ELSE 'yyyy-MM-dd HH:mm:ss.SSSSSS' END)")
    return F.expr(f"CASE WHEN {_is_text(value)} THEN try_variant_get({value}, '$', 'string') "
                  f"ELSE coalesce({text}, {_inside(value, '$date')}) END")
