"""Month-folder labels and object-id insert times."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

_INTEGER = r"^[+-]?\d+$"
_OBJECT_ID = r"^[0-9a-fA-F]{24}$"


def label_parts(label: Column | str) -> Column:
    """Struct(year, month, valid) claimed by a folder label such as ``2025-03``.

    The label is split at every '-' and '_'; year is the second-to-last piece
    and month the last, each a whole decimal integer.  Labels with fewer than
    two pieces or non-integer pieces (``backup``) are not valid.
    """
    label = F.col(label) if isinstance(label, str) else label
    pieces = F.split(label, "[-_]")
    n = F.size(pieces)
    y_txt = F.when(n >= 2, F.element_at(pieces, -2))
    m_txt = F.when(n >= 2, F.element_at(pieces, -1))
    ok = y_txt.rlike(_INTEGER) & m_txt.rlike(_INTEGER)
    year = F.when(ok, y_txt.try_cast("int"))
    month = F.when(ok, m_txt.try_cast("int"))
    valid = F.coalesce(year.isNotNull() & month.isNotNull(), F.lit(False))
    return F.struct(
        F.when(valid, year).alias("year"),
        F.when(valid, month).alias("month"),
        valid.alias("valid"),
    )


def month_label(date: Column | str) -> Column:
    """``yyyy-MM`` label of a date: the folder a dated row belongs in."""
    date = F.col(date) if isinstance(date, str) else date
    return F.date_format(date, "yyyy-MM")


def object_id_time(object_id: Column | str) -> Column:
    """Insert time encoded in a 24-hex object id, as wall-clock NTZ; NULL otherwise.

    The first 8 hex characters are seconds since 1970-01-01 00:00:00.
    """
    oid = F.col(object_id) if isinstance(object_id, str) else object_id
    seconds = F.conv(F.substring(oid, 1, 8), 16, 10).cast("long")
    epoch = F.lit("1970-01-01 00:00:00").cast("timestamp_ntz")
    return F.when(oid.rlike(_OBJECT_ID), F.timestamp_add("SECOND", seconds, epoch))
