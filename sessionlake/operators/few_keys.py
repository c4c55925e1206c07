"""Picking the rows of a few keys out of a large table."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

#: Up to so many keys are sent to all tasks, as 64-bit hashes (about 30 MB).
FEW_KEYS = 1_000_000


def rows_with_keys(rows: DataFrame, keys: DataFrame, *columns: str) -> DataFrame:
    """The rows whose ``columns`` are together in a row of ``keys``, a stored table; NULL equals NULL.

    If the keys are few, other rows are dropped where they are read, so that a
    join shuffles little more than the result.  Two texts may share a hash;
    the join on the texts themselves settles that.
    """
    keys = keys.select(*columns)
    if keys.count() <= FEW_KEYS:
        hashes = F.broadcast(keys.select(F.xxhash64(*columns).alias("_hash")))
        rows = rows.join(hashes, F.xxhash64(*[rows[c] for c in columns]) == hashes["_hash"], "left_semi")
    return rows.join(keys, [rows[c].eqNullSafe(keys[c]) for c in columns], "left_semi")
