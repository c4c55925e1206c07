"""Vector columns: which vectors can be compared, and how tasks read and divide them."""

from __future__ import annotations

import math

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

#: Vectors that one task holds of a side, in bytes of double precision.
BLOCK_BYTES = 1 << 24
#: Blocks of a small table, so that it still keeps a cluster busy.
LEAST_BLOCKS = 8


def finite(vector: Column) -> Column:
    """Whether a vector has components and all of them are finite numbers."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf"))),
                      F.lit(False))


def block_count(vectors: DataFrame, least: int = LEAST_BLOCKS) -> int:
    """Into how many blocks to deal the rows of ``vectors`` by a hash, for tasks of a bounded size."""
    components = vectors.agg(F.coalesce(F.sum(F.size("vector").cast("long")), F.lit(0))).first()[0]
    return max(least, math.ceil(components * 8 / BLOCK_BYTES))


def matrix(column: pa.ChunkedArray) -> np.ndarray:
    """An Arrow column of equally long vectors as the rows of a matrix."""
    column = column.combine_chunks()
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1)
