"""Approximate nearest neighbours of many query vectors among all vectors of a table."""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.llm import prefix_forest
from sessionlake.runtime import cut_lineage, scratch
from sessionlake.sources.tables import read_table

#: Trees of a forest, and entries that a query looks at in all of them together, by the rows of the forest.
#: Where the nearest vectors have an inner product near 0.4, which is hard, this finds over 0.95 of them.
TREES = 32
LOOKED_AT = 0.8
#: Vectors in one forest and queries put to it at a time, on average.
INDEX_ROWS = 4096
QUERY_ROWS = 512

for _module in (prefix_forest, sys.modules[__name__]):
    cloudpickle.register_pickle_by_value(_module)


def _usable(vector: Column) -> Column:
    """Whether a vector has components, all finite and not all zero."""
    return F.coalesce((F.size(vector) > 0) & F.forall(vector, lambda x: x.isNotNull() & (F.abs(x) < float("inf")))
                      & F.exists(vector, lambda x: x != 0), F.lit(False))


def nearest(vectors: DataFrame, queries: DataFrame, k: int = 20, id_column: str = "vec_id",
            vector_column: str = "embedding", trees: int = TREES, looked_at: float = LOOKED_AT) -> DataFrame:
    """The ``k`` vectors with the largest inner product found for each query, itself left out.

    Vectors and queries are dealt into blocks by a hash of their id.  Every
    block of vectors gets a hash-prefix forest, every block of queries is put to
    each of them, and the best of all blocks are kept.  Returns ``query_id``,
    ``rank`` (from 1, equal scores by smaller id), ``vec_id`` and ``score`` (inner
    product in double precision).  Vectors that are null, empty, zero or not
    finite take no part, nor do rows with a null id; only vectors of a query's
    length are compared with it.  Rows with equal ids are all compared.
    """
    def numbered(df: DataFrame) -> DataFrame:
        vector = F.col(vector_column).cast("array<double>")
        return cut_lineage(df.select(F.col(id_column).cast("long").alias("id"), vector.alias("vector"))
                           .where(F.col("id").isNotNull() & _usable(F.col("vector"))), "vectors")

    with scratch(vectors.sparkSession):
        best = _search(numbered(vectors), numbered(queries), k, trees, looked_at)
        return cut_lineage(best, "neighbours", keep=True)


def _search(index: DataFrame, asked: DataFrame, k: int, trees: int, looked_at: float) -> DataFrame:
    """Put each block of queries to a forest of each block of vectors, and keep the best of all."""
    index_blocks = max(1, round(index.count() / INDEX_ROWS))
    query_blocks = max(1, round(asked.count() / QUERY_ROWS))

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        return df.select("id", "vector", F.size("vector").alias("length"),
                         F.pmod(F.xxhash64("id"), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    cell = ["length", "index_block", "query_block"]
    forest = prefix_forest.PrefixForest

    def search(block: pd.DataFrame, wanted: pd.DataFrame) -> pd.DataFrame:
        out = []
        if len(block) and len(wanted):
            block = block.sort_values("id", kind="stable")
            ids, data = block["id"].to_numpy(), np.stack(block["vector"].to_numpy())
            points = np.stack(wanted["vector"].to_numpy())
            tree = forest(data, trees)
            least = max(int(looked_at * len(ids)), trees * (k + 1))
            for query_id, point, found in zip(wanted["id"], points, tree.candidates(points, least)):
                found = found[ids[found] != query_id]
                scores = np.einsum("ij,j->i", data[found], point)
                best = np.lexsort((ids[found], -scores))[:k]
                out.append(pd.DataFrame({"query_id": query_id, "vec_id": ids[found][best], "score": scores[best]}))
        return pd.concat(out) if out else pd.DataFrame({"query_id": [], "vec_id": [], "score": []})

    found = dealt(index, "index_block", index_blocks, "query_block", query_blocks).groupBy(*cell).cogroup(
        dealt(asked, "query_block", query_blocks, "index_block", index_blocks).groupBy(*cell)) \
        .applyInPandas(search, "query_id long, vec_id long, score double")
    rank = F.row_number().over(Window.partitionBy("query_id").orderBy(F.desc("score"), "vec_id"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k).select("query_id", "rank", "vec_id", "score")


def embedding_neighbours(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The 20 nearest neighbours of every twentieth of ``embeddings`` among all of them."""
    vectors = read_table(spark, tables_dir, "embeddings")
    return nearest(vectors, vectors.where(F.col("vec_id") % 20 == 0))
