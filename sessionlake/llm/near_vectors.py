"""Near-duplicate vectors: every pair with a high cosine, counted and grouped."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from sessionlake.llm import int8_tiles, vectors as vector_columns
from sessionlake.llm.components import components
from sessionlake.llm.vectors import block_count, finite
from sessionlake.runtime import cut_lineage, scratch
from sessionlake.sources.tables import read_table

for _module in (int8_tiles, vector_columns):
    cloudpickle.register_pickle_by_value(_module)


def _block_links(usable: DataFrame, blocks: int, least: float) -> DataFrame:
    """Compare each block of vectors with itself and every other one.

    A task returns no pairs, only a row for each vector that it has linked: its
    links there, and the first vector of those that they connect it with.  So a
    group of many copies costs no more rows than other vectors.
    """
    own = F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int")
    dealt = usable.select("row", "vector", F.size("vector").alias("length"), own.alias("own"),
                          F.explode(F.sequence(F.lit(0), F.lit(blocks - 1))).alias("other"))
    cells = dealt.select("row", "vector", "length", "own", F.least("own", "other").alias("one"),
                         F.greatest("own", "other").alias("two"))
    matrix, panel, linked, join = vector_columns.matrix, int8_tiles.Panel, int8_tiles.linked, int8_tiles.join_groups

    def compare(cell: pa.Table) -> pa.Table:
        cell = cell.sort_by([("own", "ascending"), ("row", "ascending")])
        rows, data, own = cell["row"].to_numpy(), matrix(cell["vector"]), cell["own"].to_numpy()
        cut = int(np.searchsorted(own, own[0], "right"))
        a = b = panel(data[:cut])
        start = 0
        if cell["one"][0] != cell["two"][0]:
            b, start = panel(data[cut:]), cut
        links, group = np.zeros(len(rows), np.int64), np.arange(len(rows))
        for x, y in linked(a, b, least):
            y = y + start
            links += np.bincount(x, minlength=len(rows)) + np.bincount(y, minlength=len(rows))
            join(group, x, y)
        some = np.flatnonzero(links)
        return pa.table({"row": rows[some], "links": links[some], "first": rows[group[some]]})

    return cells.groupBy("length", "one", "two").applyInArrow(compare, "row long, links long, first long")


def near_vectors(vectors: DataFrame, least: float = 0.95, id_column: str = "vec_id",
                 vector_column: str = "embedding") -> DataFrame:
    """Count the links of every vector and give it the smallest id of its group.

    Two vectors are linked if their cosine, in double precision, is at least
    ``least`` (above 0); groups are closed under links.  All pairs of equally long vectors are
    compared.  Returns one row per input row: ``vec_id``, ``n_links`` and
    ``component_id``.  Vectors that are null, empty, zero or not finite link with
    nothing and are groups of their own.  Rows count one by one even if they
    repeat, ids too; a row with a null id takes the smallest id of its group,
    null if it has none.  Other columns play no part.
    """
    with scratch(vectors.sparkSession):
        rows = cut_lineage(vectors.select(F.monotonically_increasing_id().alias("row"), F.col(id_column).alias("vec_id"),
                                          F.col(vector_column).cast("array<double>").alias("vector")), "vectors")
        usable = rows.where(finite(F.col("vector")) & F.exists("vector", lambda x: x != 0))
        found = cut_lineage(_block_links(usable, block_count(usable), least), "vector-links")
        groups = components(found.select("row", "first")).select(F.col("node").alias("row"), "component")
        linked = found.groupBy("row").agg(F.sum("links").alias("n_links"))
        named = rows.select("row", "vec_id").join(linked, "row", "left").join(groups, "row", "left") \
            .select("vec_id", F.coalesce("n_links", F.lit(0)).alias("n_links"), F.coalesce("component", "row").alias("group"))
        named = cut_lineage(named, "grouped-vectors")
        smallest = named.where("n_links > 0").groupBy("group").agg(F.min("vec_id").alias("component_id"))
        result = named.join(smallest, "group", "left") \
            .select("vec_id", "n_links", F.coalesce("component_id", "vec_id").alias("component_id"))
        return cut_lineage(result, "near-vectors", keep=True)


def embedding_near_duplicates(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Near-duplicate groups of ``embeddings`` at a cosine of 0.95; the vector with the smallest id is kept."""
    found = near_vectors(read_table(spark, tables_dir, "embeddings"))
    return found.withColumn("kept", F.col("vec_id").eqNullSafe(F.col("component_id")))
