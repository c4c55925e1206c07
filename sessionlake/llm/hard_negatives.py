"""Hard negatives: rows of another label that score nearly as high as an anchor's best rows of its own label."""

from __future__ import annotations

from collections.abc import Callable

import pyarrow as pa
from pyspark import cloudpickle
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.llm import segment_summaries, vectors as vector_columns
from sessionlake.llm.vectors import block_count, finite
from sessionlake.runtime import cut_lineage, scratch

for _module in (segment_summaries, vector_columns):
    cloudpickle.register_pickle_by_value(_module)


def _in_blocks(rows: DataFrame, anchors: DataFrame, search: Callable[[pa.Table, pa.Table], pa.Table],
               schema: str) -> DataFrame:
    """Put every block of anchors to every block of rows, both dealt by a hash and of a bounded size."""
    row_blocks, anchor_blocks = block_count(rows), block_count(anchors, least=1)

    def dealt(df: DataFrame, own: str, blocks: int, other: str, others: int) -> DataFrame:
        # renamed to themselves, as both sides may come from one table
        return df.select(*[F.col(c).alias(c) for c in df.columns], F.size("vector").alias("length"),
                         F.pmod(F.xxhash64("row"), F.lit(blocks)).cast("int").alias(own),
                         F.explode(F.sequence(F.lit(0), F.lit(others - 1))).alias(other))

    def by_id(block: pa.Table, asked: pa.Table) -> pa.Table:
        return search(block.sort_by([("id", "ascending"), ("row", "ascending")]), asked)

    cell = ["length", "row_block", "anchor_block"]
    return dealt(rows, "row_block", row_blocks, "anchor_block", anchor_blocks).groupBy(*cell).cogroup(
        dealt(anchors, "anchor_block", anchor_blocks, "row_block", row_blocks).groupBy(*cell)).applyInArrow(by_id, schema)


def _ranked(found: DataFrame, by: list[str], k: int) -> DataFrame:
    """The ``k`` best rows of each search over all blocks, with their rank from 1."""
    rank = F.row_number().over(Window.partitionBy(*by).orderBy(F.desc("score"), "id", "row"))
    return found.withColumn("rank", rank).where(F.col("rank") <= k)


def hard_negatives(rows: DataFrame, is_anchor: Column, positives: int = 5, negatives: int = 5, percent: int = 80,
                   scale: int = 256, id_column: str = "vec_id", vector_column: str = "embedding",
                   label_column: str = "label") -> DataFrame:
    """For each anchor and each of its positives, the hardest negatives.

    A score is the inner product of two vectors whose components are counted in
    whole steps of ``1/scale``, rounded down, so it is exact; equal scores go to
    the smaller id.  An anchor's positives are its best other rows of the same
    label.  Their negatives are the best rows of other labels that score no more
    than the positive does, as rows above it may be mislabelled copies, but at
    least ``percent`` of it.

    Returns ``anchor_id``, ``positive_id``, ``rank`` (from 1), ``negative_id``,
    ``positive_score`` and ``negative_score``; a positive without such negatives
    has no row.  Rows with a null id or label, or whose vector is null, empty or
    not finite, take no part, and only equally long vectors are compared.
    Repeated rows count one by one.  Scores are cut to the range of 64 bits.
    """
    with scratch(rows.sparkSession):
        table = cut_lineage(rows.select(
            F.monotonically_increasing_id().alias("row"), F.col(id_column).cast("long").alias("id"),
            F.col(label_column).cast("long").alias("label"), F.col(vector_column).cast("array<double>").alias("vector"),
            F.coalesce(is_anchor, F.lit(False)).alias("anchor"),
        ).where(F.col("id").isNotNull() & F.col("label").isNotNull() & finite(F.col("vector"))), "labelled-vectors")
        rows, anchors = table.drop("anchor"), table.where("anchor").drop("anchor")
        of_label, of_others = segment_summaries.best_of_label, segment_summaries.best_of_others

        found = _in_blocks(rows, anchors, lambda block, asked: of_label(block, asked, scale, positives),
                           "anchor long, row long, id long, score long")
        best = cut_lineage(_ranked(found, ["anchor"], positives), "positives")
        tops = best.groupBy(F.col("anchor").alias("row")).agg(F.collect_set("score").alias("positive_scores"))
        found = _in_blocks(rows, anchors.join(tops, "row"),
                           lambda block, asked: of_others(block, asked, scale, negatives, percent),
                           "anchor long, positive_score long, row long, id long, score long")
        hard = _ranked(found, ["anchor", "positive_score"], negatives) \
            .select("anchor", "positive_score", "rank", F.col("id").alias("negative_id"), F.col("score").alias("negative_score"))
        named = best.select("anchor", F.col("id").alias("positive_id"), F.col("score").alias("positive_score")) \
            .join(anchors.select(F.col("row").alias("anchor"), F.col("id").alias("anchor_id")), "anchor")
        result = named.join(hard, ["anchor", "positive_score"]) \
            .select("anchor_id", "positive_id", "rank", "negative_id", "positive_score", "negative_score")
        return cut_lineage(result, "hard-negatives", keep=True)
