"""Connected components of a graph held as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from sessionlake.runtime import cut_lineage, scratch


def _narrow(links: DataFrame) -> DataFrame:
    """Replace each link by links to the smallest neighbour, first upwards, then downwards.

    A node's neighbours are only reduced to their minimum, never gathered, so
    a node with very many links costs no more than its rows.
    """
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    up = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
    lowest = up.groupBy("a").agg(F.min("b").alias("m"))
    down = up.join(lowest, "a").where("b <> m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return down.unionByName(lowest.select("a", F.col("m").alias("b"))).distinct()


def components(links: DataFrame) -> DataFrame:
    """Label every linked node with the smallest node of its component.

    ``links`` has two columns of one orderable type; direction, repeats, links
    of a node to itself and nulls don't matter.  Returns ``node`` and
    ``component`` for each node that has a link to another node, except the
    smallest of each component.  The number of rounds grows with the logarithm
    of the longest path; every round is written to the shared checkpoint folder.
    """
    spark = links.sparkSession
    a, b = links.columns
    pairs = links.select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).where("a <> b").distinct()
    state = ("a", "b")
    seen = None
    with scratch(spark):
        pairs = cut_lineage(pairs, "links")
        while True:
            now = tuple(pairs.agg(F.count("*"), F.sum(F.xxhash64(*state).cast("decimal(38,0)"))).first())
            if now == seen or not now[0]:
                break
            seen = now
            pairs = cut_lineage(_narrow(pairs), "links")
        # written once more outside this block's clean-up, as the caller reads it later
        labels = pairs.select(F.col("a").alias("node"), F.col("b").alias("component"))
        return cut_lineage(labels, "components", keep=True)
