"""Dense numbering within groups without funnelling a group into one task."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.runtime import cut_lineage


def number_within(df: DataFrame, by: list[str], order: list[str], out: str = "seq",
                  partitions: int | None = None) -> DataFrame:
    """Add ``out`` = 1, 2, ... within each group of ``by``, in ``order``.

    A plain ``row_number`` over a window partitioned by ``by`` puts a whole
    group in one task.  Here rows are range-partitioned on ``by + order``
    (sampled bounds, so a huge group spreads over many partitions), the
    partition number is frozen with a checkpoint, rows are numbered inside
    each (partition, group) slice, and each slice is shifted by the sizes of
    the same group's slices in earlier partitions.  The offsets table has at
    most one row per (partition, group) pair.  ``order`` must be unique
    within a group and ``by`` must not be NULL.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    cols = [F.col(c) for c in by + order]
    ranged = cut_lineage(df.repartitionByRange(n, *cols).withColumn("_part", F.spark_partition_id()))
    local = ranged.withColumn(
        "_local", F.row_number().over(Window.partitionBy("_part", *by).orderBy(*[F.col(c) for c in order]))
    )
    sizes = ranged.groupBy("_part", *by).agg(F.count(F.lit(1)).alias("_n"))
    earlier = Window.partitionBy(*by).orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    offsets = sizes.withColumn("_before", F.coalesce(F.sum("_n").over(earlier), F.lit(0))).drop("_n")
    return (
        local.join(offsets, on=["_part", *by])
        .withColumn(out, (F.col("_before") + F.col("_local")).cast("long"))
        .drop("_part", "_local", "_before")
    )


def running_max_before(df: DataFrame, order: str, value: str, out: str = "prior_max",
                       partitions: int | None = None) -> DataFrame:
    """Add ``out`` = the greatest ``value`` among rows with a smaller ``order``.

    A window ordered over the whole table would run in one task.  Instead the
    rows are range-partitioned on ``order`` (frozen by a checkpoint), each
    range computes its own running maximum, and the maxima of earlier ranges
    (one number per range) are folded in.  ``order`` must be unique.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = cut_lineage(df.repartitionByRange(n, F.col(order)).withColumn("_part", F.spark_partition_id()))
    inside = Window.partitionBy("_part").orderBy(F.col(order)).rowsBetween(Window.unboundedPreceding, -1)
    local = ranged.withColumn("_local", F.max(value).over(inside))
    range_max = ranged.groupBy("_part").agg(F.max(value).alias("_range_max"))
    # One row per range partition, so this window is tiny.
    earlier = Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)
    carried = range_max.select("_part", F.max("_range_max").over(earlier).alias("_carried"))
    return (
        local.join(carried, "_part")
        .withColumn(out, F.greatest(F.col("_local"), F.col("_carried")))
        .drop("_part", "_local", "_carried")
    )
