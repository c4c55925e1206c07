"""Mix document sources to target weights that change during training.

Every source has a weight schedule: its weight at several moments of training
(0 to 1), with straight lines between them.  The area under the schedule gives
the source's share of all words, and the area up to a moment gives the words
asked of it by then.  The documents of a source lie end to end in a random but
repeatable order, once or more; the moment at which the demand reaches a
document is its position in training.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.runtime import cut_lineage, scratch
from sessionlake.sources.tables import read_table

WORD = r"[^\x20\x09-\x0D]+"
#: Documents of a source that one window task puts in order, on average.
RUN_ROWS = 2_000
#: Schedules given to the sources in turn; their areas are 3, 1 and 2.
CURRICULUM = (((0.0, 4.0), (1.0, 2.0)), ((0.0, 0.5), (0.5, 1.0), (1.0, 1.5)), ((0.0, 2.0), (1.0, 2.0)))


def _segments(schedule: tuple[tuple[float, float], ...]) -> Column:
    """The straight pieces of a schedule: begin, weight there, slope, and area before and after."""
    pieces, area = [], 0.0
    for (t0, w0), (t1, w1) in zip(schedule, schedule[1:]):
        after = area + (t1 - t0) * (w0 + w1) / 2
        pieces.append(F.struct(*(F.lit(float(v)).alias(n) for n, v in
                                 (("t", t0), ("w", w0), ("slope", (w1 - w0) / (t1 - t0)),
                                  ("before", area), ("after", after)))))
        area = after
    return F.array(*pieces)


def source_schedules(sizes: DataFrame, curriculum=CURRICULUM) -> DataFrame:
    """Give the sources, in code-point order with null last, the schedules of ``curriculum`` in turn."""
    turn = F.row_number().over(Window.orderBy(F.col("source").asc_nulls_last())) - 1
    chosen = F.element_at(F.array(*[_segments(s) for s in curriculum]), (turn % len(curriculum) + 1).cast("int"))
    return sizes.groupBy("source").agg(F.sum("size").alias("source_size"), F.count("*").alias("source_rows")) \
        .withColumn("schedule", chosen)


def source_targets(sources: DataFrame, share: float, repeats: int) -> DataFrame:
    """Words to take of each source: by the schedules' areas, but at most ``repeats`` times its size.

    What a full source can't take goes to the others by weight.  That fills each
    source to the lower of its limit and ``level * weight``.  Sources fill up in
    the order of limit by weight, so running sums over that order give the level.
    """
    weight = F.element_at("schedule", -1)["after"]
    known = sources.withColumns({"weight": weight, "most": F.lit(float(repeats)) * F.col("source_size")})
    order = Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_first())
    everything = Window.partitionBy()
    earlier = order.rowsBetween(Window.unboundedPreceding, -1)
    full = F.coalesce(F.sum("most").over(earlier), F.lit(0.0))
    open_weight = F.sum("weight").over(order.rowsBetween(Window.currentRow, Window.unboundedFollowing))
    level = (share * F.sum("source_size").over(everything) - full) / open_weight
    levels = known.withColumn("level", level)
    # the first source that the level doesn't fill sets it for all after it
    holds = F.when(F.col("level") * F.col("weight") <= F.col("most"), F.col("level"))
    return levels.withColumn("level", F.first(holds, ignorenulls=True).over(
        Window.orderBy(F.col("most") / F.col("weight"), F.col("source").asc_nulls_first())
        .rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing))) \
        .withColumn("target", F.least("most", F.coalesce(F.col("level") * F.col("weight"), "most"))) \
        .select("source", "source_size", "source_rows", "schedule", "target")


def _moment(demand: Column) -> Column:
    """When the words asked of a source reach ``demand``: the area under its schedule, inverted."""
    area = demand / F.col("target") * F.element_at("schedule", -1)["after"]
    piece = F.coalesce(F.element_at(F.filter("schedule", lambda s: s["before"] <= area), -1), F.element_at("schedule", 1))
    rest = F.greatest(area - piece["before"], F.lit(0.0))
    root = F.sqrt(F.greatest(piece["w"] * piece["w"] + 2 * piece["slope"] * rest, F.lit(0.0)))
    return F.least(piece["t"] + F.when(rest > 0, 2 * rest / (piece["w"] + root)).otherwise(0.0), F.lit(1.0))


def mix_sources(docs: DataFrame, share: float = 1.5, repeats: int = 2, curriculum=CURRICULUM, seed: int = 1,
                id_column: str = "doc_id", text_column: str = "text", source_column: str = "source") -> DataFrame:
    """Decide how often and when training takes each document.

    Sources share ``share`` times the words of all documents by the areas of
    their schedules; none gives more than ``repeats`` times its words.  Returns
    a row for each taking of a document, with its ``position`` (0 to 1), and one
    row with a null position for a document that isn't taken: ``doc_id``,
    ``source``, ``size`` (words; null text: 0), ``source_size``, ``target`` (of
    the source), ``copy`` (from 0) and ``position``.  Null is a source of its
    own.  A document is taken if its middle lies within the source's target, so
    a source's words miss the target by half a document at most.  The same rows
    and seed give the same mix.  Rows with equal ids and texts count singly.
    """
    with scratch(docs.sparkSession):
        sizes = cut_lineage(docs.select(
            F.col(id_column).alias("doc_id"), F.col(source_column).cast("string").alias("source"),
            F.coalesce(F.regexp_count(F.col(text_column).cast("string"), F.lit(WORD)), F.lit(0)).cast("long").alias("size"),
        ).withColumn("turn", F.xxhash64("doc_id", F.lit(seed))), "sizes")
        targets = cut_lineage(source_targets(source_schedules(sizes, curriculum), share, repeats), "source-targets")

        # a source's documents are cut into runs by their random turn, so no task orders a whole source
        same = sizes["source"].eqNullSafe(targets["source"])
        runs = F.greatest(F.lit(1), F.ceil(F.col("source_rows") / RUN_ROWS))
        placed = sizes.join(targets, same).drop(targets["source"]) \
            .withColumn("run", F.floor((F.col("turn") / 2.0**64 + 0.5) * runs))
        run_sizes = placed.groupBy("source", "run").agg(F.sum("size").alias("run_size"))
        before_run = Window.partitionBy("source").orderBy("run").rowsBetween(Window.unboundedPreceding, -1)
        offsets = run_sizes.select(F.col("source").alias("of"), F.col("run").alias("at"),
                                   F.coalesce(F.sum("run_size").over(before_run), F.lit(0)).alias("run_start"))
        within = Window.partitionBy("source", "run").orderBy("turn", "doc_id", "size") \
            .rowsBetween(Window.unboundedPreceding, Window.currentRow)
        laid = placed.withColumn("end", F.sum("size").over(within)) \
            .join(offsets, F.col("source").eqNullSafe(F.col("of")) & (F.col("run") == F.col("at"))) \
            .withColumn("middle", F.col("run_start") + F.col("end") - F.col("size") / 2)
        copies = F.filter(F.sequence(F.lit(0), F.lit(repeats - 1)),
                          lambda k: (F.col("size") > 0) & (F.col("middle") + k * F.col("source_size") < F.col("target")))
        taken = laid.withColumn("copy", F.explode_outer(copies))
        mixed = taken.withColumn("position", F.when(F.col("copy").isNotNull(), _moment(
            F.col("middle") + F.col("copy") * F.col("source_size")))) \
            .select("doc_id", "source", "size", "source_size", "target", "copy", "position")
        return cut_lineage(mixed, "source-mix", keep=True)


def training_order(mixed: DataFrame) -> DataFrame:
    """Sort the takings of documents by position across all partitions; documents not taken come last."""
    place = F.coalesce("position", F.lit(2.0))
    return mixed.repartitionByRange(place, "doc_id").sortWithinPartitions(place, "doc_id")


def document_mix(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Words that training takes of each of ``documents`` when its sources are mixed by the curriculum.

    ``first_position`` tells when a document is first taken.
    """
    order = training_order(mix_sources(read_table(spark, tables_dir, "documents")))
    return order.groupBy("doc_id").agg(
        F.max("size").alias("size"), F.max("source_size").alias("source_size"), F.max("target").alias("target"),
        F.sum(F.when(F.col("position").isNotNull(), F.col("size")).otherwise(0)).alias("taken"),
        F.min("position").alias("first_position"))
