"""Upserts: the replica merge by (month, session) and the mart merges by key."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.operators.numbering import number_within

KEYS = ["partition_month", "session_id"]
VALUES = ["partition_date", "data", "user_id", "start_time", "end_time", "device"]


def merge_by_key(target: DataFrame, fresh: DataFrame, keys: list[str]) -> DataFrame:
    """Insert-or-replace by ``keys``: fresh rows win, target rows with other keys stay.

    ``fresh`` must be unique on ``keys``.  Nothing is deleted.
    """
    cols = target.columns
    kept = target.join(fresh.select(*keys).distinct(), on=keys, how="left_anti")
    return kept.select(*cols).unionByName(fresh.select(*cols))


def _target_keys(target: DataFrame) -> DataFrame:
    # Repeated target rows collapse map-side before the join shuffle.
    return target.select(*KEYS).distinct()


def _row_hash(data: Column) -> Column:
    """Hash of a row's values, NULL told apart from other values; ``data`` stands for the payload."""
    values = [data if v == "data" else F.col(v) for v in VALUES]
    return F.xxhash64(*values, *[v.isNull() for v in values])


def value_hash() -> Column:
    """Hash of a replica row's values, with the payload taken as parsed JSON: key order plays no part."""
    return _row_hash(F.coalesce(F.to_json(F.try_parse_json("data")), "data"))


def batch_keys(batch: DataFrame, order: list[str]) -> DataFrame:
    """Keys, ``order`` and hashes of the batch's rows: all that finding out what a merge changes needs of them."""
    return batch.select(*dict.fromkeys([*KEYS, *order]), _row_hash(F.col("data")).alias("_new_text"),
                        value_hash().alias("_new_value"))


def match_rows(target: DataFrame, keys: DataFrame) -> DataFrame:
    """Each of :func:`batch_keys` with the ``id`` and ``run`` of every target row that it meets, both NULL if none.

    ``replaced``: whether some row under the key changes at all, if only in how
    its payload is written.  ``changed``: whether this row gets different values,
    payloads compared as parsed JSON.  Only keys and hashes cross the shuffle.
    """
    old = target.select(*KEYS, "id", "run", _row_hash(F.col("data")).alias("_old_text"), value_hash().alias("_old_value"))
    differs = F.coalesce(F.col("_old_text") != F.col("_new_text"), F.lit(False))
    return keys.join(old, on=KEYS, how="left").select(
        *keys.drop("_new_text", "_new_value").columns, "id", "run",
        F.max(differs).over(Window.partitionBy(*KEYS)).alias("replaced"),
        F.coalesce(F.col("_old_value") != F.col("_new_value"), F.lit(False)).alias("changed"),
    )


def month_changes(matches: DataFrame) -> DataFrame:
    """What a merge does to each month, from :func:`match_rows`.

    ``rows_added``: rows that the month gains.  ``rows_changed``: rows that get
    different values.  ``rows_replaced``: rows that are written again.
    """
    return matches.groupBy("partition_month").agg(
        F.count_if(F.col("run").isNull()).alias("rows_added"),
        F.count_if("changed").alias("rows_changed"),
        F.count_if("replaced").alias("rows_replaced"),
    )


def new_ids(keys: DataFrame, top: DataFrame, order: list[str]) -> DataFrame:
    """Ids for new ``keys``: the month's largest id in ``top`` (0 for a new month) plus the rank by ``order``."""
    numbered = number_within(keys, by=["partition_month"], order=list(order), out="_rank")
    # One row per month label.
    ids = numbered.join(F.broadcast(top), "partition_month", "left")
    return ids.select(*KEYS, (F.coalesce(F.col("top"), F.lit(0)) + F.col("_rank")).alias("id"))


def new_rows_with_ids(target: DataFrame, batch: DataFrame, order: list[str] = ("_id", "session_id")) -> DataFrame:
    """Batch rows whose (month, session) the target lacks, numbered per month.

    ``id`` continues the month's sequence: the largest id under that label in
    ``target`` (0 for a new month) plus the row's rank by ``order`` among the
    month's new rows.  Only the keys are numbered; the ids are joined back.
    """
    keys = batch.select(*dict.fromkeys([*KEYS, *order])).join(_target_keys(target), on=KEYS, how="left_anti")
    top = target.groupBy("partition_month").agg(F.max("id").alias("top"))
    return batch.join(new_ids(keys, top, order), on=KEYS)


def merged_rows(batch: DataFrame, matches: DataFrame, top: DataFrame, order: list[str]) -> DataFrame:
    """The rows that a merge writes: new ones with new ids, and changed ones under the ids that they had.

    A batch row that meets several target rows replaces each of them.
    """
    new = matches.where("run IS NULL").select(*dict.fromkeys([*KEYS, *order]))
    ids = new_ids(new, top, order).unionByName(matches.where("replaced").select(*KEYS, "id"))
    return batch.join(ids, on=KEYS)
