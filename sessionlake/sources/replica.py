"""The replica: one Parquet dataset partitioned by ``partition_month``.

Each month label is a folder (``partition_month=2025-03``), live in one or
more runs (see :mod:`sessionlake.sources.commit`); labels that are not months,
such as ``backup``, are folders like any other.

A run that changes few of a month's rows writes only those.  It lists their keys
in folders ``replaced_run=<run>``, one for each run that wrote them before, and
readers leave those older rows out.
"""

from __future__ import annotations

from urllib.parse import unquote

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from sessionlake.operators.few_keys import rows_with_keys
from sessionlake.runtime import Files
from sessionlake.schemas import REPLICA_COLUMNS, REPLICA_SCHEMA
from sessionlake.sources.commit import live_folders, new_run_id, publish, run_dir

PARTITION = "partition_month"
REPLACED = "replaced_run"

_STORED = StructType([*REPLICA_SCHEMA.fields, StructField("run", StringType())])
_REPLACED_KEYS = StructType([StructField(c, StringType()) for c in (PARTITION, "session_id", REPLACED, "run")])


def empty_replica(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame([], REPLICA_SCHEMA)


def _label(folder: str) -> str:
    return unquote(folder.removeprefix(f"{PARTITION}="))


def month_folders(spark: SparkSession, path: str, version: int | None = None) -> dict[str, list[str]]:
    """The folders of each month label at ``path``, live now or in an older version (no Spark job)."""
    live = live_folders(spark, path, version)
    return {_label(name): paths for name, paths in live.items() if name.startswith(f"{PARTITION}=")}


def _read(spark: SparkSession, path: str, folders: list[str], months: list[str] | None) -> DataFrame:
    rows = spark.read.schema(_STORED).option("basePath", path).parquet(*folders)
    return rows if months is None else rows.where(F.col(PARTITION).isin(list(months)))


def _run_of(folder: str) -> str:
    return folder.split("/")[-2].removeprefix("run=")


def scan_stored(spark: SparkSession, path: str, months: list[str] | None = None, version: int | None = None,
                sessions: DataFrame | None = None, by: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """:func:`scan_replica` with the ``run`` that wrote each row."""
    live = live_folders(spark, path, version)
    wanted = [p for name, paths in live.items() if name.startswith(f"{PARTITION}=")
              and (months is None or _label(name) in months) for p in paths]
    if not wanted:
        return spark.createDataFrame([], _STORED)
    replaced = {run: paths for name, paths in live.items() if name.startswith(f"{REPLACED}=")
                for run in [name.removeprefix(f"{REPLACED}=")] if any(_run_of(p) == run for p in wanted)}
    whole = [p for p in wanted if _run_of(p) not in replaced]
    parts = []
    for folders in (whole, [p for p in wanted if p not in set(whole)]):
        if not folders:
            continue
        rows = _read(spark, path, folders, months)
        if sessions is not None:
            rows = rows_with_keys(rows, sessions, *by)
        if folders is not whole:
            keys = spark.read.schema(_REPLACED_KEYS).option("basePath", path).parquet(*[p for f in replaced.values() for p in f])
            keys = keys.select(PARTITION, "session_id", F.col(REPLACED).alias("run"))
            rows = rows.join(keys, keys.columns, "left_anti").select(*_STORED.names)
        parts.append(rows)
    return parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1])


def scan_replica(spark: SparkSession, path: str, months: list[str] | None = None, version: int | None = None,
                 sessions: DataFrame | None = None, by: tuple[str, ...] = ("session_id",)) -> DataFrame:
    """All rows of the replica at ``path``, or only those under the given labels.

    ``version`` reads the rows as they were after that change (0: before the first).
    ``sessions``, a stored table, limits the rows to its values of ``session_id``, or of the columns ``by``.
    A missing or empty replica gives an empty frame; labels without a folder
    add nothing.  Folders of other months are never listed or read.
    """
    return scan_stored(spark, path, months, version, sessions, by).select(*REPLICA_COLUMNS)


def month_sizes(spark: SparkSession, path: str, months: list[str]) -> DataFrame:
    """Per label with a folder: ``stored``, its rows in files, replaced ones too, and ``top``, the largest id."""
    folders = [p for label, paths in month_folders(spark, path).items() if label in months for p in paths]
    rows = _read(spark, path, folders, months) if folders else empty_replica(spark)
    return rows.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("stored"), F.max("id").alias("top"))


def existing_months(spark: SparkSession, path: str) -> list[str]:
    """Month labels that have a folder at ``path`` (no Spark job)."""
    return list(month_folders(spark, path))


def list_months(replica: DataFrame) -> DataFrame:
    """Month labels present, with their row counts (answered from file footers)."""
    return replica.groupBy(PARTITION).agg(F.count(F.lit(1)).alias("rows"))


def write_months(df: DataFrame, path: str, append: list[str] = (), drop_others: bool = False,
                 seen: int | None = None, replaced: DataFrame | None = None, rebalance: bool = True) -> list[str]:
    """Replace the months that ``df`` has rows for, or add to those in ``append``; returns the labels written.

    Other months stay untouched, or go with ``drop_others``.  Readers see all of the change or nothing
    of it, and a failure while computing ``df`` leaves the replica as it was.  If ``df`` was computed from
    version ``seen`` and another writer has changed one of its months since, a ``ConflictError`` is raised.
    ``replaced`` has the month, session and run of older rows that no longer count.  Without ``rebalance``
    no row is shuffled, and each task writes a file for every month that it has rows of.
    """
    spark = df.sparkSession
    run = new_run_id()
    folder = run_dir(path, run)
    rows = df.select(*REPLICA_COLUMNS)
    rows = rows.hint("rebalance", PARTITION) if rebalance else rows
    rows.write.option("compression", "zstd").partitionBy(PARTITION).parquet(folder)
    if replaced is not None:
        keys = replaced.select(PARTITION, "session_id", F.col("run").alias(REPLACED)).distinct()
        keys.hint("rebalance", REPLACED).write.mode("append").partitionBy(REPLACED).parquet(folder)
    names = [d for d in Files(spark, path).list_dirs(folder) if d.startswith((f"{PARTITION}=", f"{REPLACED}="))]
    months = [n for n in names if n.startswith(f"{PARTITION}=")]
    whole = [n for n in months if _label(n) not in append]
    publish(spark, path, run, replaced=whole, added=[n for n in names if n not in whole], drop_others=drop_others,
            seen=seen)
    return sorted(_label(n) for n in months)
