"""Marts and gate refreshed by month equal full runs, and read only months that changed."""

import datetime as dt

from pyspark.sql import functions as F

from sessionlake.operators.marts import daily_summary, device_usage
from sessionlake.plans.restatements import FIGURES, restated_days


def _rows(frame):
    return sorted((tuple(r) for r in frame.collect()), key=str)


def test_restated_days(spark):
    day, first, second = dt.date(2025, 1, 1), dt.date(2025, 3, 1), dt.date(2025, 3, 2)
    rows = [(-1, None, first, 2, 1, 4_000_000, 2), (0, None, first, 2, 1, 4_000_000, 2), (1, day, first, 2, 1, 4_000_001, 2),
            (0, None, second, 1, 1, None, 0), (1, day, second, 1, 1, 0, 1)]
    figures = spark.createDataFrame([(*r[:5], None, r[6]) for r in rows], FIGURES).drop("_total_micros").join(
        spark.createDataFrame([(r[0], r[2], r[5]) for r in rows], "run int, partition_date date, _total_micros long"),
        ["run", "partition_date"]).withColumn("_total_micros", F.col("_total_micros").cast("decimal(38,0)"))
    assert _rows(restated_days(figures)) == sorted([
        (0, None, second, None, 1, None, 1, None, None), (1, day, first, 2, 2, 1, 1, 2.0, 2.0000005),
        (1, day, second, 1, 1, 1, 1, None, 0.0)], key=str)
