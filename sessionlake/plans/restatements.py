"""Which published daily figures each replication run changed."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from sessionlake.operators.marts import add_by_date, summary_of_sums
from sessionlake.plans.month_refresh import MonthSums, refresh_marts_by_month
from sessionlake.plans.sequence import replay_daily_runs
from sessionlake.sources.marts import read_mart, replace_mart

FIGURES = "run int, run_date date, partition_date date, sessions bigint, users bigint, _total_micros decimal(38,0), timed bigint"


def restated_days(figures: DataFrame) -> DataFrame:
    """One row per run and date whose figures differ from those after the run before.

    ``figures`` has a row for every date after every run.  Nothing is deleted from
    a replica, so a date that once has figures has them after all later runs.
    """
    earlier = Window.partitionBy("partition_date").orderBy("run")
    values = ["sessions", "users", "_total_micros"]
    mean = F.col("avg_duration_seconds")
    means = summary_of_sums(figures.withColumn("partition_date", F.struct("run", "partition_date")), strict=False) \
        .select("summary_date.*", mean.alias("avg"))
    both = figures.join(means, ["run", "partition_date"])
    both = both.select("*", *[F.lag(c).over(earlier).alias(f"{c}_before") for c in (*values, "avg")])
    same = F.lit(True)
    for c in values:
        same = same & F.col(c).eqNullSafe(F.col(f"{c}_before"))
    return both.where(~same & (F.col("run") >= 0)).select(
        "run", "run_date", F.col("partition_date").alias("summary_date"),
        "sessions_before", F.col("sessions").alias("sessions_after"), "users_before", F.col("users").alias("users_after"),
        "avg_before", F.col("avg").alias("avg_after"))


def replay_with_restatements(spark: SparkSession, docs: DataFrame, changes: DataFrame, root: str) -> DataFrame:
    """Run the daily sequence into the replica at ``root``, refreshing marts and gate after every run.

    Each refresh reads only the months that its run changed.  The daily figures
    after every run are kept, and a run that was stopped replaces its own.
    """
    replica_path, sums_path, figures_path = f"{root}/replica", f"{root}/month-sums", f"{root}/figures"
    runs = []

    def keep_figures(run: int, day: dt.date | None) -> None:
        refresh_marts_by_month(spark, replica_path, sums_path, f"{root}/marts", strict=False)
        days = add_by_date(MonthSums(spark, sums_path).read("days"))
        replace_mart(days.select(F.lit(run).alias("run"), F.lit(day).cast("date").alias("run_date"), "*"), figures_path, f"run-{run}")
        runs.append(run)

    keep_figures(-1, None)
    replay_daily_runs(spark, docs, changes, replica_path, f"{root}/state", after_run=keep_figures)
    figures = None
    for run in runs:
        one = read_mart(spark, figures_path, f"run-{run}", FIGURES)
        figures = one if figures is None else figures.unionByName(one)
    return restated_days(figures)
