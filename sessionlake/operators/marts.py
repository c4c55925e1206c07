"""Replica aggregates: the daily and device marts and the reports built beside them.

Durations are taken in whole microseconds and summed as DECIMAL(38,0), so a
date holding billions of sessions cannot overflow; the mean is
``double(sum of microseconds) / 1e6 / sessions``.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from sessionlake.functions.labels import month_label
from sessionlake.functions.timeparse import duration_micros, parse_time
from sessionlake.functions.useragent import browser, device_type, require_agent

MICROS_PER_SECOND = 1_000_000
DAY_MICROS = 24 * 3600 * MICROS_PER_SECOND


def duration_micros_col(start: str = "start_time", end: str = "end_time") -> Column:
    """End minus start in microseconds under the time rule; NULL if either does not parse."""
    return duration_micros(parse_time(F.col(start)), parse_time(F.col(end)))


def _seconds(micros_sum: Column) -> Column:
    return micros_sum.cast("double") / F.lit(float(MICROS_PER_SECOND))


def _micros_sum(micros: Column) -> Column:
    return F.sum(micros.cast("decimal(38,0)"))


def session_durations(replica: DataFrame) -> DataFrame:
    """Each row's duration in seconds, fractions and sign kept; NULL when a time does not parse."""
    return replica.select(
        "id", "partition_month", "session_id",
        _seconds(duration_micros_col()).alias("duration_seconds"),
    )


def daily_sums(replica: DataFrame) -> DataFrame:
    """Per month label and date: rows, distinct user texts, microseconds of all durations, and rows that have one."""
    return (
        replica.withColumn("_micros", duration_micros_col())
        .groupBy("partition_month", "partition_date")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("users"),
            _micros_sum(F.col("_micros")).alias("_total_micros"),
            F.count("_micros").alias("timed"),
        )
    )


def daily_partials(replica: DataFrame) -> DataFrame:
    """Per month label and date: rows, distinct user texts, total duration, timed rows."""
    return daily_sums(replica).select(
        "partition_month", "partition_date", "sessions", "users",
        _seconds(F.col("_total_micros")).alias("total_duration_seconds"), "timed",
    )


def add_by_date(sums: DataFrame) -> DataFrame:
    """:func:`daily_sums` added up over the labels that share a date."""
    return sums.groupBy("partition_date").agg(
        F.sum("sessions").alias("sessions"),
        F.sum("users").alias("users"),
        F.sum("_total_micros").alias("_total_micros"),
        F.sum("timed").alias("timed"),
    )


def merge_daily_partials(replica: DataFrame) -> DataFrame:
    """The per-label partials added up by date (users summed per label, as the mart defines them)."""
    return add_by_date(daily_sums(replica)).select(
        "partition_date", "sessions", "users",
        _seconds(F.col("_total_micros")).alias("total_duration_seconds"), "timed",
    )


def daily_summary(replica: DataFrame, strict: bool = True) -> DataFrame:
    """The daily mart: sessions, unique users and mean duration per date.

    The mean divides the summed durations by all sessions of the date, so a
    session without a duration weighs as zero.  ``strict``: a date with no
    duration at all fails the query; otherwise its mean is NULL.
    """
    return summary_of_sums(daily_sums(replica), strict)


def summary_of_sums(sums: DataFrame, strict: bool = True) -> DataFrame:
    """The daily mart from :func:`daily_sums`, kept or fresh."""
    m = add_by_date(sums)
    mean = _seconds(F.col("_total_micros")) / F.col("sessions")
    if strict:
        # a filter runs even if a caller only counts the rows or leaves out the mean
        untimed = F.raise_error(F.concat(F.lit("no session duration on "), F.col("partition_date").cast("string")))
        m = m.where(F.when(F.col("timed") == 0, untimed.cast("boolean")).otherwise(F.lit(True)))
    else:
        mean = F.when(F.col("timed") > 0, mean)
    return m.select(
        F.col("partition_date").alias("summary_date"),
        F.col("sessions").cast("long").alias("total_sessions"),
        F.col("users").cast("long").alias("unique_users"),
        mean.cast("double").alias("avg_duration_seconds"),
    )


def classified(df: DataFrame, strict: bool = False, col: str = "device") -> DataFrame:
    """Add device_type and browser by the shared user-agent rule.

    ``strict``: a NULL agent fails the query instead of becoming Unknown.
    """
    ua = require_agent(F.col(col)) if strict else F.col(col)
    return df.withColumn("device_type", device_type(ua)).withColumn("browser", browser(ua))


def device_usage(replica: DataFrame, strict: bool = True) -> DataFrame:
    """The device mart: sessions per observed (device_type, browser).

    Rows are classified before grouping, so each task ships at most a dozen
    partial counts to the shuffle.
    """
    return (
        classified(replica.select("device"), strict=strict)
        .groupBy("device_type", "browser")
        .agg(F.count(F.lit(1)).alias("sessions_count"))
    )


def sessions_by_user_agent(replica: DataFrame) -> DataFrame:
    """Rows per exact device text, NULL as its own group."""
    return replica.groupBy("device").agg(F.count(F.lit(1)).alias("sessions"))


def classify_user_agents(docs: DataFrame) -> DataFrame:
    """Each distinct agent text with its row count and classification."""
    counts = docs.groupBy("device").agg(F.count(F.lit(1)).alias("sessions"))
    return classified(counts).select("device", "sessions", "device_type", "browser")


def daily_device_usage(replica: DataFrame) -> DataFrame:
    """Sessions per date, device type and browser (NULL agent as Unknown)."""
    return (
        classified(replica.select("partition_date", "device"))
        .groupBy("partition_date", "device_type", "browser")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )


def monthly_session_summary(replica: DataFrame) -> DataFrame:
    """Per calendar month of the session date: sessions, exact unique users, mean duration."""
    agg = (
        replica.withColumn("_micros", duration_micros_col())
        .withColumn("month", month_label("partition_date"))
        .groupBy("month")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.count_distinct("user_id").alias("unique_users"),
            _micros_sum(F.col("_micros")).alias("_total"),
        )
    )
    return agg.select(
        "month", "sessions", "unique_users",
        (_seconds(F.col("_total")) / F.col("sessions")).alias("avg_duration_seconds"),
    )


def user_session_summary(replica: DataFrame) -> DataFrame:
    """Per user text: sessions, first and last date, total time, distinct devices."""
    agg = (
        replica.where(F.col("user_id").isNotNull())
        .withColumn("_micros", duration_micros_col())
        .groupBy("user_id")
        .agg(
            F.count(F.lit(1)).alias("sessions"),
            F.min("partition_date").alias("first_date"),
            F.max("partition_date").alias("last_date"),
            _micros_sum(F.col("_micros")).alias("_total"),
            F.count_distinct("device").alias("devices"),
        )
    )
    return agg.select(
        "user_id", "sessions", "first_date", "last_date",
        _seconds(F.col("_total")).alias("total_duration_seconds"), "devices",
    )


def top_user_agents(replica: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` agent texts with the most rows, ties by text in byte order, classified.

    The limit is the report itself; ``orderBy().limit()`` plans as a
    per-partition top-n followed by a merge of those small lists.
    """
    top = (
        sessions_by_user_agent(replica.where(F.col("device").isNotNull()))
        .orderBy(F.col("sessions").desc(), F.col("device").asc())
        .limit(n)
    )
    ranked = top.withColumn(
        "rank", F.row_number().over(Window.orderBy(F.col("sessions").desc(), F.col("device").asc())).cast("int")
    )
    return classified(ranked).select("rank", "device", "sessions", "device_type", "browser")


def replica_month_stats(replica: DataFrame) -> DataFrame:
    """Per month label: rows, sessions, users, date range and highest id."""
    return replica.groupBy("partition_month").agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_distinct("session_id").alias("sessions"),
        F.count_distinct("user_id").alias("users"),
        F.min("partition_date").alias("min_date"),
        F.max("partition_date").alias("max_date"),
        F.max("id").alias("max_id"),
    )


def approx_daily_unique_users(replica: DataFrame, lg_nom_entries: int = 14) -> DataFrame:
    """Distinct user texts per date over all folders, estimated with a Theta sketch.

    Below ``2**lg_nom_entries`` distinct users a date's sketch is exact;
    above it the relative standard error is about ``1 / sqrt(2**lg_nom_entries)``
    (0.8% by default).  Each task keeps one bounded sketch per date and only
    sketches cross the shuffle, so the cost does not grow with the number of
    users; per-folder sketches could be kept and unioned the same way.
    """
    sketch = F.theta_sketch_agg(F.col("user_id"), lg_nom_entries)
    return (
        replica.groupBy("partition_date")
        .agg(F.theta_sketch_estimate(sketch).cast("double").alias("approx_unique_users"))
        .withColumnRenamed("partition_date", "summary_date")
    )


def invalid_durations(replica: DataFrame) -> DataFrame:
    """Rows whose duration is missing, negative or longer than a day, with the reason."""
    start = parse_time(F.col("start_time"))
    end = parse_time(F.col("end_time"))
    micros = duration_micros(start, end)
    reason = (
        F.when(start.isNull(), F.lit("no_start"))
        .when(end.isNull(), F.lit("no_end"))
        .when(micros < 0, F.lit("negative"))
        .when(micros > DAY_MICROS, F.lit("too_long"))
    )
    return replica.select("id", "partition_month", "session_id", reason.alias("reason")).where(
        F.col("reason").isNotNull()
    )


# Duration buckets of the length histogram: label and upper bound in minutes (exclusive), in order.
LENGTH_BUCKETS = [("0-1m", 1), ("1-5m", 5), ("5-15m", 15), ("15-30m", 30), ("30-60m", 60), ("60-120m", 120)]


def session_length_histogram(replica: DataFrame) -> DataFrame:
    """Rows per calendar month of the session date and duration bucket.

    Buckets: ``negative``, then the minute ranges of :data:`LENGTH_BUCKETS`
    (lower bound inclusive), ``120m+``, and ``unknown`` when either time does
    not parse.  Shows truncated and runaway sessions month by month.
    """
    micros = F.col("_micros")
    bucket = F.when(micros.isNull(), F.lit("unknown")).when(micros < 0, F.lit("negative"))
    for label, upper in LENGTH_BUCKETS:
        bucket = bucket.when(micros < F.lit(upper * 60 * MICROS_PER_SECOND), F.lit(label))
    bucket = bucket.otherwise(F.lit("120m+"))
    return (
        replica.withColumn("_micros", duration_micros_col())
        .select(month_label("partition_date").alias("month"), bucket.alias("bucket"))
        .groupBy("month", "bucket")
        .agg(F.count(F.lit(1)).alias("sessions"))
    )
