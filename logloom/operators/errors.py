"""Error lines: messages, frequencies, top-k rankings, templates, bursts and anomalies."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import (error_message, event_time, floor_time, is_error_line,
                                    mask_digits, program_name, utc_day)
from logloom.sources.tables import unique_lines


def error_messages(logs: DataFrame, with_time: bool = False) -> DataFrame:
    """``line_id, host, message`` (+ ``event_time``) for each line containing 'error' in any case.

    The message is the text between the first and second occurrence of the host label, verbatim;
    null when the label does not occur in the line.
    """
    cols = [F.col("line_id"), F.col("host"), error_message("line", "host").alias("message")]
    if with_time:
        cols.append(event_time("line").alias("event_time"))
    return unique_lines(logs, cols, is_error_line("line"))


def error_message_counts(errors: DataFrame) -> DataFrame:
    """``host, message, n``: every distinct message per host; null messages form one group."""
    return errors.groupBy("host", "message").agg(F.count("*").alias("n"))


def rank_within(df: DataFrame, partition: list[str], order: list[Column], k: int) -> DataFrame:
    """Keep the first ``k`` rows of each partition by ``order``, numbered 1..k in ``rank``.

    Spark plans a partial group limit before the shuffle, so each task forwards at most ``k``
    rows per group and a hot group cannot flood one task.
    """
    w = Window.partitionBy(*partition).orderBy(*order)
    return df.withColumn("rank", F.row_number().over(w).cast("bigint")).where(F.col("rank") <= k)


def top_error_messages(errors: DataFrame, k: int = 5) -> DataFrame:
    """``host, rank, message, n``: the ``k`` most frequent messages of each host.

    Ties break by message in ascending byte order with the null message last.
    """
    counts = error_message_counts(errors)
    ranked = rank_within(counts, ["host"], [F.desc("n"), F.asc_nulls_last("message")], k)
    return ranked.select("host", "rank", "message", "n")


def top_error_messages_global(errors: DataFrame, k: int = 20) -> DataFrame:
    """``rank, message, n, n_hosts``: the ``k`` most frequent non-null messages over all hosts."""
    counts = (errors.where(F.col("message").isNotNull())
              .groupBy("message", "host").agg(F.count("*").alias("n_host"))
              .groupBy("message").agg(F.sum("n_host").alias("n"), F.count("*").alias("n_hosts")))
    top = counts.orderBy(F.desc("n"), F.asc("message")).limit(k)
    w = Window.orderBy(F.desc("n"), F.asc("message"))
    return top.select(F.row_number().over(w).cast("bigint").alias("rank"),
                      "message", F.col("n").cast("bigint").alias("n"), "n_hosts")


def error_templates(errors: DataFrame) -> DataFrame:
    """``template, n, n_hosts``: non-null messages with digit runs masked to '#'."""
    return (errors.where(F.col("message").isNotNull())
            .select("host", mask_digits("message").alias("template"))
            .groupBy("template", "host").agg(F.count("*").alias("n_host"))
            .groupBy("template").agg(F.sum("n_host").cast("bigint").alias("n"),
                                     F.count("*").alias("n_hosts")))


def error_counts_by_program(logs: DataFrame) -> DataFrame:
    """``host, program, n_errors``: error lines per logging program (null program is a group)."""
    errors = unique_lines(logs, ["line_id", "host", program_name("line", "host").alias("program")],
                          is_error_line("line"))
    return errors.groupBy("host", "program").agg(F.count("*").alias("n_errors"))


def error_burst_windows(errors: DataFrame, min_errors: int = 3,
                        window_seconds: int = 600) -> DataFrame:
    """``host, window_start, n_errors`` for fixed windows with at least ``min_errors`` errors.

    ``errors`` needs ``event_time`` (see :func:`error_messages` with ``with_time=True``); lines
    without one are ignored. Windows start at whole multiples of ``window_seconds`` (UTC).
    """
    return (errors.where(F.col("event_time").isNotNull())
            .groupBy("host", floor_time("event_time", window_seconds).alias("window_start"))
            .agg(F.count("*").alias("n_errors"))
            .where(F.col("n_errors") >= min_errors))


def daily_error_anomalies(errors: DataFrame, first_day: str = "2026-03-01", n_days: int = 30,
                          n_std: float = 3.0) -> DataFrame:
    """``host, day, n_errors, mean, std`` for host-days far above the host's daily level.

    Over the ``n_days`` days from ``first_day``, days without errors count as zero. Mean and
    population standard deviation come from sums of counts and squared counts, so the zero days
    never need to be materialised; a zero day can never exceed the mean.
    """
    start = F.to_date(F.lit(first_day))
    daily = (errors.where(F.col("event_time").isNotNull())
             .select("host", utc_day("event_time").alias("day"))
             .where((F.col("day") >= start) & (F.col("day") < F.date_add(start, n_days)))
             .groupBy("host", "day").agg(F.count("*").alias("n_errors")))
    w = Window.partitionBy("host")
    s1 = F.sum("n_errors").over(w).cast("double")
    s2 = F.sum(F.col("n_errors") * F.col("n_errors")).over(w).cast("double")
    mean = s1 / n_days
    var = F.greatest(s2 / n_days - mean * mean, F.lit(0.0))
    stats = daily.withColumn("mean", mean).withColumn("std", F.sqrt(var))
    return stats.where((F.col("std") > 0) &
                       (F.col("n_errors") > F.col("mean") + n_std * F.col("std"))).select(
        "host", "day", "n_errors", "mean", "std")
