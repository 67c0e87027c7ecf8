"""Outages: hours in which a host logged nothing, and whether restarting a service helped."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from logloom.functions.text import event_time, is_error_line, program_name
from logloom.operators.activity import sudo_runs
from logloom.operators.timeline import sums_around
from logloom.sources.tables import unique_lines

RESTART_PATTERN = r"systemctl restart (\S+)$"


def host_silences(logs: DataFrame, min_gap_seconds: int = 6 * 3600) -> DataFrame:
    """``host, silent_from, silent_to, silent_seconds``: gaps longer than ``min_gap_seconds``.

    No such gap fits inside a stretch of that length, so the first and last event of each stretch
    are all that is kept of the lines; copies of a line change neither.
    """
    second = F.unix_seconds(event_time("line"))
    stretches = (logs.select("host", second.alias("second")).where("second IS NOT NULL")
                 .groupBy("host", F.floor(F.col("second") / min_gap_seconds).alias("stretch"))
                 .agg(F.min("second").alias("first"), F.max("second").alias("last")))
    previous = F.lag("last").over(Window.partitionBy("host").orderBy("stretch"))
    return (stretches.withColumn("previous", previous)
            .withColumn("silent_seconds", F.col("first") - F.col("previous"))
            .where(F.col("silent_seconds") > min_gap_seconds)
            .select("host", F.timestamp_seconds("previous").alias("silent_from"),
                    F.timestamp_seconds("first").alias("silent_to"), "silent_seconds"))


def restart_outcomes(logs: DataFrame, period_seconds: int = 24 * 3600) -> DataFrame:
    """Each restart of a service by sudo, with the service's error lines before and after it.

    The service's errors are the host's error lines whose program has exactly its name. Those in
    the second of the restart count as after it.
    """
    service = F.regexp_extract("command", RESTART_PATTERN, 1)
    restarts = (sudo_runs(logs, with_time=True).withColumn("service", service)
                .where("service != '' AND event_time IS NOT NULL")
                .withColumn("second", F.unix_seconds("event_time")))
    errors = unique_lines(logs, [
        "line_id", "host", program_name("line", "host").alias("service"),
        F.unix_seconds(event_time("line")).alias("second")], is_error_line("line"))
    counts = sums_around(
        restarts, errors.where("service IS NOT NULL AND second IS NOT NULL")
        .withColumn("n", F.lit(1)), ["host", "service"],
        {"n_errors_before": (-period_seconds, -1), "n_errors_after": (0, period_seconds - 1)})
    return (restarts.join(counts, ["host", "service", "second"])
            .select("line_id", "host", "user_name", "service",
                    F.col("event_time").alias("restarted_at"), "n_errors_before", "n_errors_after"))
