"""Estimating and graph jobs over the log tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators import approx, errors, graph, sessions
from logloom.operators.sessions import zero_fill
from logloom.sources.tables import load_hosts, load_logs, unique_lines

# Seed of the repeatable one-percent line sample.
SAMPLE_SEED = 20260301


def approx_distinct_users_per_host(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Estimated distinct session users of every registered host (0 for hosts without any)."""
    starts = sessions.session_starts(load_logs(spark, tables_dir))
    est = approx.approx_distinct_per_key(starts, "host", "user_name", "n_users_est")
    return zero_fill(est, load_hosts(spark, tables_dir), "n_users_est")


def approx_line_length_quantiles(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Approximate median, 90th and 99th percentile of line length per host."""
    lines = unique_lines(load_logs(spark, tables_dir), ["line_id", "host", F.char_length("line").alias("n_chars")])
    return approx.length_quantiles(lines)


def sampled_host_line_counts(spark: SparkSession, tables_dir: str,
                             fraction: float = 0.01) -> DataFrame:
    """Per-host line counts estimated from a repeatable one-percent sample of distinct lines."""
    lines = unique_lines(load_logs(spark, tables_dir), ["line_id", "host"])
    sample = approx.hash_sample(lines, "line_id", fraction, SAMPLE_SEED)
    scale = round(1 / fraction)
    return (sample.groupBy("host").agg(F.count("*").alias("n_sampled"))
            .withColumn("n_lines_est", F.col("n_sampled") * scale))


def approx_top_error_messages(spark: SparkSession, tables_dir: str,
                              support: float = 0.01) -> DataFrame:
    """Error messages holding at least ``support`` of all messaged error lines, estimated."""
    errs = errors.error_messages(load_logs(spark, tables_dir)).where(
        F.col("message").isNotNull())
    found = approx.frequent_items(errs, "message", support)
    return found.select(F.col("item").alias("message"), "n_est")


def user_host_components(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Connected groups of users and hosts linked by session starts."""
    pairs = sessions.user_host_pairs(sessions.session_starts(load_logs(spark, tables_dir)))
    return graph.user_host_components(pairs)
