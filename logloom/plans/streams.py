"""Streaming jobs over a folder of collected tables, each run until the input is consumed.

The table files are streamed with ``availableNow``: every file present is processed, in as
many micro-batches as the source limits allow, and the call returns with the outputs final.
Outputs and checkpoints live in a new folder below the shared folder for each run; rerunning a
stream against the same checkpoint resumes where it stopped.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from logloom.plans.ratings import fit_and_save
from logloom.session import ensure_checkpoint_dir, run_dir
from logloom.sources.tables import read_table
from logloom.streaming import logs as S
from logloom.streaming import ratings as RS


def log_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream log lines into the host-labelled line table, one row per line_id."""
    out = run_dir(spark, "line-stream")
    stream = S.read_table_stream(spark, tables_dir, "log_lines")
    S.ingest_line_stream(stream, read_table(spark, tables_dir, "log_sources"), out + "/table",
                         out + "/checkpoint")
    return spark.read.parquet(out + "/table")


def streaming_session_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Session starts per user and host, maintained over the line stream."""
    out = run_dir(spark, "session-stream")
    stream = S.read_table_stream(spark, tables_dir, "log_lines")
    S.stream_session_counts(stream, read_table(spark, tables_dir, "log_sources"),
                            out + "/deltas", out + "/checkpoint")
    return S.read_delta_table(spark, out + "/deltas", ["host", "user_name"], "n_sessions")


def streaming_error_windows(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Error lines per host and ten-minute event window, maintained over the line stream."""
    out = run_dir(spark, "error-window-stream")
    stream = S.read_table_stream(spark, tables_dir, "log_lines")
    S.stream_error_windows(stream, read_table(spark, tables_dir, "log_sources"),
                           out + "/deltas", out + "/checkpoint")
    return S.read_delta_table(spark, out + "/deltas", ["host", "window_start"], "n_errors")


def streaming_user_visits(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Login visits per user and host, maintained over the line stream."""
    out = run_dir(spark, "visit-stream")
    stream = S.read_table_stream(spark, tables_dir, "log_lines")
    S.stream_user_visits(stream, read_table(spark, tables_dir, "log_sources"),
                         out + "/visits", out + "/checkpoint")
    return S.read_visit_table(spark, out + "/visits")


def rating_stream_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Stream rating lines into the ratings table and the quarantine; return the ratings."""
    out = run_dir(spark, "rating-stream")
    stream = S.read_table_stream(spark, tables_dir, "rating_lines")
    RS.ingest_rating_stream(stream, out + "/ratings", out + "/quarantine", out + "/checkpoint")
    return spark.read.parquet(out + "/ratings")


def streaming_predicted_ratings(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Score the request stream with a model trained and saved before the stream starts."""
    ensure_checkpoint_dir(spark)
    _, model_path, _ = fit_and_save(spark, tables_dir)
    out = run_dir(spark, "score-stream")
    stream = S.read_table_stream(spark, tables_dir, "score_requests")
    RS.score_request_stream(stream, model_path, out + "/scores", out + "/checkpoint")
    return spark.read.parquet(out + "/scores")
