"""Readers for the collected tables: registered log folders, log lines, rating lines, requests.

The collector stores logs as two tables. ``log_sources`` registers each log folder
(``source_id``, ``source_path``, ...) and ``log_lines`` holds one row per delivered line
(``line_id``, ``source_id``, ``file_name``, ``line_no``, ``line``, ``received_at``). A line the
collector delivered twice appears as two identical rows with the same ``line_id``.
"""

from __future__ import annotations

from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession

from logloom.functions.text import host_label


def read_table(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    """Read the Parquet table ``name`` from a folder of tables."""
    return spark.read.parquet(f"{tables_dir.rstrip('/')}/{name}.parquet")


def folder_hosts(sources: DataFrame) -> DataFrame:
    """``source_id, source_path, host`` for each registered folder.

    The host label is the last non-empty component of the folder path; folders sharing a label
    (a live and a backup copy) are the same host.
    """
    return sources.select("source_id", "source_path", host_label("source_path").alias("host"))


def host_names(sources: DataFrame) -> DataFrame:
    """Distinct host labels of the registered folders (one row per host, with or without lines)."""
    return folder_hosts(sources).select("host").distinct()


def labelled_lines(lines: DataFrame, sources: DataFrame, with_path: bool = False) -> DataFrame:
    """Log lines with the host label of their folder; lines of unknown folders are dropped.

    The result still holds redelivered copies; use :func:`unique_lines` to count a line once.
    The folder table is small, so Spark broadcasts it when its estimated size is under the
    broadcast threshold and falls back to a shuffle join otherwise.
    """
    hosts = folder_hosts(sources)
    if not with_path:
        hosts = hosts.drop("source_path")
    return lines.join(hosts, "source_id", "inner")


def unique_lines(logs: DataFrame, columns: Iterable[str | Column],
                 where: Column | None = None) -> DataFrame:
    """One row per ``line_id`` over the chosen columns, after an optional filter.

    Redelivered copies are identical rows, so ``distinct`` over any projection that includes
    ``line_id`` removes them. Filtering and projecting first keeps the shuffle small, and
    because every output column is a grouping key, later filters still reach the scan.
    """
    df = logs if where is None else logs.where(where)
    return df.select(*columns).distinct()


def load_logs(spark: SparkSession, tables_dir: str, with_path: bool = False,
              table: str = "log_lines") -> DataFrame:
    """Labelled lines of ``log_lines`` or ``auth_lines`` (copies still present)."""
    return labelled_lines(read_table(spark, tables_dir, table),
                          read_table(spark, tables_dir, "log_sources"), with_path)


def load_hosts(spark: SparkSession, tables_dir: str) -> DataFrame:
    """All host labels registered in a folder of tables."""
    return host_names(read_table(spark, tables_dir, "log_sources"))
