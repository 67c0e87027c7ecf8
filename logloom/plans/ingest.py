"""Ingest jobs: the host-labelled line table, and text folders per host."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.numbering import number_in_groups
from logloom.session import job_dir, run_dir
from logloom.sources.logfiles import LINE_ORDER, read_host_folders, write_host_logs
from logloom.sources.tables import folder_hosts, read_table

INGEST_COLUMNS = ["line_id", "host", "source_id", "source_path", "file_name", "line_no", "line",
                  "received_at"]


def ingest_lines(lines: DataFrame, sources: DataFrame) -> tuple[DataFrame, DataFrame]:
    """(line table, unknown-folder lines) from raw lines and registered folders.

    Redelivered copies collapse to one row per line_id. Lines whose folder is not registered are
    returned separately so they can be reported instead of silently lost.
    """
    hosts = folder_hosts(sources)
    known = lines.join(hosts, "source_id", "inner").select(*INGEST_COLUMNS).dropDuplicates(
        ["line_id"])
    unknown = lines.join(hosts.select("source_id"), "source_id", "left_anti").dropDuplicates(
        ["line_id"])
    return known, unknown


def log_ingest(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write the host-partitioned line table and the report of unknown folders; return the table.

    Each run writes a new folder below the shared folder; the content depends only on the input,
    so a rerun gives the same table. Range partitioning on (host, line_id) splits a very large
    host over several writers instead of one.
    """
    out = run_dir(spark, "line-table")
    lines = read_table(spark, tables_dir, "log_lines")
    sources = read_table(spark, tables_dir, "log_sources")
    _, unknown = ingest_lines(lines, sources)
    # Range-partition the labelled rows first and drop copies inside each range: copies share
    # (host, line_id), so they already sit in one task and the write needs a single shuffle.
    labelled = lines.join(folder_hosts(sources), "source_id", "inner").select(*INGEST_COLUMNS)
    table = labelled.repartitionByRange("host", "line_id").dropDuplicates(["host", "line_id"])
    table.write.partitionBy("host").parquet(out + "/lines")
    unknown.write.parquet(out + "/unknown-folders")
    return spark.read.schema(table.schema).parquet(out + "/lines").select(*INGEST_COLUMNS)


LOG_INGEST_SQL = """
WITH src AS (
  SELECT source_id, source_path,
         regexp_extract(regexp_replace(source_path, '/+$', ''), '[^/]*$') AS host
  FROM log_sources)
SELECT DISTINCT l.line_id, s.host, l.source_id, s.source_path, l.file_name, l.line_no, l.line,
       l.received_at
FROM log_lines l JOIN src s ON l.source_id = s.source_id
"""


def write_host_log_folders(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Write each host's lines as text in (source_id, file_name, line_no, line_id) order.

    Returns ``host, line_id, line`` read back from the folders: the n-th text line of a host's
    folder is matched with the host's n-th line in the written order.
    """
    raw = read_table(spark, tables_dir, "log_lines")
    labelled = raw.join(folder_hosts(read_table(spark, tables_dir, "log_sources")), "source_id")
    lines = labelled.select("host", *LINE_ORDER, "line")
    path = job_dir(spark, "host-folders")
    write_host_logs(lines, path, drop_copies=True)
    back = read_host_folders(spark, path)
    expected = number_in_groups(lines.select("host", *LINE_ORDER).distinct(), "host", LINE_ORDER)
    place = (F.col("position") + 1).alias("position")
    return (back.join(expected.select("host", place, "line_id"), ["host", "position"])
            .select("host", "line_id", "line"))


LOG_STREAM_INGEST_SQL = LOG_INGEST_SQL.replace("l.source_id, s.source_path,", "l.source_id,")

# Every distinct line comes back from its host's folder with its text unchanged.
WRITE_HOST_LOG_FOLDERS_SQL = """
WITH src AS (
  SELECT source_id,
         regexp_extract(regexp_replace(source_path, '/+$', ''), '[^/]*$') AS host
  FROM log_sources)
SELECT DISTINCT s.host, l.line_id, l.line
FROM log_lines l JOIN src s ON l.source_id = s.source_id
"""
