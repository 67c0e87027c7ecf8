"""Structured Streaming jobs over arriving log lines.

Every job reads ``log_lines`` rows as a stream, labels them with the static folder table, and
removes redelivered copies with one stateful ``dropDuplicates`` on ``line_id`` (state kept in
the checkpoint, so copies arriving in later batches or after a restart are still dropped).

Results that change over time are written by ``foreachBatch`` as rows tagged with the batch id:
per-batch deltas (counts) or per-key snapshots (visits). A batch replayed after a failure
rewrites exactly the same rows under the same id, so readers stay exact by ignoring repeats.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from logloom.functions.text import event_time, floor_time, is_error_line, is_session_start, session_user
from logloom.operators.activity import sessionize
from logloom.sources.tables import folder_hosts

STATE_STORE = "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider"
LINE_TABLE_COLUMNS = ["line_id", "host", "source_id", "file_name", "line_no", "line",
                      "received_at"]


def use_rocksdb_state(spark: SparkSession) -> None:
    """Keep streaming state in RocksDB (on local disk, snapshotted to the checkpoint) unless the
    session already chose a provider; deduplication state grows with distinct line ids."""
    key = "spark.sql.streaming.stateStore.providerClass"
    current = spark.conf.get(key, None)
    if not current or current.endswith("HDFSBackedStateStoreProvider"):
        spark.conf.set(key, STATE_STORE)


def read_table_stream(spark: SparkSession, tables_dir: str, name: str,
                      max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet table ``name`` of a folder of tables, as its files arrive.

    A table stored as a folder of part files is streamed from that folder; a table stored as a
    single file is streamed from its parent folder with a file-name filter.
    """
    path = f"{tables_dir.rstrip('/')}/{name}.parquet"
    batch = spark.read.parquet(path)
    single_file = any(f.rstrip("/").endswith(f"/{name}.parquet") for f in batch.inputFiles())
    reader = spark.readStream.schema(batch.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if single_file:
        return reader.option("pathGlobFilter", f"{name}.parquet").parquet(tables_dir)
    return reader.parquet(path)


def unique_labelled(stream: DataFrame, sources: DataFrame) -> DataFrame:
    """Stream rows with their host, one per line_id across all batches and restarts.

    Every line_id ever seen stays in the state store, which is exact for copies and first
    deliveries arriving at any time.
    """
    hosts = folder_hosts(sources).drop("source_path")
    return stream.join(hosts, "source_id", "inner").dropDuplicates(["line_id"])


def _run(query: StreamingQuery) -> None:
    query.awaitTermination()
    if query.exception() is not None:
        raise query.exception()


def ingest_line_stream(stream: DataFrame, sources: DataFrame, table_path: str,
                       checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Append each new line once to the Parquet line table at ``table_path``.

    The file sink commits each batch in its metadata log, so a restarted query neither loses
    nor repeats rows. With ``available_now`` the call returns after the input is consumed.
    """
    use_rocksdb_state(stream.sparkSession)
    rows = unique_labelled(stream, sources).select(*LINE_TABLE_COLUMNS)
    writer = (rows.writeStream.format("parquet").option("path", table_path)
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        _run(query)
    return query


# Types of the columns that counts are kept by.
KEY_TYPES = {"host": "string", "user_name": "string", "window_start": "timestamp"}


def _replace_batch(rows: DataFrame, path: str, *partitions: str) -> None:
    """Write a batch's rows; those of an earlier attempt at the same batch are replaced."""
    (rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy(*partitions, "batch_id").parquet(path))


def _delta_sink(path: str, keys: list[str]):
    def write(batch: DataFrame, batch_id: int) -> None:
        deltas = batch.groupBy(*keys).agg(F.count("*").alias("delta"))
        _replace_batch(deltas.withColumn("batch_id", F.lit(batch_id)), path)
    return write


def read_delta_table(spark: SparkSession, path: str, keys: list[str], out: str) -> DataFrame:
    """Sum the per-batch deltas of a delta table."""
    schema = ", ".join(f"{key} {KEY_TYPES[key]}" for key in keys)
    deltas = spark.read.schema(f"{schema}, delta bigint, batch_id bigint").parquet(path)
    return deltas.groupBy(*keys).agg(F.sum("delta").cast("bigint").alias(out))


def stream_session_counts(stream: DataFrame, sources: DataFrame, delta_path: str,
                          checkpoint: str, available_now: bool = True) -> StreamingQuery:
    """Maintain session-start counts per (host, user_name) as a table of per-batch deltas."""
    use_rocksdb_state(stream.sparkSession)
    starts = (stream.where(is_session_start("line"))
              .select("line_id", "source_id",
                      session_user("line").alias("user_name"))
              .where(F.col("user_name").isNotNull()))
    rows = unique_labelled(starts, sources)
    writer = (rows.writeStream.foreachBatch(_delta_sink(delta_path, ["host", "user_name"]))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        _run(query)
    return query


def stream_error_windows(stream: DataFrame, sources: DataFrame, delta_path: str,
                         checkpoint: str, window_seconds: int = 600,
                         available_now: bool = True) -> StreamingQuery:
    """Maintain error lines per (host, window_start) as per-batch deltas.

    A late line, however late, adds to the window of its own event time; deduplication by
    line_id keeps a redelivered copy from counting twice.
    """
    use_rocksdb_state(stream.sparkSession)
    errs = (stream.where(is_error_line("line"))
            .select("line_id", "source_id",
                    floor_time(event_time("line"), window_seconds).alias("window_start"))
            .where(F.col("window_start").isNotNull()))
    rows = unique_labelled(errs, sources)
    writer = (rows.writeStream.foreachBatch(_delta_sink(delta_path, ["host", "window_start"]))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        _run(query)
    return query


# Visit snapshots are partitioned by a hash bucket of (host, user_name), so a batch reads only
# the buckets of the users it touches.
VISIT_BUCKETS = 64
VISIT_SCHEMA = ("host string, user_name string, visit_start timestamp, visit_end timestamp, "
                "n_starts bigint, batch_id bigint, bucket int")


def _visit_bucket() -> Column:
    return F.pmod(F.xxhash64("host", "user_name"), F.lit(VISIT_BUCKETS)).cast("int")


def read_visit_table(spark: SparkSession, path: str, before_batch: int | None = None,
                     buckets: list[int] | None = None) -> DataFrame:
    """Current visits: for each (host, user_name) the snapshot of its latest batch."""
    snaps = spark.read.schema(VISIT_SCHEMA).parquet(path)
    if buckets is not None:
        snaps = snaps.where(F.col("bucket").isin(buckets))
    if before_batch is not None:
        snaps = snaps.where(F.col("batch_id") < before_batch)
    latest = snaps.groupBy("host", "user_name").agg(F.max("batch_id").alias("batch_id"))
    return (snaps.join(latest, ["host", "user_name", "batch_id"])
            .select("host", "user_name", "visit_start", "visit_end", "n_starts"))


def _create_visit_table(spark: SparkSession, path: str) -> None:
    """Create the empty visit table on the first start; a restart finds it and keeps it."""
    spark.createDataFrame([], VISIT_SCHEMA).write.mode("ignore") \
        .partitionBy("bucket", "batch_id").parquet(path)


def _visit_sink(path: str, gap_seconds: int):
    def write(batch: DataFrame, batch_id: int) -> None:
        spark = batch.sparkSession
        new = batch.select("host", "user_name", F.col("event_time").alias("visit_start"),
                           F.col("event_time").alias("visit_end"),
                           F.lit(1).cast("bigint").alias("n_starts")).persist()
        keys = new.select("host", "user_name").distinct().withColumn("bucket", _visit_bucket())
        touched = [r.bucket for r in keys.select("bucket").distinct().collect()]
        current = read_visit_table(spark, path, before_batch=batch_id, buckets=touched)
        pieces = current.join(keys.drop("bucket"), ["host", "user_name"], "left_semi") \
            .unionByName(new)
        merged = sessionize(pieces, ["host", "user_name"], "visit_start", "visit_end",
                             gap_seconds, F.sum("n_starts").cast("bigint").alias("n_starts"))
        _replace_batch(merged.withColumn("batch_id", F.lit(batch_id).cast("bigint"))
                       .withColumn("bucket", _visit_bucket()), path, "bucket")
        new.unpersist()
    return write


def stream_user_visits(stream: DataFrame, sources: DataFrame, visit_path: str, checkpoint: str,
                       gap_seconds: int = 1800, available_now: bool = True) -> StreamingQuery:
    """Maintain login visits per (host, user_name) as per-batch snapshots of changed users.

    Each batch merges its new timed session starts with the current visits of the same users;
    visits are maximal runs, so merging them as pieces gives the same result as re-splitting
    all starts, and a late start joins or bridges visits as if it had come in time.
    """
    spark = stream.sparkSession
    use_rocksdb_state(spark)
    _create_visit_table(spark, visit_path)
    starts = (stream.where(is_session_start("line"))
              .select("line_id", "source_id",
                      session_user("line").alias("user_name"),
                      event_time("line").alias("event_time"))
              .where(F.col("user_name").isNotNull() & F.col("event_time").isNotNull()))
    rows = unique_labelled(starts, sources)
    writer = (rows.writeStream.foreachBatch(_visit_sink(visit_path, gap_seconds))
              .option("checkpointLocation", checkpoint).outputMode("append"))
    writer = writer.trigger(availableNow=True) if available_now else writer
    query = writer.start()
    if available_now:
        _run(query)
    return query
