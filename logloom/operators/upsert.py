"""Keyed upsert of ratings: one current row per (user_id, item_id), highest line_id wins.

The table lives in one folder, split into hash buckets of the key and into versions:
``<table>/version=<v>/bucket=<b>/``. A merge reads only the buckets its batch touches, merges
them with the batch and writes those buckets as a new version; other buckets are left alone and
nothing is deleted. Readers take, for each bucket, its newest version. So a merge costs the
size of the batch plus the buckets it touches, not the size of the whole table.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.operators.ratings import latest_per_pair

KEY = ("user_id", "item_id")
BUCKETS = 64
TABLE_SCHEMA = "user_id int, item_id int, rating int, line_id bigint, version int, bucket int"


def _bucket() -> Column:
    return F.pmod(F.xxhash64(*KEY), F.lit(BUCKETS)).cast("int")


def create_latest_table(spark: SparkSession, path: str) -> None:
    """Create the empty table folder if it does not exist yet."""
    spark.createDataFrame([], TABLE_SCHEMA).write.mode("ignore") \
        .partitionBy("version", "bucket").parquet(path)


def _current(spark: SparkSession, path: str, before: int | None = None) -> DataFrame:
    """The newest version of each bucket, or the newest below version ``before``."""
    rows = spark.read.schema(TABLE_SCHEMA).parquet(path)
    if before is not None:
        rows = rows.where(F.col("version") < before)
    newest = rows.groupBy("bucket").agg(F.max("version").alias("version"))
    return rows.join(newest, ["bucket", "version"], "left_semi")


def read_latest(spark: SparkSession, path: str) -> DataFrame:
    """``user_id, item_id, rating, line_id``: the current table."""
    return _current(spark, path).select(*KEY, "rating", "line_id")


def merge_latest(spark: SparkSession, path: str, batch: DataFrame, version: int) -> None:
    """Merge ``batch`` (``user_id, item_id, rating, line_id``) into the table as ``version``.

    ``version`` must not be lower than any version already written; merging the newest version
    again, say after a failure, replaces what it wrote. For each pair the row with
    the highest ``line_id`` wins, so batches merged in any order, or one batch merged twice,
    give the same table. The touched buckets are a bounded list (at most ``BUCKETS``).
    """
    create_latest_table(spark, path)
    rows = batch.select(*KEY, "rating", "line_id").withColumn("bucket", _bucket())
    touched = [r.bucket for r in rows.select("bucket").distinct().collect()]
    if not touched:
        return
    current = _current(spark, path, version).where(F.col("bucket").isin(touched)).select(
        *KEY, "rating", "line_id", "bucket")
    merged = latest_per_pair(current.unionByName(rows)).withColumn("bucket", _bucket())
    # One writer per bucket: each touched bucket becomes one sorted file in the new version.
    (merged.repartition(len(touched), "bucket").sortWithinPartitions(*KEY)
     .write.mode("overwrite").partitionBy("bucket").parquet(f"{path}/version={version}"))
