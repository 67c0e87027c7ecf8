"""Small summaries of large logs, kept in a table, merged and compared without reading the logs again."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from logloom.session import materialize

#: Messages that a day's summary tracks. Its counts are off by a 3000th of the day's lines at most.
TRACKED_MESSAGES = 9000
#: Size of a set of users, as a power of two; estimates are off by about 0.8% of the sets' union.
LG_USERS = 14


def add_to_daily_summaries(messages: DataFrame, path: str, batch: str) -> None:
    """Count a batch of ``day, message`` in the summaries of their days at ``path``.

    There is one summary per day, of bounded size whatever the number of lines. Only days that occur in
    the batch are written again. A summary lists the batches in it, so adding one twice changes nothing.
    """
    spark = messages.sparkSession
    new = messages.where("day IS NOT NULL AND message IS NOT NULL").groupBy("day").agg(
        F.count("*").alias("n_lines"), F.expr(f"approx_top_k_accumulate(message, {TRACKED_MESSAGES})").alias("top"),
        F.array(F.lit(batch)).alias("batches"))
    new.limit(0).write.mode("ignore").partitionBy("day").parquet(path)
    old = spark.read.schema(new.schema).parquet(path).select(new.columns)
    new = new.join(old.where(F.array_contains("batches", batch)), "day", "left_anti")
    touched = old.join(new.select("day"), "day", "left_semi")
    merged = materialize(new.unionByName(touched).groupBy("day").agg(
        F.sum("n_lines").alias("n_lines"), F.expr(f"approx_top_k_combine(top, {TRACKED_MESSAGES})").alias("top"),
        F.flatten(F.collect_list("batches")).alias("batches")), "daily-summaries")
    (merged.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(path))


def frequent_messages(spark: SparkSession, path: str, first_day: str, last_day: str, share: float = 0.002) -> DataFrame:
    """``message, n_est`` from the summaries of a period, both days included.

    Every message with at least ``share`` of the period's lines is reported, and none with less than half
    of it. Estimates are off by a 3000th of the lines at most, so ``share`` must be 0.002 or more.
    """
    if share < 0.002:
        raise ValueError("the summaries are too small for a share below 0.002")
    days = spark.read.parquet(path).where(F.col("day").between(F.lit(first_day).cast("date"), F.lit(last_day).cast("date")))
    # Summaries cannot be combined without any, so a period without lines has no group.
    merged = days.groupBy(F.lit("period")).agg(
        F.sum("n_lines").alias("n_lines"), F.expr(f"approx_top_k_combine(top, {TRACKED_MESSAGES})").alias("top"))
    found = merged.select(
        "n_lines", F.explode(F.expr(f"approx_top_k_estimate(top, {math.ceil(2 / share)})")).alias("found"))
    return found.where(F.col("found.count") >= 0.75 * share * F.col("n_lines")).select(
        F.col("found.item").alias("message"), F.col("found.count").alias("n_est"))


def user_sets(starts: DataFrame, folder: str = "source_id") -> DataFrame:
    """``<folder>, users``: a sketch of bounded size of the distinct ``user_name`` of each folder."""
    return starts.groupBy(folder).agg(F.expr(f"theta_sketch_agg(user_name, {LG_USERS})").alias("users"))


def shared_users(sets: DataFrame, group: str) -> DataFrame:
    """``<group>_a, <group>_b, n_both, n_only_a, n_only_b`` for each two groups of user sets.

    ``sets`` has ``<group>, users`` with any number of sketches in a group; null is a group too and
    comes last. Every number is off by a few hundredths of both groups' users together at most. Groups
    are few, such as data centres: their merged sketches, of at most 128 KB each, meet in one row.
    """
    merged = sets.groupBy(group).agg(F.expr(f"theta_union_agg(users, {LG_USERS})").alias("users"))
    ordered = F.array_sort(F.collect_list(F.struct(F.col(group).isNull().alias("last"), group, "users")))
    one = merged.agg(ordered.alias("groups")).select("groups", F.posexplode("groups").alias("place", "a"))
    later = F.slice("groups", F.col("place") + 2, F.size("groups"))
    pairs = one.select("a", F.explode(later).alias("b"))

    def number(expression: str, name: str):
        return F.expr(f"theta_sketch_estimate({expression})").cast("bigint").alias(name)

    return pairs.select(F.col("a")[group].alias(f"{group}_a"), F.col("b")[group].alias(f"{group}_b"),
                        number("theta_intersection(a.users, b.users)", "n_both"),
                        number("theta_difference(a.users, b.users)", "n_only_a"),
                        number("theta_difference(b.users, a.users)", "n_only_b"))
