"""Running totals over time, and sums over a stretch of time around given moments.

Both work on many series at once, one per key. Time is cut into buckets whose sums are carried
forward, so a busy key spreads over many tasks and the work grows with the number of rows, never
with the number of pairs of a moment and an event near it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

BUCKET_SECONDS = 3600


def running_total(changes: DataFrame, keys: list[str]) -> DataFrame:
    """``changes`` (``keys, second, n``) with ``total``: the sum of ``n`` up to and in ``second``."""
    rows = changes.withColumn("bucket", F.floor(F.col("second") / BUCKET_SECONDS))
    inside = (Window.partitionBy(*keys, "bucket").orderBy("second")
              .rangeBetween(Window.unboundedPreceding, Window.currentRow))
    earlier = (Window.partitionBy(*keys).orderBy("bucket")
               .rowsBetween(Window.unboundedPreceding, -1))
    carried = (rows.groupBy(*keys, "bucket").agg(F.sum("n").alias("in_bucket"))
               .select(*keys, "bucket",
                       F.coalesce(F.sum("in_bucket").over(earlier), F.lit(0)).alias("carried")))
    return (rows.withColumn("so_far", F.sum("n").over(inside)).join(carried, [*keys, "bucket"])
            .withColumn("total", F.col("carried") + F.col("so_far"))
            .drop("bucket", "so_far", "carried"))


def sums_around(moments: DataFrame, events: DataFrame, keys: list[str],
                stretches: dict[str, tuple[int, int]]) -> DataFrame:
    """Sums of ``n`` over the events near each distinct moment (``keys, second``) of ``moments``.

    ``events`` holds ``keys, second, n``. ``stretches`` names each sum and gives its first and last
    second relative to the moment, both included. A sum is the difference of two running totals.
    """
    edges = [F.struct(F.lit(name).alias("stretch"), F.lit(sign).alias("sign"),
                      (F.col("moment") + offset).alias("second"))
             for name, (first, last) in stretches.items()
             for sign, offset in ((1, last), (-1, first - 1))]
    asked = (moments.select(*keys, F.col("second").alias("moment")).distinct()
             .select(*keys, "moment", F.explode(F.array(*edges)).alias("edge"))
             .select(*keys, "moment", "edge.*", F.lit(0).cast("bigint").alias("n")))
    counted = events.groupBy(*keys, "second").agg(F.sum("n").alias("n"))
    totals = running_total(asked.unionByName(counted, allowMissingColumns=True), keys)
    return (totals.where("moment IS NOT NULL").groupBy(*keys, F.col("moment").alias("second"))
            .agg(*[F.sum(F.when(F.col("stretch") == name, F.col("sign") * F.col("total")))
                   .alias(name) for name in stretches]))
