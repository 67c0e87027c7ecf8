"""Estimates with bounded memory: distinct counts, quantiles, samples and frequent items."""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def approx_distinct_per_key(df: DataFrame, key: str, value: str, out: str,
                            lg_config_k: int = 12) -> DataFrame:
    """``key, out``: HyperLogLog estimate of distinct ``value`` per ``key``.

    Uses Spark's DataSketches HLL sketch (``2**lg_config_k`` buckets, about 1.6% relative
    standard error at the default). Each task keeps one fixed-size sketch per key and the
    sketches merge after the shuffle. Small groups stay in the sketch's exact list mode, so a
    handful of values is counted without the collisions of a dense register array.
    """
    sketch = F.hll_sketch_agg(F.col(value), lg_config_k)
    return df.groupBy(key).agg(F.hll_sketch_estimate(sketch).cast("bigint").alias(out))


def length_quantiles(lines: DataFrame, group: str = "host",
                     probabilities: tuple[float, ...] = (0.5, 0.9, 0.99),
                     names: tuple[str, ...] = ("p50", "p90", "p99"),
                     accuracy: int = 10000) -> DataFrame:
    """Approximate quantiles of ``n_chars`` per group (Greenwald-Khanna summaries).

    Rank error is at most n/``accuracy``; the values returned are lengths that occur.
    """
    q = F.percentile_approx("n_chars", list(probabilities), accuracy)
    agg = lines.groupBy(group).agg(q.alias("_q"))
    return agg.select(group, *[F.col("_q")[i].cast("int").alias(n) for i, n in enumerate(names)])


def hash_sample(df: DataFrame, key: str, fraction: float, seed: int) -> DataFrame:
    """Keep each row independently with probability ``fraction``, decided by a hash of its key.

    The choice depends only on the key and the seed, so it repeats across runs, partitionings
    and recomputation after a lost executor.
    """
    buckets = 1 << 30
    h = F.pmod(F.xxhash64(F.col(key), F.lit(seed)), F.lit(buckets))
    return df.where(h < F.lit(int(fraction * buckets)))


def frequent_items(df: DataFrame, column: str, support: float = 0.01,
                   capacity: int = 1000) -> DataFrame:
    """``item, n_est`` for items whose share of the non-null rows is at least ``support``.

    Uses Spark's frequent-items sketch. It tracks six items per unit of ``capacity``, which keeps
    every estimate within rows / (2 * capacity) of the true count, a quarter of ``support`` or less.
    So with the cut at three quarters of ``support`` every item at or above it is reported, and none
    below half of it.
    """
    if capacity + 1 < 2 / support:
        raise ValueError("capacity must be at least 2/support - 1 for the error bound to hold")
    most = F.expr(f"approx_top_k(`{column}`, {math.ceil(2 / support)}, {6 * capacity})")
    found = df.where(F.col(column).isNotNull()).agg(most.alias("top"), F.count("*").alias("rows"))
    return (found.select(F.explode("top").alias("found"), "rows")
            .where(F.col("found.count") >= 0.75 * support * F.col("rows"))
            .select("found.item", F.col("found.count").alias("n_est")))
