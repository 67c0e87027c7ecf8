"""Joins for keys that may hold a large share of all rows, and for texts that are better left in place."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

SHARES = 32
HEAVY_KEYS = 1000
#: Most rows of numbers that are broadcast so that texts need no shuffle; about 160 MB in memory.
BROADCAST_ROWS = 4_000_000


def join_spread(rows: DataFrame, per_key: DataFrame, key: str, row_id: str) -> DataFrame:
    """Add the columns of ``per_key`` (one row for each ``key``) to ``rows``.

    The rows of a key are dealt by ``row_id`` into ``SHARES`` shares and the key's row is copied
    to each, so a hot key does not end up in one task.
    """
    share = F.pmod(F.xxhash64(row_id), F.lit(SHARES)).cast("int")
    copies = per_key.withColumn("share", F.explode(F.sequence(F.lit(0), F.lit(SHARES - 1))))
    return rows.withColumn("share", share).join(copies, [key, "share"]).drop("share")


def join_by_weight(rows: DataFrame, per_key: DataFrame, key: str, weight: str, total: int) -> DataFrame:
    """Add the columns of ``per_key`` to ``rows``, where ``weight`` says how many rows each key has.

    ``total`` is the number of rows. Fewer than ``HEAVY_KEYS`` keys can have more than that part of
    them; they are broadcast, and only the rows of the other keys are shuffled.
    """
    heavy = F.col(weight) * HEAVY_KEYS > total
    few = F.broadcast(per_key.where(heavy))
    others = rows.join(few.select(key), key, "left_anti").join(per_key.where(~heavy), key)
    return rows.join(few, key).unionByName(others)


def small_side(rows: DataFrame) -> DataFrame:
    """``rows`` of a few numbers each, to be broadcast in a join if there are few enough of them."""
    return F.broadcast(rows) if rows.count() <= BROADCAST_ROWS else rows
