"""Positions of rows in groups of any size."""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# monotonically_increasing_id() keeps the row's number within its partition in this many low bits.
ROW_BITS = 33


def number_in_groups(df: DataFrame, group: str, order: Sequence[str],
                     keep: Callable[[DataFrame], DataFrame] = DataFrame.persist) -> DataFrame:
    """Add ``position``: the place of each row in its group, counted from 0, in ``order``.

    Rows are dealt to tasks by ranges of the group and the order, so a large group is sorted by many
    tasks. A row's place among all rows is its number within its range plus the sizes of the ranges
    before; its position is what that exceeds the place of its group's first row by. Rows equal in
    ``order`` are numbered in any order. Null is a group of its own.

    The sorted rows are read several times, so ``keep`` holds on to them: in executor storage, or
    written to the shared folder by :func:`logloom.session.materialize`.
    """
    keys = [group, *order]
    rows = keep(df.repartitionByRange(*keys).sortWithinPartitions(*keys)
                .withColumn("_row", F.monotonically_increasing_id()))

    def range_of(row: str) -> Column:
        return F.shiftright(row, ROW_BITS)

    # One row for each range, which are as many as there are partitions.
    before = Window.orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    ranges = (rows.groupBy(range_of("_row").alias("_range")).agg(F.count("*").alias("_n"))
              .select("_range", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_before")))

    def placed(table: DataFrame, row: str, place: str) -> DataFrame:
        number = F.col(row).bitwiseAND(F.lit((1 << ROW_BITS) - 1))
        return (table.withColumn("_range", range_of(row)).join(F.broadcast(ranges), "_range")
                .withColumn(place, F.col("_before") + number).drop("_range", "_before", row))

    firsts = placed(rows.groupBy(F.col(group).alias("_group")).agg(F.min("_row").alias("_first")),
                    "_first", "_start")
    return (placed(rows, "_row", "_place")
            .join(firsts, F.col(group).eqNullSafe(F.col("_group")))
            .withColumn("position", F.col("_place") - F.col("_start"))
            .select(*(F.col(f"`{name}`") for name in df.columns), "position"))
