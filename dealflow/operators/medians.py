"""Exact medians of groups of any size."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

#: A day in microseconds.
DAY = 86_400_000_000


def group_medians(rows: DataFrame, keys: list[str], value: str, step: int = DAY) -> DataFrame:
    """``keys`` and the ``median`` of the whole numbers ``value`` of each group; nulls don't count.

    Equal values are counted first. The counts are summed over ranges ``step`` wide, which tells
    the ranges that hold the middle ranks, and only values of those are put in order. So no task
    needs more than the ranges of one group, or the different values of one range. For an even
    number of values it is the mean of the middle two. Null keys form groups like any other.
    """
    key, count = F.struct(*keys).alias("key"), F.col("n")
    cells = rows.where(F.col(value).isNotNull()).groupBy(key, F.col(value).alias("value")).agg(F.count("*").alias("n"))
    cells = cells.withColumn("range", F.floor(F.col("value") / step))
    in_order = Window.partitionBy("key").orderBy("range")
    ranges = cells.groupBy("key", "range").agg(F.sum("n").alias("n")).select(
        "key",
        "range",
        F.sum("n").over(in_order).alias("upto"),
        (F.sum("n").over(in_order) - count).alias("before"),
        F.sum("n").over(Window.partitionBy("key")).alias("total"),
    )
    low, high = F.floor((F.col("total") + 1) / 2), F.floor(F.col("total") / 2) + 1
    middle = ranges.where((F.col("before") < high) & (F.col("upto") >= low)).drop("upto")
    within = Window.partitionBy("key", "range").orderBy("value")
    placed = cells.join(middle, ["key", "range"]).withColumn("upto", F.col("before") + F.sum("n").over(within))
    first = F.min(F.when(F.col("upto") >= low, F.col("value")))
    second = F.min(F.when(F.col("upto") >= high, F.col("value")))
    return placed.groupBy("key").agg(((first + second) / 2).alias("median")).select("key.*", "median")
