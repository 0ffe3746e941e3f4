"""Groups of ids that links connect, however long the chain."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from dealflow.session import fresh_dir, write_and_read


def connected_groups(links: DataFrame) -> DataFrame:
    """The smallest id each linked ``id`` is connected to, as ``root``, from undirected links ``a``, ``b``.

    Every round links each id's larger neighbours, then its smaller ones, to the smallest id
    it knows. The links never get more, and even long chains end after a few rounds. Each
    round's links are written, so a lost executor never reaches back past the round at hand.
    """
    spark = links.sparkSession
    links = write_and_read(links.where("a != b").distinct(), fresh_dir(spark, "links"))
    before = None
    while True:
        both = links.select("a", "b").union(links.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
        larger = both.join(least, "a").where("b > a AND b != low").select(F.col("b").alias("a"), F.col("low").alias("b")).distinct()
        lowest = larger.groupBy("a").agg(F.min("b").alias("low"))
        smaller = larger.join(lowest, "a").where("b != low").select(F.col("b").alias("a"), F.col("low").alias("b"))
        links = write_and_read(smaller.union(lowest.select("a", "low")).distinct(), fresh_dir(spark, "links"))
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            roots = links.select(F.col("a").alias("id"), F.col("b").alias("root"))
            return roots.union(roots.select("root", "root").distinct())
        before = now
