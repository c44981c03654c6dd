"""Connected components of links, found by rounds of joins."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from changeflow.llm.shared import saved

#: Links in one file of what a round leaves, at least where there are more files than cores.
FILE_LINKS = 1_000_000


def components(links: DataFrame) -> DataFrame:
    """Return (node, component) for every node in the columns `a` and `b`; a component has the name of its least node.

    Each round points the larger neighbours of every node, then the smaller ones, to the least
    node around it, until nothing changes. The number of links never grows, and a
    node with very many neighbours is a key that Spark can split in the joins. As their number is known, the links of a
    round go to few files, whatever the number of shuffle partitions.
    """
    links = saved(links.where("a <> b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            return links.select(F.col("a").alias("node"), F.col("b").alias("component")).unionByName(
                links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct())
        before = now
        files = max(links.sparkSession.sparkContext.defaultParallelism, now[0] // FILE_LINKS)
        both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        larger = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        larger = larger.where("a <> b").distinct()
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        smaller = larger.join(least, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        links = saved(smaller.unionByName(least.toDF("a", "b")).where("a <> b").distinct().coalesce(files))
