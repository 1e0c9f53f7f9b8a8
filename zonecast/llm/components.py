"""Connected components of a graph whose links are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.session import cut_lineage


def components(links: DataFrame) -> DataFrame:
    """The smallest node that each linked node reaches: columns node and root.

    ``links`` has columns a and b of one ordered type; order and repeats don't
    matter, and links from a node to itself or null say nothing.  Each round
    hangs the larger neighbours of every node on its smallest neighbour, then
    the smaller ones and the node itself, until all hang on their roots.  The
    number of rounds grows with the logarithm of the longest path; each is
    written to shared storage.
    """
    hung = links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a > b").distinct()
    before = None
    while True:
        both = hung.unionByName(hung.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("m"))
        far = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b"))
        far = far.where("a > b").distinct()
        least = far.groupBy("a").agg(F.min("b").alias("m"))
        near = far.join(least, "a").select(F.explode(F.array(F.struct("a", F.col("m").alias("b")), F.struct(F.col("b").alias("a"), F.col("m").alias("b")))).alias("x")).select("x.*")
        hung = cut_lineage(near.where("a > b").distinct(), "components")
        now = hung.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return hung.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(hung.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct())
        before = now
