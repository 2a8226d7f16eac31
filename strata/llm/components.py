"""Connected components of a graph of links, as DataFrame joins."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def connected(links: DataFrame) -> DataFrame:
    """(node, root) of every linked node but the roots; a root is its component's smallest node.

    ``links`` has a and b. Each round hangs the larger neighbours of every node, then the
    node and its smaller neighbours, on the smallest of them, until every node but the roots
    has one neighbour, its root. Rounds grow with the logarithm of the longest path; each is
    written to the checkpoint folder.
    """
    links = links.select(F.least("a", "b").alias("a"), F.greatest("a", "b").alias("b")).where("a < b").distinct().checkpoint()
    while True:
        both = links.select(F.inline(F.array(pair("a", "b"), pair("b", "a"))))
        lowest = both.groupBy("a").agg(F.min("b").alias("low"), F.count("*").alias("n"))
        if not lowest.where("low < a and n > 1").count():
            return links.select(F.col("b").alias("node"), F.col("a").alias("root"))
        hung = both.where("b > a").join(lowest, "a").select(F.least("a", "low").alias("a"), "b").distinct()
        lowest = hung.groupBy("b").agg(F.min("a").alias("low"))
        moved = F.when(F.col("a") > F.col("low"), F.array(pair("low", "b"), pair("low", "a"))).otherwise(F.array(pair("low", "b")))
        links = hung.join(lowest, "b").select(F.inline(moved)).distinct().checkpoint()


def pair(a: str, b: str) -> Column:
    return F.struct(F.col(a).alias("a"), F.col(b).alias("b"))
