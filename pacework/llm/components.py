"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pacework.llm.tables import written


def _star(links: DataFrame) -> DataFrame:
    """Link every node's larger neighbours, then its smaller ones, to the smallest node it knows."""
    both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("m"))
    large = both.filter("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b")).filter("a <> b").distinct()
    least = large.groupBy("a").agg(F.min("b").alias("m"))
    small = large.join(least, "a")
    return (small.select(F.col("b").alias("a"), F.col("m").alias("b")).unionAll(small.select("a", F.col("m").alias("b")))
            .filter("a <> b").distinct())


def components(links: DataFrame) -> DataFrame:
    """``node, root`` for every node of ``links`` (columns ``a, b``) but the roots themselves.

    The root is the smallest node of the component.  Alternating large-star and
    small-star steps turn each component into a star in a number of rounds that
    grows with the logarithm of its size; each round is written, so a lost
    executor costs one round at most.
    """
    mark = lambda df: tuple(df.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())
    links = written(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a <> b").distinct())
    before, now = None, mark(links)
    while now != before:
        links = written(_star(links))
        before, now = now, mark(links)
    return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
