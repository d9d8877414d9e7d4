"""Connected components of a graph that is given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fxstar.llm.frames import pin, sized


def _both_ways(links: DataFrame) -> DataFrame:
    return links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))


def _to_least(links: DataFrame, rows: int) -> DataFrame:
    """Each of about ``rows`` links (a, b) with ``least``, the smallest of a and all its partners. Minima
    are taken before the join, so a node with very many links isn't gathered in one place."""
    least = links.groupBy("a").agg(F.min("b").alias("least"))
    return sized(links.join(least, "a").withColumn("least", F.least("a", "least")), rows)


def components(links: DataFrame) -> DataFrame:
    """``node`` and ``root``, the smallest node of its component, for every linked node
    other than the roots themselves. ``links`` has the columns ``a`` and ``b``.

    Every round hangs each node's larger partners under its smallest one, then does the
    same with its smaller partners (Kiveris et al. 2014). A few rounds make all components
    stars, whatever their shape.
    """
    links = pin(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before = None
    while True:
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before or not now[0]:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        before, rows = now, now[0]
        larger = sized(_to_least(_both_ways(sized(links, rows)), 2 * rows).where("b > a")
                       .select(F.col("b").alias("a"), F.col("least").alias("b")).distinct(), rows)
        smaller = _to_least(larger.where("a != b"), rows)
        links = pin(sized(smaller.select(F.col("b").alias("a"), F.col("least").alias("b"))
                          .unionByName(smaller.select("a", F.col("least").alias("b"))).where("a != b").distinct(), rows))
