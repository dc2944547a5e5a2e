"""Connected components of a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefabric.session import materialize_counted


def connected_components(links: DataFrame) -> DataFrame:
    """``(id, root)`` for every endpoint of ``links`` ``(a, b)``; ``root`` is the smallest id.

    Links are rewired in rounds until every component is a star around its
    smallest id.  Each round joins every vertex's larger neighbours, then its
    smaller ones, to its smallest neighbour, so the number of rounds grows with
    the logarithm of a component's width and the links never multiply.  Rounds
    are written to the shared checkpoint folder.  Links with a null end and
    links from an id to itself connect nothing.
    """
    links = (links.filter("a <> b")
             .select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct())
    links, before = _written(links)
    while before["rows"]:
        links, now = _written(_to_smallest(_larger_to_smallest(links)))
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return (links.select(F.col("a").alias("id"), F.col("b").alias("root"))
            .unionByName(roots.select(F.col("b").alias("id"), F.col("b").alias("root"))))


def _written(links: DataFrame) -> tuple[DataFrame, dict]:
    digest = F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))
    return materialize_counted(links, digest=digest)


def _larger_to_smallest(links: DataFrame) -> DataFrame:
    """Link every vertex's larger neighbours to the smallest id it is linked to."""
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    lowest = both.groupBy("a").agg(F.least(F.min("b"), F.col("a")).alias("low"))
    return (both.join(lowest, "a").filter("b > a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _to_smallest(links: DataFrame) -> DataFrame:
    """Link every vertex and its smaller neighbours to the smallest of them."""
    lowest = links.groupBy("a").agg(F.min("b").alias("low"))
    moved = (links.join(lowest, "a").filter("b <> low")
             .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return moved.unionByName(lowest.withColumnRenamed("low", "b")).distinct()
