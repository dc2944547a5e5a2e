"""How many fewest-leg paths between hubs pass through each airport."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefabric.operators.frontier import (
    adjacency,
    extend,
    mark_seeds,
    mark_targets,
    reversed_adjacency,
    salt_edges,
)
from routefabric.session import LevelTable, materialize


def hub_betweenness(conns: DataFrame, hubs: DataFrame) -> DataFrame:
    """``(id, paths)``: fewest-leg paths from one of ``hubs`` (``(id)``) to another through ``id``.

    Paths are counted, never listed.  Going forward from every hub at once, each airport
    adds up the ways to get there.  Going back level by level, it adds up the ways that
    lead on from it to further hubs.  The product of both is the number of paths through
    it.  An airport's many edges are dealt over several tasks in both directions.
    """
    hubs = materialize(hubs.select("id").distinct())
    wanted = hubs.count() ** 2
    onward = salt_edges(mark_targets(adjacency(conns), hubs), ["id"])
    back = salt_edges(reversed_adjacency(conns), ["id"])

    levels = LevelTable(conns.sparkSession)
    hit_rows = F.sum(F.col("hit").cast("long"))
    seen = levels.add(mark_seeds(hubs, hubs).select(
        F.col("id").alias("hub"), "id", F.lit(1).cast("bigint").alias("ways"), "hit"), hits=hit_rows)
    hits = 0
    # Once every hub has reached every hub, no longer path counts.
    while seen["rows"] and (hits := hits + (seen["hits"] or 0)) < wanted:
        reached = (extend(levels.frames[-1].select("hub", "id", "ways"), onward)
                   .groupBy("hub", F.col("next").alias("id"))
                   .agg(F.sum("ways").alias("ways"), F.max("hit").alias("hit")))
        seen = levels.add(reached.join(levels.read().select("hub", "id"), ["hub", "id"], "left_anti")
                          .select("hub", "id", "ways", "hit"), hits=hit_rows)

    through = LevelTable(conns.sparkSession)
    none = F.lit(0).cast("bigint")
    ends = F.col("hit").cast("bigint")
    through.add(levels.frames[-1].filter("hit").select("hub", "id", none.alias("paths"), ends.alias("ahead")))
    for level in levels.frames[-2:0:-1]:
        led_on = (extend(through.frames[-1].select("hub", "id", "ahead"), back)
                  .groupBy("hub", F.col("next").alias("id")).agg(F.sum("ahead").alias("onward")))
        onward_ways = F.coalesce("onward", none)
        through.add(level.join(led_on, ["hub", "id"], "left").filter("hit OR onward IS NOT NULL").select(
            "hub", "id", (F.col("ways") * onward_ways).alias("paths"), (ends + onward_ways).alias("ahead")))
    return through.read().filter("paths > 0").groupBy("id").agg(F.sum("paths").alias("paths"))
