"""Trips with the fewest changes of airline.

A traveller is either aboard an airline at an airport, or free to choose one there.
Each leg is flown by those aboard its airline and by those who are free, so the graph has
two edges for each leg, however many airlines meet at a hub.  Getting free costs a change
and needs no edge.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routefabric.functions import typed_lit, usable_pair
from routefabric.operators.frontier import lower_until_stable, union_all
from routefabric.session import materialize_keyed


def _at(code: Column | str, airline: Column | str | None = None) -> Column:
    """Aboard ``airline`` at ``code``, or free to choose when there is none."""
    carrier = F.lit("") if airline is None else F.col(airline)
    return F.struct((F.col(code) if isinstance(code, str) else code).alias("code"),
                    carrier.alias("airline"), F.lit(airline is None).alias("free"))


def fewest_airline_changes(routes: DataFrame, src: Any) -> DataFrame:
    """``(id, changes, hops, path, airlines)`` for every code that trips from ``src`` reach.

    Of the trips with the fewest changes it is one with the fewest legs, then the smallest
    path.  The source has no legs; an unknown source gives no rows.
    """
    legs = (routes.filter(usable_pair(F.col("src"), F.col("dst")) & F.col("airline").isNotNull())
            .select("src", "dst", "airline"))
    # Repeated legs offer the same trips again, which changes nothing.
    edges = materialize_keyed(union_all([
        legs.select(_at("src", "airline").alias("id"), _at("dst", "airline").alias("next")),
        legs.select(_at("src").alias("id"), _at("dst", "airline").alias("next")),
    ]), ["id"])
    start = typed_lit(legs, "src", src)
    # All seeds are one row, so the first leg found is enough.
    seeds = legs.filter((F.col("src") == start) | (F.col("dst") == start)).limit(1).select(
        _at(start).alias("id"), F.struct(F.lit(0).alias("changes"), F.lit(0).alias("hops")).alias("cost"),
        F.array(start).alias("path"), F.array().cast("array<string>").alias("airlines"))
    found = lower_until_stable(edges, seeds, "cost", {
        "cost": F.struct("cost.changes", (F.col("cost.hops") + 1).alias("hops")),
        "path": F.concat("path", F.array("next.code")),
        "airlines": F.concat("airlines", F.array("next.airline")),
    }, place="id.code", beside={
        "id": _at(F.col("id.code")),
        "cost": F.struct((F.col("cost.changes") + 1).alias("changes"), "cost.hops"),
        "path": F.col("path"),
        "airlines": F.col("airlines"),
    })
    return found.select("id", "cost.changes", "cost.hops", "path", "airlines")
