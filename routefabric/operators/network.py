"""The current route network: airport connections with names, airlines and last filing."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefabric.operators.quality import Split, resolve_route_endpoints, route_filings_checked
from routefabric.session import materialize


def identified_filings(filings: DataFrame, airports: DataFrame, registry: DataFrame) -> Split:
    """Filings between two different registry airports, and all others with a ``reason``.

    Both sides hold each filing once.  Missing airport ids are looked up in the airport list.
    Filings without an id, or of one hub, meet in one task; airports are the hashed side of
    every join, so that task needs no more memory for them.
    """
    checked = route_filings_checked(filings)
    known = registry.select("airport_id").distinct()
    ends = resolve_route_endpoints(checked.clean, airports, carry=("airline_id", "filed_at"))
    for end in ("src", "dst"):
        ends = ends.join(known.select(F.col("airport_id").alias(f"{end}_airport_id"),
                                      F.lit(True).alias(f"{end}_known")).hint("shuffle_hash"),
                         f"{end}_airport_id", "left")
    reason = (
        F.when(F.col("src_airport_id").isNull(), "source airport can't be identified")
        .when(F.col("dst_airport_id").isNull(), "destination airport can't be identified")
        .when(F.col("src_known").isNull(), "source airport is not in the registry")
        .when(F.col("dst_known").isNull(), "destination airport is not in the registry")
        .when(F.col("src_airport_id") == F.col("dst_airport_id"), "source and destination are one airport")
    )
    columns = ["filing_id", "src", "src_airport_id", "dst", "dst_airport_id", "airline_id", "filed_at"]
    # Written once, as both sides are read from it.
    ends = materialize(ends.select(*columns, reason.alias("reason")))
    unusable = checked.quarantine.select(*columns, "reason").distinct()
    return Split(ends.filter("reason IS NULL").drop("reason"),
                 ends.filter("reason IS NOT NULL").unionByName(unusable))


def route_network(used: DataFrame, registry: DataFrame) -> DataFrame:
    """One row per pair of airports that ``used`` filings connect, with the registry's names.

    Filings are counted per airline first, so that the busiest pair is combined before
    it is shuffled and needs no set of distinct airlines.
    """
    pair = ["src_airport_id", "dst_airport_id"]
    connected = (
        used.groupBy(*pair, "airline_id")
        .agg(F.count(F.lit(1)).alias("filings"), F.max("filed_at").alias("last_filed_at"))
        .groupBy(*pair)
        .agg(F.count("airline_id").alias("airlines"), F.sum("filings").alias("filings"),
             F.max("last_filed_at").alias("last_filed_at"))
    )
    for end in ("src", "dst"):
        connected = connected.join(registry.select(
            F.col("airport_id").alias(f"{end}_airport_id"), F.col("name").alias(f"{end}_name"),
            F.col("country").alias(f"{end}_country")).hint("shuffle_hash"), f"{end}_airport_id")
    return connected.select(*pair, "src_name", "src_country", "dst_name", "dst_country",
                            "airlines", "filings", "last_filed_at")
