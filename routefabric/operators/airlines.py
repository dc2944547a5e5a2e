"""Per-airline views of the route file.

Airline codes are compared exactly (``'qz'`` and ``'QZ'`` are two airlines).
Re-sent filings are identical rows with the same ``filing_id``; counts of
filings count each ``filing_id`` once.  The dominant airline can hold a large
share of all rows, so every count is pre-aggregated per (airline, key) on the
map side before the shuffle on airline.
"""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routefabric.functions import aircraft_codes, usable_pair


def airline_route_counts(routes: DataFrame) -> DataFrame:
    """``(airline, route_rows, filings)``; null airline rows form one group."""
    per_filing = routes.groupBy("airline", "filing_id").agg(F.count(F.lit(1)).alias("n"))
    return per_filing.groupBy("airline").agg(
        F.sum("n").alias("route_rows"),
        F.count("filing_id").alias("filings"),
    )


def airline_connections(routes: DataFrame) -> DataFrame:
    """``(airline, src, dst)``: each airline's own connection graph."""
    return (
        routes.filter(F.col("airline").isNotNull() & usable_pair(F.col("src"), F.col("dst")))
        .select("airline", "src", "dst")
        .distinct()
    )


def airline_network_size(routes: DataFrame) -> DataFrame:
    """``(airline, airport_count, connection_count)`` of each airline's graph."""
    conns = airline_connections(routes)
    ends = conns.select(
        "airline",
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("mark")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("mark")),
            )
        ).alias("e"),
    )
    per_airport = ends.groupBy("airline", F.col("e.id").alias("id")).agg(
        F.sum("e.mark").alias("as_src")
    )
    return per_airport.groupBy("airline").agg(
        F.count(F.lit(1)).alias("airport_count"),
        F.sum("as_src").cast("bigint").alias("connection_count"),
    )


def airline_codeshare_share(routes: DataFrame) -> DataFrame:
    """``(airline, filings, codeshare_filings, codeshare_share)``."""
    filings = routes.filter(F.col("airline").isNotNull()).groupBy("airline", "filing_id").agg(
        F.max(F.coalesce(F.col("codeshare") == F.lit("Y"), F.lit(False)).cast("int"))
        .alias("is_codeshare")
    )
    return (
        filings.groupBy("airline")
        .agg(
            F.count(F.lit(1)).alias("filings"),
            F.sum("is_codeshare").cast("bigint").alias("codeshare_filings"),
        )
        .withColumn("codeshare_share", F.col("codeshare_filings") / F.col("filings"))
    )


def active_airline_routes(routes: DataFrame, airlines: DataFrame) -> DataFrame:
    """``(filing_id, airline, src, dst)`` of filings whose airline id is flagged ``Y``.

    Re-sent copies are identical rows, so a distinct keeps each filing once.

    Matching uses ``airline_id`` only; the registry side is one column of
    active ids, which adaptive execution broadcasts when it is small.
    """
    active = airlines.filter(F.col("active") == F.lit("Y")).select("airline_id").distinct()
    return (
        routes.select("filing_id", "airline", "src", "dst", "airline_id")
        .join(active, "airline_id", "left_semi")
        .select("filing_id", "airline", "src", "dst")
        .distinct()
    )


def equipment_usage(routes: DataFrame) -> DataFrame:
    """``(aircraft_type, filings, airlines)`` from the space-separated equipment lists."""
    per_code = routes.filter(F.col("equipment").isNotNull()).select(
        "filing_id",
        "airline",
        F.explode(F.array_distinct(aircraft_codes(F.col("equipment")))).alias("aircraft_type"),
    )
    per_filing = per_code.distinct()
    return per_filing.groupBy("aircraft_type").agg(
        F.count(F.lit(1)).alias("filings"),
        F.count_distinct("airline").alias("airlines"),
    )


def route_filing_changes(routes: DataFrame, since: datetime) -> DataFrame:
    """First and last filing of each connection, and the airlines that joined or left it.

    An airline joined if it first filed the connection at or after ``since``, and left
    if it last filed it before.  Filings are summed up per connection and airline
    before they meet by connection; rows without an airline count for the times only.
    """
    spans = (
        routes.filter(usable_pair(F.col("src"), F.col("dst"))).groupBy("src", "dst", "airline")
        .agg(F.min("filed_at").alias("first"), F.max("filed_at").alias("last"))
    )

    def airlines(when: Column) -> Column:
        return F.array_sort(F.collect_list(F.when(when, F.col("airline"))))

    return spans.groupBy("src", "dst").agg(
        F.min("first").alias("first_filed_at"), F.max("last").alias("last_filed_at"),
        airlines(F.col("first") >= F.lit(since)).alias("joined_airlines"),
        airlines(F.col("last") < F.lit(since)).alias("left_airlines"),
    )
