"""The two graph models of the route network and their summaries.

* The **flight graph** is a property multigraph: the listed airports are its
  vertices and every route row between two listed airports is a leg
  (parallel legs, repeated rows and self-loops stay).  Itinerary searches run
  on it.
* The **connection graph** is a simple directed graph: one edge per distinct
  ``(src, dst)`` pair of route rows with both codes present and different.
  Its vertices are the endpoints of those edges.  Path searches run on it.

Codes are compared exactly: ``'KEN'``, ``'ken'`` and ``'KEN '`` are three
airports.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routefabric.functions import usable_pair


@dataclass(frozen=True)
class FlightGraph:
    """Vertices ``(id, ...)`` and legs ``(src, dst, ...)`` of the flight graph.

    Precondition: vertex ids are unique.  ``flight_graph`` keeps every leg once
    even if a code is listed twice, because the legs are found with semi joins.
    """

    vertices: DataFrame
    legs: DataFrame


def flight_graph(
    airports: DataFrame,
    routes: DataFrame,
    leg_columns: tuple[str, ...] | None = None,
) -> FlightGraph:
    """Listed airports as vertices, every route row between two of them as a leg.

    Two left-semi joins keep a route row when both codes equal a vertex id
    exactly; they never multiply rows, so a code listed twice does not double
    a leg.  The vertex side is one column of distinct ids, which adaptive
    execution broadcasts when its measured size allows.
    """
    vertex_ids = airports.select("id").filter(F.col("id").isNotNull()).distinct()
    legs = (
        routes.join(vertex_ids.withColumnRenamed("id", "src"), "src", "left_semi")
        .join(vertex_ids.withColumnRenamed("id", "dst"), "dst", "left_semi")
    )
    if leg_columns is not None:
        legs = legs.select(*leg_columns)
    return FlightGraph(vertex_ids, legs)


def connections(routes: DataFrame, src: str = "src", dst: str = "dst") -> DataFrame:
    """Distinct directed ``(src, dst)`` pairs without self-loops or null codes.

    The distinct is a hash aggregate on both codes with a map-side partial
    step, so a hub with many rows is combined before the shuffle and its
    pairs still spread over many reducers.
    """
    return (
        routes.filter(usable_pair(F.col(src), F.col(dst)))
        .select(F.col(src).alias("src"), F.col(dst).alias("dst"))
        .distinct()
    )


def served_airports(conns: DataFrame) -> DataFrame:
    """``(id)`` of every endpoint of a connection."""
    return conns.select(F.explode(F.array("src", "dst")).alias("id")).distinct()


def network_size(conns: DataFrame) -> DataFrame:
    """One row ``(airport_count, connection_count)`` of a connection graph.

    Each connection contributes its two endpoints; the source entry also
    carries a mark.  Grouping by endpoint then counts airports (groups) and
    connections (marks) in one more aggregation, without a distinct-count
    expansion.
    """
    ends = conns.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("mark")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("mark")),
            )
        ).alias("e")
    )
    per_airport = ends.groupBy(F.col("e.id").alias("id")).agg(F.sum("e.mark").alias("as_src"))
    return per_airport.agg(
        F.count(F.lit(1)).alias("airport_count"),
        F.coalesce(F.sum("as_src"), F.lit(0)).cast("bigint").alias("connection_count"),
    )


def route_endpoints(routes: DataFrame) -> DataFrame:
    """``(code)`` once per route row and distinct non-null endpoint code."""
    return routes.select(
        F.explode(F.array_distinct(F.array_compact(F.array("src", "dst")))).alias("code")
    )


def isolated_airports(airports: DataFrame, routes: DataFrame) -> DataFrame:
    """Listed ids that no route row has as src or dst (a self-loop touches)."""
    touched = route_endpoints(routes).distinct().withColumnRenamed("code", "id")
    return airports.select("id").distinct().join(touched, "id", "left_anti")


def unlisted_route_airports(airports: DataFrame, routes: DataFrame) -> DataFrame:
    """``(code, route_rows)`` for endpoint codes missing from the airport list.

    Rows are counted per code before the anti join, so the join sees one row
    per code rather than one per route row.
    """
    per_code = route_endpoints(routes).groupBy("code").agg(F.count(F.lit(1)).alias("route_rows"))
    listed = airports.select(F.col("id").alias("code")).distinct()
    return per_code.join(listed, "code", "left_anti")


def airport_degrees(conns: DataFrame) -> DataFrame:
    """``(id, out_degree, in_degree)`` for every endpoint of a connection."""
    ends = conns.select(
        F.explode(
            F.array(
                F.struct(F.col("src").alias("id"), F.lit(1).alias("o"), F.lit(0).alias("i")),
                F.struct(F.col("dst").alias("id"), F.lit(0).alias("o"), F.lit(1).alias("i")),
            )
        ).alias("e")
    )
    return ends.groupBy(F.col("e.id").alias("id")).agg(
        F.sum("e.o").cast("bigint").alias("out_degree"),
        F.sum("e.i").cast("bigint").alias("in_degree"),
    )


def top_hub_airports(conns: DataFrame, k: int = 10) -> DataFrame:
    """``(rank, id, out_degree)``: codes with most distinct destinations.

    A top-k (``TakeOrderedAndProject``) keeps k rows per task; the rank window
    sees only the k rows kept.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    order = [F.col("out_degree").desc(), F.col("id").asc()]
    degrees = conns.groupBy(F.col("src").alias("id")).agg(F.count(F.lit(1)).alias("out_degree"))
    top = degrees.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), "id", "out_degree")


def round_trip_connections(conns: DataFrame) -> DataFrame:
    """``(airport_a, airport_b)`` with a connection each way, ``a < b``.

    A self-join on the reversed pair: the join key is the whole pair, so hubs
    do not skew it.
    """
    forward = conns.filter(F.col("src") < F.col("dst")).select(
        F.col("src").alias("airport_a"), F.col("dst").alias("airport_b")
    )
    backward = conns.filter(F.col("src") > F.col("dst")).select(
        F.col("dst").alias("airport_a"), F.col("src").alias("airport_b")
    )
    return forward.join(backward, ["airport_a", "airport_b"], "left_semi")


def parallel_route_counts(routes: DataFrame) -> DataFrame:
    """``(src, dst, airlines, route_rows)`` for pairs flown by 2+ airline codes."""
    usable = routes.filter(usable_pair(F.col("src"), F.col("dst")))
    per_airline = usable.groupBy("src", "dst", "airline").agg(F.count(F.lit(1)).alias("n"))
    return (
        per_airline.groupBy("src", "dst")
        .agg(
            F.count("airline").alias("airlines"),
            F.sum("n").alias("route_rows"),
        )
        .filter(F.col("airlines") >= 2)
    )


def code_countries(airports: DataFrame) -> DataFrame:
    """``(id, country)`` for codes whose listed rows agree on one non-null country."""
    return (
        airports.groupBy("id")
        .agg(
            F.count(F.lit(1)).alias("rows"),
            F.count("country").alias("with_country"),
            F.min("country").alias("country"),
            F.max("country").alias("last_country"),
        )
        .filter((F.col("country") == F.col("last_country"))
                & (F.col("with_country") == F.col("rows")))
        .select("id", "country")
    )


def country_pair_connections(conns: DataFrame, airports: DataFrame) -> DataFrame:
    """``(src_country, dst_country, connections)`` over connections of known countries."""
    countries = code_countries(airports)
    src_c = countries.select(F.col("id").alias("src"), F.col("country").alias("src_country"))
    dst_c = countries.select(F.col("id").alias("dst"), F.col("country").alias("dst_country"))
    return (
        conns.join(src_c, "src").join(dst_c, "dst")
        .groupBy("src_country", "dst_country")
        .agg(F.count(F.lit(1)).alias("connections"))
    )
