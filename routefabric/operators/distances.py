"""Routes by kilometres instead of legs."""

from __future__ import annotations

from typing import Any

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routefabric.functions import typed_lit
from routefabric.operators.frontier import lower_until_stable
from routefabric.session import materialize, materialize_keyed

EARTH_RADIUS_KM = 6371.0


def great_circle_km(lat_a: Column, lon_a: Column, lat_b: Column, lon_b: Column) -> Column:
    """Distance on a sphere between two points given in degrees (haversine formula)."""
    lat_a, lon_a, lat_b, lon_b = (F.radians(c) for c in (lat_a, lon_a, lat_b, lon_b))
    h = (F.pow(F.sin((lat_b - lat_a) / 2), 2)
         + F.cos(lat_a) * F.cos(lat_b) * F.pow(F.sin((lon_b - lon_a) / 2), 2))
    # Rounding can lift the value for opposite points above 1.
    return 2 * EARTH_RADIUS_KM * F.asin(F.sqrt(F.least(h, F.lit(1.0))))


def code_locations(airports: DataFrame, registry: DataFrame) -> DataFrame:
    """``(id, latitude, longitude)`` of the codes whose place is certain.

    The rows listed for a code must name one registry airport between them (nulls aside),
    and its coordinates must lie on the globe.
    """
    listed = (airports.groupBy("id")
              .agg(F.min("airport_id").alias("airport_id"), F.max("airport_id").alias("last_id"))
              .filter(F.col("airport_id") == F.col("last_id")))
    placed = registry.filter(F.col("latitude").between(-90, 90) & F.col("longitude").between(-180, 180))
    return (listed.join(placed.select("airport_id", "latitude", "longitude"), "airport_id")
            .filter("id IS NOT NULL").select("id", "latitude", "longitude"))


def shortest_distance_routes(conns: DataFrame, locations: DataFrame, src: Any) -> DataFrame:
    """``(id, km, path)``: the route with the fewest kilometres from ``src`` to each airport.

    Only connections between two located airports are flown.  The source has 0 km; an
    unlocated one gives no rows.  Of equally long routes the smallest code list wins.
    """
    locations = materialize(locations)
    ends = [locations.select(F.col("id").alias(end), F.col("latitude").alias(f"{end}_lat"),
                             F.col("longitude").alias(f"{end}_lon")) for end in ("src", "dst")]
    km = great_circle_km(*[F.col(name) for name in ("src_lat", "src_lon", "dst_lat", "dst_lon")])
    adj = materialize_keyed(
        conns.join(ends[0], "src").join(ends[1], "dst")
        .select(F.col("src").alias("id"), F.col("dst").alias("next"), km.alias("length")), ["id"])
    start = locations.filter(F.col("id") == typed_lit(locations, "id", src)).select(
        "id", F.lit(0.0).alias("km"), F.array("id").alias("path"))
    return lower_until_stable(adj, start, "km", {
        "km": F.col("km") + F.col("length"), "path": F.concat("path", F.array("next"))})
