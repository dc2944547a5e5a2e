"""Ingest validation and cross-table consistency checks.

Each ingest splits its input into clean rows and quarantined rows with a
``reason``; nothing else is dropped or rewritten, so clean plus quarantined
rows always equal the input.  The split is a pair of filters over the same
scan; the writes live in ``routefabric.plans``.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routefabric.operators.graph import code_countries


@dataclass(frozen=True)
class Split:
    """Rows that passed validation and rows set aside with a ``reason``."""

    clean: DataFrame
    quarantine: DataFrame


def _split(df: DataFrame, reason: Column) -> Split:
    tagged = df.withColumn("reason", reason)
    clean = tagged.filter(F.col("reason").isNull()).drop("reason")
    quarantine = tagged.filter(F.col("reason").isNotNull())
    return Split(clean, quarantine)


def airport_registry_split(registry: DataFrame) -> Split:
    """Quarantine rows with a null or impossible coordinate."""
    lat, lon = F.col("latitude"), F.col("longitude")
    reason = (
        F.when(lat.isNull(), F.lit("latitude is null"))
        .when(lon.isNull(), F.lit("longitude is null"))
        .when((lat < -90) | (lat > 90), F.lit("latitude outside [-90, 90]"))
        .when((lon < -180) | (lon > 180), F.lit("longitude outside [-180, 180]"))
    )
    return _split(registry, reason)


def airline_registry_split(airlines: DataFrame) -> Split:
    """Quarantine rows whose active flag is not exactly ``Y`` or ``N``."""
    active = F.col("active")
    reason = (
        F.when(active.isNull(), F.lit("active flag is null"))
        .when(~active.isin("Y", "N"), F.lit("active flag is not exactly Y or N"))
    )
    return _split(airlines, reason)


def route_airports_split(airports: DataFrame) -> Split:
    """Keep codes listed exactly once; quarantine every row of a repeated code.

    The listing count per code is an aggregate (partially combined before the
    shuffle); the repeated codes are then semi-joined back to the rows.
    """
    listings = airports.groupBy("id").agg(F.count(F.lit(1)).alias("listings"))
    repeated = listings.filter(F.col("listings") > 1).select("id")
    clean = airports.join(repeated, "id", "left_anti").select(*airports.columns)
    quarantine = (
        airports.join(repeated, "id", "left_semi")
        .select(*airports.columns)
        .withColumn("reason", F.lit("airport code listed more than once"))
    )
    return Split(clean, quarantine)


def route_filings_checked(routes: DataFrame) -> Split:
    """Quarantine rows with a null endpoint or negative stops; re-sent copies stay."""
    reason = (
        F.when(F.col("src").isNull(), F.lit("source code is null"))
        .when(F.col("dst").isNull(), F.lit("destination code is null"))
        .when(F.col("stops") < 0, F.lit("stops is negative"))
    )
    return _split(routes, reason)


def route_filings_split(routes: DataFrame) -> Split:
    """``route_filings_checked`` with each filing once."""
    split = route_filings_checked(routes)
    # Re-sent copies are identical rows, so a whole-row distinct keeps each filing
    # once through a hash aggregate (keyed deduplication would sort every row).
    return Split(split.clean.distinct(), split.quarantine.distinct())


def duplicate_airport_codes(airports: DataFrame) -> DataFrame:
    """``(id, listings, names)`` for codes on two or more rows; names sorted, repeats kept.

    Names are counted per (code, name) first, so a code listed many times
    with few spellings builds a short array before it is expanded.
    """
    per_name = airports.groupBy("id", "name").agg(F.count(F.lit(1)).alias("n"))
    grouped = per_name.groupBy("id").agg(
        F.sum("n").alias("listings"),
        F.array_sort(F.collect_list(F.struct("name", "n"))).alias("spellings"),
    )
    return grouped.filter(F.col("listings") >= 2).select(
        "id",
        "listings",
        F.flatten(F.transform("spellings", lambda s: F.array_repeat(s["name"], s["n"].cast("int"))))
        .alias("names"),
    )


def unregistered_route_airports(airports: DataFrame, registry: DataFrame) -> DataFrame:
    """``(id, airport_id)`` of listed airports whose registry id matches no registry row."""
    return (
        airports.filter(F.col("airport_id").isNotNull())
        .select("id", "airport_id")
        .join(registry.select("airport_id"), "airport_id", "left_anti")
        .select("id", "airport_id")
        .distinct()
    )


def registry_country_mismatch(airports: DataFrame, registry: DataFrame) -> DataFrame:
    """``(id, airport_id, list_country, registry_country)`` where the two disagree.

    Equality is null-safe: both null agrees, exactly one null disagrees.
    """
    listed = airports.select("id", "airport_id", F.col("country").alias("list_country"))
    registered = registry.select("airport_id", F.col("country").alias("registry_country"))
    return (
        listed.join(registered, "airport_id")
        .filter(~F.col("list_country").eqNullSafe(F.col("registry_country")))
        .select("id", "airport_id", "list_country", "registry_country")
        .distinct()
    )


def resolve_route_endpoints(
    routes: DataFrame, airports: DataFrame, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Fill null endpoint ids from the airport list where the code identifies one id.

    ``(filing_id, src, src_airport_id, dst, dst_airport_id, carry...)``, one row per
    filing.  A code resolves when its listed rows carry exactly one distinct
    non-null ``airport_id``; existing ids are never overwritten.  Re-sent
    copies are identical rows, so a whole-row distinct keeps each filing once.  The lookup
    has one row per code and is the hashed side of both joins, so the many filings of a
    hub pass through a task without being sorted or held there.
    """
    lookup = (
        airports.filter(F.col("airport_id").isNotNull())
        .groupBy("id")
        .agg(F.min("airport_id").alias("listed_id"), F.max("airport_id").alias("last_id"))
        .filter(F.col("listed_id") == F.col("last_id"))
        .select("id", "listed_id")
    )
    filings = routes.select(
        "filing_id", "src", "src_airport_id", "dst", "dst_airport_id", *carry
    ).distinct()
    src_ids = lookup.select(F.col("id").alias("src"), F.col("listed_id").alias("src_listed"))
    dst_ids = lookup.select(F.col("id").alias("dst"), F.col("listed_id").alias("dst_listed"))
    return (
        filings.join(src_ids.hint("shuffle_hash"), "src", "left")
        .join(dst_ids.hint("shuffle_hash"), "dst", "left")
        .select(
            "filing_id",
            "src",
            F.coalesce("src_airport_id", "src_listed").alias("src_airport_id"),
            "dst",
            F.coalesce("dst_airport_id", "dst_listed").alias("dst_airport_id"),
            *carry,
        )
    )


__all__ = [
    "Split",
    "airline_registry_split",
    "airport_registry_split",
    "code_countries",
    "duplicate_airport_codes",
    "registry_country_mismatch",
    "resolve_route_endpoints",
    "route_airports_split",
    "route_filings_split",
    "unregistered_route_airports",
]
