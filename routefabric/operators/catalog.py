"""Catalog queries: airports and airlines by country, country rankings.

Country values are compared exactly (case and surrounding spaces matter, null
matches nothing), as the registry stores them.  ``country_name_variants``
reports the spellings that split those exact counts.
"""

from __future__ import annotations

from typing import Any

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routefabric.functions import normalized_country, typed_lit


def airports_in_country(airports: DataFrame, country: Any, column: str = "country") -> DataFrame:
    """Whole airport rows whose country equals ``country`` exactly."""
    return airports.filter(F.col(column) == typed_lit(airports, column, country))


def airport_names_in_country(
    airports: DataFrame, country: Any, column: str = "country", name: str = "name"
) -> DataFrame:
    """Names of the airports in ``country``; repeated names stay."""
    return airports_in_country(airports, country, column).select(name)


def active_airlines(airlines: DataFrame, country: str = "United States") -> DataFrame:
    """Airline rows of ``country`` whose active flag is exactly ``Y``."""
    return airlines.filter(
        (F.col("country") == typed_lit(airlines, "country", country))
        & (F.col("active") == F.lit("Y"))
    )


def airport_counts(
    airports: DataFrame, include_null: bool = False, column: str = "country"
) -> DataFrame:
    """``(country, airport_count)``: rows per exact country value.

    Counts rows, not distinct airports.  Null countries are left out unless
    ``include_null``.  Partial aggregation runs before the shuffle, so a
    country holding most rows costs one combined row per map task.
    """
    rows = airports if include_null else airports.filter(F.col(column).isNotNull())
    return rows.groupBy(column).agg(F.count(F.lit(1)).alias("airport_count"))


def top_countries(
    airports: DataFrame, k: int = 5, include_null: bool = False, column: str = "country"
) -> DataFrame:
    """``(rank, country, airport_count)`` for the k countries with most airports.

    Ranked by count descending, ties by country ascending (nulls last).  The
    limit plans as a top-k (``TakeOrderedAndProject``), so only k rows per task
    reach the final ranking; the rank window then sees those k rows alone.
    """
    if k < 0:
        raise ValueError("k must not be negative")
    order = [F.col("airport_count").desc(), F.col(column).asc_nulls_last()]
    counts = airport_counts(airports, include_null, column)
    if k == 0:
        return counts.limit(0).select(F.lit(0).alias("rank"), column, "airport_count")
    top = counts.orderBy(*order).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*order)))
    return ranked.select(F.col("rank").cast("int"), column, "airport_count")


def top_country(airports: DataFrame, column: str = "country") -> DataFrame:
    """The single country with most airports, ties to the first in code point order."""
    return top_countries(airports, 1, column=column).select(column, "airport_count")


def country_name_variants(airports: DataFrame, column: str = "country") -> DataFrame:
    """Normalized countries spelled in two or more ways.

    ``(normalized, spellings, airport_count)``: spellings are the distinct raw
    values, sorted.  Counting by (normalized, raw) first keeps the per-country
    arrays as small as the number of spellings, however many rows a country has.
    """
    per_spelling = (
        airports.filter(F.col(column).isNotNull())
        .groupBy(normalized_country(F.col(column)).alias("normalized"), F.col(column).alias("raw"))
        .agg(F.count(F.lit(1)).alias("n"))
    )
    return (
        per_spelling.groupBy("normalized")
        .agg(
            F.array_sort(F.collect_list("raw")).alias("spellings"),
            F.sum("n").alias("airport_count"),
        )
        .filter(F.size("spellings") >= 2)
    )
