"""One spelling for each country across several tables.

Two values name the same country when they differ only by case or surrounding spaces.
The spelling that most rows use becomes the standard, ties going to the smallest.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefabric.functions import normalized_country
from routefabric.operators.frontier import union_all


def standard_spellings(tables: Sequence[DataFrame]) -> DataFrame:
    """``(country_key, spelling)`` for every country named in the column ``country`` of a table."""
    named = union_all([table.select("country") for table in tables]).filter("country IS NOT NULL")
    used = named.groupBy(F.trim("country").alias("spelling")).agg(F.count(F.lit(1)).alias("rows"))
    best = F.min(F.struct((-F.col("rows")).alias("order"), "spelling")).alias("best")
    return used.groupBy(normalized_country(F.col("spelling")).alias("country_key")).agg(best).select(
        "country_key", "best.spelling")


def with_standard_countries(table: DataFrame, spellings: DataFrame) -> DataFrame:
    """``table`` with every non-null ``country`` in its standard spelling; nothing else changes."""
    columns = [F.col("spelling").alias(c) if c == "country" else F.col(f"t.{c}") for c in table.columns]
    return table.alias("t").join(
        spellings, normalized_country(F.col("t.country")) == F.col("country_key"), "left").select(*columns)
