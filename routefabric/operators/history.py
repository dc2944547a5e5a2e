"""Airports as they were at a moment in the past.

Each change of an airport holds from its time until the next one, and the registry's row
before the first.  Filings meet these periods in a join on the airport.  The filings of a
busy airport are dealt into parts, and only its periods are copied for each part.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# An airport with more filings than this is split into parts of about as many.
PART_FILINGS = 200_000


def airport_periods(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """``(airport_id, name, country, since, until)``: null means from the start, or until now.

    Of changes made at one time the one with the largest ``update_id`` holds; the others,
    and copies, get periods without length.  A deleted airport has no name or country.
    """
    kept = F.lower("op") != "delete"
    changes = updates.select(
        "airport_id", F.when(kept, F.col("name")).alias("name"),
        F.when(kept, F.col("country")).alias("country"), F.col("changed_at").alias("since"), "update_id")
    first = registry.select(
        "airport_id", "name", "country", F.lit(None).cast("timestamp").alias("since"),
        F.lit(None).cast("bigint").alias("update_id"))
    in_order = Window.partitionBy("airport_id").orderBy("since", "update_id")
    return first.unionByName(changes).withColumn("until", F.lead("since").over(in_order)).drop("update_id")


def filings_as_filed(filings: DataFrame, registry: DataFrame, updates: DataFrame) -> DataFrame:
    """Each filing once, with the name and country its two airports had when it was filed.

    Copies of a filing meet where it is joined to its first airport, so they need no
    shuffle of their own.
    """
    filed = filings.select("filing_id", "filed_at", "src_airport_id", "dst_airport_id")
    periods = airport_periods(registry, updates)
    for side in ("src", "dst"):
        airport = f"{side}_airport_id"
        busy = F.broadcast(
            filings.filter(F.col(airport).isNotNull()).groupBy(airport).agg(F.count("*").alias("n"))
            .filter(F.col("n") > PART_FILINGS)
            .select(airport, F.ceil(F.col("n") / PART_FILINGS).alias("parts")))
        # Filings without an airport find no period, so any part will do for them.
        parts = F.when(F.col(airport).isNull(), 1 << 20).otherwise(F.coalesce("parts", F.lit(1)))
        dealt = filed.join(busy, airport, "left").withColumn(
            "part", F.pmod(F.xxhash64("filing_id"), parts)).drop("parts")
        if side == "src":
            dealt = dealt.repartition(airport, "part").distinct()
        held = (
            periods.withColumnRenamed("airport_id", airport).join(busy, airport, "left")
            .withColumn("part", F.explode(F.sequence(F.lit(0), F.coalesce("parts", F.lit(1)) - 1)))
            .select(airport, "part", "since", "until",
                    F.col("name").alias(f"{side}_name"), F.col("country").alias(f"{side}_country")))
        f, h = dealt.alias("f"), held.alias("h")
        filed = f.join(
            h,
            (F.col(f"f.{airport}") == F.col(f"h.{airport}")) & (F.col("f.part") == F.col("h.part"))
            & (F.col("since").isNull() | (F.col("since") <= F.col("filed_at")))
            & (F.col("until").isNull() | (F.col("filed_at") < F.col("until"))),
            "left").select("f.*", f"{side}_name", f"{side}_country").drop("part")
    return filed.select("filing_id", "filed_at", "src_airport_id", "src_name", "src_country",
                        "dst_airport_id", "dst_name", "dst_country")
