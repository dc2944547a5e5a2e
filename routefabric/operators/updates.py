"""The airport change feed: winning changes and the merged registry.

A change wins for its airport when it has the latest ``changed_at``, ties
going to the larger ``update_id``; arrival order and repeated rows do not
matter.  ``max`` over a struct led by ``(changed_at, update_id)`` picks the
winner in one aggregate with a map-side partial step, so an airport that
changes very often is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# The registry columns a change sets (nulls included), in registry order.
EDITED_COLUMNS = ("name", "country", "latitude", "longitude", "altitude_ft", "tz_name")


def winning_changes(updates: DataFrame) -> DataFrame:
    """``(airport_id, is_delete, <edited columns>, changed_at, update_id)``."""
    latest = updates.groupBy("airport_id").agg(
        F.max(
            F.struct(
                "changed_at",
                "update_id",
                (F.lower(F.col("op")) == F.lit("delete")).alias("is_delete"),
                *EDITED_COLUMNS,
            )
        ).alias("w")
    )
    return latest.select("airport_id", "w.*")


def apply_changes(registry: DataFrame, winners: DataFrame) -> DataFrame:
    """Registry rows after the winning changes: deletes drop, upserts overwrite.

    Upserts take the six edited columns from the change and every other
    column from the registry row (null for an airport new to the registry).
    Airports without a change keep their row unchanged.
    """
    reg_cols = registry.columns
    r = registry.alias("r")
    w = winners.alias("w")
    joined = r.join(w, F.col("r.airport_id") == F.col("w.airport_id"), "full_outer")
    changed = F.col("w.airport_id").isNotNull()
    out = []
    for c in reg_cols:
        if c == "airport_id":
            out.append(F.coalesce(F.col("w.airport_id"), F.col("r.airport_id")).alias(c))
        elif c in EDITED_COLUMNS:
            out.append(F.when(changed, F.col(f"w.{c}")).otherwise(F.col(f"r.{c}")).alias(c))
        else:
            out.append(F.col(f"r.{c}").alias(c))
    keep = ~F.coalesce(F.col("w.is_delete"), F.lit(False))
    return joined.filter(keep).select(*out)


def merge_airport_updates(registry: DataFrame, updates: DataFrame) -> DataFrame:
    """The current registry: ``registry`` with the change feed applied."""
    return apply_changes(registry, winning_changes(updates))


def airport_changes_per_airport(updates: DataFrame) -> DataFrame:
    """``(airport_id, changes, deletes, last_changed_at)``; repeated update rows once."""
    per_update = updates.groupBy("airport_id", "update_id").agg(
        F.max((F.lower(F.col("op")) == F.lit("delete")).cast("int")).alias("is_delete"),
        F.max("changed_at").alias("changed_at"),
    )
    return per_update.groupBy("airport_id").agg(
        F.count(F.lit(1)).alias("changes"),
        F.sum("is_delete").cast("bigint").alias("deletes"),
        F.max("changed_at").alias("last_changed_at"),
    )
