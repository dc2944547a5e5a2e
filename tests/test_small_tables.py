"""Hand-worked results on small made-up tables."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import functions as F

from routefabric.operators import airlines, catalog, frontier


def test_route_filing_changes(spark):
    filed = [("A", "B", "QZ", "2025-03-01"), ("A", "B", "QZ", "2026-02-01"),
             ("A", "B", "XY", "2025-05-01"), ("A", "B", "XY", "2025-05-01"),
             ("A", "B", "ab", "2026-01-01"), ("A", "B", None, "2026-12-01"),
             ("B", "A", None, "2025-01-05"), ("A", "A", "QZ", "2025-01-01"),
             (None, "B", "QZ", "2025-01-01")]
    routes = spark.createDataFrame(filed, "src string, dst string, airline string, at string")
    routes = routes.withColumn("filed_at", F.to_timestamp("at"))
    got = {(r.src, r.dst): (str(r.first_filed_at)[:10], str(r.last_filed_at)[:10],
                            r.joined_airlines, r.left_airlines)
           for r in airlines.route_filing_changes(
               routes, datetime(2026, 1, 1, tzinfo=UTC)).collect()}
    assert got == {("A", "B"): ("2025-03-01", "2026-12-01", ["ab"], ["XY"]),
                   ("B", "A"): ("2025-01-05", "2025-01-05", [], [])}


def test_a_fraction_matches_no_integer(spark):
    nodes = spark.createDataFrame([(1, "a", 25), (2, "b", 26)], "id bigint, name string, country int")
    assert catalog.airports_in_country(nodes, 25.9).count() == 0
    assert [r.id for r in catalog.airports_in_country(nodes, 25.0).collect()] == [1]


def test_equal_legs_are_dealt_over_many_buckets(spark):
    """10,000 parallel legs between two airports: none lost, no bucket with more than its share."""
    legs = spark.range(10_000).select(F.lit("A").alias("last"), F.lit("B").alias("next"))
    salted = frontier.salt_edges(legs, ["last"])
    sizes = [r["count"] for r in salted.edges.groupBy("salt").count().collect()]
    assert len(sizes) == 40 and max(sizes) <= 2 * frontier.HOT_DEGREE
    prefix = spark.createDataFrame([("A", 1)], "last string, n int")
    assert frontier.extend(prefix, salted).count() == 10_000
