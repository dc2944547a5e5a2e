"""Per-airline jobs over the route file and the airline registry."""

from __future__ import annotations

from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession

from routefabric.operators import airlines
from routefabric.sources import load_table


def airline_route_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route rows and distinct filings per airline code."""
    return airlines.airline_route_counts(load_table(spark, folder, "route_filings"))


AIRLINE_ROUTE_COUNTS_SQL = """
SELECT airline, count(*) AS route_rows, count(DISTINCT filing_id) AS filings
FROM route_filings GROUP BY airline
"""


def airline_network_size_job(spark: SparkSession, folder: str) -> DataFrame:
    """Airports and connections of each airline's own graph."""
    return airlines.airline_network_size(load_table(spark, folder, "route_filings"))


AIRLINE_NETWORK_SIZE_SQL = """
WITH ac AS (SELECT DISTINCT airline, src, dst FROM route_filings
            WHERE airline IS NOT NULL AND src IS NOT NULL AND dst IS NOT NULL AND src <> dst),
ends AS (SELECT airline, src AS id FROM ac UNION SELECT airline, dst FROM ac)
SELECT c.airline, e.airport_count, c.connection_count
FROM (SELECT airline, count(*) AS connection_count FROM ac GROUP BY airline) c
JOIN (SELECT airline, count(*) AS airport_count FROM ends GROUP BY airline) e USING (airline)
"""


def airline_codeshare_share_job(spark: SparkSession, folder: str) -> DataFrame:
    """Share of each airline's filings that are codeshares."""
    return airlines.airline_codeshare_share(load_table(spark, folder, "route_filings"))


AIRLINE_CODESHARE_SHARE_SQL = """
SELECT airline, count(DISTINCT filing_id) AS filings,
       count(DISTINCT CASE WHEN codeshare = 'Y' THEN filing_id END) AS codeshare_filings,
       count(DISTINCT CASE WHEN codeshare = 'Y' THEN filing_id END)::DOUBLE
         / count(DISTINCT filing_id) AS codeshare_share
FROM route_filings WHERE airline IS NOT NULL GROUP BY airline
"""


def active_airline_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Filings flown by airlines the registry flags as active."""
    return airlines.active_airline_routes(
        load_table(spark, folder, "route_filings"), load_table(spark, folder, "airline_registry")
    )


ACTIVE_AIRLINE_ROUTES_SQL = """
SELECT DISTINCT filing_id, airline, src, dst FROM route_filings
WHERE airline_id IN (SELECT airline_id FROM airline_registry WHERE active = 'Y')
"""


def equipment_usage_job(spark: SparkSession, folder: str) -> DataFrame:
    """Filings and airlines per aircraft type code."""
    return airlines.equipment_usage(load_table(spark, folder, "route_filings"))


EQUIPMENT_USAGE_SQL = """
WITH f AS (SELECT DISTINCT filing_id, airline, equipment FROM route_filings
           WHERE equipment IS NOT NULL),
codes AS (SELECT DISTINCT filing_id, airline, unnest(regexp_split_to_array(equipment, ' +')) AS code
          FROM f)
SELECT code AS aircraft_type, count(DISTINCT filing_id) AS filings,
       count(DISTINCT airline) AS airlines
FROM codes WHERE code <> '' GROUP BY code
"""


def route_filing_changes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Per connection, its first and last filing and the airlines that joined or left since 2026."""
    return airlines.route_filing_changes(
        load_table(spark, folder, "route_filings"), datetime(2026, 1, 1, tzinfo=UTC))


ROUTE_FILING_CHANGES_SQL = """
WITH spans AS (
  SELECT src, dst, airline, min(filed_at) AS first, max(filed_at) AS last FROM route_filings
  WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst GROUP BY ALL
)
SELECT src, dst, min(first) AS first_filed_at, max(last) AS last_filed_at,
       coalesce(list(airline ORDER BY airline) FILTER (
         airline IS NOT NULL AND epoch(first) >= 1767225600), []) AS joined_airlines,
       coalesce(list(airline ORDER BY airline) FILTER (
         airline IS NOT NULL AND epoch(last) < 1767225600), []) AS left_airlines
FROM spans GROUP BY src, dst
"""
