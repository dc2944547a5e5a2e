"""Ingest, consistency and change-feed jobs.

Ingest jobs read with the declared schema (no inference), write the clean
table and a quarantine table with a ``reason`` per row, and return the clean
table as written.  Every run writes into a fresh folder under the warehouse.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routefabric.operators import quality
from routefabric.operators import updates as updates_module
from routefabric.operators.countries import standard_spellings, with_standard_countries
from routefabric.plans.common import run_dir, write_table
from routefabric.session import materialize
from routefabric.sources import SCHEMAS, load_table, table_path
from routefabric.sources.versions import read_version, write_version


def ingest(split: quality.Split, out: str, clean_name: str) -> DataFrame:
    """Write both sides of a split and return the clean table."""
    write_table(split.quarantine, f"{out}/{clean_name}_quarantine")
    return write_table(split.clean, f"{out}/{clean_name}")


def ingest_airport_registry(
    spark: SparkSession, registry_path: str, out: str
) -> DataFrame:
    """Clean registry at ``out/airport_registry``; bad coordinates quarantined."""
    raw = spark.read.schema(SCHEMAS["airport_registry"]).parquet(registry_path)
    return ingest(quality.airport_registry_split(raw), out, "airport_registry")


def ingest_airline_registry(spark: SparkSession, airlines_path: str, out: str) -> DataFrame:
    """Clean airline table at ``out/airline_registry``; malformed active flags quarantined."""
    raw = spark.read.schema(SCHEMAS["airline_registry"]).parquet(airlines_path)
    return ingest(quality.airline_registry_split(raw), out, "airline_registry")


def ingest_route_airports(spark: SparkSession, airports_path: str, out: str) -> DataFrame:
    """Clean vertex table at ``out/route_airports``; repeated codes quarantined."""
    raw = spark.read.schema(SCHEMAS["route_airports"]).parquet(airports_path)
    return ingest(quality.route_airports_split(raw), out, "route_airports")


def ingest_route_filings(spark: SparkSession, filings_path: str, out: str) -> DataFrame:
    """Clean route table at ``out/route_filings``, each filing once; unusable rows quarantined."""
    raw = spark.read.schema(SCHEMAS["route_filings"]).parquet(filings_path)
    return ingest(quality.route_filings_split(raw), out, "route_filings")


def ingest_airport_registry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validated load of the airport registry; rows with impossible coordinates quarantined."""
    return ingest_airport_registry(
        spark, table_path(folder, "airport_registry"), run_dir(spark, "ingest_airport_registry")
    )


INGEST_AIRPORT_REGISTRY_SQL = """
SELECT * FROM airport_registry
WHERE latitude BETWEEN -90 AND 90 AND longitude BETWEEN -180 AND 180
"""


def ingest_airline_registry_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validated load of the airline registry; rows without an exact Y or N flag quarantined."""
    return ingest_airline_registry(
        spark, table_path(folder, "airline_registry"), run_dir(spark, "ingest_airline_registry")
    )


INGEST_AIRLINE_REGISTRY_SQL = "SELECT * FROM airline_registry WHERE active IN ('Y', 'N')"


def ingest_route_airports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validated load of the route airport list; every row of a repeated code quarantined."""
    return ingest_route_airports(
        spark, table_path(folder, "route_airports"), run_dir(spark, "ingest_route_airports")
    )


INGEST_ROUTE_AIRPORTS_SQL = """
SELECT * FROM route_airports
WHERE id IN (SELECT id FROM route_airports GROUP BY id HAVING count(*) = 1)
"""


def ingest_route_filings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Validated load of the route file, each filing once; unusable rows quarantined."""
    return ingest_route_filings(
        spark, table_path(folder, "route_filings"), run_dir(spark, "ingest_route_filings")
    )


INGEST_ROUTE_FILINGS_SQL = """
SELECT DISTINCT * FROM route_filings
WHERE src IS NOT NULL AND dst IS NOT NULL AND (stops IS NULL OR stops >= 0)
"""


def resolve_route_endpoints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Route filings with endpoint ids filled from the airport list; writes the table."""
    resolved = quality.resolve_route_endpoints(
        load_table(spark, folder, "route_filings"), load_table(spark, folder, "route_airports")
    )
    return write_table(resolved, f"{run_dir(spark, 'resolve_route_endpoints')}/route_endpoints")


RESOLVE_ROUTE_ENDPOINTS_SQL = """
WITH lookup AS (
  SELECT id, min(airport_id) AS listed_id FROM route_airports
  WHERE airport_id IS NOT NULL GROUP BY id HAVING count(DISTINCT airport_id) = 1
),
f AS (SELECT DISTINCT filing_id, src, src_airport_id, dst, dst_airport_id FROM route_filings)
SELECT f.filing_id, f.src, coalesce(f.src_airport_id, s.listed_id) AS src_airport_id,
       f.dst, coalesce(f.dst_airport_id, d.listed_id) AS dst_airport_id
FROM f LEFT JOIN lookup s ON s.id = f.src LEFT JOIN lookup d ON d.id = f.dst
"""


def duplicate_airport_codes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Codes listed more than once in the route airport list."""
    return quality.duplicate_airport_codes(load_table(spark, folder, "route_airports"))


DUPLICATE_AIRPORT_CODES_SQL = """
SELECT id, count(*) AS listings, list_sort(list(name)) AS names
FROM route_airports GROUP BY id HAVING count(*) >= 2
"""


def unregistered_route_airports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listed airports whose registry id points at no registry row."""
    return quality.unregistered_route_airports(
        load_table(spark, folder, "route_airports"), load_table(spark, folder, "airport_registry")
    )


UNREGISTERED_ROUTE_AIRPORTS_SQL = """
SELECT DISTINCT id, airport_id FROM route_airports
WHERE airport_id IS NOT NULL
  AND airport_id NOT IN (SELECT airport_id FROM airport_registry)
"""


def registry_country_mismatch_job(spark: SparkSession, folder: str) -> DataFrame:
    """Listed airports whose country disagrees with their registry row."""
    return quality.registry_country_mismatch(
        load_table(spark, folder, "route_airports"), load_table(spark, folder, "airport_registry")
    )


REGISTRY_COUNTRY_MISMATCH_SQL = """
SELECT DISTINCT l.id, l.airport_id, l.country AS list_country, r.country AS registry_country
FROM route_airports l JOIN airport_registry r ON r.airport_id = l.airport_id
WHERE l.country IS DISTINCT FROM r.country
"""


def load_mock_graph(spark: SparkSession, nodes_path: str, edges_path: str, out: str) -> DataFrame:
    """Write the test graph's node and edge tables unchanged; return the edges."""
    nodes = spark.read.schema(SCHEMAS["mock_nodes"]).parquet(nodes_path)
    edges = spark.read.schema(SCHEMAS["mock_edges"]).parquet(edges_path)
    write_table(nodes, f"{out}/nodes")
    return write_table(edges, f"{out}/edges")


def load_mock_graph_job(spark: SparkSession, folder: str) -> DataFrame:
    """Load the integer-id test graph with declared types and write its node and edge tables."""
    return load_mock_graph(
        spark, table_path(folder, "mock_nodes"), table_path(folder, "mock_edges"),
        run_dir(spark, "load_mock_graph"),
    )


LOAD_MOCK_GRAPH_SQL = "SELECT src, dst FROM mock_edges"


def apply_airport_updates(spark: SparkSession, registry_path: str, feed: DataFrame) -> DataFrame:
    """Merge the change ``feed`` into the registry at ``registry_path``, a table of versions.

    The merged registry is a new version; the one it was made from stays.  A
    merge that is interrupted changes nothing and can be run again, and merging
    the same feed again gives the same registry.
    """
    current = read_version(spark, registry_path, SCHEMAS["airport_registry"])
    return write_version(updates_module.merge_airport_updates(current, feed), registry_path)


def merge_airport_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the airport change feed to a registry table (upserts and deletes, latest wins)."""
    registry_path = f"{run_dir(spark, 'merge_airport_updates')}/airport_registry"
    write_version(load_table(spark, folder, "airport_registry"), registry_path)
    return apply_airport_updates(spark, registry_path, load_table(spark, folder, "airport_updates"))


MERGE_AIRPORT_UPDATES_SQL = """
WITH u AS (SELECT DISTINCT * FROM airport_updates),
w AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY airport_id
                                 ORDER BY changed_at DESC, update_id DESC) AS rn
    FROM u) WHERE rn = 1
)
SELECT r.* FROM airport_registry r WHERE r.airport_id NOT IN (SELECT airport_id FROM w)
UNION ALL
SELECT w.airport_id, w.name, r.city, w.country, r.iata, r.icao, w.latitude, w.longitude,
       w.altitude_ft, r.utc_offset, r.dst_rule, w.tz_name, r.kind, r.data_source
FROM w LEFT JOIN airport_registry r ON r.airport_id = w.airport_id
WHERE lower(w.op) <> 'delete'
"""


def airport_changes_per_airport_job(spark: SparkSession, folder: str) -> DataFrame:
    """Edit counts, deletes and last change time per airport of the feed."""
    return updates_module.airport_changes_per_airport(load_table(spark, folder, "airport_updates"))


AIRPORT_CHANGES_PER_AIRPORT_SQL = """
WITH u AS (SELECT DISTINCT update_id, airport_id, op, changed_at FROM airport_updates)
SELECT airport_id, count(*) AS changes,
       count(*) FILTER (WHERE lower(op) = 'delete') AS deletes,
       max(changed_at) AS last_changed_at
FROM u GROUP BY airport_id
"""


def standardize_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Give each country one spelling in the airport and airline lists; return the airport registry."""
    names = ("airport_registry", "route_airports", "airline_registry")
    tables = {name: load_table(spark, folder, name) for name in names}
    spellings = materialize(standard_spellings(list(tables.values())))
    out = run_dir(spark, "standardize_countries")
    mended = {name: write_table(with_standard_countries(table, spellings), f"{out}/{name}")
              for name, table in tables.items()}
    return mended["airport_registry"]


STANDARDIZE_COUNTRIES_SQL = """
WITH named AS (SELECT country FROM airport_registry UNION ALL SELECT country FROM route_airports
               UNION ALL SELECT country FROM airline_registry),
used AS (SELECT trim(country, ' ') AS spelling, count(*) AS n FROM named
         WHERE country IS NOT NULL GROUP BY 1),
standard AS (SELECT lower(spelling) AS key, first(spelling ORDER BY n DESC, spelling) AS spelling
             FROM used GROUP BY 1)
SELECT r.* REPLACE (s.spelling AS country)
FROM airport_registry r LEFT JOIN standard s ON s.key = lower(trim(r.country, ' '))
"""
