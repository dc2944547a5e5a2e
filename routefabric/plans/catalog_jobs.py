"""Catalog jobs over the registries and the test graph's nodes.

Each ``*_SQL`` constant states the same result in plain SQL over the tables
registered under their own names; the tests compare the job with it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefabric.operators import catalog
from routefabric.sources import load_table, query_tables, read_route_endpoints

ESTMARK = "Estmark"
VALDORIA = "Valdoria"
TOP_K = 5
MOCK_COUNTRY = 25


def read_route_endpoints_job(spark: SparkSession, folder: str) -> DataFrame:
    """Source and destination codes of the raw route file, by column position."""
    return read_route_endpoints(load_table(spark, folder, "route_filings"))


READ_ROUTE_ENDPOINTS_SQL = "SELECT src, dst FROM route_filings"


AIRPORTS_PER_COUNTRY_QUERY = """
SELECT r.country, count(*) AS airports, count(DISTINCT l.id) AS listed_codes
FROM airport_registry r LEFT JOIN route_airports l ON l.airport_id = r.airport_id
WHERE r.country IS NOT NULL
GROUP BY r.country
"""


def query_tables_job(spark: SparkSession, folder: str) -> DataFrame:
    """Caller SQL over the named tables: airports and listed codes per registry country."""
    tables = {
        name: load_table(spark, folder, name)
        for name in ("airport_registry", "airline_registry", "route_airports", "route_filings")
    }
    return query_tables(spark, AIRPORTS_PER_COUNTRY_QUERY, **tables)


QUERY_TABLES_SQL = AIRPORTS_PER_COUNTRY_QUERY


def airports_in_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Whole registry rows of the airports in Estmark."""
    return catalog.airports_in_country(load_table(spark, folder, "airport_registry"), ESTMARK)


AIRPORTS_IN_COUNTRY_SQL = f"SELECT * FROM airport_registry WHERE country = '{ESTMARK}'"


def airport_names_in_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the registry airports in Valdoria."""
    return catalog.airport_names_in_country(
        load_table(spark, folder, "airport_registry"), VALDORIA
    )


AIRPORT_NAMES_IN_COUNTRY_SQL = f"SELECT name FROM airport_registry WHERE country = '{VALDORIA}'"


def active_airlines_job(spark: SparkSession, folder: str) -> DataFrame:
    """Airlines of Valdoria whose active flag is exactly Y."""
    return catalog.active_airlines(load_table(spark, folder, "airline_registry"), VALDORIA)


ACTIVE_AIRLINES_SQL = (
    f"SELECT * FROM airline_registry WHERE country = '{VALDORIA}' AND active = 'Y'"
)


def airport_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Registry airports per exact country value."""
    return catalog.airport_counts(load_table(spark, folder, "airport_registry"))


AIRPORT_COUNTS_SQL = """
SELECT country, count(*) AS airport_count FROM airport_registry
WHERE country IS NOT NULL GROUP BY country
"""


def top_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five countries with most registry airports, ranked."""
    return catalog.top_countries(load_table(spark, folder, "airport_registry"), TOP_K)


TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY airport_count DESC, country) AS INTEGER) AS rank,
       country, airport_count
FROM ({AIRPORT_COUNTS_SQL}) c
ORDER BY airport_count DESC, country LIMIT {TOP_K}
"""


def top_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """The single country with most registry airports."""
    return catalog.top_country(load_table(spark, folder, "airport_registry"))


TOP_COUNTRY_SQL = f"""
SELECT country, airport_count FROM ({AIRPORT_COUNTS_SQL}) c
ORDER BY airport_count DESC, country LIMIT 1
"""


def country_name_variants_job(spark: SparkSession, folder: str) -> DataFrame:
    """Countries spelled in several ways (case or surrounding spaces)."""
    return catalog.country_name_variants(load_table(spark, folder, "airport_registry"))


COUNTRY_NAME_VARIANTS_SQL = """
SELECT lower(trim(country, ' ')) AS normalized,
       list_sort(list(DISTINCT country)) AS spellings,
       count(*) AS airport_count
FROM airport_registry WHERE country IS NOT NULL
GROUP BY 1 HAVING count(DISTINCT country) >= 2
"""


def mock_nodes_in_country_job(spark: SparkSession, folder: str) -> DataFrame:
    """Names of the test-graph nodes of integer country 25."""
    return catalog.airport_names_in_country(load_table(spark, folder, "mock_nodes"), MOCK_COUNTRY)


MOCK_NODES_IN_COUNTRY_SQL = f"SELECT name FROM mock_nodes WHERE country = {MOCK_COUNTRY}"


def mock_top_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    """The five integer countries with most test-graph nodes."""
    ranked = catalog.top_countries(load_table(spark, folder, "mock_nodes"), TOP_K)
    return ranked.select("rank", "country", F.col("airport_count").alias("node_count"))


MOCK_TOP_COUNTRIES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY node_count DESC, country) AS INTEGER) AS rank,
       country, node_count
FROM (SELECT country, count(*) AS node_count FROM mock_nodes GROUP BY country) c
ORDER BY node_count DESC, country LIMIT {TOP_K}
"""
