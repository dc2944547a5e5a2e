"""Helpers shared by the named jobs."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from routefabric.operators.graph import FlightGraph, connections, flight_graph
from routefabric.session import new_run_dir
from routefabric.sources import load_table


def write_table(df: DataFrame, path: str) -> DataFrame:
    """Write ``df`` as Parquet at ``path`` (replacing it) and return the written table."""
    df.write.mode("overwrite").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def run_dir(spark: SparkSession, job: str) -> str:
    return new_run_dir(spark, job)


def connection_graph(spark: SparkSession, folder: str) -> DataFrame:
    """The connection graph of the route file in ``folder``."""
    return connections(load_table(spark, folder, "route_filings"))


def route_flight_graph(spark: SparkSession, folder: str) -> FlightGraph:
    """The flight graph: route-list airports and the legs between them."""
    return flight_graph(
        load_table(spark, folder, "route_airports"),
        load_table(spark, folder, "route_filings"),
        leg_columns=("filing_id", "airline", "src", "dst"),
    )


def mock_graph(spark: SparkSession, folder: str) -> FlightGraph:
    """The integer-id test graph: nodes and the edges between two known nodes."""
    return flight_graph(
        load_table(spark, folder, "mock_nodes"),
        load_table(spark, folder, "mock_edges"),
        leg_columns=("src", "dst"),
    )


def mock_connections(spark: SparkSession, folder: str) -> DataFrame:
    """The simple form of the test graph: distinct edges without self-loops."""
    return connections(load_table(spark, folder, "mock_edges"))
