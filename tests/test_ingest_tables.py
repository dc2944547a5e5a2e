"""Tables the load jobs write.

Ingest jobs write a clean table and a quarantine table with a reason per row;
the test-graph load writes its inputs unchanged; the flight graph's vertex
table holds each listed id once.
"""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from routefabric.operators import graph
from routefabric.plans import quality_jobs
from routefabric.sources import load_table, table_path


def written(spark, out, name):
    return (spark.read.parquet(f"{out}/{name}"),
            spark.read.parquet(f"{out}/{name}_quarantine"))


def test_registry_ingests_split_every_row(spark, odd_dir):
    for name, ingest in [
        ("airport_registry", quality_jobs.ingest_airport_registry),
        ("airline_registry", quality_jobs.ingest_airline_registry),
        ("route_airports", quality_jobs.ingest_route_airports),
    ]:
        out = tempfile.mkdtemp(prefix=f"{name}-")
        returned = ingest(spark, table_path(odd_dir, name), out)
        clean, quarantine = written(spark, out, name)
        raw = load_table(spark, odd_dir, name)
        assert returned.count() == clean.count()
        assert clean.count() + quarantine.count() == raw.count(), name
        assert quarantine.filter(F.col("reason").isNull()).count() == 0
        assert "reason" not in clean.columns


def test_route_ingest_keeps_each_filing_once(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="route_filings-")
    quality_jobs.ingest_route_filings(spark, table_path(odd_dir, "route_filings"), out)
    clean, quarantine = written(spark, out, "route_filings")
    assert clean.count() == clean.select("filing_id").distinct().count()
    clean_ids = {r.filing_id for r in clean.select("filing_id").collect()}
    bad_ids = {r.filing_id for r in quarantine.select("filing_id").collect()}
    raw_ids = {r.filing_id for r in load_table(spark, odd_dir, "route_filings")
               .select("filing_id").distinct().collect()}
    assert clean_ids | bad_ids == raw_ids and not clean_ids & bad_ids
    assert quarantine.filter(F.col("reason").isNull()).count() == 0


def test_mock_graph_tables_equal_their_inputs(spark, odd_dir):
    out = tempfile.mkdtemp(prefix="mock-")
    edges = quality_jobs.load_mock_graph(
        spark, table_path(odd_dir, "mock_nodes"), table_path(odd_dir, "mock_edges"), out)
    nodes = spark.read.parquet(f"{out}/nodes")
    assert sorted(nodes.collect()) == sorted(load_table(spark, odd_dir, "mock_nodes").collect())
    assert sorted(edges.collect()) == sorted(load_table(spark, odd_dir, "mock_edges").collect())


def test_flight_graph_vertices_are_distinct_listed_ids(spark, odd_dir):
    listed = load_table(spark, odd_dir, "route_airports")
    fg = graph.flight_graph(listed, load_table(spark, odd_dir, "route_filings"))
    ids = [r.id for r in fg.vertices.collect()]
    assert len(ids) == len(set(ids)) == listed.select("id").distinct().count()
