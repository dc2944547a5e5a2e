"""Tables that are published together: all of them or those before."""

from __future__ import annotations

import tempfile

import pytest

from routefabric.operators.network import route_network
from routefabric.operators.quality import resolve_route_endpoints
from routefabric.sources import load_table


def test_filings_are_joined_without_sorting_them(spark, small_dir, capsys):
    registry, airports, filings = [load_table(spark, small_dir, table) for table in
                                   ("airport_registry", "route_airports", "route_filings")]
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        resolve_route_endpoints(filings, airports).explain()
        route_network(filings, registry).explain()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    plans = capsys.readouterr().out
    assert plans.count("ShuffledHashJoin") == 4 and "SortMergeJoin" not in plans
