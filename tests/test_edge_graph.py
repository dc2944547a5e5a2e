"""Operators on the hand-made network: ties, loops, duplicates, nulls, unlisted codes."""

from __future__ import annotations

import pytest

from routefabric.operators import catalog, graph
from tests import edge_graph


@pytest.fixture(scope="module")
def net(spark):
    airports = edge_graph.airports(spark)
    routes = edge_graph.routes(spark)
    fg = graph.flight_graph(airports, routes)
    conns = graph.connections(routes)
    return airports, routes, fg, conns


def joined(path):
    return ">".join(path)


def test_catalog(spark, net):
    airports = net[0]
    assert airports.transform(lambda d: catalog.airports_in_country(d, "United States")).count() == 5
    assert catalog.airports_in_country(airports, "united states").count() == 0
    names = catalog.airport_names_in_country(airports, "United States").collect()
    assert len(names) == 5
    airlines = edge_graph.airlines(spark)
    active = {r.airline for r in catalog.active_airlines(airlines).collect()}
    assert active == {"AS", "UA"}
    assert catalog.airport_counts(airports).count() == 4
    assert catalog.airport_counts(airports, include_null=True).count() == 5
    top = catalog.top_countries(airports, k=2).collect()
    assert [(r.rank, r.country, r.airport_count) for r in top] == [
        (1, "United States", 5), (2, "Canada", 2)]
    assert catalog.top_countries(airports, k=0).count() == 0
    with pytest.raises(ValueError):
        catalog.top_countries(airports, k=-1)
    one = catalog.top_country(airports).collect()
    assert [(r.country, r.airport_count) for r in one] == [("United States", 5)]
    with pytest.raises(TypeError):
        catalog.airports_in_country(airports, 25)


def test_graph_models(net):
    airports, routes, fg, conns = net
    assert fg.legs.count() == 17
    assert conns.count() == 15
    served = {r.id for r in graph.served_airports(conns).collect()}
    assert len(served) == 10 and "ZZZ" in served and "NAN" not in served and "XXX" not in served
    size = graph.network_size(conns).collect()
    assert [(r.airport_count, r.connection_count) for r in size] == [(10, 15)]
