"""Mutual reach and paths through airports against plain enumeration on random graphs."""

from __future__ import annotations

import random
from collections import Counter

import pytest

from routefabric.operators import frontier
from routefabric.operators.betweenness import hub_betweenness
from routefabric.operators.graph import connections
from routefabric.operators.mutual_reach import mutual_reach_groups


def distances(edges, start):
    found, level = {start: 0}, [start]
    while level:
        level = sorted({d for s, d in edges if s in level} - set(found))
        found |= dict.fromkeys(level, max(found.values()) + 1)
    return found


def fewest_leg_paths(edges, src, dst):
    """All of them, listed."""
    paths, seen = [(src,)], {src}
    while paths:
        done = [p for p in paths if p[-1] == dst]
        if done:
            return done
        paths = [(*p, d) for p in paths for s, d in edges if s == p[-1] and d not in seen]
        seen |= {p[-1] for p in paths}
    return []


def random_graph(spark, seed, vertices, legs, as_text=True):
    rng = random.Random(seed)
    ids = [f"V{i:02}" if as_text else i for i in range(vertices)]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(legs)]
    kind = "string" if as_text else "bigint"
    conns = connections(spark.createDataFrame(edges + edges[:3], f"src {kind}, dst {kind}"))
    return ids, {(s, d) for s, d in edges if s != d}, conns


def expected_groups(edges):
    ids = {v for e in edges for v in e}
    reach = {v: set(distances(edges, v)) for v in ids}
    groups = {v: [w for w in reach[v] if v in reach[w]] for v in ids}
    return {(v, min(group), len(group)) for v, group in groups.items()}


@pytest.mark.parametrize("seed,vertices,legs,as_text", [(1, 30, 36, True), (2, 40, 60, False)])
def test_groups_of_random_graphs(spark, seed, vertices, legs, as_text):
    _, edges, conns = random_graph(spark, seed, vertices, legs, as_text)
    got = [tuple(r) for r in mutual_reach_groups(conns).collect()]
    assert len(got) == len(set(got)) and set(got) == expected_groups(edges)
    turned = conns.selectExpr("dst AS src", "src AS dst")
    assert {tuple(r) for r in mutual_reach_groups(turned).collect()} == set(got)


def test_groups_behind_one_another(spark):
    """Cycles joined by one-way legs, in falling and rising order of codes, and a chain."""
    edges = [("C", "D"), ("D", "C"), ("D", "A"), ("A", "B"), ("B", "A"), ("B", "X"), ("X", "E"),
             ("E", "F"), ("F", "G"), ("G", "E"), ("M", "N"), ("N", "O")]
    conns = spark.createDataFrame(edges, "src string, dst string")
    assert {tuple(r) for r in mutual_reach_groups(conns).collect()} == expected_groups(edges)
    assert mutual_reach_groups(conns.limit(0)).collect() == []


@pytest.mark.parametrize("seed,legs,hot_degree", [(3, 60, 256), (4, 110, 3), (5, 30, 256)])
def test_paths_through_airports(spark, monkeypatch, seed, legs, hot_degree):
    """The second case deals the edges of every vertex with three or more of them."""
    monkeypatch.setattr(frontier, "HOT_DEGREE", hot_degree)
    ids, edges, conns = random_graph(spark, seed, 22, legs)
    hubs = ids[:7]
    expected = Counter(v for a in hubs for b in hubs if a != b
                       for path in fewest_leg_paths(edges, a, b) for v in path[1:-1])
    got = hub_betweenness(conns, spark.createDataFrame([(h,) for h in hubs], "id string")).collect()
    assert len(got) == len(expected) and {r.id: r.paths for r in got} == dict(expected)


def test_no_paths_between_hubs(spark):
    conns = spark.createDataFrame([("A", "B"), ("B", "C")], "src string, dst string")
    for hubs in ([], ["A"], ["A", "B"], ["C", "A"][:1]):
        frame = spark.createDataFrame([(h,) for h in hubs], "id string")
        assert hub_betweenness(conns, frame).collect() == []
