"""Shortest routes in kilometres against Dijkstra's algorithm on random graphs."""

from __future__ import annotations

import heapq
import math
import random

import pytest

from routefabric.operators.distances import code_locations, shortest_distance_routes
from routefabric.operators.graph import connections


def km(a, b):
    """Angle between two unit vectors, by their cross and dot product."""
    def vector(lat, lon):
        lat, lon = math.radians(lat), math.radians(lon)
        return math.cos(lat) * math.cos(lon), math.cos(lat) * math.sin(lon), math.sin(lat)
    (ax, ay, az), (bx, by, bz) = vector(*a), vector(*b)
    cross = math.hypot(ay * bz - az * by, az * bx - ax * bz, ax * by - ay * bx)
    return 6371 * math.atan2(cross, ax * bx + ay * by + az * bz)


def dijkstra(edges, places, src):
    best, queue = {}, [(0.0, src)] if src in places else []
    while queue:
        far, at = heapq.heappop(queue)
        if at not in best:
            best[at] = far
            for s, d in edges:
                if s == at and d in places:
                    heapq.heappush(queue, (far + km(places[s], places[d]), d))
    return best


@pytest.mark.parametrize("seed,as_text", [(1, True), (2, False), (3, True)])
def test_equals_dijkstra(spark, seed, as_text):
    rng = random.Random(seed)
    ids = [f"V{i:02}" if as_text else i for i in range(25)]
    places = {i: (rng.uniform(-90, 90), rng.uniform(-180, 180)) for i in ids[:21]}
    places[ids[3]] = places[ids[4]] = places[ids[5]]
    edges = [(rng.choice(ids), rng.choice(ids)) for _ in range(70)]
    edges += [(ids[a], ids[b]) for a in (3, 4, 5) for b in (3, 4, 5)]
    kind = "string" if as_text else "bigint"
    conns = connections(spark.createDataFrame(edges, f"src {kind}, dst {kind}"))
    located = spark.createDataFrame([(i, *p) for i, p in places.items()],
                                    f"id {kind}, latitude double, longitude double")
    for src in (ids[0], ids[4], ids[24]):
        rows = shortest_distance_routes(conns, located, src).collect()
        expected = dijkstra(set(edges), places, src)
        assert {r.id for r in rows} == set(expected)
        for r in rows:
            assert r.km == pytest.approx(expected[r.id], abs=1e-3)
            assert (r.path[0], r.path[-1]) == (src, r.id) and len(set(r.path)) == len(r.path)
            assert all(leg in edges for leg in zip(r.path, r.path[1:]))
            assert r.km == pytest.approx(sum(km(places[a], places[b]) for a, b in zip(r.path, r.path[1:])), abs=1e-3)


def test_a_detour_is_shorter_than_no_detour(spark):
    """Along the equator, 0 to 30 degrees in three legs; the direct connection goes by a far place."""
    conns = spark.createDataFrame([("A", "B"), ("B", "C"), ("C", "D"), ("A", "N"), ("N", "D")],
                                  "src string, dst string")
    located = spark.createDataFrame(
        [("A", 0.0, 0.0), ("B", 0.0, 10.0), ("C", 0.0, 20.0), ("D", 0.0, 30.0), ("N", 80.0, 15.0)],
        "id string, latitude double, longitude double")
    rows = {r.id: r for r in shortest_distance_routes(conns, located, "A").collect()}
    assert rows["D"].path == ["A", "B", "C", "D"]
    assert rows["D"].km == pytest.approx(6371 * math.pi / 6)


def test_which_codes_have_a_place(spark):
    listed = spark.createDataFrame(
        [("ONE", 1), ("ONE", None), ("TWO", 1), ("TWO", 2), ("NIL", None), ("OFF", 3), ("OUT", 9), (None, 1)],
        "id string, airport_id bigint")
    registry = spark.createDataFrame([(1, 10.0, 20.0), (2, 0.0, 0.0), (3, 95.0, 0.0)],
                                     "airport_id bigint, latitude double, longitude double")
    assert [tuple(r) for r in code_locations(listed, registry).collect()] == [("ONE", 10.0, 20.0)]
