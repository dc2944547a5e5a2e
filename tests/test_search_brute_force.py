"""Route searches on random small graphs against plain enumeration in Python.

The graphs are generated here with a fixed seed: few vertices, parallel
edges, self-loops, and one hub that holds many edges, with string ids and
with integer ids.
"""

from __future__ import annotations

import random
from collections import Counter, deque

import pytest

from routefabric.operators import frontier, graph


def random_edges(seed: int, n: int, m: int, as_text: bool):
    rng = random.Random(seed)
    ids = [f"V{i:02d}" if as_text else i for i in range(1, n + 1)]
    hub = ids[0]
    edges = []
    for _ in range(m):
        if rng.random() < 0.3:
            s, d = hub, rng.choice(ids)
        else:
            s, d = rng.choice(ids), rng.choice(ids)
        edges.append((s, d))
    edges += edges[: m // 10]
    return ids, edges


def simple_edges(edges):
    return sorted({(s, d) for s, d in edges if s != d})


def walks(edges, src, dst, k):
    """Counter of vertex sequences of k-edge walks, counting parallel edges."""
    mult = Counter(edges)
    out = {}
    level = {(src,): 1}
    for _ in range(k):
        nxt = {}
        for path, n in level.items():
            for (s, d), c in mult.items():
                if s == path[-1]:
                    nxt[path + (d,)] = nxt.get(path + (d,), 0) + n * c
        level = nxt
    for path, n in level.items():
        if path[-1] == dst and src != dst:
            out[path] = n
    return out


def bfs(conns, src):
    adj = {}
    for s, d in conns:
        adj.setdefault(s, []).append(d)
    dist = {src: 0}
    queue = deque([src])
    while queue:
        u = queue.popleft()
        for v in adj.get(u, []):
            if v not in dist:
                dist[v] = dist[u] + 1
                queue.append(v)
    return dist


def all_simple(conns, src, dst, limit):
    adj = {}
    for s, d in conns:
        adj.setdefault(s, []).append(d)
    found = []

    def go(path):
        if len(path) - 1 >= limit:
            return
        for v in adj.get(path[-1], []):
            if v in path:
                continue
            if v == dst:
                found.append(tuple(path + [v]))
            else:
                go(path + [v])

    if src != dst:
        go([src])
    return sorted(found)


def smallest_shortest(conns, src, dst):
    """Smallest id list among fewest-edge paths, by enumerating all of that length."""
    dist = bfs(conns, src)
    if dst not in dist:
        return None
    candidates = [p for p in all_simple(conns, src, dst, dist[dst])] if src != dst else [(src,)]
    return min(c for c in candidates if len(c) - 1 == dist[dst])


def shortest_walk_rows(edges, src, dst, limit=10):
    conns = simple_edges(edges)
    dist = bfs(conns, src)
    if dst not in dist or dist[dst] > limit:
        return Counter()
    if src == dst:
        return Counter({(src,): 1})
    return Counter({p: n for p, n in walks(edges, src, dst, dist[dst]).items()})


@pytest.fixture(scope="module", params=[(7, True, 256), (11, False, 256), (23, True, 3)])
def case(request, spark):
    seed, as_text, hot_degree = request.param
    # The last case splits every vertex with three or more edges into buckets.
    default_degree = frontier.HOT_DEGREE
    frontier.HOT_DEGREE = hot_degree
    ids, edges = random_edges(seed, n=9, m=40, as_text=as_text)
    kind = "string" if as_text else "bigint"
    nodes = spark.createDataFrame([(i,) for i in ids], f"id {kind}")
    legs = spark.createDataFrame(edges, f"src {kind}, dst {kind}")
    fg = graph.flight_graph(nodes, legs)
    conns = graph.connections(legs)
    yield ids, edges, fg, conns
    frontier.HOT_DEGREE = default_degree


def pairs(ids):
    rng = random.Random(5)
    return [(rng.choice(ids), rng.choice(ids)) for _ in range(3)] + [(ids[0], ids[0])]


def test_only_legs_on_some_walk_are_joined(case, spark):
    """What a path join reads at each position are the legs that walks have there, and no others."""
    ids, edges, fg, _ = case
    for steps in (1, 2, 4):
        for src, dst in pairs(ids)[:2]:
            kind = "string" if isinstance(src, str) else "bigint"
            ends = [spark.createDataFrame([(v,)], f"id {kind}") for v in (src, dst)]
            legs = frontier._legs_by_position(fg.legs, *ends, steps, [])
            found = walks(edges, src, dst, steps) if src != dst else {}
            for i, leg in enumerate(legs):
                if src != dst:
                    assert {(r.src, r.dst) for r in leg.collect()} == {path[i:i + 2] for path in found}
