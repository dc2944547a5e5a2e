"""Fewest changes of airline against a plain search on random graphs."""

from __future__ import annotations

import heapq
import random

import pytest

from routefabric.operators import airline_changes
from routefabric.operators.airline_changes import fewest_airline_changes
from routefabric.session import LevelTable

LEGS = "src string, dst string, airline string"


def expected(legs, source):
    """Cheapest (changes, hops) by code, from a search over pairs of code and airline."""
    best, queue = {}, [((0, 0), source, "")]
    while queue:
        cost, code, aboard = heapq.heappop(queue)
        if (code, aboard) in best:
            continue
        best[code, aboard] = cost
        for src, dst, airline in legs:
            if src == code:
                change = int(aboard not in ("", airline))
                heapq.heappush(queue, ((cost[0] + change, cost[1] + 1), dst, airline))
    return {code: min(cost for (at, _), cost in best.items() if at == code) for code, _ in best}


@pytest.mark.parametrize("seed", [1, 2])
def test_random_graphs(spark, seed):
    rng = random.Random(seed)
    codes = [f"V{i:02}" for i in range(18)]
    rows = [(rng.choice(codes), rng.choice(codes), rng.choice(["QZ", "AA", "BB", None])) for _ in range(60)]
    rows += [("V00", "V01", "QZ"), ("V01", None, "QZ")]
    legs = {row for row in rows if None not in row and row[0] != row[1]}
    found = fewest_airline_changes(spark.createDataFrame(rows + rows[:5], LEGS), "V00").collect()
    assert len(found) == len({r.id for r in found})
    assert {r.id: (r.changes, r.hops) for r in found} == expected(legs, "V00")
    for r in found:
        assert r.path[0] == "V00" and r.path[-1] == r.id and len(r.path) == len(set(r.path)) == r.hops + 1
        assert all(leg in legs for leg in zip(r.path, r.path[1:], r.airlines)) and len(r.airlines) == r.hops
        assert r.changes == sum(a != b for a, b in zip(r.airlines, r.airlines[1:]))


def test_unknown_source(spark):
    assert fewest_airline_changes(spark.createDataFrame([("A", "B", "QZ")], LEGS), "C").collect() == []


def test_legs_are_not_shuffled_again_in_every_round(spark, monkeypatch, capsys):
    def search(edges, *args, **kwargs):
        edges.join(edges.select("id").distinct(), "id").explain()
        return lower(edges, *args, **kwargs)

    lower = airline_changes.lower_until_stable
    monkeypatch.setattr(airline_changes, "lower_until_stable", search)
    before = spark.conf.get("spark.sql.autoBroadcastJoinThreshold")
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    try:
        found = fewest_airline_changes(spark.createDataFrame([("A", "B", "QZ"), ("B", "C", "AA")], LEGS), "A").collect()
    finally:
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", before)
    assert {r.id: r.changes for r in found} == {"A": 0, "B": 0, "C": 1}
    assert "Exchange" not in capsys.readouterr().out


def test_a_change_takes_no_round_of_its_own(spark, monkeypatch):
    added = []

    def add(table, df, **metrics):
        added.append(table.path)
        return write(table, df, **metrics)

    write = LevelTable.add
    monkeypatch.setattr(LevelTable, "add", add)
    legs = [("A", "B", "QZ"), ("B", "C", "AA"), ("C", "D", "QZ")]
    found = fewest_airline_changes(spark.createDataFrame(legs, LEGS), "A").collect()
    assert {r.id: (r.changes, r.hops) for r in found} == {"A": (0, 0), "B": (0, 1), "C": (1, 2), "D": (2, 3)}
    # The source, a round for each leg of the longest trip, and the round that finds nothing new.
    assert max(added.count(path) for path in added) == 5
