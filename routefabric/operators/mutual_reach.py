"""Groups of airports that can all reach one another (strongly connected components)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from routefabric.operators.frontier import adjacency, lower_until_stable, reversed_adjacency
from routefabric.operators.graph import served_airports
from routefabric.session import LevelTable, materialize_counted, materialize_keyed


def _without_dead_ends(edges: DataFrame) -> tuple[DataFrame, int]:
    """The edges left when those from a vertex without a way in, or to one without a way out, go.

    Such vertices are on no cycle.  Their edges gone, others may follow, until none does.
    """
    edges, seen = materialize_counted(edges)
    while True:
        entered = edges.select(F.col("dst").alias("src")).distinct()
        left = edges.select(F.col("src").alias("dst")).distinct()
        fewer, now = materialize_counted(
            edges.join(entered, "src", "left_semi").join(left, "dst", "left_semi").select("src", "dst"))
        if now["rows"] == seen["rows"]:
            return edges, now["rows"]
        edges, seen = fewer, now


def _smallest_before(adj: DataFrame, name: str) -> DataFrame:
    """``(id, name)``: the smallest vertex with a way to ``id`` over ``adj``, itself included."""
    adj = materialize_keyed(adj, ["id"])
    ends = adj.select(F.explode(F.array("id", "next")).alias("id")).distinct()
    return lower_until_stable(adj, ends.withColumn(name, F.col("id")), name, {name: F.col(name)})


def _with_both_ends(edges: DataFrame, marks: DataFrame, name: str) -> DataFrame:
    """Edges whose ends have the same mark, with that mark."""
    return (edges.join(marks.select(F.col("id").alias("src"), name), "src")
            .join(marks.select(F.col("id").alias("dst"), name), ["dst", name])
            .select("src", "dst", name))


def _members(edges: DataFrame) -> DataFrame:
    """``(id, group_id)`` of both ends of edges within a group."""
    return edges.select(F.explode(F.array("src", "dst")).alias("id"),
                        F.col("source").alias("group_id")).distinct()


def mutual_reach_groups(conns: DataFrame) -> DataFrame:
    """``(id, group_id, group_size)`` for every endpoint of a connection.

    Two airports share a group when each can be reached from the other; ``group_id`` is the
    group's smallest code.  Each round marks every airport with the smallest one that leads
    to it, then with the smallest one that it leads to within the same mark.  Where both
    are the same, that airport's group is found.  Members of one group always share both
    marks, so all other edges between different marks are dropped for the next round.
    """
    groups = LevelTable(conns.sparkSession)
    edges = conns.select("src", "dst")
    ids = served_airports(conns)
    groups.add(ids.limit(0).select("id", F.col("id").alias("group_id")))
    while True:
        edges, rows = _without_dead_ends(edges)
        if rows == 0:
            break
        edges = _with_both_ends(edges, _smallest_before(adjacency(edges), "source"), "source")
        edges, _ = materialize_counted(edges)
        sinks = _smallest_before(reversed_adjacency(edges), "sink")
        edges, _ = materialize_counted(_with_both_ends(edges, sinks, "sink").join(
            edges.select("src", "dst", "source"), ["src", "dst"]))
        found = F.col("source") == F.col("sink")
        groups.add(_members(edges.filter(found)))
        edges = edges.filter(~found).select("src", "dst")
    named = ids.join(groups.read(), "id", "left").select("id", F.coalesce("group_id", "id").alias("group_id"))
    sizes = named.groupBy("group_id").agg(F.count(F.lit(1)).alias("group_size"))
    return named.join(sizes, "group_id").select("id", "group_id", "group_size")
