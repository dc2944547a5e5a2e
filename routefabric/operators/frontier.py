"""Level-by-level graph expansion on DataFrames.

Every search here is breadth-first: the driver holds only the level counter
and two numbers per level (rows written, targets hit), while frontiers,
visited sets and paths stay distributed.  Each level is one equi-join of the
frontier with the adjacency on the frontier's last vertex, followed by a
``left_anti`` join against the vertices already visited.  The level is
written once (``routefabric.session.LevelTable``), which cuts the
plan of level ``i`` from levels ``0..i-1`` and gathers the stop test in the
same job.

An adjacency may carry a boolean ``hit`` column that marks edges ending at a
search target; a level then knows whether it reached a target without
another join.

Hubs make the join key skewed (one vertex can hold a large share of all
edges).  In breadth-first levels the frontier side is distinct per vertex, so
a hub costs one task its out-edges: a small frontier is broadcast, since its
written size is known, and a large one is a shuffle join in which a hub's
edges are one bucket.  Path enumeration is different: many
prefixes end at the same hub, and the join output is their product with the
hub's edges.  ``salt_edges`` and ``extend`` split such hot vertices: their
edges are spread over buckets of bounded size, and every prefix ending at a
hot vertex is copied once per bucket, so the product is divided among many
tasks instead of landing in one.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routefabric.session import LevelTable, materialize, materialize_keyed


def union_all(frames: Sequence[DataFrame]) -> DataFrame:
    return reduce(lambda a, b: a.unionByName(b), frames)


def adjacency(edges: DataFrame) -> DataFrame:
    """``(id, next)`` view of an edge table ``(src, dst)``."""
    return edges.select(F.col("src").alias("id"), F.col("dst").alias("next"))


def reversed_adjacency(edges: DataFrame) -> DataFrame:
    return edges.select(F.col("dst").alias("id"), F.col("src").alias("next"))


def mark_targets(adj: DataFrame, targets: DataFrame) -> DataFrame:
    """``adj`` with ``hit``: whether ``next`` is one of ``targets`` (``(id)``)."""
    marks = targets.select(F.col("id").alias("next")).distinct().withColumn("hit", F.lit(True))
    return adj.join(marks, "next", "left").select(
        "id", "next", F.coalesce("hit", F.lit(False)).alias("hit")
    )


def mark_seeds(seeds: DataFrame, targets: DataFrame) -> DataFrame:
    marks = targets.select("id").distinct().withColumn("hit", F.lit(True))
    return seeds.join(marks, "id", "left").withColumn("hit", F.coalesce("hit", F.lit(False)))


def _hits() -> Column:
    return F.max(F.col("hit").cast("int"))

# A vertex with at least HOT_DEGREE edges in a path join is split into buckets of
# about HOT_DEGREE edges each.
HOT_DEGREE = 256
# A round that lowered less than one in so many of the known vertices is small.
FEW_LOWERED = 20


@dataclass(frozen=True)
class SaltedEdges:
    """Edges keyed by ``keys`` with a ``salt`` bucket.

    ``hot`` lists the split keys with their bucket count ``_splits``.
    """

    edges: DataFrame
    hot: DataFrame
    keys: list[str]


def salt_edges(
    edges: DataFrame, keys: Sequence[str], hot_degree: int | None = None,
) -> SaltedEdges:
    """Deal the edges of hot join keys into buckets.

    A key with ``d >= hot_degree`` edges gets ``ceil(d / hot_degree)`` buckets.
    Rows are dealt in turn, so that equal edges part too, and every bucket holds
    about ``hot_degree`` of them however large the hub.  The hot-key table holds at
    most ``edges / hot_degree`` rows.
    """
    keys = list(keys)
    hot_degree = HOT_DEGREE if hot_degree is None else hot_degree
    edges = materialize(edges)
    degree = edges.groupBy(*keys).agg(F.count(F.lit(1)).alias("degree"))
    hot = materialize(
        degree.filter(F.col("degree") >= hot_degree).select(
            *keys, F.ceil(F.col("degree") / F.lit(hot_degree)).cast("int").alias("_splits"),
        )
    )
    # Numbered as read from the written edges, so a task that runs again deals them alike.
    edges = edges.withColumn("_row", F.monotonically_increasing_id())
    salted = materialize_keyed(
        edges.join(hot, keys, "left")
        .withColumn(
            "salt",
            F.when(F.col("_splits").isNotNull(),
                   F.pmod(F.col("_row"), F.col("_splits")))
            .otherwise(F.lit(0)).cast("int"),
        )
        .drop("_splits", "_row"),
        [*keys, "salt"],
    )
    return SaltedEdges(salted, hot, keys)


def extend(prefix: DataFrame, salted: SaltedEdges, where: Column | None = None) -> DataFrame:
    """``prefix`` joined with the salted edges on their keys, hot keys split.

    A prefix ending at a hot key is copied once per bucket of that key.  The
    prefix side is hash-partitioned on ``(keys, salt)`` into
    ``spark.sql.shuffle.partitions`` parts with an explicit count, which
    adaptive execution keeps: the join output can be far larger than its
    inputs, so the input size is no guide to the parallelism needed.
    """
    keys = salted.keys
    edges = salted.edges if where is None else salted.edges.filter(where)
    parts = int(prefix.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    copies = F.when(
        F.col("_splits").isNotNull(), F.sequence(F.lit(0), F.col("_splits") - 1)
    ).otherwise(F.array(F.lit(0)))
    spread = (
        prefix.join(salted.hot, keys, "left")
        .withColumn("salt", F.explode(copies))
        .drop("_splits")
        .repartition(parts, *keys, "salt")
    )
    return spread.join(edges, [*keys, "salt"]).drop("salt")


@dataclass(frozen=True)
class Levels:
    """Breadth-first levels ``(keys..., id, hops[, hit])`` and whether the last hit a target."""

    table: LevelTable
    frames: list[DataFrame]
    reached: bool

    def union(self) -> DataFrame:
        return self.table.read()


def expand_levels(
    adj: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str] = (),
    max_hops: int | None = None,
    stop_on_hit: bool = False,
    all_hits: int | None = None,
) -> Levels:
    """Breadth-first levels from ``seeds`` over ``adj`` (``(id, next[, hit])``).

    ``keys`` tag independent searches that run in the same joins (one per
    hub, say); a vertex is visited once per key.  Expansion ends after
    ``max_hops`` levels, when a level is empty, or, with a marked adjacency,
    at the first level holding a target (``stop_on_hit``) or once
    ``all_hits`` (key, target) rows have been visited in total, when no later
    level can change a target's distance.
    """
    keys = list(keys)
    marked = "hit" in adj.columns
    carry = ["hit"] if marked else []
    metrics = {"hits": _hits(), "hit_rows": F.sum(F.col("hit").cast("long"))} if marked else {}
    visited = LevelTable(adj.sparkSession)
    seen = visited.add(
        seeds.select(*keys, "id", *carry).distinct().withColumn("hops", F.lit(0)), **metrics
    )
    reached = visited.frames[:1]
    hops = 0
    visited_hits = seen.get("hit_rows") or 0
    while max_hops is None or hops < max_hops:
        if seen["rows"] == 0 or (stop_on_hit and seen.get("hits")):
            break
        if all_hits is not None and visited_hits >= all_hits:
            break
        hops += 1
        nxt = (
            visited.frames[-1].select(*keys, "id")
            .join(adj, "id")
            .select(*keys, F.col("next").alias("id"), *carry)
            .distinct()
            .join(visited.read().select(*keys, "id"), [*keys, "id"], "left_anti")
            .withColumn("hops", F.lit(hops))
        )
        found = visited.add(nxt, **metrics)
        if found["rows"] == 0:
            break
        reached = visited.frames[:]
        seen = found
        visited_hits += found.get("hit_rows") or 0
    return Levels(visited, reached, bool(seen.get("hits")) and seen["rows"] > 0)


def reach(
    adj: DataFrame,
    seeds: DataFrame,
    keys: Sequence[str] = (),
    max_hops: int | None = None,
) -> DataFrame:
    """``(keys..., id, hops)``: every vertex reachable within ``max_hops``, at its distance."""
    return expand_levels(adj, seeds, keys, max_hops).union()


def number_sources(sources: DataFrame) -> DataFrame:
    """``(source, block, bit)`` for every id: 64 sources share a block, each with its own bit."""
    row = F.col("_row")
    numbered = materialize(sources.select(F.col("id").alias("source")).distinct()
                           .withColumn("_row", F.monotonically_increasing_id()))
    return numbered.select("source", F.shiftright(row, 6).alias("block"),
                           (row % 64).cast("int").alias("bit"))


def list_sources(found: DataFrame) -> DataFrame:
    """``found`` with one row for each ``bit`` set in its ``sources``."""
    bits = F.filter(F.sequence(F.lit(0), F.lit(63)), lambda i: F.getbit("sources", i) == 1)
    return found.withColumn("bit", F.explode(bits)).drop("sources")


def spread_sources(
    edges: SaltedEdges, numbered: DataFrame, max_hops: int | None = None,
    all_hits: int | None = None,
) -> DataFrame:
    """``(id, block, sources, hops, hit)``: which sources first reach ``id`` after ``hops`` legs.

    The searches of 64 sources share a row: ``sources`` holds a bit for each, and bits
    that meet at a vertex are joined before they are moved.  ``edges`` are
    ``(last, next, hit)``, whose busiest vertices are split.  The search ends after
    ``max_hops`` levels, when no source reaches a new vertex, or once ``all_hits``
    pairs of a source and a marked vertex are known.
    """
    metrics = {"hits": F.sum(F.when(F.col("hit"), F.bit_count("sources")).otherwise(0))}
    known = LevelTable(numbered.sparkSession)
    seen = known.add(
        numbered.select(F.col("source").alias("id"), "block", F.expr("shiftleft(1L, bit)").alias("sources"),
                        F.lit(0).alias("hops"), F.lit(True).alias("hit")), **metrics)
    hits, hops = seen["hits"] or 0, 0
    while seen["rows"] and hops != max_hops and (all_hits is None or hits < all_hits):
        hops += 1
        before = known.read().groupBy("id", "block").agg(F.bit_or("sources").alias("_before"))
        at = known.frames[-1].select(F.col("id").alias("last"), "block", "sources")
        reached = extend(at, edges).groupBy(F.col("next").alias("id"), "block").agg(
            F.bit_or("sources").alias("sources"), F.max("hit").alias("hit"))
        new = F.col("sources").bitwiseAND(F.bitwise_not(F.coalesce("_before", F.lit(0).cast("bigint"))))
        seen = known.add(
            reached.join(before, ["id", "block"], "left")
            .select("id", "block", new.alias("sources"), F.lit(hops).alias("hops"), "hit")
            .filter("sources <> 0"), **metrics)
        hits += seen["hits"] or 0
    return known.read()


def lexicographic_shortest_paths(
    adj: DataFrame,
    seeds: DataFrame,
    max_hops: int | None = None,
    stop_on_hit: bool = False,
) -> DataFrame:
    """``(id, hops, path)``: one shortest path per reached vertex.

    Among the shortest paths to a vertex, ``path`` is the smallest id array
    compared element by element.  All competing paths at a level have the
    same length, so the minimum over predecessors of ``path(u) + [v]`` is the
    minimum path of the best predecessor extended by ``v``; one ``min`` per
    vertex and level gives it.  With a marked adjacency and ``stop_on_hit``
    the search ends at the level that reaches a target.
    """
    marked = "hit" in adj.columns
    carry = ["hit"] if marked else []
    metrics = {"hits": _hits()} if marked else {}
    visited = LevelTable(adj.sparkSession)
    seen = visited.add(
        seeds.select("id", *carry).distinct()
        .select("id", F.lit(0).alias("hops"), F.array("id").alias("path"), *carry),
        **metrics,
    )
    hops = 0
    while max_hops is None or hops < max_hops:
        if seen["rows"] == 0 or (stop_on_hit and seen.get("hits")):
            break
        hops += 1
        grown = (
            visited.frames[-1].select("id", "path")
            .join(adj, "id")
            .select(F.col("next").alias("id"), F.concat("path", F.array("next")).alias("path"),
                    *carry)
            .join(visited.read().select("id"), "id", "left_anti")
        )
        best = [F.min("path").alias("path")] + ([F.max("hit").alias("hit")] if marked else [])
        nxt = grown.groupBy("id").agg(*best).select(
            "id", F.lit(hops).alias("hops"), "path", *carry
        )
        seen = visited.add(nxt, **metrics)
    return visited.read().select("id", "hops", "path")


def lower_until_stable(
    adj: DataFrame, seeds: DataFrame, value: str, offered: dict[str, Column], place: str = "id",
    beside: dict[str, Column] | None = None,
) -> DataFrame:
    """The seeds' columns for every vertex reached, with the lowest ``value`` that any path gives.

    A vertex offers its neighbours the columns ``offered``, computed from its own columns
    and those of the edge (``adj``: ``(id, next, ...)``).  ``value`` must not fall along an
    edge.  Vertices whose value was lowered offer again, until none is; equal values
    change nothing, so cycles end.  Each round joins only the vertices lowered before it,
    and one aggregate, which combines offers before they move, compares them with what is known.
    When few were lowered, only the known vertices that got an offer are compared.  Vertices
    with the same ``place``, a field of ``id``, share one row of the result.

    A lowered vertex also makes the offer ``beside``, with its ``id``, for which ``adj`` needs
    no edge.  It counts in the same round.  Vertices reached so are not in the result.
    """
    columns = [name for name in seeds.columns if name != "id"]
    others = [name for name in columns if name != value]

    least = F.struct(value, *others) if others else F.col(value)
    lowest = ["least.*"] if others else [F.col("least").alias(value)]

    def kept(rows: DataFrame) -> DataFrame:
        return rows.select("id", *lowest).select("id", *columns)

    def lowered(offers: DataFrame, before: DataFrame) -> DataFrame:
        both = offers.select("id", least.alias("least")).unionByName(before, allowMissingColumns=True)
        best = both.groupBy("id").agg(F.min("least").alias("least"), F.min("_best").alias("_best"))
        offer = F.col(f"least.{value}") if others else F.col("least")
        return kept(best.filter(
            F.col("least").isNotNull() & (F.col("_best").isNull() | (offer < F.col("_best")))))

    def values(table: LevelTable) -> DataFrame:
        return table.read().select("id", F.col(value).alias("_best"))

    known, aside = LevelTable(adj.sparkSession), LevelTable(adj.sparkSession)
    seen = known.add(kept(seeds.groupBy("id").agg(F.min(least).alias("least"))))
    if beside:
        aside.add(known.frames[0])
    at = known.frames[0]
    total = 0
    while seen["rows"]:
        total += seen["rows"]
        offers = at.join(adj, "id").select(
            F.col("next").alias("id"), *[offered[name].alias(name) for name in columns])
        before = values(known)
        if seen["rows"] * FEW_LOWERED < total:
            offers = materialize(offers)
            before = before.join(offers.select("id").distinct(), "id", "left_semi")
        seen = known.add(lowered(offers, before))
        at = known.frames[-1]
        if beside and seen["rows"]:
            aside.add(lowered(at.select(*[to.alias(name) for name, to in beside.items()]), values(aside)))
            at = at.unionByName(aside.frames[-1])
    return kept(known.read().groupBy(F.col(place).alias("id")).agg(F.min(least).alias("least")))


def _legs_by_position(
    edges: DataFrame, origins: DataFrame, targets: DataFrame, steps: int, keys: list[str]
) -> list[DataFrame]:
    """The edges that are the first, second, ... last of some walk of ``steps`` edges.

    The first half is searched from the origins and the second from the targets, so
    neither spreads over more of the graph than half the walk does.  Where they meet,
    each half drops the edges that lead to nothing in the other.
    """
    legs: dict[int, DataFrame] = {}
    first_half = range(1, (steps + 1) // 2 + 1)
    second_half = range(first_half[-1] + 1, steps + 1)

    def ends(i: int, end: str, name: str) -> DataFrame:
        return legs[i].select(*keys, F.col(end).alias(name)).distinct()

    at = origins.select(*keys, F.col("id").alias("src")).distinct()
    for i in first_half:
        legs[i] = materialize(edges.join(at, [*keys, "src"], "left_semi"))
        at = ends(i, "dst", "src")
    at = targets.select(*keys, F.col("id").alias("dst")).distinct()
    for i in reversed(second_half):
        legs[i] = materialize(edges.join(at, [*keys, "dst"], "left_semi"))
        at = ends(i, "src", "dst")
    for i in reversed(first_half):
        legs[i] = materialize(legs[i].join(at, [*keys, "dst"], "left_semi"))
        at = ends(i, "src", "dst")
    at = ends(first_half[-1], "dst", "src")
    for i in second_half:
        legs[i] = materialize(legs[i].join(at, [*keys, "src"], "left_semi"))
        at = ends(i, "dst", "src")
    return [legs[i] for i in range(1, steps + 1)]


def count_fixed_walks(
    weighted: DataFrame,
    origins: DataFrame,
    targets: DataFrame,
    steps: int,
    keys: Sequence[str] = (),
) -> DataFrame:
    """``(keys..., path, walks)``: walks of exactly ``steps`` edges, counted per vertex sequence.

    ``weighted`` is ``(keys..., src, dst, mult)`` where ``mult`` is the number
    of parallel edge rows.  ``walks`` is the product of the multiplicities
    along the path.  Paths are joined only from edges known to be on some walk
    at that position, so no join makes rows that are dropped later.  Only walks of
    half the length are written; the answer, which can be far larger, is their join
    at the middle vertex and is computed as it is read.
    """
    if steps < 1:
        raise ValueError("a walk needs at least one edge")
    keys = list(keys)
    edges = materialize_keyed(weighted.select(*keys, "src", "dst", "mult"), [*keys, "src"])
    legs = _legs_by_position(edges, origins, targets, steps, keys)
    middle = (steps + 1) // 2
    first = _walks_along(legs[:middle], "src", "dst", keys)
    if middle == steps:
        return first.select(*keys, "path", "walks")
    last = _walks_along(legs[:middle - 1:-1], "dst", "src", keys).select(
        *keys, "last", F.reverse("path").alias("_rest"), F.col("walks").alias("_more"))
    return extend(first, salt_edges(last, [*keys, "last"])).select(
        *keys, F.concat("path", F.slice("_rest", 2, steps)).alias("path"),
        (F.col("walks") * F.col("_more")).alias("walks"))


def _walks_along(legs: list[DataFrame], near: str, far: str, keys: list[str]) -> DataFrame:
    """``(keys..., last, path, walks)``: walks over one edge of each of ``legs``, from ``near`` to ``far``."""
    steps = salt_edges(
        union_all([leg.withColumn("step", F.lit(i)) for i, leg in enumerate(legs)]).select(
            *keys, F.col(near).alias("last"), F.col(far).alias("next"), "mult", "step"),
        [*keys, "last"],
    )
    walks = legs[0].select(
        *keys, F.col(near).alias("last"), F.array(near).alias("path"),
        F.lit(1).cast("bigint").alias("walks")).distinct()
    for i in range(len(legs)):
        walks = materialize(
            extend(walks, steps, F.col("step") == i)
            .select(*keys, F.col("next").alias("last"),
                    F.concat("path", F.array("next")).alias("path"),
                    (F.col("walks") * F.col("mult")).alias("walks"))
        )
    return walks


def shortest_walk_layers(
    pairs: DataFrame,
    origins: DataFrame,
    targets: DataFrame | Column,
    max_hops: int,
) -> tuple[DataFrame, int] | None:
    """Vertices on fewest-edge walks from any origin to any target, by layer.

    Returns ``(layers, L)`` with ``layers`` = ``(id, hops)``, ``hops`` being
    the vertex's position on the walks, or ``None`` when no target is
    reachable within ``max_hops``.  ``L`` is one global minimum over all
    origin and target pairs.  Any vertex at position ``i`` of such a walk is
    at distance exactly ``i`` from the origins, so the layers come from the
    forward levels: keep the targets of level ``L``, then walk back keeping
    level-``i`` vertices with an edge into the kept part of level ``i + 1``.
    ``targets`` is a frame of ids, or a literal id column for one target,
    which marks the edges by comparison instead of a join.
    """
    adj = adjacency(pairs.select("src", "dst"))
    seeds = origins.select("id").distinct()
    if isinstance(targets, Column):
        adj = materialize_keyed(adj.withColumn("hit", F.col("next") == targets), ["id"])
        seeds = seeds.withColumn("hit", F.col("id") == targets)
    else:
        targets = materialize(targets.select("id").distinct())
        adj = materialize_keyed(mark_targets(adj, targets), ["id"])
        seeds = mark_seeds(seeds, targets)
    levels = expand_levels(adj, seeds, max_hops=max_hops, stop_on_hit=True)
    if not levels.reached:
        return None
    frames = levels.frames
    depth = len(frames) - 1
    back = adj.select(F.col("next").alias("id"), F.col("id").alias("prev"))
    if depth > 1:
        # Each level back joins on the edges' other end, by which this copy is bucketed.
        back = materialize_keyed(back, ["id"])
    layer = materialize(frames[-1].filter("hit").select("id", "hops"))
    layers = [layer]
    for i in range(depth - 1, -1, -1):
        preds = layer.join(back, "id").select(F.col("prev").alias("id")).distinct()
        layer = materialize(frames[i].join(preds, "id", "left_semi").select("id", "hops"))
        layers.append(layer)
    return union_all(layers), depth


def dag_edges(edges: DataFrame, layers: DataFrame) -> DataFrame:
    """Edge rows from layer ``i`` to layer ``i + 1``: the edges of fewest-edge walks."""
    src_layer = layers.select(F.col("id").alias("src"), F.col("hops").alias("src_hops"))
    dst_layer = layers.select(F.col("id").alias("dst"), F.col("hops").alias("dst_hops"))
    return (
        edges.join(src_layer, "src")
        .join(dst_layer, "dst")
        .filter(F.col("dst_hops") == F.col("src_hops") + 1)
    )
