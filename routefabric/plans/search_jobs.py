"""Route-search jobs on the route network and on the integer-id test graph.

The ``*_SQL`` constants state each result in SQL over the tables registered
under their own names.  Searches with a depth limit use it; searches without
one are bounded at ``SQL_DEPTH`` legs in the SQL, which covers the answers on
the given tables, while the jobs themselves run to the end.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefabric.operators import graph, itineraries, paths
from routefabric.operators.itinerary_details import itinerary_flights, with_airport_details
from routefabric.plans.common import (
    connection_graph,
    mock_connections,
    mock_graph,
    route_flight_graph,
)
from routefabric.sources import load_table

ORIGIN = "10007"
DESTINATION = "1000A"
HUB_SOURCE = "KEN"
MAX_LEGS = 10
WALK_LEGS = 4
SIMPLE_MAX_HOPS = 5
FROM_MAX_HOPS = 3
LAYOVERS = 1
TRIP_FROM, TRIP_TO = "ken", "1000a"
AIRLINE = "QZ"
ORIGIN_COUNTRY, DESTINATION_COUNTRY = "Estmark", "Norhaven"
MOCK_ORIGIN, MOCK_DESTINATION, MOCK_PATH_DESTINATION = 1, 5, 2
MOCK_LAYOVERS = 2
SQL_DEPTH = 12
LEG_ARRAYS = {"airlines": "airline", "filing_ids": "filing_id"}

CONNS = """
conns AS (SELECT DISTINCT src, dst FROM route_filings
          WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
"""
LEGS = """
legs AS (SELECT filing_id, airline, src, dst FROM route_filings
         WHERE src IN (SELECT id FROM route_airports) AND dst IN (SELECT id FROM route_airports))
"""
MOCK_CONNS = "conns AS (SELECT DISTINCT src, dst FROM mock_edges WHERE src <> dst)"
MOCK_LEGS = """
legs AS (SELECT src, dst FROM mock_edges
         WHERE src IN (SELECT id FROM mock_nodes) AND dst IN (SELECT id FROM mock_nodes))
"""


def _lit(value) -> str:
    return f"'{value}'" if isinstance(value, str) else str(value)


def _seed_sql(value) -> str:
    return (f"SELECT {_lit(value)} AS id WHERE EXISTS "
            f"(SELECT 1 FROM conns WHERE src = {_lit(value)} OR dst = {_lit(value)})")


def _shortest_paths_sql(edges_cte: str, src, max_hops: int) -> str:
    """Per reached vertex: fewest legs and the smallest path of that length."""
    return f"""
WITH RECURSIVE {edges_cte},
seed AS ({_seed_sql(src)}),
dist(id, hops) AS (
  SELECT id, 0 FROM seed
  UNION SELECT c.dst, d.hops + 1 FROM dist d JOIN conns c ON c.src = d.id WHERE d.hops < {max_hops}
),
best_hops AS (SELECT id, min(hops) AS hops FROM dist GROUP BY id),
best(id, hops, path) AS (
  SELECT id, 0, [id] FROM seed
  UNION ALL
  SELECT c.dst, b.hops + 1, min(list_append(b.path, c.dst))
  FROM best b JOIN conns c ON c.src = b.id JOIN best_hops h ON h.id = c.dst AND h.hops = b.hops + 1
  GROUP BY c.dst, b.hops + 1
)
"""


def _simple_paths_sql(edges_cte: str, src, dst, max_hops: int) -> str:
    return f"""
WITH RECURSIVE {edges_cte},
back(id, d) AS (
  SELECT {_lit(dst)}, 0
  UNION SELECT c.src, b.d + 1 FROM back b JOIN conns c ON c.dst = b.id WHERE b.d < {max_hops}
),
to_dst AS (SELECT id, min(d) AS d FROM back GROUP BY id),
walk(last, path, hops) AS (
  SELECT id, [id], 0 FROM ({_seed_sql(src)}) s WHERE id <> {_lit(dst)}
  UNION ALL
  SELECT c.dst, list_append(w.path, c.dst), w.hops + 1
  FROM walk w JOIN conns c ON c.src = w.last JOIN to_dst t ON t.id = c.dst
  WHERE w.last <> {_lit(dst)} AND NOT list_contains(w.path, c.dst)
    AND w.hops + 1 + t.d <= {max_hops}
)
SELECT CAST(hops AS INTEGER) AS hops, path FROM walk WHERE last = {_lit(dst)} AND hops >= 1
"""


def _reachable_sql(edges_cte: str, src, max_hops: int) -> str:
    return f"""
WITH RECURSIVE {edges_cte},
seed AS ({_seed_sql(src)}),
dist(id, hops) AS (
  SELECT id, 0 FROM seed
  UNION SELECT c.dst, d.hops + 1 FROM dist d JOIN conns c ON c.src = d.id WHERE d.hops < {max_hops}
)
SELECT DISTINCT id FROM dist ORDER BY id
"""


def _weighted(legs_cte: str, keyed: bool) -> str:
    key = "airline, " if keyed else ""
    cond = "WHERE airline IS NOT NULL" if keyed else ""
    return (f"{legs_cte}, "
            f"w AS (SELECT {key}src, dst, count(*) AS mult FROM legs {cond} GROUP BY ALL)")


def _four_leg_sql(legs_cte: str, src, dst, keyed: bool, count_name: str) -> str:
    """Four-leg walks written out as two two-leg halves joined in the middle."""
    same = "AND b.airline = a.airline" if keyed else ""
    same2 = "AND d.airline = c.airline" if keyed else ""
    meet = "AND f.airline = g.airline" if keyed else ""
    key = "f.airline, " if keyed else ""
    key_a = "a.airline, " if keyed else ""
    key_c = "c.airline, " if keyed else ""
    return f"""
WITH {_weighted(legs_cte, keyed)},
f AS (SELECT {key_a}a.src AS v0, a.dst AS v1, b.dst AS v2, a.mult * b.mult AS n
      FROM w a JOIN w b ON b.src = a.dst {same} WHERE a.src = {_lit(src)}),
g AS (SELECT {key_c}c.src AS v2, c.dst AS v3, d.dst AS v4, c.mult * d.mult AS n
      FROM w c JOIN w d ON d.src = c.dst {same2} WHERE d.dst = {_lit(dst)})
SELECT {key}[f.v0, f.v1, f.v2, g.v3, g.v4] AS path, sum(f.n * g.n) AS {count_name}
FROM f JOIN g ON g.v2 = f.v2 {meet}
WHERE {_lit(src)} <> {_lit(dst)}
GROUP BY ALL
"""


def _all_shortest_sql(legs_cte: str, origins: str, targets: str, max_legs: int,
                      leg_cols: list[str]) -> str:
    """Fewest-leg walks: distances both ways, then walks along the layers."""
    carry0 = "".join(f", CAST([] AS {t}[]) AS {name}" for name, _, t in leg_cols)
    carry = "".join(f", list_append(w.{name}, l.{col})" for name, col, _ in leg_cols)
    names = "".join(f", {name}" for name, _, _ in leg_cols)
    return f"""
WITH RECURSIVE {legs_cte},
pairs AS (SELECT DISTINCT src, dst FROM legs WHERE src <> dst),
o AS ({origins}), t AS ({targets}),
fwd(id, h) AS (
  SELECT id, 0 FROM o
  UNION SELECT p.dst, f.h + 1 FROM fwd f JOIN pairs p ON p.src = f.id WHERE f.h < {max_legs}
),
ds AS (SELECT id, min(h) AS h FROM fwd GROUP BY id),
best AS (SELECT min(ds.h) AS l FROM ds JOIN t USING (id)),
bwd(id, h) AS (
  SELECT id, 0 FROM t
  UNION SELECT p.src, b.h + 1 FROM bwd b JOIN pairs p ON p.dst = b.id WHERE b.h < {max_legs}
),
dt AS (SELECT id, min(h) AS h FROM bwd GROUP BY id),
walk(last, hops, path{names}) AS (
  SELECT o.id, 0, [o.id]{carry0}
  FROM o JOIN dt USING (id) JOIN best ON dt.h = best.l
  UNION ALL
  SELECT l.dst, w.hops + 1, list_append(w.path, l.dst){carry}
  FROM walk w JOIN legs l ON l.src = w.last AND l.src <> l.dst
  JOIN ds ON ds.id = l.dst AND ds.h = w.hops + 1
  JOIN dt ON dt.id = l.dst JOIN best ON dt.h = best.l - w.hops - 1
)
"""


def shortest_itineraries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every fewest-leg itinerary from 10007 to 1000A, one row per choice of legs."""
    return itineraries.shortest_itineraries(
        route_flight_graph(spark, folder), ORIGIN, DESTINATION, MAX_LEGS, LEG_ARRAYS
    ).select(F.col("hops").cast("int"), "path", "airlines", "filing_ids")


SHORTEST_ITINERARIES_SQL = _all_shortest_sql(
    LEGS,
    f"SELECT DISTINCT id FROM route_airports WHERE id = '{ORIGIN}'",
    f"SELECT DISTINCT id FROM route_airports WHERE id = '{DESTINATION}'",
    MAX_LEGS,
    [("airlines", "airline", "VARCHAR"), ("filing_ids", "filing_id", "BIGINT")],
) + f"""
SELECT CAST(hops AS INTEGER) AS hops, path, airlines, filing_ids FROM walk
WHERE last = '{DESTINATION}'
"""


def airline_shortest_itineraries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every fewest-leg itinerary from KEN to 1000A flown on QZ throughout."""
    return itineraries.airline_shortest_itineraries(
        route_flight_graph(spark, folder), AIRLINE, HUB_SOURCE, DESTINATION, MAX_LEGS, LEG_ARRAYS
    ).select(F.col("hops").cast("int"), "path", "airlines", "filing_ids")


AIRLINE_SHORTEST_ITINERARIES_SQL = _all_shortest_sql(
    LEGS.replace("WHERE src IN", f"WHERE airline = '{AIRLINE}' AND src IN"),
    f"SELECT DISTINCT id FROM route_airports WHERE id = '{HUB_SOURCE}'",
    f"SELECT DISTINCT id FROM route_airports WHERE id = '{DESTINATION}'",
    MAX_LEGS,
    [("airlines", "airline", "VARCHAR"), ("filing_ids", "filing_id", "BIGINT")],
) + f"""
SELECT CAST(hops AS INTEGER) AS hops, path, airlines, filing_ids FROM walk
WHERE last = '{DESTINATION}'
"""


def shortest_path_job(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest fewest-connection path from 10007 to 1000A."""
    return paths.shortest_path(connection_graph(spark, folder), ORIGIN, DESTINATION)


SHORTEST_PATH_SQL = _shortest_paths_sql(CONNS, ORIGIN, SQL_DEPTH) + f"""
SELECT CAST(hops AS INTEGER) AS hops, path FROM best WHERE id = '{DESTINATION}'
"""


def direct_flights_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every direct leg out of KEN to another listed airport."""
    return itineraries.direct_flights(route_flight_graph(spark, folder), HUB_SOURCE, LEG_ARRAYS)


DIRECT_FLIGHTS_SQL = f"""
WITH {LEGS}
SELECT 1 AS hops, [src, dst] AS path, [airline] AS airlines, [filing_id] AS filing_ids
FROM legs WHERE src = '{HUB_SOURCE}' AND dst <> '{HUB_SOURCE}'
"""


def fixed_hop_itineraries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Four-leg walks from 10007 to 1000A, counted per airport sequence."""
    return itineraries.fixed_hop_itineraries(
        route_flight_graph(spark, folder), ORIGIN, DESTINATION, WALK_LEGS
    )


FIXED_HOP_ITINERARIES_SQL = _four_leg_sql(LEGS, ORIGIN, DESTINATION, False, "itineraries")


def single_airline_itineraries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Four-leg walks from 10007 to 1000A on one airline throughout."""
    return itineraries.single_airline_itineraries(
        route_flight_graph(spark, folder), ORIGIN, DESTINATION, WALK_LEGS
    )


SINGLE_AIRLINE_ITINERARIES_SQL = _four_leg_sql(LEGS, ORIGIN, DESTINATION, True, "itineraries")


def single_airline_trips_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every four-leg trip from 10007 to 1000A on one airline, with its flights and airports."""
    flights = route_flight_graph(spark, folder)
    found = itineraries.single_airline_itineraries(flights, ORIGIN, DESTINATION, WALK_LEGS)
    trips = itinerary_flights(
        found, flights.legs, WALK_LEGS, {"filing_ids": "filing_id"}, keys=("airline",))
    airports = load_table(spark, folder, "route_airports")
    return with_airport_details(trips, airports, {"names": "name", "countries": "country"})


SINGLE_AIRLINE_TRIPS_SQL = f"""
WITH {LEGS},
airports AS (
  SELECT id, first(name ORDER BY name DESC NULLS LAST, country DESC NULLS LAST) AS name,
         first(country ORDER BY name DESC NULLS LAST, country DESC NULLS LAST) AS country
  FROM route_airports GROUP BY id
),
f AS (SELECT a.airline, a.src AS v0, a.dst AS v1, b.dst AS v2, a.filing_id AS f1, b.filing_id AS f2
      FROM legs a JOIN legs b ON b.src = a.dst AND b.airline = a.airline WHERE a.src = '{ORIGIN}'),
g AS (SELECT c.airline, c.src AS v2, c.dst AS v3, d.dst AS v4, c.filing_id AS f3, d.filing_id AS f4
      FROM legs c JOIN legs d ON d.src = c.dst AND d.airline = c.airline WHERE d.dst = '{DESTINATION}')
SELECT f.airline, [v0, v1, f.v2, v3, v4] AS path, [f1, f2, f3, f4] AS filing_ids,
       [p0.name, p1.name, p2.name, p3.name, p4.name] AS names,
       [p0.country, p1.country, p2.country, p3.country, p4.country] AS countries
FROM f JOIN g ON g.v2 = f.v2 AND g.airline = f.airline
JOIN airports p0 ON p0.id = v0 JOIN airports p1 ON p1.id = v1 JOIN airports p2 ON p2.id = f.v2
JOIN airports p3 ON p3.id = v3 JOIN airports p4 ON p4.id = v4
"""


def simple_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every route of at most five connections from 10007 to 1000A without repeats."""
    return paths.simple_paths(connection_graph(spark, folder), ORIGIN, DESTINATION, SIMPLE_MAX_HOPS)


SIMPLE_PATHS_SQL = _simple_paths_sql(CONNS, ORIGIN, DESTINATION, SIMPLE_MAX_HOPS)


def find_routes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Trip search typed as 'ken' to '1000a' with at most one layover."""
    return paths.find_routes(connection_graph(spark, folder), TRIP_FROM, TRIP_TO, LAYOVERS)


FIND_ROUTES_SQL = _simple_paths_sql(CONNS, TRIP_FROM.upper(), TRIP_TO.upper(), LAYOVERS + 1)


def shortest_paths_from_job(spark: SparkSession, folder: str) -> DataFrame:
    """One smallest shortest route from 10007 to every airport within three connections."""
    return paths.shortest_paths_from(connection_graph(spark, folder), ORIGIN, FROM_MAX_HOPS)


SHORTEST_PATHS_FROM_SQL = _shortest_paths_sql(CONNS, ORIGIN, FROM_MAX_HOPS) + """
SELECT id, CAST(hops AS INTEGER) AS hops, path FROM best
"""


def reachable_airports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Airports reachable from 10007 with at most one layover, sorted."""
    return paths.reachable(connection_graph(spark, folder), ORIGIN, LAYOVERS)


REACHABLE_AIRPORTS_SQL = _reachable_sql(CONNS, ORIGIN, LAYOVERS + 1)


def hubs(spark: SparkSession, folder: str) -> DataFrame:
    """Hub airports: route-list codes exactly three characters long."""
    listed = load_table(spark, folder, "route_airports")
    return listed.filter(F.length("id") == 3).select("id").distinct()


HUBS_CTE = "hubs AS (SELECT DISTINCT id FROM route_airports WHERE length(id) = 3)"


def hub_distance_matrix_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest connections between every ordered pair of hub airports."""
    return paths.hub_distances(connection_graph(spark, folder), hubs(spark, folder))


HUB_DISTANCE_MATRIX_SQL = f"""
WITH RECURSIVE {CONNS}, {HUBS_CTE},
dist(source, id, hops) AS (
  SELECT id, id, 0 FROM hubs
  UNION SELECT d.source, c.dst, d.hops + 1 FROM dist d JOIN conns c ON c.src = d.id
  WHERE d.hops < {SQL_DEPTH}
)
SELECT source AS src, d.id AS dst, CAST(min(hops) AS INTEGER) AS hops
FROM dist d JOIN hubs h ON h.id = d.id WHERE d.id <> source GROUP BY 1, 2
"""


def hub_reachability_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Airports each hub reaches within two and within three connections."""
    return paths.hub_reach_counts(connection_graph(spark, folder), hubs(spark, folder))


HUB_REACHABILITY_COUNTS_SQL = f"""
WITH RECURSIVE {CONNS}, {HUBS_CTE},
dist(source, id, hops) AS (
  SELECT id, id, 0 FROM hubs
  UNION SELECT d.source, c.dst, d.hops + 1 FROM dist d JOIN conns c ON c.src = d.id WHERE d.hops < 3
),
best AS (SELECT source, id, min(hops) AS hops FROM dist WHERE id <> source GROUP BY 1, 2)
SELECT h.id AS hub,
       count(b.id) FILTER (WHERE b.hops <= 2) AS within_2,
       count(b.id) AS within_3
FROM hubs h LEFT JOIN best b ON b.source = h.id GROUP BY h.id
"""


def reachable_countries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Countries reachable from KEN with at most one layover."""
    return paths.reachable_countries(
        connection_graph(spark, folder),
        graph.code_countries(load_table(spark, folder, "route_airports")),
        HUB_SOURCE,
        LAYOVERS,
    )


REACHABLE_COUNTRIES_SQL = f"""
WITH RECURSIVE {CONNS},
code_country AS (
  SELECT id, min(country) AS country FROM route_airports GROUP BY id
  HAVING count(DISTINCT country) = 1 AND count(country) = count(*)
),
dist(id, hops) AS (
  SELECT '{HUB_SOURCE}', 0
  UNION SELECT c.dst, d.hops + 1 FROM dist d JOIN conns c ON c.src = d.id
  WHERE d.hops < {LAYOVERS + 1}
)
SELECT country, count(*) AS airports
FROM (SELECT DISTINCT id FROM dist WHERE id <> '{HUB_SOURCE}') r JOIN code_country USING (id)
GROUP BY country
"""


def airline_reachable_airports_job(spark: SparkSession, folder: str) -> DataFrame:
    """Airports reachable from KEN on QZ's own network with at most one layover."""
    routes = load_table(spark, folder, "route_filings")
    own = routes.filter(F.col("airline") == F.lit(AIRLINE))
    return paths.reachable(graph.connections(own), HUB_SOURCE, LAYOVERS)


AIRLINE_REACHABLE_AIRPORTS_SQL = _reachable_sql(
    f"""conns AS (SELECT DISTINCT src, dst FROM route_filings WHERE airline = '{AIRLINE}'
          AND src IS NOT NULL AND dst IS NOT NULL AND src <> dst)""",
    HUB_SOURCE,
    LAYOVERS + 1,
)


def country_shortest_itineraries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Fewest-leg itineraries from any Estmark airport to any Norhaven airport."""
    fg = route_flight_graph(spark, folder)
    listed = load_table(spark, folder, "route_airports")
    origins = listed.filter(F.col("country") == F.lit(ORIGIN_COUNTRY)).select("id")
    targets = listed.filter(F.col("country") == F.lit(DESTINATION_COUNTRY)).select("id")
    return itineraries.shortest_itinerary_counts(fg, origins, targets, MAX_LEGS)


COUNTRY_SHORTEST_ITINERARIES_SQL = _all_shortest_sql(
    LEGS,
    f"SELECT DISTINCT id FROM route_airports WHERE country = '{ORIGIN_COUNTRY}'",
    f"SELECT DISTINCT id FROM route_airports WHERE country = '{DESTINATION_COUNTRY}'",
    MAX_LEGS,
    [],
) + """
SELECT CAST(hops AS INTEGER) AS hops, path, count(*) AS itineraries FROM walk
WHERE last IN (SELECT id FROM t) AND hops = (SELECT l FROM best) GROUP BY hops, path
"""


def mock_shortest_itineraries_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every fewest-edge walk from node 1 to node 5, one row per choice of edge rows."""
    return itineraries.shortest_itineraries(
        mock_graph(spark, folder), MOCK_ORIGIN, MOCK_DESTINATION, MAX_LEGS
    ).select(F.col("hops").cast("int"), "path")


MOCK_SHORTEST_ITINERARIES_SQL = _all_shortest_sql(
    MOCK_LEGS,
    f"SELECT id FROM mock_nodes WHERE id = {MOCK_ORIGIN}",
    f"SELECT id FROM mock_nodes WHERE id = {MOCK_DESTINATION}",
    MAX_LEGS,
    [],
) + f"SELECT CAST(hops AS INTEGER) AS hops, path FROM walk WHERE last = {MOCK_DESTINATION}"


def mock_shortest_path_job(spark: SparkSession, folder: str) -> DataFrame:
    """The smallest fewest-edge path from node 1 to node 2."""
    return paths.shortest_path(mock_connections(spark, folder), MOCK_ORIGIN, MOCK_PATH_DESTINATION)


MOCK_SHORTEST_PATH_SQL = _shortest_paths_sql(MOCK_CONNS, MOCK_ORIGIN, SQL_DEPTH) + f"""
SELECT CAST(hops AS INTEGER) AS hops, path FROM best WHERE id = {MOCK_PATH_DESTINATION}
"""


def mock_direct_neighbours_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every edge out of node 1 to another known node."""
    return itineraries.direct_flights(mock_graph(spark, folder), MOCK_ORIGIN)


MOCK_DIRECT_NEIGHBOURS_SQL = f"""
WITH {MOCK_LEGS}
SELECT 1 AS hops, [src, dst] AS path FROM legs WHERE src = {MOCK_ORIGIN} AND dst <> {MOCK_ORIGIN}
"""


def mock_fixed_hop_walks_job(spark: SparkSession, folder: str) -> DataFrame:
    """Four-edge walks from node 1 to node 5, counted per node sequence."""
    walks = itineraries.fixed_hop_itineraries(
        mock_graph(spark, folder), MOCK_ORIGIN, MOCK_DESTINATION, WALK_LEGS
    )
    return walks.select("path", F.col("itineraries").alias("walks"))


MOCK_FIXED_HOP_WALKS_SQL = _four_leg_sql(MOCK_LEGS, MOCK_ORIGIN, MOCK_DESTINATION, False, "walks")


def mock_simple_paths_job(spark: SparkSession, folder: str) -> DataFrame:
    """Every path of at most five edges from node 1 to node 2 without repeats."""
    return paths.simple_paths(
        mock_connections(spark, folder), MOCK_ORIGIN, MOCK_PATH_DESTINATION, SIMPLE_MAX_HOPS
    )


MOCK_SIMPLE_PATHS_SQL = _simple_paths_sql(
    MOCK_CONNS, MOCK_ORIGIN, MOCK_PATH_DESTINATION, SIMPLE_MAX_HOPS
)


def mock_reachable_nodes_job(spark: SparkSession, folder: str) -> DataFrame:
    """Nodes reachable from node 1 with at most two layovers, sorted."""
    return paths.reachable(mock_connections(spark, folder), MOCK_ORIGIN, MOCK_LAYOVERS)


MOCK_REACHABLE_NODES_SQL = _reachable_sql(MOCK_CONNS, MOCK_ORIGIN, MOCK_LAYOVERS + 1)
