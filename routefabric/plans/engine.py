"""The search engine's end-to-end run over one folder of tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefabric.operators import catalog, itineraries
from routefabric.operators.frontier import union_all
from routefabric.plans import catalog_jobs, search_jobs
from routefabric.plans.common import route_flight_graph
from routefabric.sources import load_table


def search_engine_run(spark: SparkSession, folder: str) -> DataFrame:
    """Country filter, top countries, graph build, shortest route, airline pattern, neighbours.

    Returns one row per step, ``(step, position, result_rows)``: the step's
    name, its place in the run and how many rows it produced.  Each step is a
    full distributed query; only its row count enters the result.
    """
    registry = load_table(spark, folder, "airport_registry")
    fg = route_flight_graph(spark, folder)
    origin, destination = search_jobs.ORIGIN, search_jobs.DESTINATION
    steps = [
        ("airport names in country",
         catalog.airport_names_in_country(registry, catalog_jobs.VALDORIA)),
        ("top countries", catalog.top_countries(registry, catalog_jobs.TOP_K)),
        ("flight graph legs", fg.legs),
        ("shortest itineraries",
         itineraries.shortest_itineraries(fg, origin, destination, search_jobs.MAX_LEGS)),
        ("single-airline four-leg itineraries",
         itineraries.single_airline_itineraries(fg, origin, destination, search_jobs.WALK_LEGS)),
        ("direct flights", itineraries.direct_flights(fg, search_jobs.HUB_SOURCE)),
    ]
    counted = [
        df.agg(F.count(F.lit(1)).alias("result_rows")).select(
            F.lit(name).alias("step"), F.lit(i).alias("position"), "result_rows"
        )
        for i, (name, df) in enumerate(steps, start=1)
    ]
    return union_all(counted)
