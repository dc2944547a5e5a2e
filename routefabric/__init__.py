"""Route-network analytics on Spark DataFrames.

The package answers catalog questions about airports and airlines and route
questions on the directed flight network (shortest itineraries, trips within a
layover limit, fixed-length and single-airline walks, reachability), plus the
ingest, data-quality, change-feed and streaming jobs that keep those tables
current.  Every operator is a function from DataFrames to DataFrames built on
Spark's own joins, aggregates and windows, so Catalyst plans it and the work
stays on the executors.

Layout:

* ``sources``   -- declared table schemas, readers (parquet, CSV, by column
  position) and SQL over named tables.
* ``functions`` -- column expressions shared by the operators.
* ``operators`` -- catalog, graph, route-search, airline, quality and change
  feed operators.
* ``plans``     -- named jobs: load the tables from a folder, run an operator
  with its arguments, write the tables the job owns.
* ``streaming`` -- Structured Streaming versions of the ingest and counting
  jobs.
"""

__all__ = ["operators", "sources", "functions", "plans", "streaming"]
