"""Loading a folder of comma-separated files into tables."""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import DataFrame, SparkSession

from routefabric.plans.common import write_table
from routefabric.sources import SCHEMAS, read_table

CSV_TABLES = ("airport_registry", "airline_registry", "route_airports", "route_filings")


def load_csv_files(
    spark: SparkSession, files: Mapping[str, str], out: str, line_end: str | None = None
) -> dict[str, DataFrame]:
    """Load each file of ``files`` (table name to path) and write it as the table ``out/name``.

    Columns get the declared types of their table.  A file with other columns, or with a
    row that doesn't fit them, raises an error before any table that comes after it is written.
    """
    return {name: write_table(read_table(spark, path, SCHEMAS[name], line_end=line_end), f"{out}/{name}")
            for name, path in files.items()}
