"""SQL over named tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def query_tables(spark: SparkSession, sql: str, **tables: DataFrame) -> DataFrame:
    """Register each keyword argument as a temp view of that name and run ``sql``.

    The views are session-scoped, so the SQL can join any of the tables and
    Catalyst optimizes the whole statement like any DataFrame plan.
    """
    for name, df in tables.items():
        df.createOrReplaceTempView(name)
    return spark.sql(sql)
