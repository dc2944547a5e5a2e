"""Readers: CSV round trips, columns by position, SQL over named tables."""

from __future__ import annotations

import tempfile

from pyspark.sql import functions as F

from routefabric.sources import (
    SCHEMAS,
    load_table,
    pick_columns,
    query_tables,
    read_route_endpoints,
    read_table,
)


def test_csv_round_trip_keeps_quotes_nulls_and_types(spark, odd_dir):
    listed = load_table(spark, odd_dir, "route_airports")
    folder = tempfile.mkdtemp(prefix="csv-")
    (listed.write.option("header", True).option("escape", '"')
     .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
     .csv(f"{folder}/airports"))
    back = read_table(spark, f"{folder}/airports", schema=SCHEMAS["route_airports"])
    assert sorted(back.collect()) == sorted(listed.collect())
    inferred = read_table(spark, f"{folder}/airports")
    assert dict(inferred.dtypes)["airport_id"] in ("int", "bigint")
    assert inferred.count() == listed.count()


def test_na_text_stays_text(spark):
    folder = tempfile.mkdtemp(prefix="csv-")
    path = f"{folder}/t.csv"
    with open(path, "w") as out:
        # Made-up rows for the test: a literal NA, an empty field and a quoted comma.
        out.write('id,name,country\nNA,"Field, ""North""",\nXYZ,Plain,NA\n')
    rows = read_table(spark, path).orderBy("id").collect()
    assert rows[0].id == "NA" and rows[0].name == 'Field, "North"' and rows[0].country is None
    assert rows[1].country == "NA"


def test_columns_by_position(spark, small_dir):
    routes = load_table(spark, small_dir, "route_filings")
    ends = read_route_endpoints(routes)
    assert ends.columns == ["src", "dst"]
    assert ends.count() == routes.count()
    picked = pick_columns(routes, {"from": 2, "to": "dst"})
    assert picked.columns == ["from", "to"]
    same = picked.join(ends.withColumnRenamed("src", "from").withColumnRenamed("dst", "to"),
                       ["from", "to"], "left_anti")
    assert same.filter(F.col("from").isNotNull() & F.col("to").isNotNull()).count() == 0


def test_query_tables(spark, small_dir):
    registry = load_table(spark, small_dir, "airport_registry")
    out = query_tables(
        spark, "SELECT country, count(*) AS n FROM reg WHERE country IS NOT NULL GROUP BY country",
        reg=registry,
    )
    assert out.agg(F.sum("n")).first()[0] == registry.filter(F.col("country").isNotNull()).count()
