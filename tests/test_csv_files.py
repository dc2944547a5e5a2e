"""Tables written as comma-separated text and loaded again equal themselves."""

from __future__ import annotations

import datetime as dt

import pytest

from routefabric.plans.csv_load import CSV_TABLES, load_csv_files
from routefabric.sources import SCHEMAS, load_table, read_table, write_csv

# Made-up texts with everything that separates, quotes or escapes fields.
TEXTS = [None, "", " ", "NA", "null", '"', '""', "\\", 'a\\"b', "a\nb", "a\r\nb", "\rb", "b\r", "a,b", ",",
         "  a  b  ", "\ta\t", "é日𝄞", "#a", "'", "\n", '"\n"', 'x","y', "-", "\\N", "﻿a"]


def same_rows(a, b):
    assert a.schema.simpleString() == b.schema.simpleString()
    return a.exceptAll(b).isEmpty() and b.exceptAll(a).isEmpty()


def test_every_text_survives(spark, tmp_path):
    when = dt.datetime(2025, 3, 1, 23, 59, 59, 123456)
    rows = [(text, i, other, 0.1 * i, when) for i, text in enumerate(TEXTS) for other in TEXTS]
    rows += [(None, None, None, None, None)] * 2 + rows[:3]
    schema = "a string, `n,1` bigint, b string, x double, t timestamp"
    df = spark.createDataFrame(rows, schema).repartition(3)
    write_csv(df, f"{tmp_path}/csv")
    assert same_rows(read_table(spark, f"{tmp_path}/csv", df.schema, line_end="\n"), df)


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_loaded_tables_equal_their_sources(spark, data_dir, tmp_path, folder):
    source = f"{data_dir}/{folder}"
    for name in CSV_TABLES:
        write_csv(load_table(spark, source, name), f"{tmp_path}/csv/{name}")
    loaded = load_csv_files(spark, {name: f"{tmp_path}/csv/{name}" for name in CSV_TABLES}, f"{tmp_path}/out")
    for name in CSV_TABLES:
        assert same_rows(loaded[name], load_table(spark, source, name))
        assert same_rows(spark.read.parquet(f"{tmp_path}/out/{name}"), loaded[name])


def test_files_by_hand(spark, tmp_path):
    path = tmp_path / "airports.csv"
    path.write_bytes(b'id,name,country,airport_id\r\nSEA,"Seattle, ""Tacoma""",NA,1\r\nDEN,"",,\r\n')
    rows = read_table(spark, str(path), SCHEMAS["route_airports"]).collect()
    assert [tuple(r) for r in rows] == [("SEA", 'Seattle, "Tacoma"', "NA", 1), ("DEN", "", None, None)]
    path.write_text("id,name,country,airport_id\nSEA,a,b,one\n")
    with pytest.raises(Exception, match="MALFORMED"):
        load_csv_files(spark, {"route_airports": str(path)}, f"{tmp_path}/out")
    path.write_text("id,title,country,airport_id\nSEA,a,b,1\n")
    with pytest.raises(Exception, match="title"):
        read_table(spark, str(path), SCHEMAS["route_airports"]).collect()


def test_large_tables_take_many_files(spark, tmp_path):
    write_csv(spark.range(600_000).coalesce(1), f"{tmp_path}/csv")
    assert len(list((tmp_path / "csv").glob("*.csv"))) == 3
    assert read_table(spark, f"{tmp_path}/csv", "id bigint", line_end="\n").distinct().count() == 600_000
