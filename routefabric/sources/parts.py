"""Tables dealt into parts by a key, so that an update writes only the parts it touches.

A version of such a table lists where each of its parts was last written.  Parts are
written first and the list last, so readers always see whole updates, and a job that was
interrupted leaves the version before.
"""

from __future__ import annotations

import uuid
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import IntegerType, StructField, StructType

from routefabric.sources.versions import read_version, write_version

_LIST = "part int, path string"


def part_of(key: str, parts: int) -> Column:
    """The part, from 0 to ``parts - 1``, that holds the rows with this ``key``."""
    return F.pmod(F.hash(key), F.lit(parts))


def part_paths(spark: SparkSession, table: str) -> dict[int, str]:
    """Where the newest version of ``table`` keeps each part that has rows."""
    return {row.part: row.path for row in read_version(spark, table, _LIST).collect()}


def read_parts(
    spark: SparkSession, table: str, schema: StructType, only: Iterable[int] | None = None
) -> DataFrame:
    """The rows of ``table``, or those of some parts; none if nothing was written yet."""
    paths = part_paths(spark, table)
    wanted = paths if only is None else set(only) & set(paths)
    if not wanted:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[paths[part] for part in sorted(wanted)])


def replace_parts(
    rows: DataFrame, table: str, key: str, parts: int, touched: Iterable[int] | None = None
) -> None:
    """Publish a version in which ``rows`` are all rows of the parts ``touched`` (all by default)."""
    spark = rows.sparkSession
    folder = f"{table}/rows-{uuid.uuid4().hex}"
    (rows.withColumn("part", part_of(key, parts)).repartition("part")
     .write.partitionBy("part").parquet(folder))
    schema = StructType([*rows.schema.fields, StructField("part", IntegerType())])
    written = spark.read.schema(schema).parquet(folder)
    gone = set(range(parts) if touched is None else touched)
    paths = {part: path for part, path in part_paths(spark, table).items() if part not in gone}
    paths |= {row.part: f"{folder}/part={row.part}" for row in written.select("part").distinct().collect()}
    write_version(spark.createDataFrame(sorted(paths.items()), _LIST).coalesce(1), table)
