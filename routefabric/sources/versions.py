"""Tables that are replaced whole, without a moment in which they are missing.

Such a table is a folder of versions.  A new version is written beside the others
and counts from the moment Spark marks its write as complete, so readers, and jobs
that were interrupted and run again, always find the last complete one.  Old
versions stay until the folder's owner removes them.

Tables that depend on one another are published together: one version holds a folder
for each, and counts once ``complete_version`` has marked it.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

_DONE = "_SUCCESS"


def current_version(spark: SparkSession, table: str) -> str | None:
    """Path of the newest complete version of ``table``, or ``None``."""
    hadoop = spark.sparkContext._jvm.org.apache.hadoop.fs
    folder = hadoop.Path(table)
    files = folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration())
    if not files.exists(folder):
        return None
    names = sorted((status.getPath().getName() for status in files.listStatus(folder)),
                   reverse=True)
    return next((f"{table}/{name}" for name in names if name.startswith("version-")
                 and files.exists(hadoop.Path(f"{table}/{name}/{_DONE}"))), None)


def next_version(spark: SparkSession, table: str) -> str:
    """A path for a version newer than the current one."""
    last = current_version(spark, table)
    number = int(last.rsplit("/", 1)[1].split("-")[1]) + 1 if last else 0
    return f"{table}/version-{number:012d}-{uuid.uuid4().hex[:8]}"


def complete_version(spark: SparkSession, path: str) -> None:
    """Let readers find the version at ``path``, all of whose tables are written."""
    mark = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(f"{path}/{_DONE}")
    mark.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).create(mark).close()


def write_version(df: DataFrame, table: str) -> DataFrame:
    """Write ``df`` as the newest version of ``table`` and return it as written."""
    path = next_version(df.sparkSession, table)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def read_version(spark: SparkSession, table: str, schema: StructType | str) -> DataFrame:
    """The newest version of ``table``; without rows if none was ever written."""
    path = current_version(spark, table)
    return spark.read.schema(schema).parquet(path) if path else spark.createDataFrame([], schema)
