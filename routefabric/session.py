"""Session-level helpers: lineage cuts and the folders jobs write into.

Iterative searches add a join per level.  Each level is materialized so the
logical plan stays short and a lost executor only recomputes one level: the
level is written as a table in the shared folder the cluster names in
``spark.checkpoint.dir`` (or, when it names none, under the warehouse).
Output tables go under Spark's warehouse folder
(``spark.sql.warehouse.dir``) and streaming progress under
``spark.sql.streaming.checkpointLocation`` when it is set.
"""

from __future__ import annotations

import hashlib
import uuid
import warnings

from pyspark.errors import PySparkNotImplementedError
from pyspark.sql import Column, DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"
WAREHOUSE_DIR_KEY = "spark.sql.warehouse.dir"
STREAM_CHECKPOINT_KEY = "spark.sql.streaming.checkpointLocation"


def checkpoint_dir(spark: SparkSession) -> str | None:
    """The checkpoint folder configured for this session, if any.

    Read from the SparkContext when the session has one, else from the
    session's ``spark.checkpoint.dir`` setting (as with Spark Connect).
    """
    try:
        context = spark.sparkContext
    except PySparkNotImplementedError:
        context = None
    if context is not None and context.getCheckpointDir():
        return context.getCheckpointDir()
    return spark.conf.get(CHECKPOINT_DIR_KEY, None) or None


_warned_no_checkpoint = False


def level_root(spark: SparkSession) -> str:
    """Folder for the tables that cut lineage: ``spark.checkpoint.dir``.

    When the session names no checkpoint folder, the tables go under Spark's
    warehouse folder instead, which is shared storage wherever the session's
    tables live.  Caching would not do: it keeps the lineage, and the plan of
    a deep search would grow with every level.
    """
    global _warned_no_checkpoint
    root = checkpoint_dir(spark)
    if root:
        return root.rstrip("/")
    if not _warned_no_checkpoint:
        warnings.warn(
            f"{CHECKPOINT_DIR_KEY} is not set; search levels are written under "
            f"{WAREHOUSE_DIR_KEY} instead",
            stacklevel=3,
        )
        _warned_no_checkpoint = True
    return f"{warehouse_dir(spark)}/routefabric-checkpoints"


def materialize(df: DataFrame) -> DataFrame:
    """Compute ``df`` once and cut its lineage.

    The rows are written once as Parquet under ``level_root`` and read back:
    one job, columnar files on the shared file system (so the loss of an
    executor loses nothing), and real file sizes for the planner's broadcast
    decision on the next join.
    """
    spark = df.sparkSession
    path = f"{level_root(spark)}/routefabric-levels/{uuid.uuid4().hex}"
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)


def materialize_counted(df: DataFrame, **metrics: Column) -> tuple[DataFrame, dict]:
    """``materialize`` that also returns aggregate ``metrics`` of the rows written.

    The metrics (plus ``rows``, the row count) are gathered by the same job
    that writes the rows, through ``DataFrame.observe``, so deciding whether a
    search goes on costs no extra job.
    """
    observation = Observation()
    observed = df.observe(
        observation,
        F.count(F.lit(1)).alias("rows"),
        *[expr.alias(name) for name, expr in metrics.items()],
    )
    frame = materialize(observed)
    return frame, observation.get


class LevelTable:
    """A table that a search extends level by level and reads whole in a single scan.

    Every level is a folder of its own, written once.  However many levels there are,
    a plan that needs all of them holds one scan.
    """

    def __init__(self, spark: SparkSession) -> None:
        self.spark = spark
        self.path = f"{level_root(spark)}/routefabric-levels/{uuid.uuid4().hex}"
        self.frames: list[DataFrame] = []

    def add(self, df: DataFrame, **metrics: Column) -> dict:
        """Write ``df`` as the next level; return ``rows`` and ``metrics`` as ``materialize_counted``."""
        observation = Observation()
        path = f"{self.path}/level={len(self.frames)}"
        df.observe(observation, F.count(F.lit(1)).alias("rows"),
                   *[expr.alias(name) for name, expr in metrics.items()]).write.parquet(path)
        self.frames.append(self.spark.read.schema(df.schema).parquet(path))
        return observation.get

    def read(self) -> DataFrame:
        """The rows of all levels."""
        schema = self.frames[0].schema
        return self.spark.read.schema(schema).parquet(self.path).select(*schema.names)


def materialize_keyed(df: DataFrame, keys: list[str]) -> DataFrame:
    """``materialize`` for a table that later joins use on ``keys``.

    The rows are written bucketed by ``keys`` into
    ``spark.sql.shuffle.partitions`` buckets, so a join on ``keys`` reads
    them without a shuffle and moves only the other side -- an edge table
    joined once per search level is shuffled once instead of per level.  They
    are dealt out by ``keys`` first, so that each bucket is one file.
    Bucketing lives in catalog metadata, so this registers a session-scoped
    table and is used only with the in-memory catalog; with a shared
    metastore it falls back to ``materialize``.
    """
    spark = df.sparkSession
    in_memory = spark.conf.get("spark.sql.catalogImplementation", "in-memory") == "in-memory"
    if not in_memory:
        return materialize(df)
    name = f"routefabric_keyed_{uuid.uuid4().hex}"
    buckets = int(spark.conf.get("spark.sql.shuffle.partitions"))
    (df.repartition(buckets, *keys).write.option("path", f"{level_root(spark)}/routefabric-levels/{name}")
     .bucketBy(buckets, *keys).saveAsTable(name))
    return spark.table(name)


def warehouse_dir(spark: SparkSession) -> str:
    """Spark's warehouse folder, where jobs write the tables they own."""
    return spark.conf.get(WAREHOUSE_DIR_KEY).rstrip("/")


def new_run_dir(spark: SparkSession, job: str) -> str:
    """A fresh folder for one run of ``job`` under the warehouse folder."""
    return f"{warehouse_dir(spark)}/routefabric/{job}/run-{uuid.uuid4().hex[:12]}"


def job_dir(spark: SparkSession, job: str, source: str) -> str:
    """The folder under the warehouse where every run of ``job`` over ``source`` works."""
    return f"{warehouse_dir(spark)}/routefabric/{job}/{hashlib.sha256(source.encode()).hexdigest()[:16]}"


def stream_checkpoint_dir(spark: SparkSession, job: str, run_dir: str) -> str:
    """Where a streaming job keeps its progress.

    ``spark.sql.streaming.checkpointLocation`` is Spark's root for query
    progress; without it the progress sits beside the job's tables.
    """
    root = spark.conf.get(STREAM_CHECKPOINT_KEY, None)
    if root:
        return f"{root.rstrip('/')}/routefabric/{job}/{run_dir.rsplit('/', 1)[-1]}"
    return f"{run_dir}/_progress"
