"""Streaming jobs over the route file.

Each job reads the route file as a stream of the files that make up the table and
keeps its progress (offsets, state) and its result in one place per source folder.
A job that is run again goes on where it stopped: it reads only files that came
since, and neither loses nor repeats a filing.

* Re-sent filings are dropped with ``dropDuplicates(["filing_id"])``, which keeps
  the ids alone in the state store across batches and restarts.
* Clean and quarantined rows go to file sinks, which commit each batch once.
* Running counts are complete-mode aggregates whose state is checkpointed; each
  batch writes the small result as a new version of its table.
"""

from __future__ import annotations

from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import DataStreamWriter

from routefabric.functions import usable_pair
from routefabric.operators.quality import route_filings_checked
from routefabric.plans.quality_jobs import INGEST_ROUTE_FILINGS_SQL
from routefabric.session import job_dir, stream_checkpoint_dir
from routefabric.sources import SCHEMAS
from routefabric.sources.versions import read_version, write_version

LATENESS = "2 days"
WINDOW = "1 hour"


def table_files(folder: str, name: str) -> str:
    """Pattern for all files of table ``name``: one file, a folder of parts, later arrivals."""
    return f"{folder.rstrip('/')}/{name}*.parquet"


def read_table_stream(
    spark: SparkSession, name: str, source: str, files_per_batch: int | None = None,
) -> DataFrame:
    """Table ``name`` as a stream of the files at ``source``, a folder or a pattern.

    A batch takes all files that have arrived, or ``files_per_batch`` at most.
    """
    reader = spark.readStream.schema(SCHEMAS[name])
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source)


def run_streams(writers: list[DataStreamWriter], available_now: bool) -> None:
    """Start the queries and wait for all; if one fails, stop the others and raise its error.

    They end with the input present at start (``available_now``), or never.
    """
    queries = [(w.trigger(availableNow=True) if available_now else w).start() for w in writers]
    try:
        while any([not query.awaitTermination(1) for query in queries]):
            pass
    finally:
        for query in queries:
            query.stop()


def utc_day(ts: Column) -> Column:
    """UTC calendar date of a timestamp, whatever the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_seconds(ts) / F.lit(86400)).cast("int"))


@dataclass(frozen=True)
class StreamOutputs:
    clean: str
    quarantine: str


def ingest_filings_stream(
    spark: SparkSession, source: str, out: str, progress: str, available_now: bool = True,
) -> StreamOutputs:
    """Stream the route file into ``out/route_filings`` and ``out/route_filings_quarantine``.

    Valid rows are written once per ``filing_id``; late rows are kept, since no
    watermark limits the deduplication.
    """
    checked = route_filings_checked(read_table_stream(spark, "route_filings", source))
    outputs = StreamOutputs(f"{out}/route_filings", f"{out}/route_filings_quarantine")
    run_streams([
        frame.dropDuplicates(["filing_id"]).writeStream.format("parquet")
        .option("path", path).option("checkpointLocation", f"{progress}/{name}")
        .outputMode("append")
        for frame, path, name in ((checked.clean, outputs.clean, "clean"),
                                  (checked.quarantine, outputs.quarantine, "quarantine"))
    ], available_now)
    return outputs


def stream_route_filings_job(spark: SparkSession, folder: str) -> DataFrame:
    """Stream the route file into clean and quarantine tables, each filing once."""
    out = job_dir(spark, "stream_route_filings", folder)
    outputs = ingest_filings_stream(
        spark, table_files(folder, "route_filings"), out,
        stream_checkpoint_dir(spark, "stream_route_filings", out))
    return spark.read.schema(SCHEMAS["route_filings"]).parquet(outputs.clean)


STREAM_ROUTE_FILINGS_SQL = INGEST_ROUTE_FILINGS_SQL


def keep_current(
    counts: DataFrame, target: str, progress: str, available_now: bool,
    shape: Callable[[DataFrame], DataFrame] = lambda batch: batch,
) -> DataFrame:
    """Write the complete aggregate ``counts`` as a version of ``target`` after every batch."""

    def write(batch: DataFrame, batch_id: int) -> None:
        write_version(shape(batch), target)

    run_streams([counts.writeStream.outputMode("complete")
                 .option("checkpointLocation", progress).foreachBatch(write)], available_now)
    spark = counts.sparkSession
    return read_version(spark, target, shape(spark.createDataFrame([], counts.schema)).schema)


def daily_filing_counts_stream(
    spark: SparkSession, source: str, target: str, progress: str, available_now: bool = True,
) -> DataFrame:
    """Running ``(filing_day, airline, filings)`` counts, a new version of ``target`` each batch."""
    counts = (
        read_table_stream(spark, "route_filings", source)
        .dropDuplicates(["filing_id"])
        .groupBy(utc_day(F.col("filed_at")).alias("filing_day"), "airline")
        .agg(F.count(F.lit(1)).alias("filings"))
    )
    return keep_current(counts, target, progress, available_now)


def stream_daily_filing_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Running filing counts per UTC filing day and airline, late filings included."""
    out = job_dir(spark, "stream_daily_filing_counts", folder)
    return daily_filing_counts_stream(
        spark, table_files(folder, "route_filings"), f"{out}/daily_filing_counts",
        stream_checkpoint_dir(spark, "stream_daily_filing_counts", out))


STREAM_DAILY_FILING_COUNTS_SQL = """
SELECT CAST(DATE '1970-01-01' + CAST(floor(epoch(filed_at) / 86400) AS INTEGER) AS DATE)
         AS filing_day,
       airline, count(DISTINCT filing_id) AS filings
FROM route_filings GROUP BY 1, 2
"""


def watermarked_filing_counts_stream(
    spark: SparkSession, source: str, target: str, progress: str,
    lateness: str = LATENESS, window: str = WINDOW, available_now: bool = True,
) -> str:
    """Hourly ``(window_start, window_end, airline, filings)`` closed after ``lateness``.

    The watermark trails the latest ``filed_at`` seen by ``lateness``; an hour
    is emitted once the watermark passes its end, and filings older than the
    watermark are dropped.  Re-sent copies are dropped within the watermark,
    so the per-filing state is bounded too.  Output rows are final, so the
    sink appends them.
    """
    counts = (
        read_table_stream(spark, "route_filings", source)
        .withWatermark("filed_at", lateness)
        .dropDuplicatesWithinWatermark(["filing_id"])
        .groupBy(F.window("filed_at", window).alias("w"), "airline")
        .agg(F.count(F.lit(1)).alias("filings"))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "airline", "filings")
    )
    run_streams([counts.writeStream.format("parquet").option("path", target)
                 .option("checkpointLocation", progress).outputMode("append")], available_now)
    return target


def stream_watermarked_filing_counts_job(spark: SparkSession, folder: str) -> DataFrame:
    """Hourly filing counts per airline, each hour closed after two days of lateness."""
    out = job_dir(spark, "stream_watermarked_filing_counts", folder)
    target = watermarked_filing_counts_stream(
        spark, table_files(folder, "route_filings"), f"{out}/hourly_filing_counts",
        stream_checkpoint_dir(spark, "stream_watermarked_filing_counts", out))
    return spark.read.parquet(target)


def network_size_stream(
    spark: SparkSession, source: str, target: str, progress: str, available_now: bool = True,
) -> DataFrame:
    """``(airport_count, connection_count)`` of the connection graph, kept current.

    Each usable row contributes one connection key and two airport keys;
    the keys are deduplicated in the state store and counted per kind, so
    repeated and late rows change nothing after their first appearance.
    """
    def key(kind: str, a: Column, b: Column) -> Column:
        return F.struct(F.lit(kind).alias("kind"), a.alias("a"), b.alias("b"))

    src, dst, none = F.col("src"), F.col("dst"), F.lit("")
    keys = (
        read_table_stream(spark, "route_filings", source).filter(usable_pair(src, dst))
        .select(F.explode(F.array(key("connection", src, dst), key("airport", src, none),
                                  key("airport", dst, none))).alias("k"))
        .select("k.*")
    )
    counts = keys.dropDuplicates(["kind", "a", "b"]).groupBy("kind").agg(
        F.count(F.lit(1)).alias("n"))

    def one_row(batch: DataFrame) -> DataFrame:
        return batch.agg(*[
            F.coalesce(F.sum(F.when(F.col("kind") == kind, F.col("n"))), F.lit(0))
            .cast("bigint").alias(f"{kind}_count") for kind in ("airport", "connection")])

    return keep_current(counts, target, progress, available_now, one_row)


def stream_network_size_job(spark: SparkSession, folder: str) -> DataFrame:
    """Airport and connection counts of the connection graph, kept current from the stream."""
    out = job_dir(spark, "stream_network_size", folder)
    return network_size_stream(
        spark, table_files(folder, "route_filings"), f"{out}/network_size",
        stream_checkpoint_dir(spark, "stream_network_size", out))


STREAM_NETWORK_SIZE_SQL = """
WITH conns AS (SELECT DISTINCT src, dst FROM route_filings
               WHERE src IS NOT NULL AND dst IS NOT NULL AND src <> dst)
SELECT (SELECT count(*) FROM (SELECT src FROM conns UNION SELECT dst FROM conns)) AS airport_count,
       (SELECT count(*) FROM conns) AS connection_count
"""
