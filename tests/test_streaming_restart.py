"""Streaming jobs stopped part-way and restarted end in the batch result.

The tables are cut into several files, with re-sent copies and late rows
spread over them; the first run sees only the first files, the second run
(from the same progress folder) sees the rest.
"""

from __future__ import annotations

import tempfile
from collections import Counter

from pyspark.sql import Window
from pyspark.sql import functions as F

from routefabric.operators import graph, quality, updates
from routefabric.plans import quality_jobs
from routefabric.sources import load_table
from routefabric.sources.parts import part_paths
from routefabric.sources.versions import read_version, write_version
from routefabric.streaming import airport_feed, filings


def write_parts(df, folder: str, parts: int, seed: int) -> list[str]:
    """Write ``df`` as ``parts`` folders in a shuffled order, so copies and late rows spread."""
    ranked = df.withColumn("_part", F.ntile(parts).over(Window.orderBy(F.rand(seed))))
    paths = []
    for p in range(1, parts + 1):
        path = f"{folder}/part-{p:02d}"
        ranked.filter(F.col("_part") == p).drop("_part").coalesce(1).write.parquet(path)
        paths.append(path)
    return paths


def rows(df):
    return Counter(tuple(r) for r in df.collect())


def test_route_filings_stream_restart(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="stream-")
    routes = load_table(spark, odd_dir, "route_filings")
    parts = write_parts(routes, f"{scratch}/parts", 4, 7)
    inbox = f"{scratch}/inbox"
    out, progress = f"{scratch}/out", f"{scratch}/progress"
    for upto in (2, 4):
        for i, path in enumerate(parts[:upto]):
            spark.read.parquet(path).write.mode("ignore").parquet(f"{inbox}/p{i}")
        filings.ingest_filings_stream(spark, f"{inbox}/*", out, progress)
    got = spark.read.parquet(f"{out}/route_filings")
    expected = quality.route_filings_split(routes).clean
    assert rows(got) == rows(expected)
    assert got.count() == got.select("filing_id").distinct().count()


def test_counts_and_feed_streams_restart(spark, odd_dir):
    scratch = tempfile.mkdtemp(prefix="stream-")
    routes = load_table(spark, odd_dir, "route_filings")
    parts = write_parts(routes, f"{scratch}/parts", 3, 11)
    inbox = f"{scratch}/inbox"
    target, progress = f"{scratch}/daily", f"{scratch}/progress-daily"
    size_target, size_progress = f"{scratch}/size", f"{scratch}/progress-size"
    for upto in (1, 3):
        for i, path in enumerate(parts[:upto]):
            spark.read.parquet(path).write.mode("ignore").parquet(f"{inbox}/p{i}")
        daily = filings.daily_filing_counts_stream(spark, f"{inbox}/*", target, progress)
        size = filings.network_size_stream(
            spark, f"{inbox}/*", size_target, size_progress)
    expected = (
        routes.dropDuplicates(["filing_id"])
        .groupBy(filings.utc_day(F.col("filed_at")).alias("filing_day"), "airline")
        .agg(F.count(F.lit(1)).alias("filings"))
    )
    assert rows(daily) == rows(expected)
    assert rows(size) == rows(
        graph.network_size(graph.connections(routes)))

    registry = load_table(spark, odd_dir, "airport_registry")
    feed = load_table(spark, odd_dir, "airport_updates")
    feed_parts = write_parts(feed, f"{scratch}/feed-parts", 3, 13)
    feed_inbox = f"{scratch}/feed-inbox"
    registry_path = f"{scratch}/registry"
    registry.write.parquet(registry_path)
    merged, merge_progress = f"{scratch}/merged", f"{scratch}/progress-merge"
    for upto in (2, 3):
        for i, path in enumerate(feed_parts[:upto]):
            spark.read.parquet(path).write.mode("ignore").parquet(f"{feed_inbox}/p{i}")
        table = airport_feed.merge_updates_stream(
            spark, registry_path, f"{feed_inbox}/*", merged, merge_progress)
    assert rows(table) == rows(updates.merge_airport_updates(registry, feed))


def test_jobs_read_folder_tables_and_later_files(spark, small_dir):
    """A table stored as a folder is read whole, and a second run adds only what came since."""
    folder = tempfile.mkdtemp(prefix="stream-job-")
    routes = load_table(spark, small_dir, "route_filings")
    early = routes.filter("filing_id % 2 = 0")
    early.repartition(3).write.parquet(f"{folder}/route_filings.parquet")
    first = filings.stream_route_filings_job(spark, folder)
    assert rows(first) == rows(quality.route_filings_split(early).clean)
    routes.filter("filing_id % 2 = 1").coalesce(1).write.parquet(
        f"{folder}/route_filings_later.parquet")
    assert rows(filings.stream_route_filings_job(spark, folder)) == rows(
        quality.route_filings_split(routes).clean)
    assert rows(filings.stream_network_size_job(spark, folder)) == rows(
        graph.network_size(graph.connections(routes)))


def test_late_filings_are_dropped_after_the_watermark(spark):
    """Made-up filings: the second batch brings one from an hour that is already closed."""
    folder = tempfile.mkdtemp(prefix="late-")
    batches = ([(1, "2025-01-01 00:10:00"), (2, "2025-01-09 00:00:00")],
               [(3, "2025-01-01 00:20:00"), (4, "2025-01-20 00:00:00")],
               [(5, "2025-01-21 00:00:00")])
    for i, batch in enumerate(batches):
        frame = spark.createDataFrame(batch, "filing_id bigint, at string")
        frame.select("filing_id", F.lit("QZ").alias("airline"),
                     F.to_timestamp("at").alias("filed_at")).coalesce(1).write.parquet(
            f"{folder}/route_filings_{i}.parquet")
        target = filings.watermarked_filing_counts_stream(
            spark, filings.table_files(folder, "route_filings"), f"{folder}/out",
            f"{folder}/progress")
    got = {(r.window_start.day, r.filings) for r in spark.read.parquet(target).collect()}
    assert got == {(1, 1), (9, 1)}


def test_an_interrupted_merge_changes_nothing(spark, odd_dir):
    table = f"{tempfile.mkdtemp(prefix='versions-')}/registry"
    registry = load_table(spark, odd_dir, "airport_registry")
    feed = load_table(spark, odd_dir, "airport_updates")
    write_version(registry, table)
    # What a write that was stopped half-way leaves behind.
    registry.limit(3).write.option(
        "mapreduce.fileoutputcommitter.marksuccessfuljobs", "false"
    ).parquet(f"{table}/version-000000000001-stopped")
    assert rows(read_version(spark, table, registry.schema)) == rows(registry)
    merged = quality_jobs.apply_airport_updates(spark, table, feed)
    assert rows(merged) == rows(updates.merge_airport_updates(registry, feed))
    assert rows(read_version(spark, table, registry.schema)) == rows(merged)


def test_a_small_batch_writes_few_parts(spark, odd_dir):
    """One changed airport: all parts but its own stay where they were written before."""
    folder = tempfile.mkdtemp(prefix="parts-")
    registry = load_table(spark, odd_dir, "airport_registry")
    feed = load_table(spark, odd_dir, "airport_updates")
    registry.write.parquet(f"{folder}/registry")
    written = []
    for i, batch in enumerate([feed, feed.orderBy("update_id").limit(1)]):
        batch.coalesce(1).write.parquet(f"{folder}/feed/p{i}")
        table = airport_feed.merge_updates_stream(
            spark, f"{folder}/registry", f"{folder}/feed/*", f"{folder}/table", f"{folder}/progress")
        written.append(set(part_paths(spark, f"{folder}/table").items()))
        assert rows(table) == rows(updates.merge_airport_updates(registry, feed))
    assert len(written[0] - written[1]) == 1 and len(written[1]) > 4
