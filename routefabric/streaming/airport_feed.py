"""Streaming merge of the airport change feed into the registry.

The stream keeps, per airport, the winning change seen so far (latest
``changed_at``, ties to the larger ``update_id``) in the state store.  Every batch
gives the winners of the airports it mentions.  Their rows are made anew from the
original registry, so a late change never overwrites a newer one, whatever batch it
arrives in, and a restart from the checkpoint ends in the same table as the batch
merge.  The table is dealt into parts, and a batch writes only the parts that hold
its airports.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from routefabric.operators.updates import apply_changes, winning_changes
from routefabric.plans.quality_jobs import MERGE_AIRPORT_UPDATES_SQL
from routefabric.session import job_dir, materialize, stream_checkpoint_dir
from routefabric.sources import SCHEMAS, table_path
from routefabric.sources.parts import part_of, read_parts, replace_parts
from routefabric.sources.versions import current_version
from routefabric.streaming.filings import read_table_stream, run_streams, table_files

KEY = "airport_id"


def merge_updates_stream(
    spark: SparkSession, registry_path: str, updates_source: str, target: str, progress: str,
    available_now: bool = True, parts: int = 16,
) -> DataFrame:
    """Apply the change feed at ``updates_source`` to the registry; return the table ``target``.

    ``parts`` must stay the same for a table's whole life; choose it so that a part is
    a file of usual size.
    """
    schema = SCHEMAS["airport_registry"]
    base = spark.read.schema(schema).parquet(registry_path)
    if current_version(spark, target) is None:
        replace_parts(base, target, KEY, parts)
    winners = winning_changes(read_table_stream(spark, "airport_updates", updates_source))

    def write(batch: DataFrame, batch_id: int) -> None:
        batch = materialize(batch)
        part = part_of(KEY, parts)
        touched = [row.part for row in batch.select(part.alias("part")).distinct().collect()]
        if touched:
            changed = apply_changes(
                base.filter(part.isin(touched)).join(batch.select(KEY), KEY, "left_semi"), batch)
            others = read_parts(spark, target, schema, touched).join(
                batch.select(KEY), KEY, "left_anti")
            replace_parts(others.unionByName(changed), target, KEY, parts, touched)

    run_streams([winners.writeStream.outputMode("update")
                 .option("checkpointLocation", progress).foreachBatch(write)], available_now)
    return read_parts(spark, target, schema)


def stream_airport_updates_job(spark: SparkSession, folder: str) -> DataFrame:
    """Apply the airport change feed continuously to a registry table; restarts resume."""
    out = job_dir(spark, "airport_registry_feed", folder)
    return merge_updates_stream(
        spark, table_path(folder, "airport_registry"), table_files(folder, "airport_updates"),
        f"{out}/airport_registry", stream_checkpoint_dir(spark, "airport_registry_feed", out))


STREAM_AIRPORT_UPDATES_SQL = MERGE_AIRPORT_UPDATES_SQL
