"""Whole records in random order, in shards of equal length.

The order is that of a seeded hash of each record.  Records are first scattered over
buckets by their place in it, which fit into memory, and each bucket is sorted on its own.
Laid end to end the buckets are a random order of all records, which is cut into shards.
"""

from __future__ import annotations

from math import ceil

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routefabric.session import materialize_counted


def deal_into_shards(
    records: DataFrame, shards: int, size: Column, seed: int = 0, bucket_bytes: int = 16 << 20
) -> DataFrame:
    """``records`` with ``shard`` (0 to ``shards`` - 1) and ``slot``, the place in it from 0.

    Shards differ by one record at most.  ``size`` says how many bytes a record takes; a
    task holds a few buckets of about ``bucket_bytes``.  A record longer than that makes
    its own bucket larger, and so do many copies of one record.  Columns may hold nulls.
    The same seed deals the same records in the same way.  Columns of ``records`` named
    ``shard`` or ``slot`` are replaced.  Only the hashes are written ahead; the records
    move once, when the result is read.
    """
    if shards < 1:
        raise ValueError("shards must be at least 1")
    names = [F.col(f"`{name}`") for name in records.columns if name.lower() not in ("shard", "slot")]
    order = F.xxhash64(F.lit(seed), *names)
    hashes, seen = materialize_counted(
        records.select(order.alias("order"), size.cast("long").alias("size")), size=F.sum("size"))
    total, buckets = seen["rows"], max(1, ceil((seen["size"] or 0) / bucket_bytes))
    # The upper half of the hash, so that buckets follow each other in the order.
    bucket = F.shiftright((F.shiftright("order", 32) + (1 << 31)) * buckets, 32)
    # One row for each bucket, so a single task can add them up.
    before = Window.orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = hashes.groupBy(bucket.alias("bucket")).agg(F.count("*").alias("n")).select(
        "bucket", F.coalesce(F.sum("n").over(before), F.lit(0)).alias("start"))
    at = F.row_number().over(Window.partitionBy("bucket").orderBy("order")) - 1
    place, ahead = F.col("start") + F.col("at"), F.col("shard").cast("long") * total
    return (
        records.select(F.struct(*names).alias("record"), order.alias("order")).withColumn("bucket", bucket)
        .repartition(buckets, "bucket")
        .withColumn("at", at).join(F.broadcast(starts), "bucket")
        .select("record", place.alias("place"))
        .withColumn("shard", F.floor(F.col("place") * shards / F.lit(max(total, 1))).cast("int"))
        .select("record.*", "shard", (F.col("place") - F.ceil(ahead / shards)).alias("slot")))


def write_shards(dealt: DataFrame, path: str) -> None:
    """Write every shard into a folder of its own, ``path/shard=N``, in the order of the slots.

    A shard may take several files; ``slot`` stays with the records and gives their order.
    """
    dealt.sortWithinPartitions("shard", "slot").write.partitionBy("shard").parquet(path)
