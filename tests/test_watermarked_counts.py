"""Hourly counts closed by a watermark.

With the whole route file in one batch nothing is late yet, so every hour
that closes before the final watermark (latest filing time minus the
lateness allowance) is emitted with its full count, and later hours stay
open.
"""

from __future__ import annotations

import datetime as dt
import tempfile
from collections import Counter

from pyspark.sql import functions as F

from routefabric.sources import load_table
from routefabric.streaming import filings


def test_closed_hours_have_full_counts(spark, small_dir):
    scratch = tempfile.mkdtemp(prefix="hourly-")
    target = filings.watermarked_filing_counts_stream(
        spark, filings.table_files(small_dir, "route_filings"), f"{scratch}/hourly",
        f"{scratch}/progress", lateness="2 days",
    )
    got = spark.read.parquet(target)
    routes = load_table(spark, small_dir, "route_filings")
    latest = routes.agg(F.max("filed_at")).first()[0]
    watermark = latest - dt.timedelta(days=2)
    expected = (
        routes.dropDuplicates(["filing_id"])
        .groupBy(F.window("filed_at", "1 hour").alias("w"), "airline")
        .agg(F.count(F.lit(1)).alias("filings"))
        .filter(F.col("w.end") <= F.lit(watermark))
        .select(F.col("w.start").alias("window_start"), F.col("w.end").alias("window_end"),
                "airline", "filings")
    )
    assert got.count() > 0
    assert Counter(tuple(r) for r in got.collect()) == Counter(tuple(r) for r in expected.collect())
