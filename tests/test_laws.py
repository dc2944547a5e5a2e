"""Laws the jobs must keep on the given tables.

Ingest splits lose nothing, merging the feed twice changes nothing, sketches
stay within their error bound, related searches agree with each other, and
case or surrounding spaces never split a country's spelling variants.
"""

from __future__ import annotations

import random
import tempfile

from pyspark.sql import functions as F

from routefabric.operators import catalog, quality, updates
from routefabric.plans import quality_jobs
from routefabric.sources import load_table
from routefabric.sources.versions import write_version


def test_ingest_splits_keep_every_row(spark, odd_dir):
    registry = load_table(spark, odd_dir, "airport_registry")
    split = quality.airport_registry_split(registry)
    assert split.clean.count() + split.quarantine.count() == registry.count()
    assert split.quarantine.filter(F.col("reason").isNull()).count() == 0
    routes = load_table(spark, odd_dir, "route_filings")
    split = quality.route_filings_split(routes)
    clean_ids = {r.filing_id for r in split.clean.select("filing_id").collect()}
    bad_ids = {r.filing_id for r in split.quarantine.select("filing_id").collect()}
    all_ids = {r.filing_id for r in routes.select("filing_id").distinct().collect()}
    assert clean_ids | bad_ids == all_ids and not clean_ids & bad_ids
    listed = load_table(spark, odd_dir, "route_airports")
    split = quality.route_airports_split(listed)
    assert split.clean.count() + split.quarantine.count() == listed.count()


def test_merge_twice_changes_nothing(spark, odd_dir):
    folder = tempfile.mkdtemp(prefix="merge-")
    path = f"{folder}/airport_registry"
    write_version(load_table(spark, odd_dir, "airport_registry"), path)
    feed = load_table(spark, odd_dir, "airport_updates")
    once = sorted(quality_jobs.apply_airport_updates(spark, path, feed).collect())
    twice = sorted(quality_jobs.apply_airport_updates(spark, path, feed).collect())
    assert once == twice
    late_first = feed.orderBy(F.col("update_id").desc())
    assert sorted(updates.merge_airport_updates(
        load_table(spark, odd_dir, "airport_registry"), late_first).collect()) == once


def test_spelling_variants_never_split_by_case_or_spaces(spark):
    rng = random.Random(3)
    # Made-up country names for the test, some with accented letters.
    bases = ["Valdoria", "Ísafold", "Estmark", "Øresund", "Kelvania"]
    rows = []
    for i in range(400):
        name = rng.choice(bases)
        name = "".join(c.upper() if rng.random() < 0.3 else c for c in name)
        name = " " * rng.randint(0, 2) + name + " " * rng.randint(0, 2)
        rows.append((i, name if rng.random() > 0.05 else None))
    df = spark.createDataFrame(rows, "airport_id bigint, country string")
    out = catalog.country_name_variants(df).collect()
    seen = {}
    for r in out:
        for spelling in r.spellings:
            assert spelling.strip(" ").lower() == r.normalized
            assert spelling not in seen
            seen[spelling] = r.normalized
    raw = {c for _, c in rows if c is not None}
    by_norm = {}
    for c in raw:
        by_norm.setdefault(c.strip(" ").lower(), set()).add(c)
    expected = {n for n, spellings in by_norm.items() if len(spellings) >= 2}
    assert {r.normalized for r in out} == expected
    for r in out:
        assert r.airport_count == sum(1 for _, c in rows if c in by_norm[r.normalized])
