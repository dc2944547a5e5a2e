"""Ranked search against scoring every document, and shards in random order; texts are made up."""

from __future__ import annotations

import math
import random
import re
from collections import Counter, defaultdict

import pytest

from routefabric.llm.jobs import benchmark_search_job, document_shards_job
from routefabric.llm.lexical_search import search_documents
from routefabric.llm.sharding import deal_into_shards, write_shards
from pyspark.sql import functions as F


def plain_terms(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", lowered)


def plain_search(docs, queries, top):
    """Every document scored for every query."""
    counts = {doc_id: Counter(plain_terms(text)) for doc_id, text in docs if plain_terms(text)}
    n, length = len(counts), sum(c.total() for c in counts.values())
    holding = Counter(term for c in counts.values() for term in c)
    out = []
    for query_id, text in queries:
        scores = []
        for doc_id, c in counts.items():
            m = 75 + 25 * c.total() * n // length
            score = sum(math.floor(1000 * math.log((2 * n + 2) / (2 * holding[t] + 1)))
                        * (1_000_000_000 * c[t] // (1000 * c[t] + 12 * m))
                        for t in plain_terms(text) if t in c)
            scores += [(-score, doc_id)] if score > 0 else []
        out += [(query_id, rank, doc_id, -score)
                for rank, (score, doc_id) in enumerate(sorted(scores)[:top], 1)]
    return out


def test_search_equals_scoring_every_document(spark):
    rng = random.Random(6)
    vocabulary = [f"{a}{b}" for a in "Aé日z0_" for b in "xYz789"] * 3 + [f"rare{i}" for i in range(300)]
    docs = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 3, 30, 400])))) for i in range(900)]
    docs += [(1000 + i, docs[5][1]) for i in range(30)] + [(2000, None), (2001, ""), (2002, "- _ -")]
    queries = [(i, " ".join(rng.choices(vocabulary, k=rng.choice([1, 2, 40])))) for i in range(60)]
    queries += [(70, docs[5][1]), (71, "nowhere"), (72, ""), (73, None)]
    frame = spark.createDataFrame([(*doc, 0, 0) for doc in docs], "doc_id int, text string, rank int, score int")
    asked = spark.createDataFrame(queries + queries[:3], "query_id int, text string")
    found = search_documents(frame.repartition(3), asked, top=7)
    assert sorted(map(tuple, found.collect())) == plain_search(docs, queries, 7)
    assert search_documents(frame.limit(0), asked).count() == 0
    assert search_documents(frame, asked.limit(0)).count() == 0


def test_search_for_benchmark_items(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet").select("doc_id", "text").collect()
    items = spark.read.parquet(f"{small_dir}/benchmark.parquet").select("item_id", "text").collect()
    found = benchmark_search_job(spark, small_dir)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(tuple, found.collect())) == sorted(plain_search(docs, items, 20))


@pytest.mark.parametrize("shards,n", [(1, 10), (7, 1000), (24, 5), (5, 0)])
def test_shards_hold_every_record_once(spark, shards, n):
    rows = [(i % 9 or None, "x" * (i % 50), i) for i in range(n)]
    records = spark.createDataFrame(rows + rows[:n // 2], "shard int, text string, id int")
    dealt = deal_into_shards(records.repartition(3), shards, F.length("text") + 8, bucket_bytes=2000)
    found = dealt.collect()
    assert Counter((r.text, r.id) for r in found) == Counter((t, i) for _, t, i in rows + rows[:n // 2])
    slots = defaultdict(list)
    for r in found:
        slots[r.shard].append(r.slot)
    sizes = [len(slots[shard]) for shard in range(shards)]
    assert sum(sizes) == len(found) and max(sizes) - min(sizes) <= 1
    assert all(sorted(s) == list(range(len(s))) for s in slots.values())


def test_order_is_random_and_repeatable(spark, tmp_path):
    spark.range(4000).repartition(4).write.parquet(f"{tmp_path}/records")
    records = spark.read.parquet(f"{tmp_path}/records")

    def dealt(seed):
        rows = deal_into_shards(records, 4, F.lit(8), seed, bucket_bytes=1000).orderBy("shard", "slot")
        return [r.id for r in rows.collect()]

    first = dealt(1)
    assert first == dealt(1) != dealt(2)
    # Neighbours in a random order of n numbers differ by a third of n on average.
    assert abs(sum(abs(a - b) for a, b in zip(first, first[1:])) / 4000 - 4000 / 3) < 80
    assert abs(sum(first[:1000]) / 1000 - 2000) < 150


def test_written_shards(spark, small_dir, tmp_path):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    write_shards(deal_into_shards(docs, 3, F.octet_length("text")), f"{tmp_path}/shards")
    back = spark.read.parquet(f"{tmp_path}/shards")
    assert back.select(docs.columns).exceptAll(docs).count() == 0 and back.count() == docs.count()
    rows = {r.doc_id: r for r in document_shards_job(spark, small_dir).collect()}
    assert len(rows) == docs.count() and {r.law for r in rows.values()} == {"rows"}
    text = docs.filter("text IS NOT NULL").first()
    assert rows[text.doc_id].size == len(text.text.encode()) + 8


def test_shards_of_documents_hold_their_texts(spark, small_dir):
    docs = spark.read.parquet(f"{small_dir}/documents.parquet")
    places = document_shards_job(spark, small_dir)
    folders = {path.rsplit("/shard=", 1)[0] for path in places.inputFiles()}
    written = spark.read.parquet(*folders)
    assert written.select(docs.columns).exceptAll(docs).count() == 0 and written.count() == docs.count()
    assert written.select("doc_id", "shard", "slot").exceptAll(places.select("doc_id", "shard", "slot")).isEmpty()
