"""Near duplicates, shared passages and benchmark items against brute force, on made-up texts."""

from __future__ import annotations

import random
import re
from collections.abc import Sequence

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from routefabric.llm import chunk_repeats, repeats
from routefabric.llm.chunk_repeats import repeated_chunks
from routefabric.llm.decontamination import drop_contaminated, find_contamination
from routefabric.llm.near_duplicates import (
    drop_near_duplicates,
    near_duplicate_groups,
    similar_fingerprints,
)
from routefabric.llm.suffix_repeats import repeated_passages

DOCS = "doc_id bigint, text string, key string, start int, fp string"


def words(rng: random.Random, n: int) -> str:
    return " ".join("".join(rng.choices("abcdefghij", k=rng.randint(2, 8))) for _ in range(n))


@pytest.fixture(scope="module")
def texts() -> dict[int, str | None]:
    rng = random.Random(1)
    base, passage = words(rng, 400), words(rng, 60)
    made = {i: words(rng, rng.randint(1, 300)) for i in range(40)}
    made |= {50 + i: base.replace(" ", "  ", 1) for i in range(5)}
    for i in range(60, 80):
        edited = base.split()
        edited[rng.randrange(400)] = "other"
        made[i] = " ".join(edited)
    made |= {90 + i: f"{words(rng, 30 + i)} {passage} {words(rng, 20)}" for i in range(6)}
    made |= {100: None, 101: "", 102: " \n\t", 103: "é" * 3000, 104: "a " * 5000, 105: "one two"}
    return made


@pytest.fixture(scope="module")
def docs(spark, texts):
    """The texts, a repeated row, a null id, and columns named like the operators' own."""
    rows = [(i, text, "k", 7, "f") for i, text in texts.items()]
    return spark.createDataFrame([*rows, rows[3], (None, texts[50], "k", 7, "f")], DOCS)


def simhash(text: str | None) -> int:
    text = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    found = re.findall(r"[^\x20\x09-\x0D]+", text)
    if not found:
        return 0
    shingles = [" ".join(found[i:i + 4]) for i in range(max(1, len(found) - 3))]
    hashes = [xxhash.xxh64_intdigest(s.encode(), 42) for s in shingles]
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def test_near_duplicate_groups(docs, texts):
    prints = {i: simhash(text) for i, text in texts.items()}
    group = {i: i for i in texts}
    for _ in texts:
        group = {i: min(group[j] for j in texts if (prints[i] ^ prints[j]).bit_count() <= 4)
                 for i in texts}
    got = near_duplicate_groups(docs).collect()
    assert len(got) == len(texts) + 2
    assert {r.doc_id: r.component_id for r in got if r.doc_id is not None} == group
    assert all(r.fp % (1 << 64) == prints[r.doc_id] for r in got if r.doc_id is not None)
    kept = drop_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert {r.doc_id for r in kept.collect()} == {*group.values(), None}


def holders(texts: dict[int, str | None], length: int) -> set[int]:
    held: dict[str, set[int]] = {}
    for i, text in texts.items():
        found = (text or "").split()
        for at in range(len(found) - length + 1):
            held.setdefault(" ".join(found[at:at + length]), set()).add(i)
    return {i for ids in held.values() if len(ids) > 1 for i in ids}


def test_shared_passages(docs, texts):
    got = repeated_passages(docs).collect()
    assert {r.doc_id for r in got} == holders(texts, 50)
    passage = next(r for r in got if r.doc_id == 95)
    assert (passage.start, passage.end, passage.other_doc_id) == (35, 95, 90)
    chunks = repeated_chunks(docs).collect()
    assert {r.doc_id for r in chunks} == holders(texts, 50)
    whole = {i: text or "" for i, text in texts.items()}
    assert {tuple(row) for row in chunks} == shared_runs(whole, 150)


def test_passages_whose_middle_is_more_common(spark):
    """Two documents share 55 words; documents before, between and after them hold 45 of those."""
    rng = random.Random(2)
    whole = words(rng, 55).split()
    held = {i: whole if i in (2, 4) else whole[5:50] for i in range(1, 6)}
    docs = spark.createDataFrame(
        [(i, f"{words(rng, 30)} {' '.join(part)} {words(rng, 30)}") for i, part in held.items()],
        "doc_id bigint, text string")
    got = {(r.doc_id, r.start, r.end, r.other_doc_id) for r in repeated_passages(docs).collect()}
    assert got == {(2, 30, 85, 2), (4, 30, 85, 2)}


def test_short_passages_are_found_by_chunks(spark):
    """Each of 100 passages of about 200 bytes stands in two documents, at other places."""
    rng = random.Random(3)
    passages = [words(rng, 34)[:200] for _ in range(100)]
    docs = spark.createDataFrame(
        [(i, f"{words(rng, 5 + i % 50)} {passages[i % 100]} {words(rng, 40)}") for i in range(200)],
        "doc_id bigint, text string")
    assert {r.doc_id for r in repeated_chunks(docs).collect()} == set(range(200))


def test_cells_of_fingerprints_are_not_broadcast(spark, tmp_path, capsys):
    spark.range(1000).select(F.xxhash64("id").alias("fp")).write.parquet(f"{tmp_path}/prints")
    similar_fingerprints(spark.read.parquet(f"{tmp_path}/prints"), 4).explain()
    plan = capsys.readouterr().out
    assert "SortMergeJoin" in plan and "Broadcast" not in plan


def test_empty_tables(docs):
    none = docs.limit(0)
    for found in (near_duplicate_groups(none), repeated_passages(none), repeated_chunks(none),
                  find_contamination(none, docs.withColumnRenamed("doc_id", "item_id"))):
        assert found.count() == 0


def test_benchmark_items_with_other_values(spark):
    """Made-up questions: changed numbers and names are found, unless filled inconsistently."""
    item = ("Today Anna buys 12 red apples at the market and gives 12 of them to the old "
            "baker before she walks 3 km home with Anna the dog.")
    texts = {1: f"some words. {item} more words", 2: item.replace("12", "40").replace("Anna", "Mia"),
             3: item.replace("12", "40", 1), 4: "nothing of the kind is written in here at all",
             5: None, 6: ""}
    docs = spark.createDataFrame([*texts.items(), (None, item)], "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, item), (8, None), (9, "too short")],
                                  "item_id bigint, text string")
    assert {(r.doc_id, r.item_id) for r in find_contamination(docs, bench).collect()} == {
        (1, 7), (2, 7)}
    assert {r.doc_id for r in drop_contaminated(docs, bench).collect()} == {3, 4, 5, 6, None}
    assert find_contamination(docs, bench.limit(0)).count() == 0


def test_benchmark_items_with_longer_names_and_more_words(spark):
    """A made-up question whose names have other numbers of words, and one with words put in."""
    item = ("On Monday the teacher Maria Lopez buys 12 red apples for her class and then Maria Lopez "
            "gives 3 of them to the baker next door before Maria Lopez walks home with the rest of "
            "the fruit in a bag.")
    found = item.split()
    for at in (30, 20, 10):
        found.insert(at, "quickly")
    texts = {1: item.replace("Maria Lopez", "Tom"), 2: " ".join(found),
             3: item.replace("Maria Lopez", "Tom", 1)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    bench = spark.createDataFrame([(7, item)], "item_id bigint, text string")
    assert {r.doc_id for r in find_contamination(docs, bench).collect()} == {1, 2}


def test_benchmark_items_without_windows(spark):
    """Made-up items that are short, or mostly numbers and names, are found word for word."""
    items = {1: "What is seven times eight?", 2: "Add 12 34 56 78 90 11 and 13 14 15 16",
             3: "Does Ana Maria de Souza Lima like tea"}
    docs = spark.createDataFrame(
        [(i, f"Some words. {item} More words.") for i, item in items.items()]
        + [(4, "what is seven times nine"), (5, items[2].replace("12", "21")),
           (6, "Well. Does Jo de Wit like tea")],
        "doc_id bigint, text string")
    bench = spark.createDataFrame(list(items.items()), "item_id bigint, text string")
    assert {(r.doc_id, r.item_id, r.start) for r in find_contamination(docs, bench).collect()} == {
        (1, 1, 2), (2, 2, 2), (3, 3, 2), (6, 3, 1)}


def shared_runs(found: dict[int, Sequence[str]], length: int) -> set[tuple[int, int, int, int]]:
    """Merged runs of ``length`` parts that two texts hold, with the least id that shares one."""
    held: dict[tuple[str, ...], set[int]] = {}
    for i, run in found.items():
        for at in range(len(run) - length + 1):
            held.setdefault(tuple(run[at:at + length]), set()).add(i)
    spans = []
    for i, run in found.items():
        mine: list[list[int]] = []
        for at in range(len(run) - length + 1):
            ids = held[tuple(run[at:at + length])]
            if len(ids) < 2:
                continue
            if mine and at <= mine[-1][1]:
                mine[-1][1:] = [at + length, min(mine[-1][2], *ids)]
            else:
                mine.append([at, at + length, min(ids)])
        spans += [(i, *span) for span in mine]
    return set(spans)


@pytest.mark.parametrize("most_suffixes", [50_000, 3])
def test_passages_equal_brute_force(spark, most_suffixes):
    """Cuts of a few sources, repeated lines and few different words, in one way and in the other."""
    rng = random.Random(4)
    sources = [words(rng, 150).split() for _ in range(4)]
    line = words(rng, 7).split()
    texts = {}
    for i in range(150):
        parts = []
        for _ in range(rng.randint(1, 4)):
            source, at = rng.choice(sources), rng.randrange(100)
            parts += source[at:at + rng.randint(20, 80)]
            parts += rng.choice([[], line * rng.randint(1, 12), ["a"] * rng.randint(1, 70),
                                 words(rng, 9).split()])
        texts[i] = " ".join(parts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = repeated_passages(docs, most_suffixes=most_suffixes).collect()
    assert {tuple(row) for row in got} == shared_runs({i: text.split() for i, text in texts.items()}, 50)


@pytest.mark.parametrize("most_chunks", [50_000, 3])
def test_chunks_equal_brute_force(spark, most_chunks):
    """Cuts of a few sources with accents, repeated lines and runs of one letter."""
    rng = random.Random(5)
    sources = [words(rng, 150).replace("a", "é").replace("b", "日") for _ in range(4)]
    line = words(rng, 5)
    texts = {}
    for i in range(100):
        parts = []
        for _ in range(rng.randint(1, 4)):
            source, at = rng.choice(sources), rng.randrange(400)
            parts.append(source[at:at + rng.randint(50, 300)])
            parts.append(rng.choice(["", line * rng.randint(1, 9), "a" * rng.randint(1, 250)]))
        texts[i] = "".join(parts)
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    got = repeated_chunks(docs, most_chunks=most_chunks).collect()
    assert {tuple(row) for row in got} == shared_runs(texts, 150)


def test_least_digests_of_all_ranges_are_found_at_once(monkeypatch):
    compared = []

    def least_of(*args):
        compared.append(args)
        return repeats.least_of(*args)

    monkeypatch.setattr(chunk_repeats, "least_of", least_of)
    rng = np.random.default_rng(5)
    digests = rng.integers(0, 9, 60).astype(np.uint64)
    lows = np.sort(rng.integers(0, 61, 200))
    highs = np.minimum(lows + rng.integers(0, 20, 200), 60)
    found = chunk_repeats.least_in_ranges(digests, lows, highs)
    assert found.tolist() == [min(range(low, high), key=lambda i: (digests[i], i), default=-1)
                              for low, high in zip(lows.tolist(), highs.tolist())]
    assert len(compared) == 1
    assert chunk_repeats.least_in_ranges(digests[:0], lows[:2] * 0, lows[:2] * 0).tolist() == [-1, -1]
