"""Phrases that stand together, against plain counting, on made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter, defaultdict

import pytest

from routefabric.llm.collocations import find_collocations, frequent_phrases

SCHEMA = "lang string, text string, row int, seen int, language int"


def pieces(text):
    lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
    return [re.findall(r"[^ \t]+", piece) for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered)]


def counts_of(rows, longest):
    counts, words = defaultdict(Counter), Counter()
    for lang, text in rows:
        for piece in pieces(text):
            words[lang or "und"] += len(piece)
            for size in range(1, longest + 1):
                counts[lang or "und"].update(
                    tuple(piece[i:i + size]) for i in range(len(piece) - size + 1))
    return counts, words


def plain_collocations(rows, longest, least, top):
    out = []
    counts, words = counts_of(rows, longest)
    for lang, seen in counts.items():
        likely = {p: a for p, a in seen.items() if len(p) > 1 and a >= least}
        ranked = []
        for phrase, a in likely.items():
            holders = [b for p, b in likely.items() if len(p) > len(phrase) and any(
                p[i:i + len(phrase)] == phrase for i in range(len(p)))]
            if any(100 * b >= 50 * a for b in holders):
                continue
            cuts = [(1_000_000 * a * a // (seen[phrase[:k]] * seen[phrase[k:]]), k)
                    for k in range(1, len(phrase))]
            score, k = min(cuts)
            ranked.append((-score, -a, " ".join(phrase).encode(), seen[phrase[:k]], seen[phrase[k:]]))
        for rank, (score, a, phrase, left, right) in enumerate(sorted(ranked)[:top], 1):
            out.append((lang, rank, phrase.decode(), -a, left, right, words[lang], -score))
    return sorted(out)


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(4)
    vocabulary = ["New", "york", "city", "été", "Ça", "a", "b", "日本", "x\x00", "x", "the", "\x1fq"]
    seams = [" ", " ", " ", " ", "  ", "\t ", ". ", ",", "\n", "\r\n", " - "]
    made = [(rng.choice(["en", "en", "en", "fr", None]), "".join(
        rng.choice(vocabulary) + rng.choice(seams) for _ in range(rng.choice([0, 1, 5, 60]))))
        for _ in range(120)]
    return [*made, ("en", None), ("en", ""), ("xx", "only once"), *[("en", " New York City ")] * 30]


@pytest.mark.parametrize("longest,top", [(2, 2000), (3, 2000), (3, 7), (4, 2000)])
def test_collocations_equal_plain_counting(spark, rows, longest, top):
    docs = spark.createDataFrame([(*row, 0, 0, 0) for row in rows], SCHEMA)
    found = find_collocations(docs.repartition(3), longest, 3, top)
    assert sorted(map(tuple, found.collect())) == plain_collocations(rows, longest, 3, top)


def test_phrases_whose_fingerprints_agree(spark, rows):
    docs = spark.createDataFrame([(*row, 0, 0, 0) for row in rows], SCHEMA)
    found = frequent_phrases(docs, 3, 5, fingerprint_bits=6).collect()
    counts, _ = counts_of(rows, 3)
    assert sorted(tuple(row) for row in found if row.phrase) == sorted(
        (lang, " ".join(phrase), n) for lang, seen in counts.items()
        for phrase, n in seen.items() if n >= 5)


def test_scores_of_very_frequent_phrases_are_exact(spark):
    """Millions of occurrences in one long text: the products pass 64 bits."""
    text = "some words " * 3_200_000
    docs = spark.createDataFrame([(None, text)], "lang string, text string")
    top = find_collocations(docs, longest=2).first()
    assert tuple(top) == ("und", 1, "some words", 3_200_000, 3_200_000, 3_200_000, 6_400_000, 1_000_000)


def test_no_texts(spark):
    docs = spark.createDataFrame([], "lang string, text string")
    assert find_collocations(docs).count() == 0
