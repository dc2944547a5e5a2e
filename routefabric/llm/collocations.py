"""Phrases whose words stand together more often than chance, by language.

Every run of words gets a fingerprint from prefix polynomials, so that its cost does not
depend on its length.  First passes over the texts count fingerprints only, the longer
ones where the shorter runs in them are frequent.  The last pass finds a place of every
frequent run; the texts there give the words of these phrases, and of no others.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import cache

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from routefabric.llm.text_rows import KeyFilter
from routefabric.session import materialize, materialize_counted

UNKNOWN = "und"

_BREAKS = b".,;:!?\n\x0b\x0c\r"
_FOLDED = bytes(10 if c in _BREAKS else 32 if c == 9 else c + 32 if 65 <= c <= 90 else c
                for c in range(256))
_LETTERS, _LETTERS_AGAIN, _WORDS = (
    0x9E3779B97F4A7C15, 0xD1342543DE82EF95, 0xA0761D6478BD642F)
_TEXT_BYTES, _HASHED_BYTES, _WAITING_RUNS, _SENT_ROWS = 2 << 20, 1 << 18, 1 << 20, 1 << 16
_PARTS = 64


@cache
def _powers(base: int, size: int) -> tuple[np.ndarray, np.ndarray]:
    """Powers of an odd base modulo 2^64, and their inverses."""
    def rising(factor: int) -> np.ndarray:
        powers = np.full(size, factor, np.uint64)
        powers[0] = 1
        return np.cumprod(powers, dtype=np.uint64)
    return rising(base), rising(pow(base, -1, 1 << 64))


class PrefixPolynomial:
    """Polynomial fingerprints of any spans of a sequence, each from two prefix sums."""

    def __init__(self, values: np.ndarray, base: int) -> None:
        powers, self.inverses = _powers(base, 1 << len(values).bit_length())
        self.sums = np.zeros(len(values) + 1, np.uint64)
        np.cumsum(values * powers[:len(values)], out=self.sums[1:])

    def spans(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        return (self.sums[ends] - self.sums[starts]) * self.inverses[starts]


def _mixed(values: np.ndarray) -> np.ndarray:
    """Spread every bit over the whole number, so that sums of such numbers differ."""
    values = (values ^ (values >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    values = (values ^ (values >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return values ^ (values >> np.uint64(31))


def _parts(folded: bytes) -> Iterator[tuple[int, bytes]]:
    """``folded`` in pieces of limited size, cut between words."""
    start = 0
    while start < len(folded):
        end = start + _HASHED_BYTES
        if end < len(folded):
            ends = [at for at in (folded.find(b" ", end), folded.find(b"\n", end)) if at >= 0]
            end = min(ends, default=len(folded))
        yield start, folded[start:end]
        start = end


class _Runs:
    """The words of several texts, and the fingerprints of every run of them."""

    def __init__(self, texts: list[bytes], languages: np.ndarray, bases: tuple[int, ...]) -> None:
        folded = b"\n".join(texts).translate(_FOLDED)
        found = []
        for offset, part in _parts(folded):
            letters = np.frombuffer(part, np.uint8)
            inside = np.concatenate([[False], (letters != 32) & (letters != 10), [False]])
            edges = np.flatnonzero(inside[1:] != inside[:-1])
            starts, ends = edges[::2], edges[1::2]
            values = letters.astype(np.uint64) + np.uint64(1)
            found.append((starts + offset, ends + offset, *[
                _mixed(PrefixPolynomial(values, base).spans(starts, ends)) for base in bases]))
        self.starts, self.ends, *hashes = (
            [np.concatenate(column) for column in zip(*found)] if found
            else [np.zeros(0, np.int64)] * 2 + [np.zeros(0, np.uint64)] * len(bases))
        breaks = np.flatnonzero(np.frombuffer(folded, np.uint8) == 10)
        self.pieces = np.searchsorted(breaks, self.starts)
        lengths = np.array([len(text) + 1 for text in texts])
        self.text_starts = np.cumsum(lengths) - lengths
        self.texts = np.searchsorted(self.text_starts, self.starts, "right") - 1
        self.languages = languages[self.texts]
        self.words = [PrefixPolynomial(h, _WORDS) for h in hashes]

    def places(self, size: int) -> np.ndarray:
        """First words of the runs of ``size`` words that no break interrupts."""
        if size < 2:
            return np.arange(len(self.starts))
        return np.flatnonzero(self.pieces[:1 - size] == self.pieces[size - 1:])

    def keys(self, places: np.ndarray, size: int, which: int = 0) -> np.ndarray:
        run = self.words[which].spans(places, places + size)
        return _mixed(run + self.languages[places] + np.uint64(size)).view(np.int64)

    def hopeful(self, size: int, frequent: KeyFilter | None, counted: int) -> np.ndarray:
        """Places of runs that may be frequent, judged by the runs that ``frequent`` lets pass.

        Runs of up to ``counted`` words are looked up themselves.  A longer one is frequent
        only if the run without its last word and the one without its first both are.
        """
        places = self.places(size)
        if frequent is None or size == 0:
            return places
        parts = [(0, size)] if size <= counted else [(0, size - 1), (1, size - 1)]
        for shift, length in parts:
            places = places[frequent.passes(self.keys(places + shift, length))]
        return places


def _blocks(batches: Iterator[pa.RecordBatch]) -> Iterator[tuple[np.ndarray, list[bytes], np.ndarray]]:
    """Row numbers, texts and language keys of a few megabytes of text at a time."""
    rows, texts, languages, size = [], [], [], 0
    for batch in batches:
        numbers, keys = batch.column(0).to_numpy(), batch.column(1).to_numpy()
        for i, text in enumerate(batch.column(2)):
            text = text.as_py()
            rows.append(numbers[i])
            texts.append(text)
            languages.append(keys[i])
            size += len(text)
            if size >= _TEXT_BYTES:
                yield np.array(rows), texts, np.array(languages).view(np.uint64)
                rows, texts, languages, size = [], [], [], 0
    if texts:
        yield np.array(rows), texts, np.array(languages).view(np.uint64)


def _groups(*keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where each run of equal rows of sorted ``keys`` begins, and how long it is."""
    if not len(keys[0]):
        return np.zeros(0, np.int64), np.zeros(0, np.int64)
    new = np.concatenate([[True], np.any([key[1:] != key[:-1] for key in keys], axis=0)])
    first = np.flatnonzero(new)
    return first, np.diff(np.append(first, len(keys[0])))


def _sent(**columns: np.ndarray) -> Iterator[pa.RecordBatch]:
    """Rows of ``columns`` in batches small enough for both ends of the pipe."""
    for start in range(0, len(columns["key"]), _SENT_ROWS):
        yield pa.RecordBatch.from_arrays(
            [pa.array(column[start:start + _SENT_ROWS]) for column in columns.values()],
            names=list(columns))
    pa.default_memory_pool().release_unused()


def _count_runs(texts: DataFrame, sizes: tuple[int, ...], frequent: KeyFilter | None,
                counted: int) -> DataFrame:
    """``(key, seen)``: fingerprints of runs of words, counted within a task."""
    def merged(found: list[tuple[np.ndarray, np.ndarray]]) -> Iterator[pa.RecordBatch]:
        keys = np.concatenate([keys for keys, _ in found])
        order = np.argsort(keys)
        first, _ = _groups(keys[order])
        seen = np.concatenate([seen for _, seen in found])[order]
        return _sent(key=keys[order][first], seen=np.add.reduceat(seen, first))

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        found, waiting = [], 0
        for _, block, languages in _blocks(batches):
            runs = _Runs(block, languages, (_LETTERS,))
            for size in sizes:
                keys = np.sort(runs.keys(runs.hopeful(size, frequent, counted), size))
                first, seen = _groups(keys)
                if len(first):
                    found.append((keys[first], seen))
                    waiting += len(first)
            if waiting >= _WAITING_RUNS:
                yield from merged(found)
                found, waiting = [], 0
        if waiting:
            yield from merged(found)

    return texts.mapInArrow(rows, "key bigint, seen bigint")


def _locate_runs(texts: DataFrame, longest: int, frequent: KeyFilter | None,
                 fingerprint_bits: int) -> DataFrame:
    """``(key, seen, check, row, start, stop)``: runs of up to ``longest`` words and a place of each.

    ``check`` is a second fingerprint.  The run without words stands for all words of a
    language.
    """
    dropped = np.int64(64 - fingerprint_bits)

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for numbers, block, languages in _blocks(batches):
            runs = _Runs(block, languages, (_LETTERS, _LETTERS_AGAIN))
            for size in range(longest + 1):
                places = runs.hopeful(size, frequent, longest)
                keys = runs.keys(places, size) >> dropped
                checks = runs.keys(places, size, 1) >> np.int64(32)
                order = np.lexsort((checks, keys))
                first, seen = _groups(keys[order], checks[order])
                at = places[order[first]]
                text = runs.texts[at]
                stops = runs.ends[at + size - 1] if size else runs.starts[at]
                yield from _sent(
                    key=keys[order[first]], seen=seen, check=checks[order[first]], row=numbers[text],
                    start=runs.starts[at] - runs.text_starts[text],
                    stop=stops - runs.text_starts[text])

    return texts.mapInArrow(
        rows, "key bigint, seen bigint, check bigint, row bigint, start bigint, stop bigint")


def _read_phrases(places: DataFrame, texts: DataFrame) -> DataFrame:
    """``(language, phrase, seen)``: the words at ``places``, one space between them."""
    span = F.substring("text", (F.col("start") + 1).cast("int"),
                       (F.col("stop") - F.col("start")).cast("int")).cast("string")
    lowered = F.translate(span, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return places.join(texts, "row").select(
        "language", F.regexp_replace(lowered, "[ \\t]+", " ").alias("phrase"), "seen")


def frequent_phrases(
    docs: DataFrame, longest: int, least_seen: int, text_col: str = "text",
    language_col: str = "lang", fingerprint_bits: int = 64,
) -> DataFrame:
    """``(language, phrase, seen)``: runs of up to ``longest`` words seen ``least_seen`` times.

    All occurrences count, overlapping ones included.  Words end at spaces and tabs; runs
    end at ``. , ; : ! ?`` and line ends.  A to Z are lower-cased.  The phrase without words
    holds the number of all words of its language.  Documents without a language count
    under ``und``; null and empty texts hold no words.

    Where two fingerprints of different phrases agree, all their occurrences are read and
    counted by their words.  Shorter fingerprints make this happen more often and change
    no result.
    """
    texts = docs.select(F.col(language_col).alias("language"), F.col(text_col).alias("text"))
    texts = materialize(texts.filter("text <> ''").select(
        F.monotonically_increasing_id().alias("row"),
        F.coalesce("language", F.lit(UNKNOWN)).alias("language"),
        F.col("text").cast("binary").alias("text")))
    keyed = texts.select("row", F.xxhash64("language").alias("language_key"), "text")
    known, total, frequent = None, 0, None
    for size in range(2, max(longest, 2) + 1):
        sizes = (1, 2) if size == 2 else (size,)
        counts = _count_runs(keyed, sizes, frequent, size - 1).groupBy("key").agg(
            F.sum("seen").alias("seen"))
        found, metrics = materialize_counted(counts.filter(F.col("seen") >= least_seen).select("key"))
        known, total = found if known is None else known.union(found), total + metrics["rows"]
        frequent = KeyFilter.of(known, min(max((16 * total).bit_length(), 16), 29))
    runs = _locate_runs(keyed, longest, frequent, fingerprint_bits)
    places, metrics = materialize_counted(
        runs.groupBy("key").agg(
            F.sum("seen").alias("seen"), (F.min("check") != F.max("check")).alias("mixed"),
            *[F.first(column).alias(column) for column in ("row", "start", "stop")])
        .filter(F.col("seen") >= least_seen),
        mixed=F.sum(F.col("mixed").cast("int")))
    phrases = _read_phrases(places.filter("NOT mixed"), texts)
    if metrics["mixed"]:
        apart = _read_phrases(runs.join(places.filter("mixed").select("key"), "key", "left_semi"), texts)
        phrases = phrases.union(apart.groupBy("language", "phrase").agg(F.sum("seen").alias("seen"))
                                .filter(F.col("seen") >= least_seen))
    return phrases


def _joined(words: Column, start: Column, length: Column) -> Column:
    return F.array_join(F.slice(words, start, length), " ")


def find_collocations(
    docs: DataFrame, longest: int = 3, least_seen: int = 10, top: int = 2000,
    inner_percent: int = 50, text_col: str = "text", language_col: str = "lang",
) -> DataFrame:
    """The ``top`` phrases of two or more words of each language, best first.

    ``(language, rank, phrase, seen, first_seen, rest_seen, all_words, score)``.  A phrase
    is cut in two where its parts explain it best; the score is a million times its count
    squared over the product of the counts of both parts.  A phrase is left out if a
    longer one that holds it is seen at least ``inner_percent`` percent as often.  Equal
    scores go by count, then by phrase.  See ``frequent_phrases`` for words and nulls;
    an empty table gives no rows.
    """
    phrases = materialize(frequent_phrases(docs, longest, least_seen, text_col, language_col))
    words, n = F.split("phrase", " "), F.size(F.split("phrase", " "))
    several = phrases.filter(F.col("phrase").contains(" "))
    cut = F.explode(F.sequence(F.lit(1), n - 1)).alias("cut")
    halves = several.select("*", cut).select(
        "language", "phrase", "seen", "cut", _joined(words, F.lit(1), F.col("cut")).alias("first"),
        _joined(words, F.col("cut") + 1, n - F.col("cut")).alias("rest"))
    for part in ("first", "rest"):
        halves = halves.join(phrases.select(
            "language", F.col("phrase").alias(part), F.col("seen").alias(f"{part}_seen")),
            ["language", part])
    halves = halves.withColumn("score", F.expr("""
        1000000 * CAST(seen AS DECIMAL(16)) * CAST(seen AS DECIMAL(16))
        DIV (CAST(first_seen AS DECIMAL(16)) * CAST(rest_seen AS DECIMAL(16)))"""))
    scored = halves.groupBy("language", "phrase", "seen").agg(
        F.min(F.struct("score", "cut", "first_seen", "rest_seen")).alias("best"))
    inner = F.explode(F.flatten(F.transform(F.sequence(F.lit(2), n - 1), lambda length: F.transform(
        F.sequence(F.lit(1), n - length + 1), lambda start: _joined(words, start, length)))))
    outer = (several.filter(n > 2).select("language", inner.alias("phrase"), "seen")
             .groupBy("language", "phrase").agg(F.max("seen").alias("outer_seen")))
    kept = scored.join(outer, ["language", "phrase"], "left").filter(
        F.coalesce(100 * F.col("outer_seen") < inner_percent * F.col("seen"), F.lit(True)))
    # A language may have very many phrases, so they are thinned out in parts first.
    ranked, part = kept, F.pmod(F.xxhash64("phrase"), F.lit(_PARTS))
    for keys in (["language", part], ["language"]):
        order = Window.partitionBy(*keys).orderBy(
            F.desc("best.score"), F.desc("seen"), F.asc("phrase"))
        ranked = ranked.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    sizes = phrases.filter("phrase = ''").select("language", F.col("seen").alias("all_words"))
    return ranked.join(sizes, "language").select(
        "language", F.col("rank").cast("long").alias("rank"), "phrase", "seen", "best.first_seen",
        "best.rest_seen", "all_words", "best.score")
