"""The best documents for every query of a set, found without scoring all documents.

The impact of a term in a document grows with its share of the text.  A document's sketch
holds, for each of a few thousand hash values, the greatest impact among its terms with
that value.  Looking up the terms of a query there can only overrate the document, so
documents are scored in order of that bound until it falls below the worst score kept.
"""

from __future__ import annotations

import heapq
import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass
from itertools import chain
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

_FOLDED = bytes(c if chr(c).isdigit() or 97 <= c <= 122 or c > 127 else c + 32 if 65 <= c <= 90
                else 32 for c in range(256))
_SKETCH_SIZE = 4096
_TEXT_BYTES, _TEXTS = 4 << 20, 1000
_QUERY_BYTES, _QUERIES = 4 << 20, 1000
# Sketches hold 32-bit floats; sums of as many as a sketch has are right to one part in 4000.
_ROUNDING = 1.001
_PARTS = 64


def terms(text: bytes) -> list[bytes]:
    """Runs of digits, Latin letters and characters beyond ASCII; A to Z are lower-cased."""
    return text.translate(_FOLDED).split()


@dataclass(frozen=True)
class Corpus:
    """What scores need to know of all documents: how many have terms, their terms in all,
    and how many documents hold each term of the queries."""

    documents: int
    terms: int
    holding: dict[bytes, int]

    @classmethod
    def measure(cls, texts: DataFrame, vocabulary: frozenset[bytes]) -> Corpus:
        def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
            holding, documents, length = Counter(), 0, 0
            for batch in batches:
                for text in batch.column(1):
                    found = terms(text.as_py())
                    documents, length = documents + bool(found), length + len(found)
                    holding.update(vocabulary.intersection(found))
            yield pa.RecordBatch.from_arrays(
                [pa.array([None, *holding], pa.binary()), pa.array([documents, *holding.values()]),
                 pa.array([length, *[0] * len(holding)])], names=["term", "holding", "length"])

        counted = texts.mapInArrow(rows, "term binary, holding bigint, length bigint")
        found = {row[0] and bytes(row[0]): row[1:] for row in counted.groupBy("term").agg(
            F.sum("holding"), F.sum("length")).collect()}
        documents, length = found.pop(None, (0, 0))
        return cls(documents, length, {term: n for term, (n, _) in found.items()})

    def weight(self, term: bytes) -> int:
        return math.floor(1000 * math.log(
            (2 * self.documents + 2) / (2 * self.holding.get(term, 0) + 1)))

    def length_norm(self, length: int) -> int:
        return 75 + 25 * length * self.documents // self.terms


def impact(count, norm):
    """Impact of a term seen ``count`` times in a text with ``norm``; numbers or arrays."""
    return 1_000_000_000 * count // (1000 * count + 12 * norm)


class _Search:
    """A batch of queries, and the best documents that one task has found for each."""

    def __init__(self, queries: list[dict[bytes, int]], top: int) -> None:
        self.queries, self.top = queries, top
        places = [[crc32(term) % _SKETCH_SIZE for term in query] for query in queries]
        used = sorted(set(chain(*places)))
        self.column = np.full(_SKETCH_SIZE, -1)
        self.column[used] = np.arange(len(used))
        self.weights = np.zeros((len(used), len(queries)), np.float32)
        for i, (query, at) in enumerate(zip(queries, places)):
            np.add.at(self.weights[:, i], self.column[at], list(query.values()))
        self.found: list[list[tuple[int, _Last]]] = [[] for _ in queries]

    def sketches(self, counts: list[Counter], norms: list[int]) -> np.ndarray:
        """Greatest impact at every hash value that a query looks up, a row for each document."""
        sizes = [len(count) for count in counts]
        size = sum(sizes)
        column = self.column[np.fromiter(map(crc32, chain(*counts)), np.int64, size) % _SKETCH_SIZE]
        seen = np.fromiter(chain(*[count.values() for count in counts]), np.int64, size)
        row, looked_up = np.repeat(np.arange(len(counts)), sizes), column >= 0
        sketches = np.zeros((len(counts), len(self.weights)), np.float32)
        np.maximum.at(sketches, (row[looked_up], column[looked_up]),
                      impact(seen, np.repeat(norms, sizes))[looked_up])
        return sketches

    def add(self, ids: list, counts: list[Counter], norms: list[int]) -> None:
        bounds = (self.sketches(counts, norms) @ self.weights).T * _ROUNDING
        for query, found, bound in zip(self.queries, self.found, bounds):
            least = found[0][0] if len(found) == self.top else 1
            likely = np.flatnonzero(bound >= least)
            for at in likely[np.argsort(-bound[likely])].tolist():
                if len(found) == self.top and bound[at] < found[0][0]:
                    break
                count, norm = counts[at], norms[at]
                score = sum(weight * impact(count[term], norm)
                            for term, weight in query.items() if term in count)
                if score > 0:
                    push = heapq.heappush if len(found) < self.top else heapq.heappushpop
                    push(found, (score, _Last(ids[at])))


class _Last:
    """An id that sorts the other way round, as the smaller of two ids is the better."""

    __slots__ = ("id",)

    def __init__(self, value) -> None:
        self.id = value

    def __lt__(self, other: _Last) -> bool:
        return other.id < self.id

    def __eq__(self, other: object) -> bool:
        return self.id == other.id


def _search(texts: DataFrame, queries: list[Counter], top: int) -> DataFrame:
    """``(query, doc_id, score)``: the best documents of every task for each query."""
    corpus = Corpus.measure(texts, frozenset(chain(*queries)))
    weighted = [{term: n * corpus.weight(term) for term, n in query.items() if term in corpus.holding}
                for query in queries]

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        search = _Search(weighted, top)
        ids, counts, norms, size, kind = [], [], [], 0, None
        for batch in batches:
            kind = batch.column(0).type
            for doc_id, text in zip(batch.column(0), batch.column(1)):
                text = text.as_py()
                found = terms(text)
                if not found:
                    continue
                ids.append(doc_id.as_py())
                counts.append(Counter(found))
                norms.append(corpus.length_norm(len(found)))
                size += len(text)
                if size >= _TEXT_BYTES or len(ids) == _TEXTS:
                    search.add(ids, counts, norms)
                    ids, counts, norms, size = [], [], [], 0
        if ids:
            search.add(ids, counts, norms)
        best = [(i, last.id, score) for i, found in enumerate(search.found) for score, last in found]
        if best:
            query, doc_id, score = zip(*best)
            yield pa.RecordBatch.from_arrays(
                [pa.array(query, pa.int32()), pa.array(doc_id, kind), pa.array(score, pa.int64())],
                names=["query", "doc_id", "score"])

    kind = texts.schema["doc_id"].dataType.simpleString()
    return texts.mapInArrow(rows, f"query int, doc_id {kind}, score bigint")


def _batches(queries: DataFrame) -> Iterator[list[tuple]]:
    """Queries ``(query_id, text)`` in lists of limited length and size."""
    batch, size = [], 0
    for row in queries.toLocalIterator():
        batch.append(row)
        size += len(row.text)
        if len(batch) == _QUERIES or size >= _QUERY_BYTES:
            yield batch
            batch, size = [], 0
    if batch:
        yield batch


def search_documents(
    docs: DataFrame, queries: DataFrame, top: int = 20, id_col: str = "doc_id",
    text_col: str = "text", query_id_col: str = "query_id", query_text_col: str = "text",
) -> DataFrame:
    """``(query_id, rank, doc_id, score)``: the ``top`` best documents for each query.

    Scores are whole numbers above 0 and exact; of equal ones the smaller id comes first.
    Rare terms weigh more, terms that make up more of a text count more, and a term that
    stands in a query twice counts twice.  All documents are searched, in whole.  Queries
    are taken in batches of a thousand, each a search of its own over the documents.

    Documents and queries with a null id or text are left out, as are those without terms.
    Equal rows of ``queries`` are one query; another text under the same id is a query of
    its own.  Repeated documents each take a rank.
    """
    texts = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    texts = texts.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    wanted = queries.select(F.col(query_id_col).alias("query_id"), F.col(query_text_col).alias("text"))
    wanted = wanted.filter("query_id IS NOT NULL AND text IS NOT NULL").distinct()
    spark, name = docs.sparkSession, wanted.schema["query_id"].dataType.simpleString()
    kind = texts.schema["doc_id"].dataType.simpleString()
    best = spark.createDataFrame([], f"query int, doc_id {kind}, score bigint, batch int, query_id {name}")
    for number, batch in enumerate(_batches(wanted)):
        ids = spark.createDataFrame([(i, row.query_id) for i, row in enumerate(batch)],
                                    f"query int, query_id {name}")
        found = _search(texts, [Counter(terms(row.text.encode())) for row in batch], top)
        best = best.unionByName(found.join(ids, "query").withColumn("batch", F.lit(number)))
    # Every task sends its own best, so they are thinned out in parts before the last ranking.
    part = F.pmod(F.xxhash64("doc_id"), F.lit(_PARTS))
    for keys in (["batch", "query", part], ["batch", "query"]):
        order = Window.partitionBy(*keys).orderBy(F.desc("score"), F.asc("doc_id"))
        best = best.withColumn("rank", F.row_number().over(order)).filter(F.col("rank") <= top)
    return best.select("query_id", "rank", "doc_id", "score")
