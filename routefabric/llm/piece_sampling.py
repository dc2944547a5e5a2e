"""Sampled segmentations into SentencePiece pieces, without replacement.

All ways to cut a text into pieces form a lattice.  Each is given its log-probability
plus Gumbel noise, and the highest are a sample without replacement.  They are found
by best-first search.  A branch's priority is the highest value of any segmentation in
it, which is drawn from the branch's total probability without following it: a branch
is followed only when it leads to the next sample.

No piece crosses a space, so the lattice is a chain of small ones, one for each word,
and equal words share theirs.  The noise depends on the row's key and the place in
the text alone: a row is cut the same way in any partition and on any rerun.
"""

from __future__ import annotations

from collections import Counter, defaultdict
from collections.abc import Iterator
from dataclasses import dataclass
from functools import cached_property
from itertools import count as numbering
from itertools import islice
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import sentencepiece
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

SPACE = "▁"
# The arrays of a batch and the lattice of known words take some 150 bytes a character.
_BATCH_CHARS = 250_000
_KNOWN_CHARS = 1_000_000
_CLASSES = 256
_NONE = -1


@dataclass(frozen=True)
class PieceVocabulary:
    """Pieces by id, their log-probabilities, and a trie to match them in arrays of text.

    The trie knows the 255 characters that most pieces use; other characters are
    matched by the piece for one character, or spelled in bytes.
    """

    pieces: tuple[str, ...]
    byte_ids: np.ndarray
    log_p: np.ndarray
    single: np.ndarray
    classes: np.ndarray
    steps: np.ndarray
    ends: np.ndarray

    @classmethod
    def load(cls, model_file: str) -> PieceVocabulary:
        """Read a SentencePiece model with byte pieces.

        A merge-based vocabulary gives ranks, not probabilities, so a piece's
        probability is taken to fall with its rank by Zipf's law.
        """
        model = sentencepiece.SentencePieceProcessor(model_file=model_file)
        n = model.get_piece_size()
        pieces = tuple(model.id_to_piece(i) for i in range(n))
        byte_ids = np.array([model.piece_to_id(f"<0x{byte:02X}>") for byte in range(256)])
        usual = [i for i in range(n) if not (
            model.is_byte(i) or model.is_control(i) or model.is_unknown(i) or model.is_unused(i))
            and SPACE not in pieces[i][1:]]
        rank = np.full(n, n, float)
        rank[sorted(usual, key=lambda i: (-model.get_score(i), i))] = np.arange(1, len(usual) + 1)
        log_p = -np.log(rank) - np.log((1 / rank).sum())
        single = np.full(0x110000, _NONE, np.int32)
        single[[ord(pieces[i]) for i in usual if len(pieces[i]) == 1]] = [
            i for i in usual if len(pieces[i]) == 1]
        counts = Counter(c for i in usual if len(pieces[i]) > 1 for c in pieces[i])
        known = {c: k + 1 for k, (c, _) in enumerate(counts.most_common(_CLASSES - 1))}
        classes = np.zeros(0x110000, np.uint8)
        classes[[ord(c) for c in known]] = list(known.values())
        tree: list[dict[int, int]] = [{}, {}]
        ends = [_NONE, _NONE]
        for i in usual:
            if all(c in known for c in pieces[i]):
                node = 1
                for c in pieces[i]:
                    if known[c] not in tree[node]:
                        tree[node][known[c]] = len(tree)
                        tree.append({})
                        ends.append(_NONE)
                    node = tree[node][known[c]]
                ends[node] = i
        steps = np.zeros((len(tree), _CLASSES), np.min_scalar_type(len(tree)))
        for node, children in enumerate(tree):
            steps[node, list(children)] = list(children.values())
        return cls(pieces, byte_ids, log_p, single, classes, steps.ravel(), np.array(ends))

    @cached_property
    def _spelled(self) -> pa.Array:
        spelled = [piece.replace(SPACE, " ").encode() for piece in self.pieces]
        for byte, i in enumerate(self.byte_ids.tolist()):
            spelled[i] = bytes([byte])
        return pa.array(spelled, pa.large_binary())

    def spell(self, rows: list[np.ndarray]) -> Iterator[bytes]:
        """UTF-8 of the text of each row of ids, without the space put before its first word."""
        spelled = self._spelled.take(pa.array(np.concatenate(rows)))
        _, offsets, data = spelled.buffers()
        ends = np.frombuffer(offsets, np.int64)[np.cumsum([0, *map(len, rows)])]
        for start, end in zip(ends[:-1].tolist(), ends[1:].tolist()):
            yield data[start + 1:end].to_pybytes() if end > start else b""

    def decode(self, ids: np.ndarray) -> str:
        """The text that ``ids`` spell, without the space put before its first word."""
        return next(self.spell([ids])).decode("utf-8", "replace")


class _Lattice:
    """Every way to spell the distinct words of a batch, as arcs between characters."""

    def __init__(self, words: list[str], vocabulary: PieceVocabulary) -> None:
        text = "".join([f"{SPACE}{word}\0" for word in words])
        codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
        sizes = np.fromiter(map(len, words), np.int64, len(words)) + 2
        self.codes = codes
        last = np.cumsum(sizes) - 1
        self.first = last - sizes + 1
        left = np.repeat(last, sizes) - np.arange(len(codes))
        inside = np.flatnonzero(left)
        piece = vocabulary.single[codes[inside]]
        # A literal space mark in a word is spelled in bytes, to tell it from a space.
        mark = (codes[inside] == ord(SPACE)) & (left[inside] < np.repeat(sizes, sizes)[inside] - 1)
        piece[mark] = _NONE
        spelled = 1 + (codes[inside] > 0x7F) + (codes[inside] > 0x7FF) + (codes[inside] > 0xFFFF)
        log_p = np.where(piece >= 0, vocabulary.log_p[piece],
                         spelled * vocabulary.log_p[vocabulary.byte_ids[0]])
        found = [(inside, inside + 1, piece, log_p)]
        kinds = vocabulary.classes[codes].astype(np.int64)
        kinds[inside[mark]] = 0
        node = vocabulary.steps[_CLASSES + kinds[inside]]
        at, end = inside[node > 0], inside[node > 0] + 1
        node = node[node > 0]
        while len(at):
            node = vocabulary.steps[node.astype(np.int64) * _CLASSES + kinds[end]]
            alive = np.flatnonzero(node)
            at, end, node = at[alive], end[alive] + 1, node[alive]
            whole = np.flatnonzero(vocabulary.ends[node] >= 0)
            piece = vocabulary.ends[node[whole]]
            found.append((at[whole], end[whole], piece, vocabulary.log_p[piece]))
        self.count = np.zeros(len(codes), np.int64)
        for starts, *_ in found:
            self.count[starts] += 1
        self.begin = np.cumsum(self.count) - self.count
        total = int(self.count.sum())
        self.start = np.repeat(np.arange(len(codes), dtype=np.int32), self.count)
        self.end, self.piece = np.empty(total, np.int32), np.empty(total, np.int32)
        self.log_q = np.empty(total)
        filled = self.begin.copy()
        for starts, ends, piece, log_p in reversed(found):
            place = filled[starts]
            self.end[place], self.piece[place], self.log_q[place] = ends, piece, log_p
            filled[starts] += 1
        del found
        self._normalise(left)
        self.q = np.exp(self.log_q)
        self.closes = left[self.end] == 0

    def append(self, more: _Lattice) -> None:
        """Put the words of ``more`` behind those of this lattice."""
        nodes, arcs = len(self.codes), len(self.start)
        for name, shift in (("codes", 0), ("first", nodes), ("count", 0), ("begin", arcs),
                            ("start", nodes), ("end", nodes), ("piece", 0), ("log_q", 0),
                            ("q", 0), ("closes", 0)):
            added = getattr(more, name)
            if shift:
                added += added.dtype.type(shift)
            setattr(self, name, np.concatenate((getattr(self, name), added)))

    def arcs(self, nodes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """All arcs that leave ``nodes``, where each node's begin, and their numbers."""
        count = self.count[nodes]
        heads = np.cumsum(count) - count
        return np.repeat(self.begin[nodes] - heads, count) + np.arange(count.sum()), heads, count

    def _normalise(self, left: np.ndarray) -> None:
        """Turn piece probabilities into those of each arc, given that its node is reached.

        Nodes are summed up from the ends of words backwards, all words together.
        """
        mass = np.zeros(len(left))
        order = np.argsort(left.astype(np.uint16) if left.max() < 1 << 16 else left, kind="stable")
        bounds = np.cumsum(np.bincount(left))
        for low, high in zip(bounds[:-1], bounds[1:]):
            nodes = order[low:high]
            arcs, heads, count = self.arcs(nodes)
            value = self.log_q[arcs] + mass[self.end[arcs]]
            most = np.maximum.reduceat(value, heads)
            total = most + np.log(np.add.reduceat(np.exp(value - np.repeat(most, count)), heads))
            mass[nodes] = total
            self.log_q[arcs] = value - np.repeat(total, count)


class KnownWords:
    """The distinct words of the texts so far, numbered, and their lattice.

    Texts that follow build only the lattice of words that are new.  Past
    ``_KNOWN_CHARS`` characters it starts afresh, which changes no result.
    """

    def __init__(self, vocabulary: PieceVocabulary) -> None:
        self.vocabulary = vocabulary
        self._numbers: defaultdict[str, int] = defaultdict(numbering().__next__)
        self._lattice: _Lattice | None = None

    def read(self, texts: list[str]) -> tuple[list[np.ndarray], _Lattice | None]:
        """The words of each text by number, and the lattice that holds them all."""
        if self._lattice and len(self._lattice.codes) > _KNOWN_CHARS:
            self.__init__(self.vocabulary)
        known = len(self._numbers)
        words = [np.array([*map(self._numbers.__getitem__, text.split(" "))] if text else [], np.int64)
                 for text in texts]
        new = list(islice(self._numbers, known, None))
        if new and self._lattice:
            self._lattice.append(_Lattice(new, self.vocabulary))
        elif new:
            self._lattice = _Lattice(new, self.vocabulary)
        return words, self._lattice


def _uniform(keys: np.ndarray) -> np.ndarray:
    """Numbers strictly between 0 and 1 that depend on 64-bit keys alone."""
    x = (keys ^ (keys >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
    x = (x ^ (x >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
    return (((x ^ (x >> np.uint64(31))) >> np.uint64(32)).astype(float) + 0.5) / (1 << 32)


_STRIDE = np.uint64(0x9E3779B97F4A7C15)
# No exponential draw from ``_uniform`` is below the exponential of minus this.
_MOST_NOISE = 23.0


def _walk(lattice: _Lattice, node: np.ndarray, keys: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """From every node to the end of its word, each arc taken by its probability.

    Returns the arcs, walk after walk, and the number of arcs of each.
    """
    taken = []
    walk = np.arange(len(node))
    count = np.zeros(len(node), np.int64)
    while len(walk):
        keys = keys + _STRIDE
        left = _uniform(keys)
        arc = lattice.begin[node]
        final = arc + lattice.count[node] - 1
        open_ = np.arange(len(walk))
        while len(open_):
            at = arc[open_]
            left[open_] -= lattice.q[at]
            open_ = open_[(left[open_] >= 0) & (at < final[open_])]
            arc[open_] += 1
        taken.append((walk, arc))
        count[walk] += 1
        on = np.flatnonzero(~lattice.closes[arc])
        walk, node, keys = walk[on], lattice.end[arc[on]], keys[on]
    first = np.cumsum(count) - count
    arcs = np.empty(int(count.sum()), np.int64)
    for step, (walk, arc) in enumerate(taken):
        arcs[first[walk] + step] = arc
    return arcs, count


@dataclass
class _Search:
    """Best-first search over one text: samples so far and branches not yet followed."""

    words: np.ndarray
    seed: int
    paths: list[np.ndarray]
    log_p: list[float]
    waiting: list[tuple[float, int, int, int]]
    top: float = 0.0

    def key(self, what: int) -> np.uint64:
        return np.uint64((self.seed * 0xD1342543DE82EF95 + what) & 0xFFFFFFFFFFFFFFFF)

    def results(self) -> Iterator[tuple[np.ndarray, float, float]]:
        """Each path, its log-probability and the log of its inclusion probability."""
        threshold = max(self.waiting)[0] if self.waiting else -np.inf
        for path, log_p in zip(self.paths, self.log_p):
            excess = log_p - threshold
            included = np.log(-np.expm1(-np.exp(excess))) if -30 < excess < 30 else min(excess, 0.0)
            yield path, log_p, float(included)


class _Stretch(NamedTuple):
    """Steps ``start`` to ``stop`` of a path; ``before`` is the log-probability up to each step."""

    search: _Search
    path: np.ndarray
    before: np.ndarray
    start: int
    stop: int


def _take(lattice: _Lattice, found: list[tuple[_Search, np.ndarray, int]], keep: int) -> None:
    """Give each search its path as a sample, and the ``keep`` best branches from a step on.

    Given that the path holds the highest value, those of the branches beside it
    are Gumbel draws cut off at that value.  Noise has an upper bound, so steps
    that are too improbable to matter are left out exactly.
    """
    likely, log_p = [], []
    for search, path, start in found:
        ends = np.cumsum(lattice.log_q[path])
        before = np.concatenate(([0.0], ends[:-1]))
        least = before[start:][:1].sum() - _MOST_NOISE - 3
        stop = start + int(np.searchsorted(-before[start:], -least))
        likely.append(_Stretch(search, path, before, start, stop))
        log_p.append(float(ends[-1]))
    best = _branches(lattice, likely, keep)
    further = []
    for stretch, branches in zip(likely, best):
        least = branches[-1][0] - _MOST_NOISE if len(branches) == keep else -np.inf
        stop = int(np.searchsorted(-stretch.before, -least, side="right"))
        further.append(stretch._replace(start=stretch.stop, stop=max(stop, stretch.stop)))
    for stretch, branches, more, p in zip(likely, best, _branches(lattice, further, keep), log_p):
        search = stretch.search
        search.waiting += sorted(branches + more, reverse=True)[:keep] if more else branches
        search.paths.append(stretch.path)
        search.log_p.append(p)


def _branches(lattice: _Lattice, stretches: list[_Stretch], keep: int,
              ) -> list[list[tuple[float, int, int, int]]]:
    """The best branches beside each stretch: value, number of the path, step and arc."""
    found: list[list[tuple[float, int, int, int]]] = [[] for _ in stretches]
    used = [i for i, stretch in enumerate(stretches) if stretch.stop > stretch.start]
    if not used:
        return found
    parts = [stretches[i] for i in used]
    sizes = np.array([part.stop - part.start for part in parts])
    path = np.concatenate([part.path[part.start:part.stop] for part in parts])
    before = np.concatenate([part.before[part.start:part.stop] for part in parts])
    step = np.concatenate([np.arange(part.start, part.stop) for part in parts])
    keys = np.repeat([part.search.key(2 * len(part.search.paths) + 1) for part in parts], sizes)
    top = np.repeat([part.search.top for part in parts], sizes)
    arcs, heads, count = lattice.arcs(lattice.start[path])
    length = lattice.end[arcs] - lattice.start[arcs]
    keys = np.repeat(keys + (step << 20).astype(np.uint64) * _STRIDE, count) + (
        length.astype(np.uint64) * _STRIDE)
    log_q = np.repeat(before, count) + lattice.log_q[arcs]
    value = log_q - np.log(np.exp(log_q - np.repeat(top, count)) - np.log(_uniform(keys)))
    value[arcs == np.repeat(path, count)] = -np.inf
    first = heads[np.cumsum(sizes) - sizes]
    widths = np.diff(np.append(first, len(arcs)))
    for _ in range(keep):
        most = np.maximum.reduceat(value, first)
        equal = np.flatnonzero(value == np.repeat(most, widths))
        at = equal[np.searchsorted(equal, first)]
        steps = step[np.searchsorted(heads, at, side="right") - 1]
        for i, part, v, s, arc in zip(used, parts, most.tolist(), steps.tolist(), arcs[at].tolist()):
            if v > -np.inf:
                found[i].append((v, len(part.search.paths), s, arc))
        value[at] = -np.inf
    return found


def _search_all(lattice: _Lattice, searches: list[_Search], samples: int) -> None:
    """Give every search its samples, one after the other, all texts side by side."""
    for number in range(samples):
        going, heads, nodes, keys = [], [], [], []
        for search in searches:
            word, head, first = 0, np.empty(0, np.int64), []
            if number:
                if not search.waiting:
                    continue
                best = max(search.waiting)
                search.waiting.remove(best)
                search.top, source, step, arc = best
                old = search.paths[source]
                head = np.append(old[:step], arc)
                word = int(lattice.closes[head].sum())
                if not lattice.closes[arc]:
                    first, word = [lattice.end[arc]], word + 1
            else:
                search.top = float(-np.log(-np.log(_uniform(np.array([search.key(0)])))[0]))
            node = np.concatenate((first, lattice.first[search.words[word:]])).astype(np.int64)
            places = np.arange(len(search.words) - len(node), len(search.words))
            going.append(search)
            heads.append(head)
            nodes.append(node)
            keys.append(search.key(2 * number + 2) + (places << 32).astype(np.uint64) * _STRIDE)
        if not going:
            return
        arcs, count = _walk(lattice, np.concatenate(nodes), np.concatenate(keys))
        bounds = np.concatenate(([0], np.cumsum(count)))[np.cumsum([0, *map(len, nodes)])]
        _take(lattice, [(search, np.concatenate((head, arcs[low:high])), len(head))
                        for search, head, low, high in zip(going, heads, bounds[:-1], bounds[1:])],
              samples)


def _ids(lattice: _Lattice, arcs: np.ndarray, vocabulary: PieceVocabulary) -> np.ndarray:
    """Piece ids of a path, with the bytes of characters that have no piece."""
    ids = lattice.piece[arcs]
    unknown = np.flatnonzero(ids == _NONE)
    if not len(unknown):
        return ids.astype(np.int32)
    spelled = [chr(lattice.codes[lattice.end[arcs[i]] - 1]).encode("utf-8", "surrogatepass")
               for i in unknown.tolist()]
    sizes = np.ones(len(ids), np.int64)
    sizes[unknown] = [len(data) for data in spelled]
    out = np.repeat(ids, sizes)
    out[out == _NONE] = vocabulary.byte_ids[np.frombuffer(b"".join(spelled), np.uint8)]
    return out.astype(np.int32)


def sample_texts(texts: list[str], seeds: list[int], samples: int,
                 known: KnownWords) -> list[list[tuple[np.ndarray, float, float]]]:
    """Up to ``samples`` distinct ``(ids, log_p, log_inclusion)`` for every text.

    An empty text has one segmentation, without pieces.
    """
    words, lattice = known.read(texts)
    searches = [_Search(numbers, seed, [], [], []) if len(numbers) else None
                for numbers, seed in zip(words, seeds)]
    if lattice:
        _search_all(lattice, [search for search in searches if search], samples)
    return [[(np.empty(0, np.int32), 0.0, 0.0)] if search is None else
            [(_ids(lattice, path, known.vocabulary), log_p, included)
             for path, log_p, included in search.results()] for search in searches]


def sample_pieces(
    docs: DataFrame, vocabulary: PieceVocabulary, samples: int = 2,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """Distinct segmentations of every text: ``doc_id, sample, ids, log_p, log_inclusion, exact``.

    Samples are numbered from 0 in the order they were drawn; a text with fewer
    segmentations than ``samples`` has them all.  ``log_inclusion`` is the logarithm
    of the probability that a sample of this size holds the segmentation, given the
    highest value left out.  ``exact`` tells whether the pieces decode to the text.
    Null texts count as empty and have one sample without pieces.  The seed is a hash
    of the id, so rows that repeat an id and a text get the same samples; a null id is
    a key like any other.
    """
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)
    kind = docs.schema[id_col].dataType.simpleString()

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = KnownWords(shared.value)
        for batch in batches:
            texts, start, size = [], 0, 0
            for i, text in enumerate(batch.column(2)):
                texts.append(text.as_py())
                size += len(texts[-1])
                if size >= _BATCH_CHARS or i == batch.num_rows - 1:
                    yield _sampled(batch.slice(start, len(texts)), texts, samples, known)
                    texts, start, size = [], i + 1, 0
                    pa.default_memory_pool().release_unused()

    return docs.select(
        F.col(id_col).alias("doc_id"), F.xxhash64(F.col(id_col)).alias("seed"),
        F.coalesce(F.col(text_col), F.lit("")).alias("text"),
    ).mapInArrow(rows, f"doc_id {kind}, sample int, ids array<int>, log_p double, "
                       "log_inclusion double, exact boolean")


def _sampled(batch: pa.RecordBatch, texts: list[str], samples: int,
             known: KnownWords) -> pa.RecordBatch:
    found = sample_texts(texts, batch.column(1).to_pylist(), samples, known)
    owners = np.repeat(np.arange(len(found)), [len(rows) for rows in found])
    ids, log_p, included = zip(*(row for rows in found for row in rows))
    bounds = np.concatenate(([0], np.cumsum([len(x) for x in ids]))).astype(np.int32)
    return pa.RecordBatch.from_arrays([
        batch.column(0).take(pa.array(owners)),
        pa.array(np.concatenate([np.arange(len(rows)) for rows in found]).astype(np.int32)),
        pa.ListArray.from_arrays(pa.array(bounds), pa.array(np.concatenate(ids))),
        pa.array(log_p, pa.float64()), pa.array(included, pa.float64()),
        pa.array([spelled == texts[i].encode()
                  for i, spelled in zip(owners, known.vocabulary.spell(ids))]),
    ], names=["doc_id", "sample", "ids", "log_p", "log_inclusion", "exact"])


def decode_pieces(ids: Column, vocabulary: PieceVocabulary) -> Column:
    """The text that each array of piece ids spells; null for null."""

    @F.pandas_udf("string")
    def decode(arrays: pd.Series) -> pd.Series:
        return arrays.map(vocabulary.decode, na_action="ignore")

    return decode(ids)
