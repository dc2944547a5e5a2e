"""Passages that documents share: seeds that mark a place, and the text around them.

A run is as long as a passage must be.  Each run of a text is found by one seed in it,
chosen by what the run holds and nothing else, so documents that share the run choose
the same one.  Rows with one seed are sorted by what follows it.  Comparing sorted
neighbours tells how far each match reaches to the right; neighbours that agree far
enough are then compared in what stands before the seed, one more place at a time.  A
row is so matched with every other one, not only with the nearest, and a part that more
documents hold cuts no longer match short.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from routefabric.llm.text_rows import KeyFilter, rows_of_texts
from routefabric.session import materialize

_BASE = 0x9E3779B97F4A7C15
_INVERSE = pow(_BASE, -1, 1 << 64)
_ROWS_AT_ONCE = 50_000
NO_SEED = 0


def mixed(hashes: np.ndarray) -> np.ndarray:
    """The 64-bit ``hashes`` with their high bits spread over the low ones."""
    hashes = (hashes ^ (hashes >> np.uint64(31))) * np.uint64(0xBF58476D1CE4E5B9)
    return hashes ^ (hashes >> np.uint64(29))


class _Powers:
    """Powers of a number modulo 2^64, as many as the longest text so far needed."""

    def __init__(self, base: int) -> None:
        self._base = base
        self._known = np.ones(1, np.uint64)

    def first(self, count: int) -> np.ndarray:
        if count > len(self._known):
            powers = np.full(max(count, 2 * len(self._known)), self._base, np.uint64)
            powers[0] = 1
            self._known = np.cumprod(powers, out=powers)
        return self._known[:count]


_POWERS, _INVERSE_POWERS = _Powers(_BASE), _Powers(_INVERSE)


class RunHashes:
    """Hashes of any runs of a sequence of 64-bit values, each in constant time."""

    def __init__(self, values: np.ndarray) -> None:
        count = len(values)
        self._sums = np.zeros(count + 1, np.uint64)
        np.cumsum(values * _POWERS.first(count), out=self._sums[1:])
        self._back = _INVERSE_POWERS.first(count + 1)

    def of(self, starts: np.ndarray, ends: np.ndarray) -> np.ndarray:
        """Hash of the values from each start up to its exclusive end."""
        return mixed((self._sums[ends] - self._sums[starts]) * self._back[starts])

    def all_of(self, width: int) -> np.ndarray:
        """Hash of every run of ``width`` values."""
        count = max(0, len(self._sums) - width)
        return mixed((self._sums[width:] - self._sums[:count]) * self._back[:count])


def least_places(hashes: np.ndarray, width: int) -> np.ndarray:
    """Where the least of every ``width`` neighbours stands, the first of equal ones."""
    places, done = np.arange(len(hashes)), 1
    while done < width:
        step = min(done, width - done)
        places = least_of(hashes, places[:-step], places[step:])
        done += step
    return places


def least_of(hashes: np.ndarray, left: np.ndarray, right: np.ndarray) -> np.ndarray:
    """The place with the lesser hash of each pair, ``left`` if they are equal."""
    return np.where(hashes[right] < hashes[left], right, left)


@dataclass(frozen=True)
class SeededText:
    """A text as values, and the seeds of its runs.

    The runs that start from ``firsts[i]`` up to and with ``lasts[i]`` have their seed at
    ``at[i]``.  It holds ``sizes[i]`` values and has the hash ``keys[i]``, which is
    ``NO_SEED`` where runs have none.  ``codes`` are the values to compare, none of them
    zero, and ``hashes`` gives the hash of any run.
    """

    codes: np.ndarray
    hashes: RunHashes
    firsts: np.ndarray
    lasts: np.ndarray
    at: np.ndarray
    sizes: np.ndarray
    keys: np.ndarray


def shared_passages(
    docs: DataFrame, read: Callable[[bytes], SeededText], length: int, code: type,
    id_col: str, text_col: str, most_rows: int,
) -> DataFrame:
    """Merged runs of ``length`` values that two documents hold: ``doc_id, start, end, other_doc_id``.

    ``code`` is the type of the codes.  Rows with one seed are compared in one task.
    Where there are more than ``most_rows`` of them, or runs have no seed, the runs are
    counted by hash across all tasks instead, with the same result.
    """
    unit = np.dtype(code).itemsize

    def seeds(text: bytes) -> tuple[np.ndarray, ...]:
        return np.unique(read(text).keys, return_counts=True)

    held = materialize(
        rows_of_texts(docs, seeds, "key bigint, places bigint", id_col, text_col)
        .groupBy("key").agg(F.min("doc_id").alias("first"), F.max("doc_id").alias("last"),
                            F.sum("places").alias("places"))
        .filter("first < last").select("key", "places"))
    known = KeyFilter.of(held)
    crowded = KeyFilter.of(held.filter((F.col("places") > most_rows) | (F.col("key") == NO_SEED)), 20)

    def contexts(text: bytes) -> tuple[np.ndarray, ...]:
        """Each seed with the values around it that its runs reach."""
        found = read(text)
        keep = known.passes(found.keys) & ~crowded.passes(found.keys) & (found.keys != NO_SEED)
        firsts, at, count = found.firsts[keep], found.at[keep], len(found.codes)
        forward, backward = found.codes.tobytes(), found.codes[::-1].tobytes()
        before, after = np.empty(len(at), object), np.empty(len(at), object)
        before[:] = [backward[unit * a:unit * b] for a, b in
                     zip((count - at).tolist(), (count - firsts).tolist())]
        after[:] = [forward[unit * a:unit * b] for a, b in
                    zip((at + found.sizes[keep]).tolist(), (found.lasts[keep] + length).tolist())]
        return (found.keys[keep], at.astype(np.int32),
                (length - found.sizes[keep]).astype(np.int32), before, after)

    def matches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in _whole_seeds(batches):
            ids = pc.unique(part["doc_id"]).sort()
            rows, depths, others = matching_runs(
                part["key"].to_numpy(), pc.index_in(part["doc_id"], value_set=ids).to_numpy(),
                part["around"].to_numpy(), *_padded(part["before"], code), *_padded(part["after"], code))
            if not len(rows):
                continue
            # Runs that follow one another are one match.
            starts = part["at"].to_numpy()[rows] - depths
            order = np.lexsort((starts, rows))
            rows, starts, others = rows[order], starts[order], others[order]
            new = np.flatnonzero((np.diff(rows, prepend=-1) != 0) | (np.diff(starts, prepend=-9) != 1))
            ends = starts[np.append(new[1:], len(starts)) - 1] + length
            yield pa.RecordBatch.from_arrays(
                [part["doc_id"].take(pa.array(rows[new])), pa.array(starts[new].astype(np.int32)),
                 pa.array(ends.astype(np.int32)), ids.take(pa.array(np.minimum.reduceat(others, new)))],
                names=["doc_id", "start", "end", "other_doc_id"])

    kept = rows_of_texts(docs, contexts, "key bigint, at int, around int, before binary, after binary",
                         id_col, text_col)
    id_type = kept.schema["doc_id"].dataType.simpleString()
    spans = (kept.repartition("key").sortWithinPartitions("key", "after").mapInArrow(
        matches, f"doc_id {id_type}, start int, end int, other_doc_id {id_type}"))
    if crowded.bits.any():
        def crowded_runs(text: bytes) -> tuple[np.ndarray, ...]:
            found = read(text)
            keep = crowded.passes(found.keys)
            firsts, sizes = found.firsts[keep], (found.lasts - found.firsts + 1)[keep]
            starts = np.repeat(firsts - np.cumsum(sizes) + sizes, sizes) + np.arange(sizes.sum())
            return found.hashes.of(starts, starts + length).view(np.int64), starts.astype(np.int32)

        # Written before the join, so that a key of very many runs can be split there.
        found = materialize(rows_of_texts(docs, crowded_runs, "key bigint, start int", id_col, text_col))
        spans = spans.unionByName(found.join(shared_keys(found), "key").select(
            "doc_id", "start", (F.col("start") + length).alias("end"),
            F.col("first_doc_id").alias("other_doc_id")))
    return merge_spans(spans)


def matching_runs(
    keys: np.ndarray, docs: np.ndarray, around: np.ndarray,
    before: np.ndarray, most_before: np.ndarray, after: np.ndarray, most_after: np.ndarray,
) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """The runs that rows of two documents share: row, values before the seed, least document.

    Rows are sorted by ``keys`` and then by the values ``after`` the seed.  A run has
    ``around`` values beside its seed, at most ``most_before`` of them before it, nearest
    first in ``before``, and at most ``most_after`` after it.
    """
    width = after.shape[1]
    same = np.full(len(keys), -1)
    if width:
        differs = after[1:] != after[:-1]
        same[1:] = np.where(differs.any(1), differs.argmax(1), width)
    else:
        same[1:] = 0
    same[1:][keys[1:] != keys[:-1]] = -1
    left = np.zeros(len(keys), np.uint64)
    found = [(np.empty(0, np.int64),) * 3]
    for depth in range(before.shape[1] + 1):
        if depth:
            left = left * np.uint64(_BASE) + before[:, depth - 1]
        rows = np.flatnonzero((around - most_after <= depth) & (depth <= most_before))
        if not len(rows):
            continue
        # Neighbours that share all values the run has after its seed.
        block = np.cumsum(same < around - depth)[rows].astype(np.uint64)
        group = mixed(left[rows] + mixed(block * np.uint64(_BASE)))
        order = np.argsort(group)
        rows, group = rows[order], group[order]
        new = np.flatnonzero(np.append(True, group[1:] != group[:-1]))
        least, most = np.minimum.reduceat(docs[rows], new), np.maximum.reduceat(docs[rows], new)
        sizes = np.diff(np.append(new, len(rows)))
        shared = np.repeat(least < most, sizes)
        found.append((rows[shared], np.full(int(shared.sum()), depth), np.repeat(least, sizes)[shared]))
    return tuple(np.concatenate(column) for column in zip(*found))


def _whole_seeds(batches: Iterator[pa.RecordBatch]) -> Iterator[dict[str, pa.Array]]:
    """Sorted rows, many at a time, never parting rows of one ``key``."""
    waiting: list[pa.RecordBatch] = []
    rows = 0

    def joined(parts: list[pa.RecordBatch]) -> dict[str, pa.Array]:
        return {name: pa.concat_arrays([part.column(name) for part in parts])
                for name in parts[0].schema.names}

    for batch in batches:
        keys = batch.column("key").to_numpy()
        if rows >= _ROWS_AT_ONCE and len(keys):
            cut = int(np.searchsorted(keys, waiting[-1].column("key")[-1].as_py(), "right"))
            if cut < len(keys):
                yield joined([*waiting, batch.slice(0, cut)])
                waiting, rows, batch = [], 0, batch.slice(cut)
        if batch.num_rows:
            waiting.append(batch)
            rows += batch.num_rows
    if waiting:
        yield joined(waiting)


def _padded(values: pa.Array, code: type) -> tuple[np.ndarray, np.ndarray]:
    """Rows of codes, filled up with zeros to the longest, and how many each has."""
    sizes = pc.binary_length(values).to_numpy() // np.dtype(code).itemsize
    table = np.zeros((len(sizes), int(sizes.max(initial=0))), code)
    table[np.arange(table.shape[1]) < sizes[:, None]] = np.frombuffer(b"".join(values.to_pylist()), code)
    return table, sizes


def shared_keys(keys: DataFrame) -> DataFrame:
    """``(key, first_doc_id)`` for each ``key`` of ``(doc_id, key)`` found in two documents or more.

    Rows are summed up before they are moved, so a key that half of all documents
    hold costs no more than any other.
    """
    held = keys.groupBy("key").agg(
        F.min("doc_id").alias("first_doc_id"), F.max("doc_id").alias("last_doc_id"))
    return materialize(held.filter("first_doc_id < last_doc_id"))


def merge_spans(spans: DataFrame) -> DataFrame:
    """Touching and overlapping spans of a document as one.

    ``spans`` has ``doc_id``, ``start``, ``end`` and ``other_doc_id``, a document that
    shares the span; the result has the same columns, with the smallest of those.
    """
    before = Window.partitionBy("doc_id").orderBy("start", "end")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = F.when(F.col("start") <= reach, 0).otherwise(1)
    return (spans.withColumn("_opened", opened)
            .withColumn("_passage", F.sum("_opened").over(before.rowsBetween(
                Window.unboundedPreceding, Window.currentRow)))
            .groupBy("doc_id", "_passage")
            .agg(F.min("start").alias("start"), F.max("end").alias("end"),
                 F.min("other_doc_id").alias("other_doc_id"))
            .drop("_passage"))
