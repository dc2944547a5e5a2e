"""Repeated passages by content-defined chunks.

A gear hash rolls over the text and remembers its last eight characters.  Wherever it is
small, a chunk starts; it ends at the first such place that makes it long enough.  The
cuts depend on the characters before them alone, so an insertion moves only the cuts
beside it, and copies of a passage are cut alike wherever they stand.  Chunks with equal
digests are matches, which are then extended over the partial chunks at both ends.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from routefabric.llm.repeats import (
    NO_SEED, RunHashes, SeededText, least_of, mixed, shared_passages)

_MEMORY = 8
_CHUNK_SHARE = 0.4


def code_points(text: bytes) -> np.ndarray:
    return np.frombuffer(text.decode("utf-8", "replace").encode("utf-32-le"), np.uint32)


def character_values(points: np.ndarray) -> np.ndarray:
    """A 64-bit hash of every code point."""
    return mixed((points + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15))


def cut_places(values: np.ndarray, mean_chars: int) -> np.ndarray:
    """Where the gear hash of the characters before is small, once in ``mean_chars`` places."""
    gear = (values >> np.uint64(40)).astype(np.uint8)
    step = 1
    while step < _MEMORY:
        gear[step:] += gear[:-step] << np.uint8(step)
        step *= 2
    return np.flatnonzero(gear < max(1, 256 // mean_chars)) + 1


def least_in_ranges(digests: np.ndarray, lows: np.ndarray, highs: np.ndarray) -> np.ndarray:
    """Place of the least digest from each low up to its exclusive high; -1 in empty ranges.

    The first of equal digests counts.
    """
    found = np.full(len(lows), -1)
    some = np.flatnonzero(lows < highs)
    if len(some):
        # Ranks and places take four bytes each, as a long text has many ranges.
        order = np.argsort(digests, kind="stable").astype(np.int32)
        ranks = np.empty_like(order)
        ranks[order] = np.arange(len(order), dtype=np.int32)
        # The least of all but the last digest of a range, then of that and the last.
        last = highs[some] - 1
        ranges = np.column_stack((lows[some], last)).ravel()
        least = order[np.minimum.reduceat(ranks, ranges)[::2]]
        del ranges, ranks, order
        found[some] = least_of(digests, least, last)
    return found


def repeated_chunks(
    docs: DataFrame, mean_chars: int = 8, least_chars: int = 150,
    id_col: str = "doc_id", text_col: str = "text", most_chunks: int = 50_000,
) -> DataFrame:
    """Passages that stand in other documents too: ``doc_id, start, end, other_doc_id``.

    ``start`` and ``end`` are code points, ``end`` exclusive.  They cover exactly the
    runs of ``least_chars`` code points that two documents hold; touching and
    overlapping runs are one passage.  ``mean_chars`` is the mean distance of cuts.
    ``other_doc_id`` is the smallest id that shares a run of it; a pass that removes
    repeats keeps passages whose ``other_doc_id`` is their own.  Null and empty texts
    and rows with a null id have no passages; rows that repeat an id are one document.

    At most ``most_chunks`` with one digest are compared in one task; runs around more,
    and runs without a whole chunk, are counted across all tasks, with the same result.
    """
    least_chunk = int(least_chars * _CHUNK_SHARE)

    def chunks(text: bytes) -> SeededText:
        points = code_points(text)
        values = character_values(points)
        hashes = RunHashes(values)
        cuts = cut_places(values, mean_chars)
        ends = np.searchsorted(cuts, cuts + least_chunk)
        starts, ends = cuts[ends < len(cuts)], cuts[ends[ends < len(cuts)]]
        digests = hashes.of(starts, ends)
        # A run knows the cuts that stand behind its first characters.  Its seed is the
        # chunk of least digest; which chunks it holds changes only at these places.
        firsts = np.sort(np.concatenate(([0], starts - _MEMORY + 1, ends - least_chars)))
        firsts = firsts[(firsts >= 0) & (firsts <= len(values) - least_chars)]
        chosen = least_in_ranges(digests, np.searchsorted(starts, firsts + _MEMORY),
                                 np.searchsorted(ends, firsts + least_chars, "right"))
        new = np.ones(len(chosen), bool)
        new[1:] = chosen[1:] != chosen[:-1]
        firsts, chosen = firsts[new], chosen[new]
        lasts = np.append(firsts, len(values) - least_chars + 1)[1:] - 1
        at, sizes, keys = firsts.copy(), np.zeros_like(firsts), np.full(len(firsts), NO_SEED)
        whole = chosen >= 0
        at[whole], sizes[whole] = starts[chosen[whole]], (ends - starts)[chosen[whole]]
        keys[whole] = digests[chosen[whole]].view(np.int64)
        # Two bytes tell all characters apart but those 65,535 code points from each other.
        codes = (points % 65535 + 1).astype(np.uint16)
        return SeededText(codes, hashes, firsts, lasts, at, sizes, keys)

    return shared_passages(docs, chunks, least_chars, np.uint16, id_col, text_col, most_chunks)
