"""Repeated passages by sparse suffix arrays.

A suffix is the rest of a text from some word on.  Only suffixes that start at a
minimiser are kept: a few words whose hash is the least in some run of words as long as
a passage must be.  They are sorted by the words that follow, compared with their
neighbours, and the matches extended to the left and right.
"""

from __future__ import annotations

import numpy as np
from pyspark.sql import DataFrame

from routefabric.llm.repeats import RunHashes, SeededText, least_places, mixed, shared_passages

_BASE = 0x9E3779B97F4A7C15
_SEED_SHARE = 0.4


def word_hashes(text: bytes) -> np.ndarray:
    """A 64-bit hash of every word between ASCII white space."""
    data = np.frombuffer(b" ".join([*text.split(), b""]), np.uint8)
    if not len(data):
        return np.empty(0, np.uint64)
    ends = np.flatnonzero(data == 32) + 1
    starts = np.append(0, ends[:-1])
    sizes = ends - starts
    offsets = np.arange(len(data)) - np.repeat(starts, sizes)
    powers = np.cumprod(np.full(int(sizes.max()), _BASE, np.uint64))
    return mixed(np.add.reduceat((data + np.uint64(1)) * powers[offsets], starts))


def window_hashes(hashes: np.ndarray, width: int) -> np.ndarray:
    """Hash of every run of ``width`` words."""
    count = len(hashes) - width + 1
    if count <= 0:
        return np.empty(0, np.uint64)
    total = np.zeros(count, np.uint64)
    for i in range(width):
        total = total * np.uint64(_BASE) + hashes[i:i + count]
    return mixed(total)


def repeated_passages(
    docs: DataFrame, least_words: int = 50, id_col: str = "doc_id", text_col: str = "text",
    most_suffixes: int = 50_000,
) -> DataFrame:
    """Passages that stand in other documents too: ``doc_id, start, end, other_doc_id``.

    ``start`` and ``end`` number the document's words from zero, ``end`` exclusive.
    They cover exactly the runs of ``least_words`` words that two documents hold;
    touching and overlapping runs are one passage.  ``other_doc_id`` is the smallest id that shares
    a run in it, which may be the document's own.  White space is not compared.  Null
    and empty texts and rows with a null id have no passages; rows that repeat an id
    are one document.

    At most ``most_suffixes`` that start alike are compared in one task; the runs of
    more are counted across all tasks, with the same result.
    """
    seed = max(1, int(least_words * _SEED_SHARE))

    def suffixes(text: bytes) -> SeededText:
        values = word_hashes(text)
        runs = RunHashes(values)
        hashes = runs.all_of(seed) if len(values) >= least_words else np.empty(0, np.uint64)
        places = least_places(hashes, least_words - seed + 1)
        firsts = np.flatnonzero(np.diff(places, prepend=-1))
        return SeededText(
            np.maximum(values >> np.uint64(32), 1).astype(np.uint32), runs,
            firsts, np.append(firsts, len(places))[1:] - 1, places[firsts],
            np.full(len(firsts), seed), hashes[places[firsts]].view(np.int64))

    return shared_passages(docs, suffixes, least_words, np.uint32, id_col, text_col, most_suffixes)
