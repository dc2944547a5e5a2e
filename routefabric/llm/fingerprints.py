"""SimHash fingerprints of word shingles."""

from __future__ import annotations

import numpy as np
import xxhash

SEED = 42
_ONE_PER_BYTE = np.uint64(0x0101010101010101)


def shingle_hashes(text: bytes, width: int) -> np.ndarray:
    """XXH64 of every run of ``width`` words, or of the whole text if it has fewer.

    ``text`` is UTF-8.  A-Z are lower-cased and words are split at ASCII white
    space, which is exactly what ``bytes.lower`` and ``bytes.split`` do.
    """
    words = text.lower().split()
    if not words:
        return np.empty(0, np.uint64)
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.concatenate(([0], ends[:-1] + 1))
    if len(words) > width:
        starts, ends = starts[: 1 - width], ends[width - 1:]
    else:
        starts, ends = starts[:1], ends[-1:]
    digest = xxhash.xxh64_intdigest
    return np.fromiter(
        (digest(joined[i:j], SEED) for i, j in zip(starts.tolist(), ends.tolist())),
        np.uint64, len(starts))


def majority_bits(hashes: np.ndarray) -> int:
    """The 64-bit number whose bits are set in over half of ``hashes``.

    Eight counters share one machine word: bit ``k`` of every byte is summed
    for up to 255 hashes at a time, before a byte can overflow.
    """
    n = len(hashes)
    if n == 0:
        return 0
    blocks = np.arange(0, n, 255)
    fingerprint = 0
    for k in range(8):
        sums = np.add.reduceat((hashes >> np.uint64(k)) & _ONE_PER_BYTE, blocks)
        counts = sums.astype("<u8").view(np.uint8).reshape(-1, 8).sum(axis=0, dtype=np.int64)
        for byte in np.flatnonzero(2 * counts > n).tolist():
            fingerprint |= 1 << (8 * byte + k)
    return fingerprint


def fingerprint(text: bytes | None, width: int) -> int:
    """SimHash of a text; zero for a null text or one without words."""
    return majority_bits(shingle_hashes(text, width)) if text else 0
