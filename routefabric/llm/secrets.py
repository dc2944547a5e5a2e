"""Secrets in text: known forms, and strings that pass for random.

Three known forms are found by pattern.  Any other long run of letters and digits
is tested for randomness within the encoding its characters suggest: chi-squared
uniformity of the alphabet, runs above and below its middle, and correlation of
neighbours; strings of letters alone also by how common their letters are, since
they may be long words.  Strings shown not to be random are cleared; the false-discovery rate
of those clearances is held separately for each class of length, because short
strings give the tests less to work with.
"""

from __future__ import annotations

import math
import re
from collections.abc import Iterable, Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

ASSIGN = re.compile(
    r"""(?ai:(?:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?"""
    r"""([A-Za-z0-9+/_.=-]+))""")
ACCESS = re.compile(r"AKIA[A-Z0-9]{14,}")
HEX = re.compile(r"[0-9a-f]{16,}")
RANDOM = re.compile(r"[A-Za-z0-9+/_-]{20,}={0,2}")
# Parts of such a run: between all separators, and between those of one kind.
_PIECES = [re.compile(rf"[A-Za-z0-9{own}]{{20,}}={{0,2}}") for own in ("", "_-", "+/")]
KINDS = ("assign", "access", "hex", "random")
MIN_ASSIGNED = 12

# Encodings by name: the characters a string may have, in order.
ENCODINGS = {
    "hex": "0123456789abcdef",
    "upper hex": "0123456789ABCDEF",
    "upper letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower letters": "abcdefghijklmnopqrstuvwxyz",
    "letters": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base32": "ABCDEFGHIJKLMNOPQRSTUVWXYZ234567",
    "upper": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZ",
    "lower": "0123456789abcdefghijklmnopqrstuvwxyz",
    "base62": "0123456789ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz",
    "base64": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789+/",
    "base64 for addresses": "ABCDEFGHIJKLMNOPQRSTUVWXYZabcdefghijklmnopqrstuvwxyz0123456789-_",
}
_RANKS = {name: {c: i for i, c in enumerate(order)} for name, order in ENCODINGS.items()}
# Per mille of each letter in English text, and its logarithm in standard deviations from
# the mean of letters drawn at random.
_SHARES = dict(zip("etaoinshrdlcumwfgypbvkjxqz", (
    127, 91, 82, 75, 70, 67, 63, 61, 60, 43, 40, 28, 28, 24, 24, 22, 20, 20, 19, 15, 10, 8, 1.5, 1.5,
    1, 0.7)))
_LOGS = np.log(list(_SHARES.values()))
_COMMON = dict(zip(_SHARES, ((_LOGS - _LOGS.mean()) / _LOGS.std()).tolist()))
_BINS = 8
_STEPS_PER_DECADE = 4
_LEAST_STEP = -100

SPAN_TYPE = "array<struct<kind string, start int, end int>>"


def _normal_tail(z: float) -> float:
    return math.erfc(abs(z) / math.sqrt(2))


def _ranks(token: str) -> dict[str, int] | None:
    return next((r for r in _RANKS.values() if all(c in r for c in token)), None)


def randomness(token: str) -> float | None:
    """Probability that a uniformly random string does worse in the tests.

    ``None`` if the characters fit no encoding, or are all digits.
    """
    token = token.rstrip("=")
    if token.isdigit():
        return None
    ranks = _ranks(token)
    if ranks is None:
        return None
    places = (np.array([ranks[c] for c in token]) + 0.5) / len(ranks)
    n = len(places)
    counts = np.bincount((places * _BINS).astype(int), minlength=_BINS)
    freedom = _BINS - 1
    chi = float(((counts - n / _BINS) ** 2).sum() * _BINS / n)
    spread = 2 / (9 * freedom)
    uniform = math.erfc(((chi / freedom) ** (1 / 3) - 1 + spread) / math.sqrt(2 * spread)) / 2
    high = places > 0.5
    runs = 1 + int((high[1:] != high[:-1]).sum())
    runs_p = _normal_tail((runs - (n + 1) / 2) / math.sqrt((n - 1) / 4))
    centred = places - 0.5
    serial_p = _normal_tail(float((centred[1:] * centred[:-1]).sum()) * 12 / math.sqrt(n - 1))
    tests = [uniform, runs_p, serial_p]
    if token.isalpha():
        common = sum(_COMMON[c] for c in token.lower()) / math.sqrt(n)
        tests.append(math.erfc(common / math.sqrt(2)) / 2)
    half = -sum(math.log(max(p, 1e-300)) for p in tests)
    return math.exp(-half) * sum(half ** k / math.factorial(k) for k in range(len(tests)))


def _parts(token: str) -> list[tuple[int, int]]:
    """Where strings to be tested stand in a run of the characters of all encodings.

    A run that fits no encoding is a path or a name with a key in it, and is split at
    all separators.  A key may have separators of its own kind, so longer pieces
    between the others count too, where no part of theirs is long enough.
    """
    if _ranks(token.rstrip("=")) is not None:
        return [(0, len(token))]
    found: list[tuple[int, int]] = []
    for piece in _PIECES:
        found = sorted([*found, *_clear_of([m.span() for m in piece.finditer(token)], found)])
    return found


def _clear_of(spans: list[tuple[int, int]], taken: list[tuple[int, int]]) -> Iterator[tuple[int, int]]:
    """Those of ``spans`` that overlap none ``taken``; both are in order, each without overlaps."""
    at = 0
    for start, end in spans:
        while at < len(taken) and taken[at][1] <= start:
            at += 1
        if at == len(taken) or end <= taken[at][0]:
            yield start, end


def _joined(spans: Iterable[tuple[int, int]]) -> list[tuple[int, int]]:
    """Spans in order of their start, with those that overlap made one."""
    joined: list[tuple[int, int]] = []
    for start, end in spans:
        if joined and start < joined[-1][1]:
            joined[-1] = joined[-1][0], max(end, joined[-1][1])
        else:
            joined.append((start, end))
    return joined


def _length_class(token: str) -> int:
    return len(token).bit_length()


def _step(p: float) -> int:
    """Position of a probability on the logarithmic scale on which they are counted."""
    return max(_LEAST_STEP, math.ceil(_STEPS_PER_DECADE * math.log10(p))) if p > 0 else _LEAST_STEP


def known_spans(text: str) -> list[tuple[str, int, int]]:
    """Spans of the known forms, by start, then by kind in the order of ``KINDS``."""
    spans = []
    if ":" in text or "=" in text:
        spans += [("assign", *m.span()) for m in ASSIGN.finditer(text)
                  if m.end(1) - m.start(1) >= MIN_ASSIGNED]
    if "AKIA" in text:
        spans += [("access", *m.span()) for m in ACCESS.finditer(text)]
    spans += [("hex", *m.span()) for m in HEX.finditer(text)]
    return sorted(spans, key=lambda span: (span[1], KINDS.index(span[0])))


def _candidates(text: str, known: list[tuple[str, int, int]]) -> list[tuple[int, int, int, int]]:
    """Start, end, length class and probability step of strings outside known spans."""
    found = []
    parts = [(m.start() + first, m.start() + last)
             for m in RANDOM.finditer(text) for first, last in _parts(m[0])]
    for start, end in _clear_of(parts, _joined((a, b) for _, a, b in known)):
        token = text[start:end]
        p = randomness(token)
        if p is not None:
            found.append((start, end, _length_class(token), _step(p)))
    return found


def fit_clearance(docs: DataFrame, text: Column, false_clear_rate: float = 0.05) -> dict[int, int]:
    """Highest probability step at which strings of each length class are cleared.

    The Benjamini-Hochberg rule over the strings of the whole corpus, from their
    counts by length class and step: a table whose size doesn't depend on the data.
    """

    @F.pandas_udf("array<struct<size int, step int>>")
    def steps(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [
            {"size": size, "step": step} for _, _, size, step in _candidates(t, known_spans(t))])

    counted = (docs.select(F.explode(steps(F.coalesce(text, F.lit("")))).alias("c"))
               .groupBy("c.size", "c.step").count().collect())
    by_size: dict[int, dict[int, int]] = {}
    for size, step, count in counted:
        by_size.setdefault(size, {})[step] = count
    cleared = {}
    for size, counts in by_size.items():
        total, so_far = sum(counts.values()), 0
        for step in sorted(counts):
            so_far += counts[step]
            if 10 ** (step / _STEPS_PER_DECADE) * total <= false_clear_rate * so_far:
                cleared[size] = step
    return cleared


def secret_spans(text: Column, cleared: dict[int, int]) -> Column:
    """Spans ``(kind, start, end)`` of secrets in every whole text, in code points.

    ``end`` is exclusive.  Spans are ordered by start, then kind; null and empty
    texts have none.
    """

    @F.pandas_udf(SPAN_TYPE)
    def spans(texts: pd.Series) -> pd.Series:
        return texts.map(lambda t: [dict(zip(("kind", "start", "end"), s)) for s in _spans(t, cleared)])

    return spans(F.coalesce(text, F.lit("")))


def _spans(text: str, cleared: dict[int, int]) -> list[tuple[str, int, int]]:
    known = known_spans(text)
    extra = [("random", start, end) for start, end, size, step in _candidates(text, known)
             if step > cleared.get(size, _LEAST_STEP - 1)]
    if not extra:
        return known
    return sorted(known + extra, key=lambda span: (span[1], KINDS.index(span[0])))


def redact_secrets(text: Column, cleared: dict[int, int], mark: str = "[SECRET]") -> Column:
    """``text`` with every secret replaced by ``mark``; null stays null."""

    def redacted(whole: str | None) -> str | None:
        if not whole:
            return whole
        parts, at = [], 0
        for _, start, end in _spans(whole, cleared):
            if start >= at:
                parts += [whole[at:start], mark]
            at = max(at, end)
        return "".join([*parts, whole[at:]]) if at else whole

    @F.pandas_udf("string")
    def redact(texts: pd.Series) -> pd.Series:
        return texts.map(redacted)

    return redact(text)
