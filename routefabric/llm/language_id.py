"""Language identification by cross-parsing entropy.

A text is cut greedily into phrases, each the longest match with a language's
sample text, and the language that needs the fewest phrases per character wins.
A phrase costs the same in every language, and so does a letter its sample lacks, so a
language with little sample text gains nothing by it.  A suffix automaton of the sample
finds the matches one character at a time.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UNKNOWN = "und"
_GAP = 0
_UNSEEN = 0  # Column of letters that a language's sample lacks.
_BLOCK = 512
_BATCH_CHARS = 1_000_000


def _automaton(symbols: list[int]) -> list[dict[int, int]]:
    """Transitions of the suffix automaton of ``symbols``; state 0 is the empty match."""
    moves: list[dict[int, int]] = [{}]
    link, length, last = [-1], [0], 0
    for symbol in symbols:
        state = len(moves)
        moves.append({})
        length.append(length[last] + 1)
        link.append(0)
        at = last
        while at >= 0 and symbol not in moves[at]:
            moves[at][symbol] = state
            at = link[at]
        if at >= 0:
            target = moves[at][symbol]
            if length[target] == length[at] + 1:
                link[state] = target
            else:
                copy = len(moves)
                moves.append(dict(moves[target]))
                length.append(length[at] + 1)
                link.append(link[target])
                link[target] = link[state] = copy
                while at >= 0 and moves[at].get(symbol) == target:
                    moves[at][symbol] = copy
                    at = link[at]
        last = state
    return moves


def _phrase_table(symbols: list[int], width: int) -> np.ndarray:
    """The automaton as one flat table of steps for whole arrays of texts.

    An entry at ``state * width + symbol`` holds the next state times ``width``,
    plus one if the phrase ended before the symbol and a new one began with it.
    """
    moves = _automaton(symbols)
    moves[0].pop(_UNSEEN, None)
    table = np.ones((len(moves), width), np.int32)
    for symbol, target in moves[0].items():
        table[:, symbol] = target * width + 1
    for state, steps in enumerate(moves):
        if steps:
            table[state, list(steps)] = np.fromiter(steps.values(), np.int32) * width
    table[0] |= 1
    return table.ravel()


@dataclass(frozen=True)
class LanguageModel:
    """Phrase tables by language, each over the letters of its own sample.

    ``columns`` holds each table's column for every symbol; the first is that of
    letters the sample lacks.  ``bits`` is what a phrase costs.
    """

    languages: tuple[str, ...]
    tables: tuple[np.ndarray, ...]
    columns: tuple[np.ndarray, ...]
    bits: float
    letters: dict[str, int]

    @classmethod
    def learn(cls, samples: dict[str, str], max_letters: int = 254) -> LanguageModel:
        """Fit on sample text by language, leaving out languages without a letter.

        Letters beyond the most frequent ``max_letters`` never match.
        """
        samples = {k: text for k, text in samples.items() if any(c.isalpha() for c in text)}
        counts = Counter(c for text in samples.values() for c in text.lower() if c.isalpha())
        ranked = sorted(counts, key=lambda c: (-counts[c], c))[:max_letters]
        letters = {c: i + 1 for i, c in enumerate(ranked)}
        languages = tuple(sorted(samples))
        lookup = _symbol_lookup(letters)
        tables, columns, longest = [], [], 0
        for language in languages:
            symbols = _symbols(samples[language], lookup)
            own = np.unique(symbols[symbols <= len(letters)])
            column = np.zeros(len(letters) + 2, np.int16)
            column[own] = np.arange(1, len(own) + 1)
            # An even width keeps the lowest bit of a table's entries free.
            tables.append(_phrase_table(column[symbols].tolist(), len(own) + 2 & ~1))
            columns.append(column)
            longest = max(longest, len(symbols))
        return cls(languages, tuple(tables), tuple(columns), math.log2(longest + 2), letters)

    def entropies(self, texts: list[str | None]) -> np.ndarray:
        """Bits per character of every text under every language; NaN without letters."""
        lookup = _symbol_lookup(self.letters)
        out = np.full((len(texts), len(self.languages)), np.nan)
        rows: list[int] = []
        coded: list[np.ndarray] = []
        waiting = 0
        for i, text in enumerate(texts):
            symbols = _symbols(text or "", lookup)
            if not symbols.any():
                continue
            rows.append(i)
            coded.append(symbols)
            waiting += len(symbols)
            if waiting >= _BATCH_CHARS:
                out[rows] = self._parse(coded)
                rows, coded, waiting = [], [], 0
        if rows:
            out[rows] = self._parse(coded)
        return out

    def _parse(self, coded: list[np.ndarray]) -> np.ndarray:
        """Parse all texts side by side, in blocks at whose ends a phrase ends too."""
        sizes = np.array([len(symbols) for symbols in coded])
        blocks = -(-sizes // _BLOCK)
        owner = np.repeat(np.arange(len(coded)), blocks)
        padded = np.full(blocks.sum() * _BLOCK, -1, np.int16)
        starts = (np.cumsum(blocks) - blocks) * _BLOCK
        for start, symbols in zip(starts, coded):
            padded[start:start + len(symbols)] = symbols
        filled = np.minimum(_BLOCK, np.repeat(sizes, blocks) - (
            np.arange(len(owner)) - np.repeat(np.cumsum(blocks) - blocks, blocks)) * _BLOCK)
        order = np.argsort(-filled, kind="stable")
        steps = padded.reshape(-1, _BLOCK)[order].T.copy()
        alive = np.searchsorted(-filled[order], -np.arange(_BLOCK), side="left")
        out = np.empty((len(coded), len(self.languages)))
        for k, table in enumerate(self.tables):
            state = np.zeros(len(owner), np.int32)
            phrases = np.zeros(len(owner), np.int32)
            for symbols, n in zip(self.columns[k][steps], alive):
                if n == 0:
                    break
                now = table[(state[:n] & ~1) + symbols[:n]]
                phrases[:n] += now & 1
                state[:n] = now
            total = np.bincount(owner[order], weights=phrases, minlength=len(coded))
            out[:, k] = total * self.bits / sizes
        return out


def _symbol_lookup(letters: dict[str, int]) -> np.ndarray:
    """Symbol of every code point: a letter's number, one for other letters, or a gap."""
    other = len(letters) + 1
    lookup = np.zeros(0x110000, np.int16)
    for code in range(0x20000):
        c = chr(code)
        if c.isalpha():
            lookup[code] = letters.get(c.lower(), other)
    lookup[0x20000:0x32000] = other
    return lookup


def _symbols(text: str, lookup: np.ndarray) -> np.ndarray:
    """Symbols of a text, with every run of characters that aren't letters as one gap."""
    codes = np.frombuffer(text.encode("utf-32-le", "surrogatepass"), np.uint32)
    symbols = lookup[codes]
    keep = symbols != _GAP
    keep[1:] |= keep[:-1]
    return symbols[keep]


def language_samples(
    labelled: DataFrame, rows_per_language: int = 100, chars_per_language: int = 20_000,
    chars_in_all: int = 1_000_000,
    id_col: str = "doc_id", text_col: str = "text", lang_col: str = "lang",
) -> dict[str, str]:
    """Sample text by language from a bounded number of labelled rows.

    About ``rows_per_language`` rows of each language are picked by a hash of their id.
    Whole texts are taken from them, up to ``chars_per_language`` characters, or less if
    the languages would exceed ``chars_in_all`` together.  Only a language all of whose
    texts are longer learns from the beginning of one.  Rows with a null text or language
    teach nothing.
    """
    labelled = labelled.select(
        F.col(text_col).alias("text"), F.col(lang_col).alias("lang"),
        F.pmod(F.xxhash64(F.col(id_col)), F.lit(1_000_003)).alias("pick"),
    ).filter("text IS NOT NULL AND lang IS NOT NULL")
    counts = {row["lang"]: row["count"] for row in labelled.groupBy("lang").count().collect()}
    if not counts:
        return {}
    share = F.create_map(*[
        F.lit(x) for lang, n in counts.items() for x in (lang, rows_per_language / n)])
    # One character more than fits tells a text that is too long.
    picked = labelled.filter(F.col("pick") < share[F.col("lang")] * 1_000_003).select(
        "lang", "pick", F.substring("text", 1, chars_per_language + 1).alias("text"))
    texts: dict[str, list[str]] = {}
    for row in sorted(picked.collect(), key=lambda row: (row["pick"], row["text"])):
        texts.setdefault(row["lang"], []).append(row["text"])
    chars = min(chars_per_language, chars_in_all // len(counts))
    return {lang: _fitting(rows, chars) for lang, rows in texts.items()}


def _fitting(texts: list[str], chars: int) -> str:
    """Those texts that fit into ``chars`` in turn, or the beginning of the first."""
    taken, left = [], chars
    for text in texts:
        if len(text) <= left:
            taken.append(text)
            left -= len(text)
    return "\n".join(taken) if taken else texts[0][:chars]


def identify_language(docs: DataFrame, model: LanguageModel, text: Column) -> DataFrame:
    """``docs`` with ``lang_pred`` and ``score`` for the whole of every ``text``.

    ``lang_pred`` is the language of the least entropy, the first by name on a
    tie, and ``und`` with score 0 for texts that are null or without letters.
    ``score`` is the probability of that language if all were equally likely before the
    text was read, between 0 and 1.  Columns of
    those names in ``docs`` are replaced; all rows stay.
    """
    shared = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang_pred string, score double")
    def predict(batches: Iterator[pd.Series]) -> Iterator[pd.DataFrame]:
        fitted = shared.value
        for texts in batches:
            yield _best(fitted, texts.tolist())

    if not model.languages:
        return docs.withColumns({"lang_pred": F.lit(UNKNOWN), "score": F.lit(0.0)})
    return (docs.withColumn("_language", predict(text))
            .withColumns({"lang_pred": F.col("_language.lang_pred"),
                          "score": F.col("_language.score")}).drop("_language"))


def _best(model: LanguageModel, texts: list[str | None]) -> pd.DataFrame:
    entropies = model.entropies(texts)
    known = ~np.isnan(entropies[:, 0])
    languages = np.full(len(texts), UNKNOWN, object)
    scores = np.zeros(len(texts))
    if known.any():
        bits = entropies[known]
        languages[known] = np.array(model.languages, object)[bits.argmin(axis=1)]
        lengths = np.array([len(text) for text, k in zip(texts, known) if k])
        excess = (bits - bits.min(axis=1, keepdims=True)) * lengths[:, None]
        scores[known] = 1 / np.exp2(-excess).sum(axis=1)
    return pd.DataFrame({"lang_pred": languages, "score": scores})
