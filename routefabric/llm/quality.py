"""Document quality by weak supervision.

Simple rules each vote for or against a text, or abstain.  How often each rule is
right is estimated by expectation-maximisation from how the rules agree over the
whole corpus, and the votes are then weighed into one probability of quality.
Everything runs as DataFrame expressions; the driver sees only the counts of the
distinct vote patterns, of which there are at most three to the power of the rules.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routefabric.session import materialize

SPACE = r"[\x20\x09-\x0D]+"
_WORD = r"[^\x20\x09-\x0D]"
_SYMBOL = r"[#*$%&|<>]"


def _let(value: Column, use: Callable[[Column], Column]) -> Column:
    """``use(value)`` with ``value`` computed once, however often ``use`` names it."""
    return F.transform(F.array(value), use)[0]


def _windows(words: Column) -> Column:
    """A hash of every three neighbouring words."""
    hashes = F.transform(words, lambda word, i: F.xxhash64(
        word, F.get(words, i + 1), F.get(words, i + 2)))
    return F.slice(hashes, F.lit(1), F.greatest(F.size(words) - 2, F.lit(0)))


def _repeated_words(words: Column) -> Column:
    """Words that lie in a three-word window found at least twice in ``words``."""
    return _let(_windows(words), lambda windows: F.when(
        F.size(F.array_distinct(windows)) == F.size(windows), 0
    ).otherwise(_let(_repeated(windows), lambda repeated: _words_of(windows, repeated))))


def _repeated(windows: Column) -> Column:
    """Values found at least twice, dealt into as many lists as the root of their number."""
    values = _let(F.sort_array(windows), lambda ordered: F.array_distinct(
        F.filter(ordered, lambda h, i: h == F.get(ordered, i - 1))))
    return _let(values, lambda found: _let(
        F.ceil(F.sqrt(F.size(found))).cast("int"),
        lambda n: F.transform(F.sequence(F.lit(0), n - 1), lambda k: F.filter(
            found, lambda h: F.pmod(h, n) == k))))


def _words_of(windows: Column, repeated: Column) -> Column:
    def place(h: Column, i: Column) -> Column:
        found = F.array_contains(F.get(repeated, F.pmod(h, F.size(repeated)).cast("int")), h)
        return F.when(found, i).otherwise(-1)

    places = F.filter(F.transform(windows, place), lambda i: i >= 0)
    return F.size(F.array_distinct(F.flatten(
        F.transform(places, lambda i: F.array(i, i + 1, i + 2)))))


def text_measures(text: Column) -> Column:
    """Counts over a whole text, as one struct of longs; all zero for a null text.

    ``n_words`` and ``word_chars`` count words and their code points, ``n_symbols``
    the characters ``#*$%&|<>``, ``n_lines`` lines with a word, ``n_dup_lines``
    those equal to an earlier one, ``n_ended`` those that end a sentence,
    ``n_capitals`` words of capitals only, and ``n_repeat_words`` words in
    three-word windows that occur more than once.
    """
    text = F.coalesce(text, F.lit(""))
    words = F.array_remove(F.split(text, SPACE), "")
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD))
    by_word = _let(words, lambda w: F.struct(
        F.size(w).cast("long").alias("n_words"),
        F.length(F.array_join(w, "")).cast("long").alias("word_chars"),
        _repeated_words(w).cast("long").alias("n_repeat_words")))
    by_line = _let(lines, lambda l: F.struct(
        F.size(l).cast("long").alias("n_lines"),
        (F.size(l) - F.size(F.array_distinct(l))).cast("long").alias("n_dup_lines"),
        F.size(F.filter(l, lambda x: x.rlike(r"[.!?:\"]\s*$"))).cast("long").alias("n_ended")))
    return F.struct(
        by_word.alias("word"), by_line.alias("line"),
        F.regexp_count(text, F.lit(_SYMBOL)).cast("long").alias("n_symbols"),
        F.regexp_count(text, F.lit(r"\b[A-Z]{3,}\b")).cast("long").alias("n_capitals"))


def _against(fault: Column) -> Column:
    return F.when(fault, -1).otherwise(0)


def quality_votes() -> dict[str, Column]:
    """The rules, by name, over the columns of ``measure_quality``.

    A rule gives 1 for a text, -1 against it, or 0 to abstain.
    """
    words = F.greatest(F.col("n_words"), F.lit(1))
    lines = F.greatest(F.col("n_lines"), F.lit(1))

    def share(part: str, whole: Column) -> Column:
        return F.col(part) / whole

    word_length, ended = share("word_chars", words), share("n_ended", lines)
    prose = (ended > 0.7) & word_length.between(3, 7) & (share("n_symbols", words) < 0.02)
    return {
        "prose": F.when(prose, 1).otherwise(0),
        "length": _against(F.col("n_words") < 20),
        "word_length": _against(~word_length.between(2, 10)),
        "sentence_ends": _against(ended < 0.2),
        "symbols": _against(share("n_symbols", words) > 0.1),
        "repeated_lines": _against(share("n_dup_lines", lines) > 0.3),
        "repeated_words": _against(share("n_repeat_words", words) > 0.3),
        "capitals": _against(share("n_capitals", words) > 0.3),
    }


@dataclass(frozen=True)
class VoteModel:
    """What a vote of each rule adds to the log-odds of quality; an abstention adds nothing."""

    weights: tuple[float, ...]

    @classmethod
    def fit(cls, patterns: dict[tuple[int, ...], int], expected: float = 0.9,
            trust: float = 0.5, rounds: int = 200) -> VoteModel:
        """Expectation-maximisation over how many texts have each pattern of votes.

        Either quality counts as equally likely before the votes.  That a rule is
        right with probability ``expected`` weighs as much as ``trust`` times its
        own votes, at any size of corpus.  No accuracy leaves the range 0.5 to
        0.99, so no rule is turned against its own meaning.
        """
        model = cls((math.log(expected / (1 - expected)),) * len(next(iter(patterns), ())))
        for _ in range(rounds):
            weights = list(model.weights)
            good = {votes: model.probability(votes) for votes in patterns}
            for j in range(len(weights)):
                voted = [(n, good[votes] if votes[j] > 0 else 1 - good[votes])
                         for votes, n in patterns.items() if votes[j]]
                if voted:
                    right = sum(n * p for n, p in voted) / sum(n for n, _ in voted)
                    right = (right + trust * expected) / (1 + trust)
                    right = min(max(right, 0.5), 0.99)
                    weights[j] = math.log(right / (1 - right))
            moved = cls(tuple(weights))
            if all(abs(a - b) < 1e-9 for a, b in zip(moved.weights, model.weights)):
                break
            model = moved
        return model

    def probability(self, votes: tuple[int, ...]) -> float:
        return 1 / (1 + math.exp(-sum(w * v for w, v in zip(self.weights, votes))))

    def column(self, votes: list[Column]) -> Column:
        """The probability of quality as an expression over vote columns."""
        odds = F.lit(0.0)
        for weight, vote in zip(self.weights, votes):
            odds = odds + F.lit(weight) * vote
        return 1 / (1 + F.exp(-odds))


def measure_quality(
    docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id`` with every text measure as a column, written once and read back."""
    measured = docs.select(F.col(id_col).alias("doc_id"),
                           text_measures(F.col(text_col)).alias("m"))
    return materialize(measured.select(
        "doc_id", "m.word.*", "m.line.*", "m.n_symbols", "m.n_capitals"))


def score_quality(measures: DataFrame) -> DataFrame:
    """``measures`` with each rule's vote and ``quality``, the probability of quality.

    One row per row of ``measures``.  An empty table gives an empty result.
    """
    rules = quality_votes()
    voted = measures.withColumns({f"vote_{name}": vote for name, vote in rules.items()})
    names = [f"vote_{name}" for name in rules]
    patterns = {tuple(row[:-1]): row[-1] for row in voted.groupBy(*names).count().collect()}
    model = VoteModel.fit(patterns)
    return voted.withColumn("quality", model.column([F.col(name) for name in names]))
