"""Benchmark items in documents, also where their numbers, names or units were changed.

Texts are turned into templates: numbers, names and units become placeholders of
their type, a name of several words a single one.  Windows of template words are
joined by hash.  Where enough windows of an item follow each other in a document, the
words behind the placeholders are compared: one value of the item must always have
become the same value in the document.  Items without such windows are looked up whole.
"""

from __future__ import annotations

import re
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from xxhash import xxh64_intdigest

from routefabric.llm.repeats import RunHashes
from routefabric.llm.suffix_repeats import window_hashes
from routefabric.llm.text_rows import KeyFilter, rows_of_texts

WINDOW = 8
# Template words by which a document may be longer or shorter than the item at one place.
MOST_SHIFT = 4
# Units of measure and currency that may follow a number.
UNITS = frozenset("""
    % mm cm m km in ft yd mi inches feet yards miles metres meters kilometres kilometers
    mg g kg lb lbs oz grams kilograms pounds ounces tons tonnes ml l litres liters gallons
    s sec seconds min minutes h hours days weeks months years mph kph km/h w kw j kj
    $ usd eur gbp dollars cents euros degrees °c °f
""".split())
_NUMBER = re.compile(r"[+\-$€£]?\d[\d.,:/]*%?")
_EDGES = ".,;:!?\"'()[]{}«»“”‘’…"
_ENDS_SENTENCE = (".", "!", "?", ":", ".\"", "!\"", "?\"")
_CAPITAL, _END, _IS_UNIT, _IS_NUMBER = 1, 2, 4, 8
_PLACEHOLDERS = {"number": 11, "name": 13, "unit": 17}
_MOST_WORDS_KEPT = 200_000


class _WordCodes(dict):
    """What the template needs of each word: a hash whose low four bits are its traits."""

    def __missing__(self, word: str) -> int:
        if len(self) >= _MOST_WORDS_KEPT:
            self.clear()
        bare = word.strip(_EDGES)
        lower = bare.lower()
        traits = (_CAPITAL * bare[:1].isupper() | _END * word.endswith(_ENDS_SENTENCE)
                  | _IS_UNIT * (lower in UNITS) | _IS_NUMBER * bool(_NUMBER.fullmatch(bare)))
        code = xxh64_intdigest(lower.encode("utf-8", "surrogatepass"))
        self[word] = code = code & ~15 | traits
        return code


def template(codes: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """A hash of every template word, which are placeholders, and the word each begins at.

    A name is a run of capitalised words that don't begin a sentence; a unit is one of
    ``UNITS`` behind a number.  Other words count without case and punctuation.
    """
    traits = (codes & np.uint64(15)).astype(np.int64)
    number = traits & _IS_NUMBER > 0
    follows = np.zeros((2, len(codes)), bool)
    follows[0, 1:] = number[:-1]
    follows[1, 1:] = traits[:-1] & _END == 0
    unit = (traits & _IS_UNIT > 0) & follows[0]
    name = (traits & _CAPITAL > 0) & follows[1] & ~number & ~unit
    hashes = codes >> np.uint64(4)
    for slot, kind in ((number, "number"), (unit, "unit"), (name, "name")):
        hashes[slot] = _PLACEHOLDERS[kind]
    begins = np.ones(len(codes), bool)
    begins[1:] = ~(name[1:] & name[:-1])
    starts = np.flatnonzero(begins)
    return hashes[starts], (number | unit | name)[starts], starts


def _window_rows(
    text: bytes, codes_of: _WordCodes, known: KeyFilter | None = None, sizes: tuple[int, ...] = (),
) -> tuple[np.ndarray, ...]:
    """Key, start, first word, size and slot values of a text's windows.

    Windows have at least half their words literal, and size 0.  Without ``known`` the
    text is an item; one that has no windows is a run as a whole.  With it, only what
    it lets pass is returned, runs of ``sizes`` too: a positive size counts words, a
    negative one template words.
    """
    words = text.decode("utf-8", "replace").split()
    codes = np.fromiter(map(codes_of.__getitem__, words), np.uint64, len(words))
    hashes, slots, begins = template(codes)
    keys = window_hashes(hashes, WINDOW).view(np.int64)
    starts = np.arange(len(keys))
    if len(keys):
        filled = np.concatenate(([0], np.cumsum(slots)))
        starts = np.flatnonzero(filled[WINDOW:] - filled[:-WINDOW] <= WINDOW // 2)
    if known is not None:
        starts = starts[known.passes(keys[starts])]
    elif words and not len(starts):
        sizes = (len(words),)
        # Names of several words can leave fewer template words than a window has.
        if len(words) >= WINDOW > len(hashes) and 2 * slots.sum() <= len(hashes):
            sizes += (-len(hashes),)
    ends = np.append(begins[1:], len(words))

    def values(starts: np.ndarray, width: int) -> np.ndarray:
        found = np.empty(len(starts), object)
        for i, start in enumerate(starts.tolist()):
            found[i] = [" ".join(word.strip(_EDGES).lower() for word in words[begins[j]:ends[j]])
                        for j in range(start, start + width) if slots[j]]
        return found

    rows = [(keys[starts], starts, begins[starts], np.zeros(len(starts)), values(starts, WINDOW))]
    for size in sizes:
        runs = RunHashes(hashes if size < 0 else codes >> np.uint64(4)).all_of(abs(size))
        keys = runs.view(np.int64)
        starts = np.arange(len(keys)) if known is None else np.flatnonzero(known.passes(keys))
        rows.append((keys[starts], starts, begins[starts] if size < 0 else starts,
                     np.full(len(starts), size), values(starts, max(0, -size))))
    keys, *numbers, slot_values = map(np.concatenate, zip(*rows))
    return keys, *(column.astype(np.int32) for column in numbers), slot_values


_WINDOW_COLUMNS = "key bigint, start int, word int, size int, slots array<string>"


def item_places(windows: list[dict], enough: int) -> list[tuple[int, int]]:
    """First word and number of windows of each place where a document holds an item.

    Each of ``windows`` has ``at``, its start in the item, ``start`` in the document,
    ``word``, the document's word at which the item would begin, and ``slots``, pairs
    of an item's and a document's value.  Windows at one distance from the item's are
    a place if there are enough.  Those left over are chained: where words were put
    in or left out, the distance changes by up to ``MOST_SHIFT``.
    """
    windows = sorted(windows, key=lambda w: (w["start"], w["at"]))
    runs: dict[int, list[dict]] = {}
    for window in windows:
        runs.setdefault(window["start"] - window["at"], []).append(window)
    whole = {shift for shift, run in runs.items() if _is_place(run, enough)}
    places = [runs[shift] for shift in sorted(whole)]
    chains: list[list[dict]] = []
    last: dict[int, list[dict]] = {}
    for window in windows:
        shift = window["start"] - window["at"]
        if shift in whole:
            continue
        for near in sorted(range(shift - MOST_SHIFT, shift + MOST_SHIFT + 1),
                           key=lambda other: abs(other - shift)):
            chain = last.get(near)
            if chain and chain[-1]["at"] < window["at"] and chain[-1]["start"] < window["start"]:
                del last[near]
                break
        else:
            chains.append(chain := [])
        chain.append(window)
        last[shift] = chain
    places += [chain for chain in chains if _is_place(chain, enough)]
    return sorted({(place[0]["word"], len({w["at"] for w in place})) for place in places})


def _is_place(windows: list[dict], enough: int) -> bool:
    if len({w["at"] for w in windows}) < enough:
        return False
    pairs = {(slot["item"], slot["doc"]) for w in windows for slot in w["slots"]}
    return len({item for item, _ in pairs}) == len(pairs)


def find_contamination(
    docs: DataFrame, benchmark: DataFrame, least_windows: int = 6,
    id_col: str = "doc_id", text_col: str = "text",
    item_col: str = "item_id", item_text_col: str = "text",
) -> DataFrame:
    """``doc_id, item_id, start, windows`` for each place where a document holds an item.

    A place counts if ``least_windows`` template windows of the item follow each other
    there, or half of its windows if it has fewer than twice that, and its placeholders
    were filled consistently.  Items without such windows, of fewer than eight words or with
    too many numbers and names, count wherever all their words stand in a row, so an
    item of one word is in every text with that word.  ``start`` is the word of the document at which the item
    would begin, and may be negative.  Null and empty texts and null ids have no
    places; repeated rows of an id count once.
    """
    codes_of = _WordCodes()  # Every task fills a copy of its own and drops it at its end.
    items = (rows_of_texts(benchmark, lambda text: _window_rows(text, codes_of),
                           _WINDOW_COLUMNS, item_col, item_text_col)
             .withColumnRenamed("doc_id", "item_id").distinct())
    known = KeyFilter.of(items, size_bits=22)
    whole = tuple(row.size for row in items.filter("size <> 0").select("size").distinct().collect())
    found = rows_of_texts(docs, lambda text: _window_rows(text, codes_of, known, whole),
                          _WINDOW_COLUMNS, id_col, text_col)
    sizes = items.groupBy("item_id").agg(F.countDistinct("start").alias("item_windows"))
    a, b = found.alias("a"), items.alias("b")
    slots = F.arrays_zip(F.col("b.slots").alias("item"), F.col("a.slots").alias("doc"))
    shared = (
        a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.size") == F.col("b.size")))
        .select("a.doc_id", "b.item_id", F.struct(
            F.col("b.start").alias("at"), "a.start", (F.col("a.word") - F.col("b.word")).alias("word"),
            slots.alias("slots")).alias("window"))
        .groupBy("doc_id", "item_id").agg(F.collect_set("window").alias("windows"))
        .join(sizes, "item_id")
        .withColumn("enough", F.least(F.lit(least_windows), F.ceil(F.col("item_windows") / 2)))
        .filter(F.size(F.array_distinct("windows.at")) >= F.col("enough"))
        .select("doc_id", "item_id", "windows", "enough"))

    def places(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            found = [(i, *place) for i, (windows, enough) in enumerate(zip(part[2], part[3]))
                     for place in item_places(windows.as_py(), enough.as_py())]
            rows, starts, counts = zip(*found) if found else ((), (), ())
            rows = pa.array(rows, pa.int64())
            yield pa.RecordBatch.from_arrays(
                [part[0].take(rows), part[1].take(rows), pa.array(starts, pa.int32()),
                 pa.array(counts, pa.int64())], names=["doc_id", "item_id", "start", "windows"])

    ids = ", ".join(f"{name} {shared.schema[name].dataType.simpleString()}"
                    for name in ("doc_id", "item_id"))
    return shared.mapInArrow(places, f"{ids}, start int, windows bigint")


def drop_contaminated(docs: DataFrame, benchmark: DataFrame) -> DataFrame:
    """``docs`` without the documents that hold an item of ``benchmark``."""
    held = find_contamination(docs, benchmark).select("doc_id").distinct()
    return docs.join(held, "doc_id", "left_anti").select(*docs.columns)
