"""Near-duplicate documents by SimHash fingerprint.

Every 64-bit fingerprint is embedded as 32 bit counts, one per two-bit segment.
The Manhattan distance between two embeddings is never more than the number of
differing bits, so fingerprints within ``max_bits`` of each other are within
``max_bits`` there too.  The segments are dealt into ``max_bits + 3`` groups, of
which such a pair must agree in at least three whole ones.  Each choice of three
groups is one grid over the embedding, and only fingerprints in the same cell of
some grid are compared bit by bit.
"""

from __future__ import annotations

from itertools import combinations

import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from routefabric.llm.components import connected_components
from routefabric.llm.fingerprints import fingerprint
from routefabric.session import materialize

_SEGMENTS = 32
_AGREEING = 3
_LOW_BITS = 0x5555555555555555


def _signed(value: int) -> int:
    return value - (1 << 64) if value >> 63 else value


def fingerprint_column(text: Column, shingle_words: int) -> Column:
    """SimHash of ``text`` over ``shingle_words``-word shingles, as a signed long."""

    @F.pandas_udf("long")
    def fingerprints(texts: pd.Series) -> pd.Series:
        return pd.Series(
            [_signed(fingerprint(text, shingle_words)) for text in texts], dtype="int64")

    return fingerprints(text.cast("binary"))


def _bit_counts(fp: Column) -> Column:
    """The embedding: each two-bit segment of ``fp`` replaced by its number of set bits."""
    low, shifted = F.lit(_LOW_BITS), F.shiftrightunsigned(fp, 1)
    one = fp.bitwiseXOR(shifted).bitwiseAND(low)
    two = fp.bitwiseAND(shifted).bitwiseAND(low)
    return one.bitwiseOR(F.shiftleft(two, 1))


def _groups(count: int) -> list[int]:
    """Bit masks that deal the two-bit segments into ``count`` groups of neighbours."""
    edges = [round(i * _SEGMENTS / count) for i in range(count + 1)]
    return [(1 << 2 * high) - (1 << 2 * low) for low, high in zip(edges, edges[1:])]


def _first_shared_grid(differing: Column, groups: list[int]) -> Column:
    """The grid, as a bit set of groups, of the first three groups without a difference."""
    agreeing = F.lit(0)
    for i, mask in enumerate(groups):
        same = differing.bitwiseAND(F.lit(_signed(mask))) == 0
        agreeing = agreeing.bitwiseOR(F.when(same, 1 << i).otherwise(0))
    rest = agreeing
    for _ in range(_AGREEING):
        rest = rest.bitwiseAND(rest - 1)
    return agreeing - rest


def similar_fingerprints(fingerprints: DataFrame, max_bits: int) -> DataFrame:
    """Pairs ``(a, b)``, ``a < b``, of distinct ``fp`` values that differ in at most ``max_bits``.

    A pair is returned once, from the first grid whose cell it shares.  The cells are
    merged, never broadcast: a fingerprint has one for every grid, which the planner's
    estimate of their size leaves out.
    """
    groups = _groups(max_bits + _AGREEING)
    grids = [(sum(1 << i for i in chosen), _signed(sum(groups[i] for i in chosen)))
             for chosen in combinations(range(len(groups)), _AGREEING)]
    cells = (
        fingerprints.select("fp", _bit_counts(F.col("fp")).alias("counts"))
        .withColumn("grid", F.explode(F.array(*[
            F.struct(F.lit(grid).alias("id"), F.lit(mask).alias("mask")) for grid, mask in grids])))
        .select("fp", "counts", F.col("grid.id").alias("grid"),
                F.col("counts").bitwiseAND(F.col("grid.mask")).alias("cell")))
    a, b = cells.alias("a"), cells.alias("b")
    near = F.bit_count(F.col("a.fp").bitwiseXOR(F.col("b.fp"))) <= max_bits
    first = _first_shared_grid(
        F.col("a.counts").bitwiseXOR(F.col("b.counts")), groups) == F.col("a.grid")
    return (a.join(b.hint("merge"), (F.col("a.grid") == F.col("b.grid")) & (F.col("a.cell") == F.col("b.cell"))
                   & (F.col("a.fp") < F.col("b.fp")) & near & first)
            .select(F.col("a.fp").alias("a"), F.col("b.fp").alias("b")))


def near_duplicate_groups(
    docs: DataFrame, shingle_words: int = 4, max_bits: int = 4,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``(doc_id, fp, component_id)`` for every row of ``docs``.

    Documents are linked when their fingerprints differ in at most ``max_bits``
    bits; ``component_id`` is the smallest id that links lead to.  Equal
    fingerprints are one vertex, so copies of a text never make pairs.  Null and
    wordless texts have fingerprint zero and are linked like any other.  A row
    with a null id keeps it and gets the component of its fingerprint, which is
    null if no row of the component has an id.  Repeated rows stay.
    """
    prints = materialize(docs.select(
        F.col(id_col).alias("doc_id"),
        fingerprint_column(F.col(text_col), shingle_words).alias("fp")))
    distinct = prints.groupBy("fp").agg(F.min("doc_id").alias("first_id"))
    roots = connected_components(similar_fingerprints(distinct, max_bits))
    members = (distinct.join(roots, distinct.fp == roots.id, "left")
               .select("fp", "first_id", F.coalesce("root", "fp").alias("root")))
    first = members.groupBy("root").agg(F.min("first_id").alias("component_id"))
    component = members.join(first, "root").select("fp", "component_id")
    return prints.join(component, "fp").select("doc_id", "fp", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """``docs`` with only the smallest ``doc_id`` of each group of near duplicates.

    Rows with a null ``doc_id`` can't be told apart and all stay.
    """
    dropped = (near_duplicate_groups(docs, shingle_words, max_bits)
               .filter("doc_id <> component_id").select("doc_id"))
    return docs.join(dropped, "doc_id", "left_anti").select(*docs.columns)
