"""Tables of numbers taken from whole texts, and a compact filter for their keys."""

from __future__ import annotations

from collections.abc import Callable, Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

_ROWS_PER_BATCH = 100_000


def rows_of_texts(
    docs: DataFrame, read: Callable[[bytes], tuple[np.ndarray, ...]], columns: str,
    id_col: str = "doc_id", text_col: str = "text",
) -> DataFrame:
    """``doc_id`` and ``columns`` for every row that ``read`` finds in a text.

    ``read`` takes a whole text as UTF-8 and returns one array for each column of
    the DDL string ``columns``, all of one length.  Rows with a null id or text
    give nothing.
    """
    docs = docs.select(F.col(id_col).alias("doc_id"), F.col(text_col).cast("binary").alias("text"))
    docs = docs.filter("doc_id IS NOT NULL AND text IS NOT NULL")
    schema = f"doc_id {docs.schema['doc_id'].dataType.simpleString()}, {columns}"
    names = [column.split()[0] for column in columns.split(", ")]

    def batch(ids: pa.Array, found: list[tuple[np.ndarray, ...]]) -> pa.RecordBatch:
        owners = np.repeat(np.arange(len(found)), [len(arrays[0]) for arrays in found])
        return pa.RecordBatch.from_arrays(
            [ids.take(pa.array(owners)), *[pa.array(np.concatenate(a)) for a in zip(*found)]],
            names=["doc_id", *names])

    def rows(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for part in batches:
            ids, texts = part.column(0), part.column(1)
            first, waiting, found = 0, 0, []
            for i, text in enumerate(texts):
                found.append(read(text.as_py()))
                waiting += len(found[-1][0])
                if waiting >= _ROWS_PER_BATCH:
                    yield batch(ids.slice(first, len(found)), found)
                    first, waiting, found = i + 1, 0, []
            if waiting:
                yield batch(ids.slice(first, len(found)), found)
            pa.default_memory_pool().release_unused()

    return docs.mapInArrow(rows, schema)


@dataclass(frozen=True)
class KeyFilter:
    """A bit set that lets every key of a table pass, and few others.

    Its size is fixed, so it can be sent to every task however large the table is;
    an exact join must follow it.
    """

    bits: np.ndarray
    shift: int

    @classmethod
    def of(cls, keys: DataFrame, size_bits: int = 26) -> KeyFilter:
        """Filter for the long column ``key`` of ``keys``."""
        shift, chunk = 64 - size_bits, 32768
        place = F.shiftrightunsigned("key", shift)
        parts = (keys.filter("key IS NOT NULL")
                 .groupBy(F.floor(place / chunk).alias("part"))
                 .agg(F.bitmap_construct_agg(place % chunk).alias("bits")))
        bits = np.zeros((1 << size_bits) // 8, np.uint8)
        for part, found in parts.collect():
            at = part * chunk // 8
            bits[at:at + len(found)] = np.frombuffer(found, np.uint8)
        return cls(bits, shift)

    def passes(self, keys: np.ndarray) -> np.ndarray:
        """Which of the signed 64-bit ``keys`` may be in the table."""
        place = keys.view(np.uint64) >> np.uint64(self.shift)
        return (self.bits[place >> np.uint64(3)] >> (place & np.uint64(7)).astype(np.uint8)) & 1 == 1
