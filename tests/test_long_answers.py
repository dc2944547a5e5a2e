"""Searches with far more answers than edges write only halves of the answers."""

from __future__ import annotations

from collections import Counter
from itertools import product

import pyarrow.parquet as pq
from routefabric.operators.frontier import count_fixed_walks


def most_rows_written(folder) -> int:
    rows = Counter()
    for file in folder.rglob("*.parquet"):
        rows[file.parent] += pq.read_metadata(file).num_rows
    return max(rows.values())


def test_fixed_walks_write_only_halves(spark, tmp_path, monkeypatch):
    monkeypatch.setattr("routefabric.session.level_root", lambda spark: str(tmp_path))
    edges = spark.createDataFrame([(a, b, 1 + (a == b)) for a, b in product(range(12), repeat=2)],
                                  "src long, dst long, mult long")
    ends = [spark.range(1), spark.range(1, 2)]
    for steps in (1, 2, 3, 4):
        found = {tuple(r.path): r.walks for r in count_fixed_walks(edges, *ends, steps).collect()}
        paths = [(0, *stops, 1) for stops in product(range(12), repeat=steps - 1)]
        assert found == {path: 2 ** sum(a == b for a, b in zip(path, path[1:])) for path in paths}
    assert len(found) == 1728 and most_rows_written(tmp_path) < 400
