"""Filings with their airports as they were, also for airports with very many filings."""

from __future__ import annotations

import datetime as dt

from routefabric.operators import history


def test_filings_of_busy_airports(spark, monkeypatch):
    monkeypatch.setattr(history, "PART_FILINGS", 20)

    def day(n):
        return dt.datetime(2024, 1, 1) + dt.timedelta(days=n)

    rows = [(i, day(i), None if i % 10 == 0 else 1, 2 + i % 3) for i in range(200)]
    filings = spark.createDataFrame(
        rows + rows[:50], "filing_id long, filed_at timestamp, src_airport_id long, dst_airport_id long")
    registry = spark.createDataFrame([(1, "a", "A"), (2, "b", "B")], "airport_id long, name string, country string")
    updates = spark.createDataFrame(
        [(1, 1, "upsert", "c", "C", day(100)), (2, 2, "DELETE", "x", "X", day(50)), (2, 2, "DELETE", "x", "X", day(50))],
        "update_id long, airport_id long, op string, name string, country string, changed_at timestamp")
    found = history.filings_as_filed(filings, registry, updates)
    expected = []
    for i, at, src, dst in rows:
        source = (None, None) if src is None else ("a", "A") if i < 100 else ("c", "C")
        target = ("b", "B") if dst == 2 and i < 50 else (None, None)
        expected.append((i, at, src, *source, dst, *target))
    assert sorted(map(tuple, found.collect()), key=lambda row: row[0]) == expected
