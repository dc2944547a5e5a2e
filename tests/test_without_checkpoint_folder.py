"""Searches and the registry merge without a checkpoint folder.

Levels are then written under the warehouse folder; the answers must not
change.
"""

from __future__ import annotations

import tempfile

import pytest

from routefabric import session
from routefabric.plans import quality_jobs
from routefabric.sources import load_table
from routefabric.sources.versions import write_version


@pytest.fixture
def no_checkpoint_folder(monkeypatch):
    monkeypatch.setattr(session, "checkpoint_dir", lambda spark: None)


def test_merge_without_checkpoint_folder(spark, odd_dir, no_checkpoint_folder):
    path = f"{tempfile.mkdtemp(prefix='merge-')}/airport_registry"
    write_version(load_table(spark, odd_dir, "airport_registry"), path)
    feed = load_table(spark, odd_dir, "airport_updates")
    once = sorted(quality_jobs.apply_airport_updates(spark, path, feed).collect())
    assert once == sorted(quality_jobs.apply_airport_updates(spark, path, feed).collect())
