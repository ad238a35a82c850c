"""How much a job stores in the shared folder."""

from __future__ import annotations

import os

from plaudit.sources.storage import shared_dir


def _size(folder: str) -> int:
    return sum(os.path.getsize(os.path.join(path, name)) for path, _, names in os.walk(folder) for name in names)


def stored_bytes(spark, job):
    """The result of ``job`` and the bytes of the tables that it stored."""
    folder = os.path.join(shared_dir(spark), "plaudit-runs")
    before = _size(folder)
    return job(), _size(folder) - before
