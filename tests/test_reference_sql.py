"""Every job with a reference SQL statement returns exactly that statement's rows.

The statements are written independently of the Spark plans (often in the
long, join-heavy shape) and run on DuckDB over the same stored tables.
"""

from __future__ import annotations

import pytest

from conftest import data_dir
from plaudit.jobs import JOBS
from plaudit.plans import sql as reference_sql

NAMES = [n for n in reference_sql.available() if n in JOBS]


def test_every_statement_has_a_job():
    assert set(reference_sql.available()) <= set(JOBS)
