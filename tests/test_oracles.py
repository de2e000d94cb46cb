"""Each query that has a SQL statement of its result equals that SQL run by DuckDB on the same tables,
on the smallest tables and on the odd copy (nulls, repeated rows and keys)."""

from __future__ import annotations

import glob
import os

import pytest

import oracle
from shopfloor import queries

SQL_NAMES = sorted(
    os.path.splitext(os.path.basename(p))[0]
    for p in glob.glob(os.path.join(os.path.dirname(__file__), "..", "shopfloor", "*", "sql", "*.sql")))


@pytest.mark.parametrize("name", SQL_NAMES)
@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
def test_query_matches_sql(spark, data_dir, name, folder):
    base = os.path.join(data_dir, folder)
    df = getattr(queries, name)(spark, base)
    ok, msg = oracle.compare(df, base, name)
    assert ok, msg
