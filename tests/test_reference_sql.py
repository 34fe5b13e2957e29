"""Every query that has reference SQL returns the same rows as DuckDB on that SQL."""

from __future__ import annotations

from pathlib import Path

import pytest

from ledgerflow.plans import catalog, jobs, runs
from tests.conftest import data_dir
from tests.oracle import assert_same

SQL_DIR = Path(catalog.__file__).resolve().parent / "sql"
CASES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("tables", ["sf0.01", "odd"])
@pytest.mark.parametrize("name", CASES)
def test_query_matches_reference_sql(spark, name, tables):
    d = data_dir(tables)
    query = getattr(runs, name, None) or getattr(jobs, name, None) or getattr(catalog, name)
    df = query(spark, d)
    assert_same(df, d, (SQL_DIR / f"{name}.sql").read_text())
