"""Each analytic job against its reference SQL, run by DuckDB over the same tables."""

from __future__ import annotations

import os
from pathlib import Path

import pytest

from yieldlake import jobs
from tests.conftest import sf_dir
from tests.frames import assert_same_rows, duck

SQL_DIR = Path(jobs.__file__).parent / "operators" / "sql"
ORDERED = {"error_summary", "type_counts", "sector_summary", "screen", "screen_focus_split"}
NAMES = sorted(p.stem for p in SQL_DIR.glob("*.sql"))


@pytest.mark.parametrize("sf", os.environ.get("REFERENCE_SQL_SCALES", "sf0.001,sf0.01").split(","))
@pytest.mark.parametrize("name", NAMES)
def test_job_matches_sql(spark, sf, name):
    root = sf_dir(sf)
    result = getattr(jobs, name)(spark, root)
    columns = result.columns
    rows = result.collect()
    con = duck(root)
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    expected_cols = [d[0] for d in cur.description]
    assert expected_cols == columns
    assert_same_rows(rows, cur.fetchall(), columns, ordered=name in ORDERED)
