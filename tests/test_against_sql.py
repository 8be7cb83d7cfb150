"""Every job with a SQL statement of its result gives the same rows as DuckDB.

The statements restate each job independently over the raw input tables; the
jobs run on the smallest scale and on the small copy with nulls, repeated rows
and repeated keys.
"""

from __future__ import annotations

import pytest

from compare import duckdb_rows, same_rows
from marquee.plans import model, reference_sql, reports

JOBS = {name: getattr(reports, name, None) or getattr(model, name) for name in reference_sql.BY_QUERY}


@pytest.mark.parametrize("tables", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(JOBS))
def test_job_matches_sql(spark, data_root, tables, name):
    tables_dir = f"{data_root}/{tables}"
    df = JOBS[name](spark, tables_dir)
    got = [tuple(r) for r in df.collect()]
    cols, want = duckdb_rows(tables_dir, reference_sql.BY_QUERY[name])
    assert df.columns == cols
    diff = same_rows(got, want, rel=1e-6, abs_tol=1e-9)
    assert diff is None, diff
