"""Every job that has reference SQL returns exactly the reference's rows
(as a multiset, with the same column names) on the sf0.01 and odd tables."""

from __future__ import annotations

import pytest

from tallyrank.plans import board, landing, raw, states
from tallyrank.plans.reference_sql import reference_sql

from compare import diff, duckdb_rows, multiset

JOBS = {}
for module in (board, states, raw, landing):
    for name in dir(module):
        fn = getattr(module, name)
        if callable(fn) and getattr(fn, "__module__", None) == module.__name__ and not name.startswith("_"):
            JOBS[name] = fn

SQL = reference_sql()


@pytest.mark.parametrize("name", sorted(SQL))
@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_job_matches_reference(spark, data_root, name, folder):
    tables_dir = f"{data_root}/{folder}"
    df = JOBS[name](spark, tables_dir)
    got = df.collect()
    cols, want = duckdb_rows(tables_dir, SQL[name])
    assert df.columns == cols
    assert multiset(got) == multiset(want), diff(got, want)
