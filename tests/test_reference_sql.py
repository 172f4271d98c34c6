"""Each query with reference SQL returns the same rows as DuckDB on the same files."""

from __future__ import annotations

import pytest
from conftest import data_dir
from frames import duck, same_rows

from quotewise.plans import analytics, jobs, streams
from quotewise.plans.reference_sql import reference_sql


def _query(name):
    for module in (analytics, jobs, streams):
        if hasattr(module, name):
            return getattr(module, name)
    raise KeyError(name)


QUERY_FUNCTIONS = {name: _query(name) for name in reference_sql()}


@pytest.mark.parametrize("folder", ["sf0.001", "odd"])
@pytest.mark.parametrize("name", sorted(reference_sql()))
def test_matches_reference_sql(spark, name, folder):
    base = data_dir(folder)
    df = QUERY_FUNCTIONS[name](spark, base)
    con = duck(base)
    want = con.execute(reference_sql()[name]).fetchall()
    columns = [d[0] for d in con.description]
    got = [tuple(r) for r in df.collect()]
    assert df.columns == columns
    ok, diff = same_rows(got, want)
    assert ok, diff
