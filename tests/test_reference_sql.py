"""Each report with reference SQL returns the same rows as DuckDB runs it.

Reports run on two networks: the ordinary medium one, and a copy of it with
extra nulls, repeated rows and repeated keys (``odd``).
"""

from __future__ import annotations

import duckdb
import pytest

from routegraph.plans import queries as q
from routegraph.plans import runs
from routegraph.plans.reference_sql import REFERENCE_SQL
from tests.compare import assert_same_rows

JOBS = {name: getattr(q, name, None) or getattr(runs, name) for name in REFERENCE_SQL}
FOLDERS = ["sf0.01", "odd"]


@pytest.fixture(scope="module")
def ducks(data_dir):
    cons = {}
    for folder in FOLDERS:
        con = duckdb.connect()
        for t in ("route_stops", "stop_revisions", "line_palette"):
            con.execute(
                f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{folder}/{t}.parquet')"
            )
        cons[folder] = con
    return cons


@pytest.mark.parametrize("folder", FOLDERS)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_matches_reference_sql(spark, ducks, data_dir, folder, name):
    df = JOBS[name](spark, f"{data_dir}/{folder}")
    cols = df.columns
    expected = ducks[folder].execute(REFERENCE_SQL[name]).fetchall()
    got = [tuple(r[c] for c in cols) for r in df.collect()]
    assert_same_rows(got, expected)
