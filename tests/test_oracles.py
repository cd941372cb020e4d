"""Every job with a DuckDB statement returns exactly the rows that statement returns,
on the small landed tables and on the copy with nulls, repeats and repeated keys."""

from __future__ import annotations

import pytest

from churnlake import jobs
from churnlake.oracles import oracle_names, oracle_sql
from tests.compare import diff, duckdb_rows, spark_rows


@pytest.mark.parametrize("name", oracle_names())
@pytest.mark.parametrize("which", ["tiny", "odd"])
def test_matches_duckdb(spark, request, which, name):
    folder = request.getfixturevalue(which)
    df = getattr(jobs, name)(spark, folder)
    problem = diff(spark_rows(df), duckdb_rows(folder, oracle_sql(name)))
    assert problem == "", problem
