"""Every job with reference SQL returns exactly the rows of that SQL (as a multiset).

DuckDB runs the SQL over the raw bronze tables registered under their names;
Spark runs the job over the same folder.
"""

from __future__ import annotations

import os

import duckdb
import pytest

from loanmart import config, jobs
from loanmart.plans.reference_sql import REFERENCE_SQL
from tests.conftest import rows_of


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in config.CORE_TABLES:
        path = os.path.join(folder, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


SCALES = ["sf0.01", "odd"]


@pytest.mark.parametrize("scale", SCALES)
@pytest.mark.parametrize("name", sorted(REFERENCE_SQL))
def test_job_matches_reference_sql(spark, data_dir, scale, name):
    folder = os.path.join(data_dir, scale)
    got = getattr(jobs, name)(spark, folder)
    con = duck(folder)
    rel = con.sql(REFERENCE_SQL[name])
    assert got.columns == rel.columns
    expected = rows_of(rel.fetchall())
    actual = rows_of(got.collect())
    assert len(actual) == len(expected)
    assert actual == expected
