"""Every report with reference SQL agrees with it at two scales and on odd data.

The reference SQL is written as plain range joins over the raw tables, so it
checks the day calendars and weighted aggregates of the Spark jobs.
"""

from __future__ import annotations

from pathlib import Path

import duckdb
import pytest

from conftest import RAW_TABLES, assert_same_rows
from mercata.jobs import quality, reports
from mercata.plans.sql import available, reference_sql

JOB_MODULES = [reports, quality]


def job(name):
    for module in JOB_MODULES:
        if hasattr(module, name):
            return getattr(module, name)
    raise LookupError(name)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in filter(lambda t: Path(root, f"{t}.parquet").exists(), RAW_TABLES):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con


ORDERED = {"bronze_counts", "layer_counts"}


@pytest.fixture(scope="module")
def duck_mid(root):
    return duck(root)


@pytest.fixture(scope="module")
def duck_odd(odd_root):
    return duck(odd_root)


def _check(spark, con, root, name):
    df = job(name)(spark, root)
    expected = con.execute(reference_sql(name))
    names = [d[0] for d in expected.description]
    exp_rows = expected.fetchall()
    assert df.columns == names
    assert_same_rows([tuple(r) for r in df.collect()], exp_rows, ordered=name in ORDERED)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql(spark, duck_mid, root, name):
    _check(spark, duck_mid, root, name)


@pytest.mark.parametrize("name", available())
def test_matches_reference_sql_on_odd_rows(spark, duck_odd, odd_root, name):
    _check(spark, duck_odd, odd_root, name)
