"""Cleaning jobs and marts replace their stored tables; panels take filters."""

from __future__ import annotations

import pytest

from conftest import assert_same_rows
from mercata.jobs import common, reports
from mercata.plans import marts
from mercata.sources.tables import read_table


@pytest.mark.parametrize(("job", "layer", "table"), [
    (reports.clean_transactions, "SILVER", "financial_transactions"), (reports.clean_purchases, "SILVER", "customer_purchases"),
    (reports.quarantine_transactions, "SILVER", "financial_transactions_quarantine"), (reports.sales_one_row, "ANALYTICS", "VENTES_UNIQUES"),
])
def test_a_second_run_leaves_the_same_table(spark, small_root, job, layer, table):
    first = [tuple(r) for r in job(spark, small_root).collect()]
    again = job(spark, small_root)
    assert_same_rows([tuple(r) for r in again.collect()], first)
    assert read_table(spark, common.warehouse_folder(spark, small_root), layer, table).count() == len(first)


def test_the_stored_mart_keeps_its_columns_and_types(spark, small_root):
    plan = marts.sales_enriched(*reports._mart_inputs(spark, small_root))
    assert reports.sales_enriched(spark, small_root).dtypes == plan.dtypes


def test_stored_tables_are_compressed_closely(spark, small_root):
    files = reports.sales_enriched(spark, small_root).inputFiles()
    assert files and all(f.endswith(".zstd.parquet") for f in files)


def test_panels_take_lists_with_null(spark, odd_root):
    every = {r.REGION: r.NB_TRANSACTIONS for r in reports.sales_by_region(spark, odd_root).collect()}
    assert {r.REGION: r.NB_TRANSACTIONS for r in reports.sales_by_region(spark, odd_root, regions=[]).collect()} == every
    some = reports.sales_by_region(spark, odd_root, regions=["NORTH", None]).collect()
    assert {r.REGION: r.NB_TRANSACTIONS for r in some} == {k: v for k, v in every.items() if k in ("NORTH", None)}
