"""Cleaning jobs against their reference SQL, on the small and the odd-rows tables."""

from __future__ import annotations

import pytest

from estatelens.plans import cleaning_jobs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.clean_buyer_records, jobs.CLEAN_BUYER_RECORDS_SQL),
    (jobs.buyer_rollup, jobs.BUYER_ROLLUP_SQL),
    (jobs.clean_sold_listings, jobs.CLEAN_SOLD_LISTINGS_SQL),
    (jobs.master_table, jobs.MASTER_TABLE_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
