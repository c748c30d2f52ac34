"""Data-quality jobs against their reference SQL."""

from __future__ import annotations

import pytest

from estatelens.operators import quality
from estatelens.plans import quality_jobs as jobs
from tests.oracle import assert_same, duck

CASES = [
    (jobs.client_parse_rejects, jobs.CLIENT_PARSE_REJECTS_SQL),
    (jobs.raw_quality_report, jobs.RAW_QUALITY_REPORT_SQL),
    (jobs.duplicate_buyer_records, jobs.DUPLICATE_BUYER_RECORDS_SQL),
    (jobs.orphan_sales, jobs.ORPHAN_SALES_SQL),
    (jobs.category_value_audit, jobs.CATEGORY_VALUE_AUDIT_SQL),
    (jobs.late_listing_lines, jobs.LATE_LISTING_LINES_SQL),
    (jobs.buyer_concentration, jobs.BUYER_CONCENTRATION_SQL),
    (jobs.purchase_cohorts, jobs.PURCHASE_COHORTS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_values_are_counted_without_holding_all_of_a_task(spark):
    df = spark.createDataFrame([(x % 3 or None, f"v{x}") for x in range(50)], "a int, b string").coalesce(1)
    counts = quality.value_counts(df)
    plan = counts._jdf.queryExecution().executedPlan().toString()
    assert "Aggregate" not in plan[plan.index("Exchange") :]  # below the shuffle
    found = {(x.column_name, x.value): x.n for x in counts.collect()}
    assert found == {("a", None): 17, ("a", "1"): 17, ("a", "2"): 16} | {("b", f"v{x}"): 1 for x in range(50)}


def test_approx_medians_within_rank_bound(spark, odd_dir):
    got = {r["feature"]: r for r in jobs.approx_imputation_medians(spark, odd_dir).collect()}
    exact = dict(duck(odd_dir).sql(jobs.APPROX_MEDIAN_VALUES_SQL).fetchall())
    for feature, values in exact.items():
        n = len(values)
        assert got[feature]["n"] == n
        target = (n + 1) / 2
        m = got[feature]["median"]
        ranks = [i + 1 for i, v in enumerate(values) if v == m]
        assert ranks, (feature, m)
        assert min(abs(r - target) for r in ranks) <= 0.01 * n
