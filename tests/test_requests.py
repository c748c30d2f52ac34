"""Batched dashboard requests against a per-request scan in DuckDB."""

from __future__ import annotations

import pytest

from estatelens.plans import request_jobs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.answer_report_requests, jobs.ANSWER_REPORT_REQUESTS_SQL),
    (jobs.request_segment_profiles, jobs.REQUEST_SEGMENT_PROFILES_SQL),
    (jobs.request_region_summary, jobs.REQUEST_REGION_SUMMARY_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)
