"""Saved-model scoring and the reports against their reference SQL."""

from __future__ import annotations

import random

import pytest
from estatelens.plans import segment_jobs as jobs
from tests.oracle import assert_same

CASES = [
    (jobs.assign_saved_segments, jobs.ASSIGN_SAVED_SEGMENTS_SQL),
    (jobs.segmented_clients, jobs.SEGMENTED_CLIENTS_SQL),
    (jobs.inertia_saved_centroids, jobs.INERTIA_SAVED_CENTROIDS_SQL),
    (jobs.segment_summary, jobs.SEGMENT_SUMMARY_SQL),
    (jobs.segment_distribution, jobs.SEGMENT_DISTRIBUTION_SQL),
    (jobs.segment_comparison, jobs.SEGMENT_COMPARISON_SQL),
    (jobs.overview_kpis, jobs.OVERVIEW_KPIS_SQL),
    (jobs.investor_behaviour, jobs.INVESTOR_BEHAVIOUR_SQL),
    (jobs.purpose_mix, jobs.PURPOSE_MIX_SQL),
    (jobs.top_regions, jobs.TOP_REGIONS_SQL),
    (jobs.region_segment_counts, jobs.REGION_SEGMENT_COUNTS_SQL),
    (jobs.region_summary, jobs.REGION_SUMMARY_SQL),
    (jobs.country_segment_counts, jobs.COUNTRY_SEGMENT_COUNTS_SQL),
    (jobs.segment_drilldown, jobs.SEGMENT_DRILLDOWN_SQL),
    (jobs.segment_drilldown_text, jobs.SEGMENT_DRILLDOWN_TEXT_SQL),
    (jobs.referral_breakdown, jobs.REFERRAL_BREAKDOWN_SQL),
    (jobs.financing_breakdown, jobs.FINANCING_BREAKDOWN_SQL),
    (jobs.filter_domains, jobs.FILTER_DOMAINS_SQL),
    (jobs.segment_detail_preview, jobs.SEGMENT_DETAIL_PREVIEW_SQL),
    (jobs.cluster_profiles, jobs.CLUSTER_PROFILES_SQL),
    (jobs.name_segments, jobs.NAME_SEGMENTS_SQL),
    (jobs.unseen_categories, jobs.UNSEEN_CATEGORIES_SQL),
    (jobs.fit_feature_state, jobs.FIT_FEATURE_STATE_SQL),
    (jobs.prepare_features, jobs.PREPARE_FEATURES_SQL),
    (jobs.segment_unit_preferences, jobs.SEGMENT_UNIT_PREFERENCES_SQL),
    (jobs.feature_drift_report, jobs.FEATURE_DRIFT_SQL),
    (jobs.recommend_listings, jobs.RECOMMEND_LISTINGS_SQL),
]


@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_reference_sql(spark, small_dir, job, sql):
    assert_same(job(spark, small_dir), sql, small_dir)


@pytest.mark.parametrize("job,sql", CASES[:4], ids=[c[0].__name__ for c in CASES[:4]])
def test_matches_reference_sql_on_odd_rows(spark, odd_dir, job, sql):
    assert_same(job(spark, odd_dir), sql, odd_dir)


def test_reports_do_not_read_notes(spark, small_dir):
    plan = jobs.overview_kpis(spark, small_dir)._jdf.queryExecution().executedPlan().toString()
    assert "satisfaction_score" in plan and "agent_notes" not in plan
