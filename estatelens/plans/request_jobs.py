"""Jobs that answer batches of dashboard filter requests, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import requests
from estatelens.plans import sqltext as q
from estatelens.plans.segment_jobs import SEGMENTED_CTES, segmented_clients
from estatelens.sources.tables import Catalog


def answer_report_requests(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: matching clients, segments, mean investment, loan rate and leading segment."""
    return requests.answer_requests(Catalog(spark, data_dir).report_requests(), segmented_clients(spark, data_dir))


def request_segment_profiles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request and segment: the investor-behaviour profile of the matching clients."""
    return requests.request_segment_profiles(
        Catalog(spark, data_dir).report_requests(), segmented_clients(spark, data_dir)
    )


def request_region_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per request: total buyers, leading segment and its share in each of its top regions."""
    return requests.request_region_summary(
        Catalog(spark, data_dir).report_requests(), segmented_clients(spark, data_dir)
    )


# ---- reference SQL (DuckDB): every request scans the segmented rows -------------------


def _match(col: str) -> str:
    return f"(r.{col} IS NULL OR r.{col} IN ('', 'All') OR s.{col} = r.{col})"


_MATCHED = f"""matched AS (
  SELECT r.request_id, r.segment_name AS wanted_segment, coalesce(r.top_n, 10) AS top_n, s.*
  FROM report_requests r JOIN segmented s
    ON {_match('country')} AND {_match('region')} AND {_match('acquisition_purpose')} AND {_match('client_type')}
)"""

ANSWER_REPORT_REQUESTS_SQL = f"""WITH {SEGMENTED_CTES},
{_MATCHED},
kept AS (
  SELECT * FROM matched
  WHERE wanted_segment IS NULL OR wanted_segment IN ('', 'All') OR segment_name = wanted_segment
),
per_seg AS (
  SELECT request_id, segment_name, count(*) AS n FROM kept GROUP BY request_id, segment_name
),
lead AS (
  SELECT request_id, segment_name FROM per_seg
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY n DESC, segment_name) = 1
),
agg AS (
  SELECT request_id, count(*) AS clients, count(DISTINCT segment_name) AS segments,
         avg(total_investment) AS avg_investment, avg(loan_applied_flag) * 100 AS loan_rate
  FROM kept GROUP BY request_id
)
SELECT r.request_id, coalesce(a.clients, 0) AS clients, coalesce(a.segments, 0) AS segments,
       a.avg_investment, a.loan_rate, l.segment_name AS leading_segment
FROM report_requests r LEFT JOIN agg a USING (request_id) LEFT JOIN lead l USING (request_id)"""

REQUEST_SEGMENT_PROFILES_SQL = f"""WITH {SEGMENTED_CTES},
{_MATCHED}
SELECT request_id, segment_name, count(*) AS buyers, avg(total_investment) AS avg_investment,
       avg(num_properties) AS avg_properties, avg(is_investor) * 100 AS investment_rate,
       avg(loan_applied_flag) * 100 AS loan_rate, avg(satisfaction_score) AS avg_satisfaction
FROM matched GROUP BY request_id, segment_name"""

REQUEST_REGION_SUMMARY_SQL = f"""WITH {SEGMENTED_CTES},
{_MATCHED},
regions AS (
  SELECT request_id, region, count(*) AS total, any_value(top_n) AS top_n FROM matched GROUP BY request_id, region
),
top AS (
  SELECT request_id, region, total FROM regions
  QUALIFY row_number() OVER (PARTITION BY request_id ORDER BY total DESC, region) <= any_value(top_n) OVER (PARTITION BY request_id)
),
pairs AS (
  SELECT m.request_id, m.region, m.segment_name, count(*) AS buyers FROM matched m
  JOIN top t ON m.request_id = t.request_id AND m.region = t.region
  GROUP BY m.request_id, m.region, m.segment_name
),
lead AS (
  SELECT p.request_id, p.region, t.total, p.segment_name, p.buyers FROM pairs p JOIN top t USING (request_id, region)
  QUALIFY row_number() OVER (PARTITION BY p.request_id, p.region ORDER BY p.buyers DESC, p.segment_name) = 1
)
SELECT request_id, region, CAST(total AS BIGINT) AS total_buyers, segment_name AS leading_segment,
       printf('%.1f', {q.rint('buyers * 100.0 / total', 1)}) || '%' AS leading_share_pct
FROM lead"""
