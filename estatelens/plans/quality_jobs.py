"""Data-quality jobs over the raw exports, each taking ``(spark, data_dir)``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import cleaning, near_listings, quality, reports
from estatelens.plans import sqltext as q
from estatelens.plans.cleaning_jobs import CLEAN_SOLD_LISTINGS_SQL, MASTER_CTES, ROLLUP_CTES, SOLD_LINES_CTES
from estatelens.sources.tables import Catalog


def client_parse_rejects(spark: SparkSession, data_dir: str) -> DataFrame:
    """Kept client rows whose birth date or satisfaction score was present but unreadable."""
    return quality.client_parse_rejects(Catalog(spark, data_dir).buyer_records())


def raw_quality_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Nulls, missing tokens, unreadable and distinct values per column of both raw exports."""
    cat = Catalog(spark, data_dir)
    return quality.raw_quality(cat.buyer_records(), "buyer_records").unionByName(
        quality.raw_quality(cat.property_listings(), "property_listings")
    )


def duplicate_buyer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client ids stored more than once, the row kept and whether the copies disagree."""
    return quality.duplicate_buyer_records(Catalog(spark, data_dir).buyer_records())


def orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Sold-listing buyer references that match no client: purchases the master table drops."""
    cat = Catalog(spark, data_dir)
    return quality.orphan_sales(cleaning.buyer_rollup(cat.property_listings()), cat.buyer_records())


def category_value_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """How each raw category value maps to its normalised form, and how often it occurs."""
    cat = Catalog(spark, data_dir)
    return quality.category_value_audit(cat.buyer_records(), quality.CLIENT_LABELS).unionByName(
        quality.category_value_audit(cat.property_listings(), quality.LISTING_LABELS)
    )


def approx_imputation_medians(spark: SparkSession, data_dir: str) -> DataFrame:
    """Approximate satisfaction and clipped-age medians for very large client tables."""
    cat = Catalog(spark, data_dir)
    clients = cleaning.parsed_clients(cat.buyer_records())
    ages = clients.select(cleaning.clipped_age("date_of_birth").alias("age"))
    return quality.approx_median(clients, "satisfaction_score", "satisfaction_score").unionByName(
        quality.approx_median(ages, "age", "age")
    )


def late_listing_lines(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per listing export file: lines, dated lines, lines received over 90 days late, longest delay."""
    return quality.late_listing_lines(Catalog(spark, data_dir).property_listings())


def purchase_cohorts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Per year of first purchase and years since: the buyers who bought again, and how much they invested."""
    return reports.purchase_cohorts(cleaning.clean_sold_listings(Catalog(spark, data_dir).property_listings()))


def buyer_concentration(spark: SparkSession, data_dir: str) -> DataFrame:
    """The 20 buyer references with most sold lines, with their share and running share of all sold lines."""
    return quality.buyer_concentration(cleaning.sold_lines(Catalog(spark, data_dir).property_listings()))


def near_duplicate_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """Agency lines that describe the same unit with small differences in price or area, grouped by unit."""
    return near_listings.near_duplicate_lines(Catalog(spark, data_dir).table("agency_listings"))


# ---- reference SQL (DuckDB) -----------------------------------------------------------

_KEPT_RAW = """kept AS (
  SELECT * FROM buyer_records QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY row_order) = 1
)"""


def _present(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} NOT IN ({q.TOKENS_SQL}))"


CLIENT_PARSE_REJECTS_SQL = f"""WITH {_KEPT_RAW}
SELECT row_order, client_id, 'date_of_birth' AS field, date_of_birth AS raw_value FROM kept
WHERE {_present('date_of_birth')} AND {q.birth(q.strip('date_of_birth'))} IS NULL
UNION ALL
SELECT row_order, client_id, 'satisfaction_score', satisfaction_score FROM kept
WHERE {_present('satisfaction_score')} AND {q.score('satisfaction_score')} IS NULL"""


def _quality_sql(table: str, columns: list[tuple[str, bool, str | None]]) -> str:
    parts = []
    for name, is_text, reader in columns:
        tokens = f"count(*) FILTER (WHERE {name} IN ({q.TOKENS_SQL}))" if is_text else "0"
        unread = f"count(*) FILTER (WHERE {_present(name)} AND {reader} IS NULL)" if reader else "0"
        parts.append(
            f"SELECT '{table}' AS table_name, '{name}' AS column_name, count(*) AS row_count, "
            f"count(*) FILTER (WHERE {name} IS NULL) AS nulls, CAST({tokens} AS BIGINT) AS tokens, "
            f"CAST({unread} AS BIGINT) AS unreadable, count(DISTINCT {name}) AS distinct_values FROM {table}"
        )
    return "\nUNION ALL ".join(parts)


RAW_QUALITY_REPORT_SQL = (
    _quality_sql(
        "buyer_records",
        [
            ("row_order", False, None),
            ("client_id", True, None),
            ("client_type", True, None),
            ("gender", True, None),
            ("country", True, None),
            ("region", True, None),
            ("date_of_birth", True, q.birth(q.strip("date_of_birth"))),
            ("acquisition_purpose", True, None),
            ("loan_applied", True, None),
            ("referral_channel", True, None),
            ("satisfaction_score", True, q.score("satisfaction_score")),
            ("agent_notes", True, None),
        ],
    )
    + "\nUNION ALL "
    + _quality_sql(
        "property_listings",
        [
            ("listing_id", False, None),
            ("client_ref", True, None),
            ("sale_price", True, q.money("sale_price")),
            ("floor_area_sqft", True, q.area("floor_area_sqft")),
            ("transaction_date", True, q.txn_time(q.strip("transaction_date"))),
            ("listing_status", True, None),
            ("unit_category", True, None),
            ("tower", True, None),
            ("source_file", True, None),
            ("received_at", False, None),
        ],
    )
)

DUPLICATE_BUYER_RECORDS_SQL = """SELECT client_id, count(*) AS copies, min(row_order) AS kept_row_order,
       count(DISTINCT (client_type, gender, country, region, date_of_birth, acquisition_purpose, loan_applied,
                       referral_channel, satisfaction_score, agent_notes)) > 1 AS conflicting
FROM buyer_records GROUP BY client_id HAVING count(*) > 1"""

ORPHAN_SALES_SQL = f"""WITH {ROLLUP_CTES}
SELECT * FROM rollup r WHERE NOT EXISTS (SELECT 1 FROM buyer_records b WHERE b.client_id = r.client_id)"""


def _audit_sql(table: str, cols: tuple[str, ...]) -> str:
    parts = []
    for c in cols:
        clean = q.upper_label("raw_value") if c == "gender" else q.label("raw_value")
        parts.append(
            f"SELECT '{c}' AS column_name, raw_value, {clean} AS clean_value, count(*) AS row_count "
            f"FROM (SELECT {c} AS raw_value FROM {table}) WHERE raw_value IS NOT NULL GROUP BY raw_value"
        )
    return "\nUNION ALL ".join(parts)


CATEGORY_VALUE_AUDIT_SQL = (
    _audit_sql("buyer_records", quality.CLIENT_LABELS)
    + "\nUNION ALL "
    + _audit_sql("property_listings", quality.LISTING_LABELS)
)

# Counts are exact; the medians themselves are approximate, so only n is compared.
APPROX_IMPUTATION_MEDIANS_COUNTS_SQL = f"""WITH {MASTER_CTES}
SELECT 'satisfaction_score' AS feature, count(satisfaction_score) AS n FROM pre_master
UNION ALL SELECT 'age', count(age) FROM pre_master"""

APPROX_MEDIAN_VALUES_SQL = f"""WITH {MASTER_CTES}
SELECT 'satisfaction_score' AS feature, list(satisfaction_score ORDER BY satisfaction_score) FILTER (WHERE satisfaction_score IS NOT NULL) AS v FROM pre_master
UNION ALL SELECT 'age', list(age ORDER BY age) FILTER (WHERE age IS NOT NULL) FROM pre_master"""

LATE_LISTING_LINES_SQL = f"""SELECT source_file, count(*) AS lines, count(delay) AS dated_lines,
       count(*) FILTER (WHERE delay > 90) AS late_lines, max(delay) AS max_delay_days
FROM (SELECT source_file,
             CAST(datediff('day', CAST({q.txn_time(q.strip(q.tok('transaction_date')))} AS DATE), CAST(received_at AS DATE)) AS INTEGER) AS delay
      FROM property_listings)
GROUP BY source_file"""

BUYER_CONCENTRATION_SQL = f"""WITH {SOLD_LINES_CTES},
per_buyer AS (SELECT client_ref, count(*) AS lines FROM sold_lines GROUP BY client_ref),
total AS (SELECT sum(lines) AS t FROM per_buyer),
leaders AS (SELECT * FROM per_buyer ORDER BY lines DESC, client_ref LIMIT 20)
SELECT CAST(row_number() OVER (ORDER BY lines DESC, client_ref) AS INTEGER) AS rank, client_ref AS client_id, lines,
       lines * 100.0 / (SELECT t FROM total) AS share_pct,
       sum(lines) OVER (ORDER BY lines DESC, client_ref ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) * 100.0 / (SELECT t FROM total) AS cumulative_pct
FROM leaders"""

PURCHASE_COHORTS_SQL = f"""WITH purchases AS (
  SELECT client_ref, year(transaction_date) AS year, sale_price FROM ({CLEAN_SOLD_LISTINGS_SQL}) WHERE transaction_date IS NOT NULL
),
firsts AS (SELECT client_ref, min(year) AS cohort_year FROM purchases GROUP BY client_ref)
SELECT CAST(cohort_year AS INT) AS cohort_year, CAST(year - cohort_year AS INT) AS years_since,
       (SELECT count(*) FROM firsts f WHERE f.cohort_year = c.cohort_year) AS cohort_buyers,
       count(DISTINCT client_ref) AS buyers,
       count(DISTINCT client_ref) * 100.0 / (SELECT count(*) FROM firsts f WHERE f.cohort_year = c.cohort_year) AS buyers_pct,
       count(*) AS purchases, coalesce(sum(sale_price), 0.0) AS investment
FROM purchases JOIN firsts c USING (client_ref) GROUP BY cohort_year, year"""

NEAR_DUPLICATE_LISTINGS_SQL = f"""WITH RECURSIVE lines AS (
  SELECT line_id, {q.label('tower')} AS tower, {q.label('unit_category')} AS category,
         {q.dec(q.strip(f"replace(replace({q.tok('sale_price')}, '$', ''), ',', '')"), 'DECIMAL(28,8)')} AS price,
         {q.dec(q.strip(f"replace(replace({q.tok('floor_area_sqft')}, '$', ''), ',', '')"), 'DECIMAL(28,8)')} AS area
  FROM agency_listings
),
units AS (SELECT * FROM lines WHERE tower <> '' AND category <> '' AND price > 0 AND area > 0),
matches AS (
  SELECT a.line_id AS a, b.line_id AS b FROM units a JOIN units b USING (tower, category)
  WHERE 100 * least(a.price, b.price) >= 99 * greatest(a.price, b.price) AND 100 * least(a.area, b.area) >= 99 * greatest(a.area, b.area)
),
reached AS (SELECT a, b FROM matches UNION SELECT r.a, m.b FROM reached r JOIN matches m ON m.a = r.b)
SELECT a AS line_id, min(b) AS group_id, count(*) AS group_size FROM reached GROUP BY a HAVING count(*) > 1"""
