"""Jobs that clean the raw exports and build the master table.

Every job takes ``(spark, data_dir)``: ``data_dir`` is the folder holding the
input tables as ``<name>.parquet``. Each returns a lazy DataFrame; nothing is
computed until the caller acts on it.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from estatelens.operators import cleaning
from estatelens.plans import sqltext as q
from estatelens.sources.tables import CLIENT_COLUMNS, LISTING_COLUMNS, Catalog, read_raw


def clean_buyer_records(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned client export: first row per client, normalised labels, parsed dates and scores."""
    return cleaning.clean_clients(Catalog(spark, data_dir).buyer_records())


def buyer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """One purchase profile per buyer reference of the sold listing lines."""
    return cleaning.buyer_rollup(Catalog(spark, data_dir).property_listings())


def clean_sold_listings(spark: SparkSession, data_dir: str) -> DataFrame:
    """The sold listing lines, parsed and normalised, every repeated copy kept."""
    return cleaning.clean_sold_listings(Catalog(spark, data_dir).property_listings())


def master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Cleaned clients joined with their rollup, with age, flags and price per square foot."""
    cat = Catalog(spark, data_dir)
    return cleaning.build_master(cat.buyer_records(), cat.property_listings())


def master_from_csv(spark: SparkSession, clients_path: str, listings_path: str, multi_line: bool = True) -> DataFrame:
    """The master table of plain CSV exports; the first record of a client, by file name and place, wins."""
    clients = read_raw(spark, clients_path, CLIENT_COLUMNS, "clients", "csv", multi_line)
    listings = read_raw(spark, listings_path, LISTING_COLUMNS, "listings", "csv", multi_line)
    return cleaning.build_master(clients, listings).drop("row_order")


# Reference SQL (DuckDB) for the jobs above, over the raw tables as views.

CLEAN_CLIENTS_CTES = f"""
raw_clients AS (
  SELECT row_order, {q.tok('client_id')} AS client_id, client_type, gender, country, region,
         date_of_birth, acquisition_purpose, loan_applied, referral_channel, satisfaction_score,
         agent_notes
  FROM buyer_records
),
kept_clients AS (
  SELECT * FROM raw_clients
  QUALIFY row_number() OVER (PARTITION BY client_id ORDER BY row_order) = 1
),
parsed_clients AS (
  SELECT row_order, client_id,
         {q.label('client_type')} AS client_type,
         {q.upper_label('gender')} AS gender,
         {q.label('country')} AS country,
         {q.label('region')} AS region,
         {q.birth(q.strip(q.tok('date_of_birth')))} AS date_of_birth,
         {q.label('acquisition_purpose')} AS acquisition_purpose,
         {q.label('loan_applied')} AS loan_applied,
         {q.label('referral_channel')} AS referral_channel,
         {q.score('satisfaction_score')} AS satisfaction_score,
         {q.tok('agent_notes')} AS agent_notes
  FROM kept_clients
),
filled_clients AS (
  SELECT row_order, client_id, client_type, coalesce(gender, 'Unknown') AS gender,
         coalesce(country, 'Unknown') AS country, coalesce(region, 'Unknown') AS region,
         date_of_birth, acquisition_purpose, loan_applied,
         coalesce(referral_channel, 'Unknown') AS referral_channel,
         satisfaction_score, agent_notes
  FROM parsed_clients
),
clean_clients AS (
  SELECT * REPLACE (coalesce(satisfaction_score, (SELECT median(satisfaction_score) FROM filled_clients)) AS satisfaction_score)
  FROM filled_clients
)"""

SOLD_LINES_CTES = f"""
sold_lines AS (
  SELECT listing_id, {q.tok('client_ref')} AS client_ref,
         {q.money('sale_price')} AS price, {q.area('floor_area_sqft')} AS area,
         {q.label('unit_category')} AS unit_category,
         transaction_date, source_file, received_at
  FROM property_listings
  WHERE {q.label('listing_status')} = 'Sold' AND {q.tok('client_ref')} IS NOT NULL
)"""

ROLLUP_CTES = f"""{SOLD_LINES_CTES},
rollup AS (
  SELECT client_ref AS client_id,
         count(listing_id) AS num_properties,
         CAST(coalesce(sum(price), 0) AS DOUBLE) AS total_investment,
         CASE WHEN count(price) > 0 THEN CAST(sum(price) AS DOUBLE) / count(price) END AS avg_sale_price,
         CASE WHEN count(area) > 0 THEN CAST(sum(area) AS DOUBLE) / count(area) END AS avg_floor_area,
         CAST(max(price) AS DOUBLE) AS max_sale_price,
         coalesce(array_to_string(list_sort(list_distinct(list(unit_category) FILTER (WHERE unit_category IS NOT NULL))), ','), '') AS unit_categories
  FROM sold_lines GROUP BY client_ref
)"""

MASTER_CTES = f"""{CLEAN_CLIENTS_CTES},
{ROLLUP_CTES},
joined AS (
  SELECT c.*,
         coalesce(r.num_properties, 0) AS num_properties,
         coalesce(r.total_investment, 0) AS total_investment,
         coalesce(r.avg_sale_price, 0) AS avg_sale_price,
         coalesce(r.avg_floor_area, 0) AS avg_floor_area,
         coalesce(r.max_sale_price, 0) AS max_sale_price,
         coalesce(r.unit_categories, 'None') AS unit_categories,
         CASE WHEN datediff('day', c.date_of_birth, DATE '2024-01-01') / CAST(365.25 AS DOUBLE) < 18 THEN 18.0
              WHEN datediff('day', c.date_of_birth, DATE '2024-01-01') / CAST(365.25 AS DOUBLE) > 100 THEN 100.0
              ELSE datediff('day', c.date_of_birth, DATE '2024-01-01') / CAST(365.25 AS DOUBLE) END AS age
  FROM filled_clients c LEFT JOIN rollup r ON c.client_id = r.client_id
),
batch_medians AS (
  SELECT median(satisfaction_score) AS score, median(age) AS age FROM joined
),
pre_master AS (
  SELECT row_order, client_id, client_type, gender, country, region, date_of_birth,
         acquisition_purpose, loan_applied, referral_channel, satisfaction_score, agent_notes,
         num_properties, total_investment, avg_sale_price, avg_floor_area, max_sale_price,
         unit_categories, age,
         CAST(coalesce(acquisition_purpose = 'Investment', false) AS INTEGER) AS is_investor,
         CAST(coalesce(loan_applied = 'Yes', false) AS INTEGER) AS loan_applied_flag,
         CASE WHEN avg_floor_area > 0 THEN avg_sale_price / avg_floor_area ELSE 0.0 END AS price_per_sqft
  FROM joined
),
master AS (
  SELECT * REPLACE (coalesce(satisfaction_score, (SELECT score FROM batch_medians)) AS satisfaction_score,
                    coalesce(age, (SELECT age FROM batch_medians)) AS age)
  FROM pre_master
)"""

CLEAN_BUYER_RECORDS_SQL = f"WITH {CLEAN_CLIENTS_CTES}\nSELECT * FROM clean_clients"

BUYER_ROLLUP_SQL = f"WITH {ROLLUP_CTES}\nSELECT * FROM rollup"

CLEAN_SOLD_LISTINGS_SQL = f"""WITH {SOLD_LINES_CTES}
SELECT listing_id, client_ref, CAST(price AS DOUBLE) AS sale_price, CAST(area AS DOUBLE) AS floor_area_sqft,
       {q.txn_time(q.strip(q.tok('transaction_date')))} AS transaction_date,
       'Sold' AS listing_status, unit_category, source_file, received_at
FROM sold_lines"""

MASTER_TABLE_SQL = f"WITH {MASTER_CTES}\nSELECT * FROM master"
