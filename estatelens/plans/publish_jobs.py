"""Jobs that publish their result: written as tables first, then returned as read back.

Each run writes new tables and a run record, which replaces the earlier
publication for every reader.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import cleaning, features, orphans, reports
from estatelens.plans import cleaning_jobs, segment_jobs, sqltext as q
from estatelens.plans.training import publication_dir
from estatelens.sources import published
from estatelens.sources.tables import Catalog


def build_master_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the master table; its row and column counts go into the run record."""
    out = publication_dir(spark, data_dir, "master")
    published.publish_tables(spark, {"master": cleaning_jobs.master_table(spark, data_dir)}, out)
    return published.read_published(spark, out, "master")


def segmented_clients(spark: SparkSession, data_dir: str) -> DataFrame:
    """Write the segmented client table and its segment summary, the input of all reports."""
    out = publication_dir(spark, data_dir, "segmented")
    published.publish_segmented(spark, segment_jobs.segmented_clients(spark, data_dir), reports.segment_summary, out)
    return published.read_published(spark, out, "segmented", published.SEGMENTED_SCHEMA)


def reload_published_results(spark: SparkSession, data_dir: str) -> DataFrame:
    """Publish the segmented clients, then read the newest publication back with its declared schema."""
    segmented_clients(spark, data_dir)
    return published.read_published(spark, publication_dir(spark, data_dir, "segmented"), "segmented", published.SEGMENTED_SCHEMA)


def fit_feature_state(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit scaling and category codes on the master table, and save them in the layout that scoring reads."""
    master = cleaning_jobs.master_table(spark, data_dir).persist()
    fitted = features.fit_feature_state(master).persist()
    fills = master.agg(F.median("age").alias("age"), F.median("satisfaction_score").alias("satisfaction_score")).first().asDict()
    scalers, vocabulary = features.saved_tables(fitted, fills)
    out = publication_dir(spark, data_dir, "feature_state")
    published.publish_tables(spark, {"feature_state": fitted, "feature_scalers": scalers, "feature_vocab": vocabulary}, out)
    fitted.unpersist()
    master.unpersist()
    return published.read_published(spark, out, "feature_state")


def recover_orphan_sales(spark: SparkSession, data_dir: str) -> DataFrame:
    """Clients that get sales back whose reference was mistyped in case or spacing, with their full purchases.

    Writes the master table with these sales, and a quarantine table of the references
    that match no client or several.
    """
    cat = Catalog(spark, data_dir)
    clients = cat.buyer_records()
    partials = cleaning.rollup_partials(cleaning.sold_lines(cat.property_listings())).persist()
    recovered, lost = orphans.recovered_references(partials, clients)
    rollup, gains = orphans.recovered_rollup(partials, recovered)
    out = publication_dir(spark, data_dir, "recovered")
    master = cleaning.impute_master(cleaning.join_master(cleaning.parsed_clients(clients), rollup))
    gained = gains.join(rollup, "client_id")
    published.publish_tables(spark, {"master": master, "quarantine": cleaning.finish_rollup(lost), "gains": gained}, out)
    partials.unpersist()
    return published.read_published(spark, out, "gains")


# ---- reference SQL (DuckDB) -----------------------------------------------------------


def _key(x: str) -> str:
    return f"nullif(translate({q.strip(x)}, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'), '')"


RECOVER_ORPHAN_SALES_SQL = f"""WITH {cleaning_jobs.SOLD_LINES_CTES},
ids AS (SELECT DISTINCT {q.tok('client_id')} AS id FROM buyer_records WHERE {q.tok('client_id')} IS NOT NULL),
owners AS (SELECT {_key('id')} AS key, min(id) AS owner FROM ids GROUP BY 1 HAVING count(*) = 1),
owned AS (
  SELECT s.*, CASE WHEN client_ref IN (SELECT client_id FROM buyer_records WHERE client_id IS NOT NULL) THEN NULL ELSE o.owner END AS owner
  FROM sold_lines s LEFT JOIN owners o ON o.key = {_key('s.client_ref')}
),
lines AS (SELECT * EXCLUDE (client_ref, owner), coalesce(owner, client_ref) AS client_id, CASE WHEN owner IS NOT NULL THEN client_ref END AS gained FROM owned)
SELECT client_id, count(DISTINCT gained) AS recovered_refs, count(listing_id) FILTER (WHERE gained IS NOT NULL) AS recovered_properties,
       count(listing_id) AS num_properties,
       CAST(coalesce(sum(price), 0) AS DOUBLE) AS total_investment,
       CAST(sum(price) AS DOUBLE) / nullif(count(price), 0) AS avg_sale_price,
       CAST(sum(area) AS DOUBLE) / nullif(count(area), 0) AS avg_floor_area,
       CAST(max(price) AS DOUBLE) AS max_sale_price,
       coalesce(array_to_string(list_sort(list_distinct(list(unit_category) FILTER (WHERE unit_category IS NOT NULL))), ','), '') AS unit_categories
FROM lines GROUP BY client_id HAVING count(gained) > 0"""
