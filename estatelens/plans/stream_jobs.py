"""Streaming jobs run to completion over the files present (available-now trigger).

Each job keeps its progress and state under the session's checkpoint folder,
keyed by the data folder, so running it again resumes instead of starting over.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import cleaning
from estatelens.plans import sqltext as _q
from estatelens.session import data_tag, work_dir
from estatelens.sources.tables import Catalog
from estatelens.streaming import clients, listings


def _dirs(spark: SparkSession, data_dir: str, name: str) -> str:
    tag = data_tag(data_dir)
    return work_dir(spark, f"streams/{name}-{tag}")


def stream_buyer_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    """Buyer rollup maintained from listing lines read as a stream; late lines still count."""
    base = _dirs(spark, data_dir, "buyer_rollup")
    lines = listings.listing_stream(spark, Catalog(spark, data_dir).path("property_listings"))
    query = listings.start_rollup_stream(lines, os.path.join(base, "table"), os.path.join(base, "checkpoint"))
    query.awaitTermination()
    return listings.read_rollup(spark, os.path.join(base, "table"))


def stream_listing_validation(spark: SparkSession, data_dir: str) -> DataFrame:
    """Listing lines whose price, area or date text is present but unreadable, with the reasons."""
    base = _dirs(spark, data_dir, "listing_validation")
    lines = listings.listing_stream(spark, Catalog(spark, data_dir).path("property_listings"))
    query = listings.start_validation_stream(
        lines, os.path.join(base, "clean"), os.path.join(base, "quarantine"), os.path.join(base, "checkpoint")
    )
    query.awaitTermination()
    return listings.read_quarantine(spark, os.path.join(base, "quarantine"))


def stream_score_new_buyers(spark: SparkSession, data_dir: str) -> DataFrame:
    """Client records scored with the saved model as they arrive; first record per client wins."""
    base = _dirs(spark, data_dir, "score_new_buyers")
    cat = Catalog(spark, data_dir)
    # Every micro-batch joins the rollup and may need the medians, so both are computed once.
    rollup = cleaning.buyer_rollup(cat.property_listings()).checkpoint()
    medians = cleaning.parsed_clients(cat.buyer_records()).select(
        F.median("satisfaction_score").alias("satisfaction_score"),
        F.median(cleaning.clipped_age("date_of_birth")).alias("age"),
    )
    records = clients.client_stream(spark, cat.path("buyer_records"))
    query = clients.start_scoring_stream(
        records,
        rollup,
        cat.feature_scalers(),
        cat.feature_vocab(),
        cat.cluster_centroids(),
        os.path.join(base, "table"),
        os.path.join(base, "checkpoint"),
        medians=medians.first().asDict(),
    )
    query.awaitTermination()
    return clients.read_scores(spark, os.path.join(base, "table"))


# ---- reference SQL (DuckDB) -----------------------------------------------------------


def _present(x: str) -> str:
    return f"({x} IS NOT NULL AND {x} NOT IN ({_q.TOKENS_SQL}))"


LISTING_VALIDATION_SQL = f"""WITH tagged AS (
  SELECT listing_id, client_ref, source_file, received_at,
         list_filter([
           CASE WHEN {_present('sale_price')} AND {_q.money('sale_price')} IS NULL THEN 'price' END,
           CASE WHEN {_present('floor_area_sqft')} AND {_q.area('floor_area_sqft')} IS NULL THEN 'area' END,
           CASE WHEN {_present('transaction_date')} AND {_q.txn_time(_q.strip('transaction_date'))} IS NULL THEN 'date' END
         ], lambda r: r IS NOT NULL) AS reasons
  FROM property_listings
)
SELECT * FROM tagged WHERE len(reasons) > 0"""
