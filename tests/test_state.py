"""Publishing, incremental merges and streams: restarts and repeats change nothing."""

from __future__ import annotations

import glob
import os

import pytest
from pyspark.sql import functions as F

from estatelens.operators import cleaning
from estatelens.plans import cleaning_jobs, incremental
from estatelens.sources.state import VersionedState
from estatelens.sources.tables import Catalog
from estatelens.streaming import clients, listings
from tests.oracle import assert_equal_frames, assert_same


def test_incremental_merges_in_any_order_and_repeat(spark, odd_dir, scratch_dir):
    cat = Catalog(spark, odd_dir)
    raw_c, raw_l = cat.buyer_records(), cat.property_listings()
    state = VersionedState(spark, os.path.join(scratch_dir, "state"))
    lo, hi = raw_c.agg(F.min("row_order"), F.max("row_order")).first()
    mid = (lo + hi) // 2
    later = raw_c.where(F.col("row_order") > mid)
    earlier = raw_c.where(F.col("row_order") <= mid)
    files = sorted(r[0] for r in raw_l.select("source_file").distinct().collect())
    half = files[: len(files) // 2]
    first_half = raw_l.where(F.col("source_file").isin(half))
    incremental.merge_clients(state, later)
    # A file that has grown since it was merged counts in full.
    incremental.merge_listings(state, first_half.where(F.col("listing_id") % 2 == 0))
    incremental.merge_listings(state, first_half)
    incremental.merge_clients(state, earlier.where(F.col("row_order") % 2 == 0))
    incremental.merge_clients(state, earlier)
    incremental.merge_listings(state, raw_l)  # the rest, with the first half again
    incremental.merge_clients(state, earlier)
    master = incremental.current_master(spark, state, raw_c)
    assert_equal_frames(master, cleaning_jobs.master_table(spark, odd_dir))


def _stored_files(root, name):
    """Path, size and change time of every data file of a state table, in all versions."""
    found = glob.glob(os.path.join(root, "v=*", name, "bucket=*", "*.parquet"))
    return {(x, os.path.getsize(x), os.stat(x).st_mtime_ns) for x in found}


def _buckets(files):
    return {x[0].split("bucket=")[1].split("/")[0] for x in files}


def test_merges_rewrite_only_the_buckets_they_touch(spark, small_dir, scratch_dir):
    cat = Catalog(spark, small_dir)
    clients, lines = cat.buyer_records(), cat.property_listings()
    state = VersionedState(spark, scratch_dir, buckets=8)
    incremental.merge_clients(state, clients)
    incremental.merge_listings(state, lines)
    before = {x: _stored_files(scratch_dir, x) for x in ("kept", "partials", "master")}
    assert all(len(_buckets(x)) == 8 for x in before.values())
    buyer = lines.join(clients, lines["client_ref"] == clients["client_id"]).where("listing_status = 'Sold'").select("client_ref").first()[0]
    extra = lines.where((F.col("client_ref") == buyer) & (F.col("listing_status") == "Sold")).withColumn("source_file", F.lit("correction.csv"))
    # A state that is opened with another number keeps its own.
    incremental.merge_listings(VersionedState(spark, scratch_dir, buckets=3), extra)
    for name, old in before.items():
        added = _stored_files(scratch_dir, name) - old
        assert old <= _stored_files(scratch_dir, name) and len(_buckets(added)) == (0 if name == "kept" else 1)
    assert_equal_frames(incremental.current_master(spark, state, clients), cleaning.build_master(clients, lines.unionByName(extra)))


def test_a_delivery_replaces_what_the_file_brought_before(spark, small_dir, scratch_dir):
    cat = Catalog(spark, small_dir)
    clients = cat.buyer_records()
    # Files without a name count as one file.
    named = F.when(~F.col("source_file").endswith("01.csv"), F.col("source_file"))
    lines = cat.property_listings().withColumn("source_file", named)
    state = VersionedState(spark, scratch_dir)
    # A made-up draft: one buyer, price and category throughout.
    buyer = clients.agg(F.min("client_id")).first()[0]
    draft = lines.withColumns({"client_ref": F.lit(buyer), "listing_status": F.lit("Sold"), "sale_price": F.lit("99999999"), "unit_category": F.lit("Draft")})
    early = F.coalesce(F.col("source_file"), F.lit("")) < "listings_2019"
    incremental.merge_listings(state, draft.where(early), delivery=1)
    incremental.merge_clients(state, clients)
    incremental.merge_listings(state, lines.where(early), delivery=2)
    version = state.latest()
    incremental.merge_listings(state, draft.where(early), delivery=1)  # comes late, after its correction
    incremental.merge_listings(state, lines.where(early), delivery=2)  # a second time
    assert state.latest() == version
    incremental.merge_listings(state, draft, delivery=1)  # only the files that are new count
    drafted = incremental.current_master(spark, state, clients).where("unit_categories like '%Draft%'").collect()
    assert [x["client_id"] for x in drafted] == [buyer] and drafted[0]["num_properties"] < lines.count()
    incremental.merge_listings(state, lines, delivery=2)
    assert_equal_frames(incremental.current_master(spark, state, clients), cleaning.build_master(clients, lines))
    assert [x[0] for x in state.read("deliveries").select("delivery").distinct().collect()] == [2]


def test_replaced_rows_take_null_as_a_key(spark, scratch_dir):
    state = VersionedState(spark, scratch_dir, buckets=4)

    def merge(*rows):
        state.replace_rows("t", spark.createDataFrame(list(rows), "k string, v int"), "k", {})
        return {tuple(x) for x in state.read("t").collect()}

    assert merge() == set()
    assert merge((None, 1), ("a", 1), ("b", 1)) == {(None, 1), ("a", 1), ("b", 1)}
    assert merge((None, 2), ("b", 2), ("b", 3)) == {(None, 2), ("a", 1), ("b", 2), ("b", 3)}
    assert merge() == {(None, 2), ("a", 1), ("b", 2), ("b", 3)}


def test_stream_rollup_resumes_as_files_arrive(spark, odd_dir, scratch_dir):
    cat = Catalog(spark, odd_dir)
    raw = cat.property_listings()
    staged = raw.withColumn("month", F.substring("source_file", 10, 7))
    months = sorted(r[0] for r in staged.select("month").distinct().collect())
    src = os.path.join(scratch_dir, "src")
    base = os.path.join(scratch_dir, "rollup")

    def run():
        lines = listings.listing_stream(spark, src, files_per_batch=7).drop("month")
        q = listings.start_rollup_stream(lines, os.path.join(base, "table"), os.path.join(base, "cp"))
        q.awaitTermination()

    # The first half of the export files arrives, the stream runs and stops;
    # then the rest arrives and a new run resumes from the checkpoint.
    staged.where(F.col("month").isin(months[: len(months) // 2])).write.partitionBy("month").parquet(src)
    run()
    staged.where(~F.col("month").isin(months[: len(months) // 2])).write.mode("append").partitionBy("month").parquet(src)
    run()
    run()
    got = listings.read_rollup(spark, os.path.join(base, "table"))
    assert_equal_frames(got, cleaning.buyer_rollup(raw))


def test_validation_stream_matches_reference_sql(spark, odd_dir, scratch_dir):
    from estatelens.plans.stream_jobs import LISTING_VALIDATION_SQL

    lines = listings.listing_stream(spark, os.path.join(odd_dir, "property_listings.parquet"))
    q = listings.start_validation_stream(
        lines, os.path.join(scratch_dir, "clean"), os.path.join(scratch_dir, "quarantine"), os.path.join(scratch_dir, "cp")
    )
    q.awaitTermination()
    assert_same(listings.read_quarantine(spark, os.path.join(scratch_dir, "quarantine")), LISTING_VALIDATION_SQL, odd_dir)
    clean = spark.read.parquet(os.path.join(scratch_dir, "clean"))
    assert clean.count() + listings.read_quarantine(spark, os.path.join(scratch_dir, "quarantine")).count() == lines.sparkSession.read.parquet(
        os.path.join(odd_dir, "property_listings.parquet")
    ).count()


def test_scoring_stream_keeps_lowest_row_when_it_arrives_late(spark, small_dir, scratch_dir):
    from estatelens.plans.segment_jobs import assign_saved_segments

    cat = Catalog(spark, small_dir)
    raw = cat.buyer_records()
    src = os.path.join(scratch_dir, "clients")
    # Higher row_order halves arrive first: files are read in name order.
    raw.withColumn("part", F.when(F.col("row_order") % 2 == 0, "a").otherwise("b")).write.partitionBy("part").parquet(src)
    stream = clients.client_stream(spark, src, files_per_batch=1).drop("part")
    q = clients.start_scoring_stream(
        stream,
        cleaning.buyer_rollup(cat.property_listings()),
        cat.feature_scalers(),
        cat.feature_vocab(),
        cat.cluster_centroids(),
        os.path.join(scratch_dir, "scores"),
        os.path.join(scratch_dir, "cp"),
    )
    q.awaitTermination()
    got = clients.read_scores(spark, os.path.join(scratch_dir, "scores"))
    assert_equal_frames(got, assign_saved_segments(spark, small_dir))


def _stored_as_folders(spark, source, folder):
    """A copy of all tables where every table is a folder of several parts."""
    for name in ("buyer_records", "property_listings", "feature_scalers", "feature_vocab", "cluster_centroids"):
        spark.read.parquet(os.path.join(source, f"{name}.parquet")).repartition(3).write.parquet(os.path.join(folder, f"{name}.parquet"))
    return folder


def test_registered_streams_equal_batch_jobs_for_files_and_folders(spark, small_dir, scratch_dir):
    from estatelens.plans import segment_jobs, stream_jobs

    for data_dir in (small_dir, _stored_as_folders(spark, small_dir, scratch_dir)):
        assert_equal_frames(stream_jobs.stream_buyer_rollup(spark, data_dir), cleaning_jobs.buyer_rollup(spark, small_dir))
        assert_equal_frames(stream_jobs.stream_score_new_buyers(spark, data_dir), segment_jobs.assign_saved_segments(spark, small_dir))
        assert stream_jobs.stream_listing_validation(spark, data_dir).count() > 0


def test_incremental_master_follows_exports_that_grow(spark, small_dir, scratch_dir):
    clients = spark.read.parquet(os.path.join(small_dir, "buyer_records.parquet"))
    lines = spark.read.parquet(os.path.join(small_dir, "property_listings.parquet"))
    for share in (2, 1):
        for table, name, key in ((clients, "buyer_records", "row_order"), (lines, "property_listings", "listing_id")):
            part = table.where(F.coalesce(F.col(key), F.lit(0)) % share == 0)
            part.write.mode("overwrite").parquet(os.path.join(scratch_dir, f"{name}.parquet"))
        master = incremental.incremental_master_upsert(spark, scratch_dir)
        assert_equal_frames(master, cleaning_jobs.master_table(spark, scratch_dir))


def test_segment_history_agrees_with_scoring_year_by_year(spark, small_dir):
    from estatelens.plans import segment_jobs

    found = segment_jobs.segment_history(spark, small_dir).persist()
    years = Catalog(spark, small_dir).property_listings().agg(F.min(F.year("received_at")), F.max(F.year("received_at"))).first()
    total = segment_jobs.segmented(spark, small_dir).count()
    for year in (years[0], years[1] - 3, years[1] - 1, years[1]):
        then = found.where((F.col("valid_from") <= year) & (F.coalesce("valid_to", F.lit(9999)) >= year)).select("row_order", "client_id", "segment_name")
        now = segment_jobs.segmented(spark, small_dir, until_year=year).select("row_order", "client_id", "segment_name")
        assert then.count() == total and then.exceptAll(now).count() == 0
    again = segment_jobs.segment_history(spark, small_dir)
    assert again.exceptAll(found).count() == 0 and again.count() == found.count()
