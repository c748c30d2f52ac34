"""Keep the master table current as export files arrive, without recomputing from raw.

State, in a versioned folder (see :mod:`estatelens.sources.state`):

* ``kept``: the raw client record with the lowest ``row_order`` per client id
  seen so far. Merging rows again changes nothing, and a lower row that arrives
  later still wins.
* ``partials``: mergeable rollup sums for each listing export file and buyer.
  Merging a file replaces its share, so a file that has grown or was corrected
  counts as it is now, and one that is merged twice counts once.
* ``deliveries``: for each listing export file the number of the delivery that
  counts, and the buckets that hold its shares.
* ``master``: the master table of all rows seen, before missing ages and scores
  are filled in. Reading it fills them with the medians of its rows, so that a
  new median rewrites nothing.

All but ``deliveries`` lie in buckets by client. A merge rewrites the buckets of
the clients that it brings, or whose lines it replaces, and leaves the others alone.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from estatelens.operators import cleaning
from estatelens.session import data_tag, work_dir
from estatelens.sources.state import NextVersion, VersionedState, without_keys
from estatelens.sources.tables import Catalog

PARTIALS_DDL = (
    "client_id string, source_file string, listings bigint, priced bigint, price_sum double, "
    "price_max double, sized bigint, area_sum double, categories array<string>"
)
DELIVERIES_DDL = "source_file string, delivery bigint, buckets array<int>"


def merge_clients(state: VersionedState, rows: DataFrame) -> None:
    """Merge raw client rows: the first row per client wins, whenever it arrives."""
    following = state.begin()
    fresh = cleaning.first_row_per_client(rows).persist()
    touched = following.touched(fresh, "client_id")
    kept = following.read("kept", touched)
    merged = fresh if kept is None else cleaning.first_row_per_client(kept.unionByName(fresh))
    following.write_buckets("kept", merged, "client_id", touched)
    _renew_master(following, touched)
    following.commit({})
    fresh.unpersist()


def merge_listings(state: VersionedState, lines: DataFrame, delivery: int | None = None) -> None:
    """Merge whole listing export files, replacing what earlier deliveries of the same files counted.

    ``delivery`` numbers the deliveries of a file. A file of which this or a later one
    was merged before is skipped, so a job that stopped can deliver everything again.
    Without a number, the lines count as the newest delivery of their files.
    """
    following = state.begin()
    known = following.read("deliveries")
    if known is None:
        known = state.spark.createDataFrame([], DELIVERIES_DDL)
    earlier = known.withColumnRenamed("source_file", "_file")
    files = lines.select("source_file").distinct().join(earlier, F.col("source_file").eqNullSafe(F.col("_file")), "left").drop("_file")
    if delivery is not None:
        files = files.where(F.coalesce("delivery", F.lit(delivery - 1)) < delivery)
        due = files.select(F.col("source_file").alias("_file"))
        lines = lines.join(due, F.col("source_file").eqNullSafe(F.col("_file")), "left_semi")
    files = files.persist()
    if files.isEmpty():
        return
    fresh = cleaning.rollup_partials(cleaning.sold_lines(lines), by=("source_file",)).persist()
    held = files.select(F.explode("buckets")).distinct().collect()
    touched = sorted({x[0] for x in held} | set(following.touched(fresh, "client_id")))
    partials = following.read("partials", touched)
    merged = fresh if partials is None else without_keys(partials, files, "source_file").unionByName(fresh)
    following.write_buckets("partials", merged, "client_id", touched)
    number = F.coalesce(F.col("delivery") + 1, F.lit(1)) if delivery is None else F.lit(delivery)
    places = fresh.groupBy(F.col("source_file").alias("_file")).agg(F.collect_set(following.bucket("client_id")).alias("places"))
    delivered = files.join(places, F.col("source_file").eqNullSafe(F.col("_file")), "left").select(
        "source_file", number.cast("bigint").alias("delivery"), F.coalesce("places", F.array().cast("array<int>")).alias("buckets")
    )
    following.write("deliveries", without_keys(known, files, "source_file").unionByName(delivered))
    _renew_master(following, touched)
    following.commit({})
    fresh.unpersist()
    files.unpersist()


def _master_rows(kept: DataFrame, partials: DataFrame | None) -> DataFrame:
    """Master rows of these clients, before missing values are filled in."""
    if partials is None:
        partials = kept.sparkSession.createDataFrame([], PARTIALS_DDL)
    clients = cleaning.normalise_clients(kept).fillna({c: cleaning.UNKNOWN for c in cleaning.UNKNOWN_FILLED})
    return cleaning.join_master(clients, cleaning.finish_rollup(cleaning.merge_partials(partials)))


def _renew_master(following: NextVersion, touched: list[int]) -> None:
    """Bring the touched buckets of the stored master table up to date."""
    kept = following.read("kept", touched)
    if kept is not None:
        following.write_buckets("master", _master_rows(kept, following.read("partials", touched)), "client_id", touched)


def current_master(spark: SparkSession, state: VersionedState, client_template: DataFrame) -> DataFrame:
    """The master table of everything merged so far; ``client_template`` gives the columns as long as there are no clients."""
    master = state.read("master")
    if master is None:
        master = _master_rows(spark.createDataFrame([], client_template.schema), None)
    return cleaning.impute_master(master)


def incremental_master_upsert(spark: SparkSession, data_dir: str, client_chunks: int = 3, listing_groups: int = 4) -> DataFrame:
    """Merge the exports batch by batch (client row ranges, groups of listing files) into the stored master, and return it."""
    cat = Catalog(spark, data_dir)
    tag = data_tag(data_dir)
    state = VersionedState(spark, work_dir(spark, f"incremental/master-{tag}"))
    clients = cat.buyer_records()
    lines = cat.property_listings()
    lo, hi = clients.agg(F.min("row_order"), F.max("row_order")).first()
    if lo is not None:
        step = (hi - lo) // client_chunks + 1
        # Merge the chunks in reverse order, so later rows arrive first.
        for i in reversed(range(client_chunks)):
            start, stop = lo + i * step, lo + (i + 1) * step
            chunk = clients.where((F.col("row_order") >= start) & (F.col("row_order") < stop))
            merge_clients(state, chunk)
    for g in range(listing_groups):
        merge_listings(state, lines.where(F.pmod(F.xxhash64("source_file"), F.lit(listing_groups)) == g))
    return current_master(spark, state, clients)
