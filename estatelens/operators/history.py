"""Which segment each client had year by year, as periods of validity.

All years are scored in one pass. Purchases are summed per buyer and year of receipt
once, and each sum counts for its own and every later year, so no year reads the
listing lines again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from estatelens.operators import cleaning
from estatelens.operators.segmentation import segment_clients

PERIOD_COLUMNS = ("row_order", "client_id", "valid_from", "valid_to", "segment_name")


def yearly_segments(
    raw_clients: DataFrame, raw_listings: DataFrame, years: tuple[int, int], scalers: DataFrame, vocab: DataFrame, centroids: DataFrame
) -> DataFrame:
    """The saved model's segment of every client at the end of each year, first to last of ``years``.

    A year's scoring knows all clients and the listing lines received until then.
    Returns ``row_order, client_id, year, segment_name``.
    """
    first, last = years
    received = F.greatest(F.year("received_at"), F.lit(first))
    lines = cleaning.sold_lines(raw_listings.where(F.year("received_at") <= last)).withColumn("received", received)
    partials = cleaning.rollup_partials(lines, by=("received",))
    counted = partials.withColumn("year", F.explode(F.sequence("received", F.lit(last)))).drop("received")
    rollup = cleaning.finish_rollup(cleaning.merge_partials(counted, by=("year",)), by=("year",))
    clients = cleaning.parsed_clients(raw_clients)
    every_year = clients.withColumn("year", F.explode(F.sequence(F.lit(first), F.lit(last))))
    pre = cleaning.join_master(every_year, rollup, by=("year",))
    scored = segment_clients(pre, scalers, vocab, centroids, medians=cleaning.client_medians(clients))
    return scored.select("row_order", "client_id", "year", "segment_name")


def periods(segments: DataFrame) -> DataFrame:
    """Unbroken runs of years with one segment; the last run of each client is open."""
    own = Window.partitionBy("row_order").orderBy("year")
    starts = ~F.col("segment_name").eqNullSafe(F.lag("segment_name").over(own)) | F.lag("year").over(own).isNull()
    return (
        segments.withColumn("starts", starts)
        .where("starts")
        .select("row_order", "client_id", F.col("year").alias("valid_from"), "year", "segment_name")
        .withColumn("valid_to", F.lead("year").over(own) - 1)
        .select(*PERIOD_COLUMNS)
    )


def with_next_year(history: DataFrame, segments: DataFrame) -> DataFrame:
    """Extend a history by the segments of one later year.

    An open period goes on if the client keeps its segment; else it is closed and a new
    one opens. Closed periods stay as they are. A client that the history lacks gets
    its first period.
    """
    new = segments.select("row_order", F.col("client_id").alias("new_id"), "year", F.col("segment_name").alias("new_name"))
    current = history.where("valid_to is null").join(new, "row_order", "full")
    kept = F.col("new_name").eqNullSafe(F.col("segment_name")) & F.col("valid_from").isNotNull()
    closed = F.struct("client_id", "valid_from", F.when(~kept & F.col("year").isNotNull(), F.col("year") - 1).alias("valid_to"), "segment_name")
    opened = F.struct(F.col("new_id").alias("client_id"), F.col("year").alias("valid_from"), F.lit(None).cast("int").alias("valid_to"), F.col("new_name").alias("segment_name"))
    rows = F.array(F.when(F.col("valid_from").isNotNull(), closed), F.when(~kept & F.col("year").isNotNull(), opened))
    changed = current.select("row_order", F.explode(F.array_compact(rows)).alias("x")).select("row_order", "x.*")
    return history.where("valid_to is not null").unionByName(changed.select(*PERIOD_COLUMNS))
