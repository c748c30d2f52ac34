"""Data-quality reports on the raw exports.

These jobs explain what the cleaning does: which values it rejects, which
duplicates it collapses, which purchases it drops and how labels are
normalised. They unpivot to ``(column, value)`` pairs and count those before the
shuffle, so every distinct raw value is parsed once rather than once per row, and
a value that fills a third of a column costs few rows in the shuffle.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.parse import area_value, birth_date, money_value, score_value, transaction_time
from estatelens.functions.text import clean_label, clean_upper, is_missing_token
from estatelens.operators.cleaning import first_row_per_client

CLIENT_LABELS = (
    "client_type",
    "gender",
    "country",
    "region",
    "acquisition_purpose",
    "loan_applied",
    "referral_channel",
)
LISTING_LABELS = ("listing_status", "unit_category")

# Reading rule per raw column whose text is parsed; a present value for which
# the rule gives null is unreadable.
READERS = {
    ("buyer_records", "date_of_birth"): birth_date,
    ("buyer_records", "satisfaction_score"): score_value,
    ("property_listings", "sale_price"): money_value,
    ("property_listings", "floor_area_sqft"): area_value,
    ("property_listings", "transaction_date"): transaction_time,
}


def _unreadable(name: str, reader) -> Column:
    return F.col(name).isNotNull() & ~is_missing_token(name) & reader(name).isNull()


def client_parse_rejects(raw_clients: DataFrame) -> DataFrame:
    """Kept client rows whose birth date or score was present but unreadable."""
    kept = first_row_per_client(raw_clients)
    fields = [("date_of_birth", birth_date), ("satisfaction_score", score_value)]
    rejects = F.filter(
        F.array(
            *[
                F.when(_unreadable(name, reader), F.struct(F.lit(name).alias("field"), F.col(name).alias("raw_value")))
                for name, reader in fields
            ]
        ),
        lambda x: x.isNotNull(),
    )
    return kept.select("row_order", "client_id", F.explode(rejects).alias("r")).select(
        "row_order", "client_id", "r.field", "r.raw_value"
    )


def value_counts(raw: DataFrame) -> DataFrame:
    """How often each column has each value, as text: ``column_name, value, n``.

    Values are counted batch by batch before the shuffle. A task thus holds the values of
    one batch, not all different ones of its rows, and a frequent value is sent on once a batch.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for name, column in zip(batch.schema.names, batch.columns, strict=True):
                values, counts = column.value_counts().flatten()
                yield pa.RecordBatch.from_arrays([pa.repeat(name, len(values)), values, counts], ["column_name", "value", "n"])

    texts = raw.select(*[F.col(c).cast("string").alias(c) for c in raw.columns])
    counted = texts.mapInArrow(count, "column_name string, value string, n long")
    return counted.repartition("column_name", "value").groupBy("column_name", "value").agg(F.sum("n").alias("n"))


def raw_quality(raw: DataFrame, table: str) -> DataFrame:
    """Per column: rows, nulls, missing tokens, unreadable and distinct values."""
    text_cols = {name for name, dtype in raw.dtypes if dtype == "string"}
    # A row that counts nothing for each column, so that an empty table reports them all.
    columns = raw.sparkSession.createDataFrame([(c, None, 0) for c in raw.columns], "column_name string, value string, n long")
    per_value = value_counts(raw).union(columns)
    is_text = F.col("column_name").isin(*text_cols) if text_cols else F.lit(False)
    tokens = F.when(is_text & is_missing_token("value"), F.col("n")).otherwise(0)
    unreadable = F.lit(0)
    for (tbl, column), reader in READERS.items():
        if tbl == table and column in raw.columns:
            unreadable = F.when(
                (F.col("column_name") == column) & _unreadable("value", reader), F.col("n")
            ).otherwise(unreadable)
    return per_value.groupBy("column_name").agg(
        F.sum("n").cast("bigint").alias("row_count"),
        F.sum(F.when(F.col("value").isNull(), F.col("n")).otherwise(0)).cast("bigint").alias("nulls"),
        F.sum(tokens).cast("bigint").alias("tokens"),
        F.sum(unreadable).cast("bigint").alias("unreadable"),
        F.count("value").alias("distinct_values"),
    ).select(F.lit(table).alias("table_name"), "*")


def duplicate_buyer_records(raw_clients: DataFrame) -> DataFrame:
    """Client ids stored more than once: copies, the row kept and whether copies disagree."""
    others = [c for c in raw_clients.columns if c not in ("row_order", "client_id")]
    body = F.struct(*others)
    grouped = raw_clients.groupBy("client_id").agg(
        F.count("*").alias("copies"),
        F.min("row_order").alias("kept_row_order"),
        F.min(body).alias("_lo"),
        F.max(body).alias("_hi"),
    )
    return grouped.where(F.col("copies") > 1).select(
        "client_id",
        "copies",
        "kept_row_order",
        (~F.col("_lo").eqNullSafe(F.col("_hi"))).alias("conflicting"),
    )


def orphan_sales(rollup: DataFrame, raw_clients: DataFrame) -> DataFrame:
    """Rollup rows whose buyer reference matches no stored client id exactly."""
    ids = raw_clients.select("client_id").where(F.col("client_id").isNotNull())
    return rollup.join(ids, "client_id", "left_anti")


def category_value_audit(raw: DataFrame, columns: tuple[str, ...]) -> DataFrame:
    """Per column and stored value: its normalised form and how often it occurs."""
    pairs = raw.select(
        F.explode(
            F.array(*[F.struct(F.lit(c).alias("column_name"), F.col(c).alias("raw_value")) for c in columns])
        ).alias("p")
    ).select("p.*")
    counts = (
        pairs.where(F.col("raw_value").isNotNull())
        .groupBy("column_name", "raw_value")
        .agg(F.count("*").alias("row_count"))
    )
    clean = F.when(F.col("column_name") == "gender", clean_upper("raw_value")).otherwise(
        clean_label("raw_value")
    )
    return counts.select("column_name", "raw_value", clean.alias("clean_value"), "row_count")


def approx_median(values: DataFrame, feature: str, column: str, accuracy: int = 10_000) -> DataFrame:
    """One row ``(feature, n, median)`` with an approximate median of ``column``.

    ``percentile_approx`` keeps a bounded sketch per task instead of every
    distinct value; with ``accuracy`` 10,000 its rank error is at most n / 10,000.
    """
    return values.agg(
        F.lit(feature).alias("feature"),
        F.count(column).alias("n"),
        F.percentile_approx(F.col(column), 0.5, accuracy).cast("double").alias("median"),
    )


# Days after its transaction from which a listing line counts as late.
LATE_AFTER_DAYS = 90
# Buyers listed by the concentration report.
TOP_BUYERS = 20


def late_listing_lines(raw_listings: DataFrame, late_after_days: int = LATE_AFTER_DAYS) -> DataFrame:
    """Per export file: lines, lines with a readable date, lines arriving late, longest delay.

    The delay is whole days from the transaction date to the day the line was
    received; it tells how far back a streaming rollup must keep accepting lines.
    """
    dated = raw_listings.select(
        "source_file",
        F.datediff(F.to_date("received_at"), F.to_date(transaction_time("transaction_date"))).alias("delay"),
    )
    return dated.groupBy("source_file").agg(
        F.count("*").alias("lines"),
        F.count("delay").alias("dated_lines"),
        F.count(F.when(F.col("delay") > late_after_days, 1)).alias("late_lines"),
        F.max("delay").alias("max_delay_days"),
    )


def buyer_concentration(sold: DataFrame, top: int = TOP_BUYERS) -> DataFrame:
    """The ``top`` buyer references by sold lines, with their share and the running share.

    Ties are broken by the reference. The counts are aggregated first, so only
    one row per buyer meets the final ordering.
    """
    per_buyer = sold.groupBy("client_ref").agg(F.count("*").alias("lines"))
    total = per_buyer.select(F.sum("lines")).scalar()
    leaders = per_buyer.orderBy(F.desc("lines"), "client_ref").limit(top)
    order = Window.orderBy(F.desc("lines"), "client_ref")
    running = Window.orderBy(F.desc("lines"), "client_ref").rowsBetween(Window.unboundedPreceding, Window.currentRow)
    return leaders.select(
        F.row_number().over(order).cast("int").alias("rank"),
        F.col("client_ref").alias("client_id"),
        "lines",
        (F.col("lines") / total * 100).alias("share_pct"),
        (F.sum("lines").over(running) / total * 100).alias("cumulative_pct"),
    )
