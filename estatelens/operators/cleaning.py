"""Cleaning, rollup and the master table.

The plan is written so that the expensive parts scale:

* Keeping the first row per client is a ``min_by`` aggregate, which Spark
  combines map-side; a client id that holds a large share of the rows reaches
  the shuffle as one row per task instead of one task holding all of them.
  Its output is partitioned by client id, so the join with the rollup needs no
  further shuffle of the client rows.
* The listing rollup is a single ``groupBy`` with partial aggregation, so the
  few buyers that own a tenth of all lines cost nothing extra.
* The rollup is aggregated *before* the join with the clients, so the join
  sees one row per buyer on each side.
* Imputation medians are scalar subqueries: Spark computes them once and
  inlines the value, with no cross join and no collect in library code.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.parse import (
    birth_date_text,
    clean_text,
    decimal_text,
    money_text,
    transaction_time,
)
from estatelens.functions.text import (
    clean_label,
    null_tokens,
    sql_strip,
    sql_title,
    title_equals,
    title_runs,
)

# Client columns that are trimmed and title-cased.
TITLE_CASED = (
    "client_type",
    "country",
    "region",
    "acquisition_purpose",
    "loan_applied",
    "referral_channel",
)
# Columns whose nulls become 'Unknown' after normalising.
UNKNOWN_FILLED = ("gender", "country", "region", "referral_channel")
UNKNOWN = "Unknown"

# Columns of the cleaned client table, in order. Extra raw columns follow.
CLEAN_CLIENT_COLUMNS = (
    "row_order",
    "client_id",
    "client_type",
    "gender",
    "country",
    "region",
    "date_of_birth",
    "acquisition_purpose",
    "loan_applied",
    "referral_channel",
    "satisfaction_score",
)

ROLLUP_MEASURES = (
    "num_properties",
    "total_investment",
    "avg_sale_price",
    "avg_floor_area",
    "max_sale_price",
)

# Reference date for ages, and the bounds ages are clipped to.
AGE_AS_OF = "2024-01-01"
AGE_BOUNDS = (18.0, 100.0)
DAYS_PER_YEAR = 365.25


def first_row_per_client(raw: DataFrame, key: str = "client_id", order: str = "row_order") -> DataFrame:
    """Keep, per key, the row with the lowest ``order``; null keys form one group.

    Missing tokens in the key count as null. Implemented as a ``min_by``
    aggregate so it is combined map-side before the shuffle, and its output is
    already partitioned by the key, which the join with the rollup reuses.
    """
    keyed = raw.withColumn(key, null_tokens(key))
    others = [c for c in keyed.columns if c != key]
    kept = keyed.groupBy(key).agg(F.min_by(F.struct(*others), F.col(order)).alias("_row"))
    return kept.select(key, "_row.*").select(*keyed.columns)


def normalise_clients(kept: DataFrame) -> DataFrame:
    """Parse and normalise kept client rows; no filling or imputation yet.

    Every raw text column is token-nulled and stripped once in a first
    projection; the readers then work from those columns, which keeps each
    expression small and evaluates the stripping once per value.
    """
    extras = [c for c in kept.columns if c not in CLEAN_CLIENT_COLUMNS]
    texts = kept.select(
        "row_order",
        "client_id",
        *[clean_text(c).alias(c) for c in CLEAN_CLIENT_COLUMNS[2:]],
        *[null_tokens(c).alias(c) for c in extras],
    )
    cols: list[Column] = [F.col("row_order"), F.col("client_id")]
    for name in CLEAN_CLIENT_COLUMNS[2:]:
        if name == "gender":
            cols.append(F.upper(name).alias(name))
        elif name == "date_of_birth":
            cols.append(birth_date_text(name).alias(name))
        elif name == "satisfaction_score":
            cols.append(decimal_text(name, "double").alias(name))
        elif name in TITLE_CASED:
            cols.append(title_runs(name).alias(name))
    return texts.select(*cols, *extras)


def parsed_clients(raw: DataFrame) -> DataFrame:
    """Kept, normalised and filled client rows; satisfaction is not imputed yet."""
    parsed = normalise_clients(first_row_per_client(raw))
    return parsed.fillna({c: UNKNOWN for c in UNKNOWN_FILLED})


def clean_clients(raw: DataFrame) -> DataFrame:
    """The cleaned client table: first row per client, normalised and imputed."""
    return impute_score(parsed_clients(raw))


def impute_score(clients: DataFrame, fill_value: Column | None = None) -> DataFrame:
    """Fill missing satisfaction with ``fill_value``, by default the median of these rows."""
    if fill_value is None:
        fill_value = clients.select(F.median("satisfaction_score")).scalar()
    return clients.withColumn(
        "satisfaction_score", F.coalesce(F.col("satisfaction_score"), fill_value)
    )


def sold_lines(raw: DataFrame) -> DataFrame:
    """Listing lines that count as purchases: status 'Sold' and a buyer reference.

    Every copy of a repeated line is kept.
    """
    ref = null_tokens("client_ref")
    passthrough = [c for c in ("transaction_date", "source_file", "received_at") if c in raw.columns]
    texts = raw.where(ref.isNotNull() & title_equals("listing_status", "Sold")).select(
        F.col("listing_id"),
        ref.alias("client_ref"),
        money_text("sale_price").alias("price_text"),
        clean_text("floor_area_sqft").alias("area_text"),
        null_tokens("unit_category").alias("raw_category"),
        *passthrough,
    )
    return texts.select(
        "listing_id",
        "client_ref",
        decimal_text("price_text").alias("price"),
        decimal_text("area_text").alias("area"),
        "raw_category",
        *passthrough,
    )


def clean_sold_listings(raw: DataFrame) -> DataFrame:
    """The sold lines as a reusable cleaned table with parsed values."""
    return sold_lines(raw).select(
        "listing_id",
        "client_ref",
        F.col("price").alias("sale_price"),
        F.col("area").alias("floor_area_sqft"),
        transaction_time("transaction_date").alias("transaction_date"),
        F.lit("Sold").alias("listing_status"),
        clean_label("raw_category").alias("unit_category"),
        "source_file",
        "received_at",
    )


def rollup_partials(sold: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Mergeable sums per buyer and ``by``: counts, sums, maxima and category sets.

    The category set holds the distinct raw spellings; they are normalised in
    :func:`finish_rollup`, once per buyer and spelling instead of once per line.
    These partials can be combined again with :func:`merge_partials`, which is
    what incremental and streaming maintenance rely on.
    """
    return sold.groupBy(F.col("client_ref").alias("client_id"), *by).agg(
        F.count("listing_id").alias("listings"),
        F.count("price").alias("priced"),
        F.sum("price").alias("price_sum"),
        F.max("price").alias("price_max"),
        F.count("area").alias("sized"),
        F.sum("area").alias("area_sum"),
        F.collect_set("raw_category").alias("categories"),
    )


def merge_partials(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Combine several partial rows per buyer and ``by`` into one."""
    return partials.groupBy("client_id", *by).agg(
        F.sum("listings").alias("listings"),
        F.sum("priced").alias("priced"),
        F.sum("price_sum").alias("price_sum"),
        F.max("price_max").alias("price_max"),
        F.sum("sized").alias("sized"),
        F.sum("area_sum").alias("area_sum"),
        F.array_distinct(F.flatten(F.collect_list("categories"))).alias("categories"),
    )


def finish_rollup(partials: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Turn partials per buyer and ``by`` into the published rollup columns."""

    def mean(total: str, n: str) -> Column:
        return F.when(F.col(n) > 0, F.col(total) / F.col(n))

    return partials.select(
        "client_id",
        *by,
        F.col("listings").cast("bigint").alias("num_properties"),
        F.coalesce(F.col("price_sum"), F.lit(0.0)).alias("total_investment"),
        mean("price_sum", "priced").alias("avg_sale_price"),
        mean("area_sum", "sized").alias("avg_floor_area"),
        F.col("price_max").alias("max_sale_price"),
        F.expr(
            "array_join(array_sort(array_distinct(transform(categories, c -> "
            + sql_title(sql_strip("c"))
            + "))), ',')"
        ).alias("unit_categories"),
    )


def buyer_rollup(raw_listings: DataFrame) -> DataFrame:
    """One purchase profile per buyer reference, exactly as stored."""
    return finish_rollup(rollup_partials(sold_lines(raw_listings)))


def clipped_age(dob: Column | str, as_of: str = AGE_AS_OF, bounds=AGE_BOUNDS) -> Column:
    """Whole days from birth to ``as_of`` over 365.25, clipped; null stays null."""
    dob = F.col(dob) if isinstance(dob, str) else dob
    years = F.datediff(F.lit(as_of).cast("date"), dob).cast("double") / F.lit(DAYS_PER_YEAR)
    lo, hi = bounds
    return F.when(years < lo, F.lit(lo)).when(years > hi, F.lit(hi)).otherwise(years)


def join_master(clients: DataFrame, rollup: DataFrame, by: tuple[str, ...] = ()) -> DataFrame:
    """Clients left-joined with their rollup, before age imputation; both may have further keys ``by``."""
    joined = clients.join(rollup, ["client_id", *by], "left")
    fill = {m: 0 for m in ROLLUP_MEASURES}
    fill["unit_categories"] = "None"
    return joined.fillna(fill).select(
        *clients.columns,
        *ROLLUP_MEASURES,
        "unit_categories",
        clipped_age("date_of_birth").alias("age"),
        F.col("acquisition_purpose").eqNullSafe("Investment").cast("int").alias("is_investor"),
        F.col("loan_applied").eqNullSafe("Yes").cast("int").alias("loan_applied_flag"),
        F.when(
            F.col("avg_floor_area") > 0, F.col("avg_sale_price") / F.col("avg_floor_area")
        ).otherwise(F.lit(0.0)).alias("price_per_sqft"),
    )


def impute_age(master: DataFrame, fill_value: Column | None = None) -> DataFrame:
    """Fill missing ages with ``fill_value``, by default the median clipped age."""
    if fill_value is None:
        fill_value = master.select(F.median("age")).scalar()
    return master.withColumn("age", F.coalesce(F.col("age"), fill_value))


def client_medians(clients: DataFrame) -> Column:
    """Struct ``(score, age)``: medians of satisfaction and clipped age over the clients.

    The master table has exactly one row per cleaned client (the rollup has one
    row per buyer), so these equal the medians over the master rows, without
    the listing rollup and the join in the subquery.
    """
    return clients.select(
        F.struct(
            F.median("satisfaction_score").alias("score"),
            F.median(clipped_age("date_of_birth")).alias("age"),
        )
    ).scalar()


def master_parts(raw_clients: DataFrame, raw_listings: DataFrame) -> tuple[DataFrame, Column]:
    """Master rows before imputation, and the batch medians to impute them with."""
    clients = parsed_clients(raw_clients)
    return join_master(clients, buyer_rollup(raw_listings)), client_medians(clients)


def master_before_imputation(raw_clients: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """Master rows with satisfaction and age still missing where they were not read."""
    return master_parts(raw_clients, raw_listings)[0]


def impute_master(
    master: DataFrame, score_fill: Column | None = None, age_fill: Column | None = None
) -> DataFrame:
    """Fill satisfaction and age; by default with the medians of these rows."""
    return impute_age(impute_score(master, score_fill), age_fill)


def build_master(raw_clients: DataFrame, raw_listings: DataFrame) -> DataFrame:
    """The master table: cleaned clients, their purchases and derived fields."""
    pre, medians = master_parts(raw_clients, raw_listings)
    return impute_master(pre, medians["score"], medians["age"])
