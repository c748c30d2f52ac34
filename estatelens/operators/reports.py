"""Filtered reports over the segmented client table.

Each report is a function from the segmented DataFrame and its parameters to
a small lazy DataFrame. All of them aggregate first (map-side combined) and
only then apply windows, so window functions never see more than the
aggregated rows. Filters that are unset, empty or ``'All'`` are left out of the
plan entirely; the rest are plain equalities that Catalyst can push down.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.numeric import dollars_text, grouped_number, percent_text, round_half_even

FILTER_COLUMNS = ("country", "region", "acquisition_purpose", "client_type")
ALL = "All"
NO_VALUE = "N/A"
DEFAULT_TOP_N = 10
PREVIEW_ROWS = 50
PREVIEW_COLUMNS = (
    "row_order",
    "client_id",
    "client_type",
    "country",
    "region",
    "acquisition_purpose",
    "total_investment",
    "num_properties",
    "satisfaction_score",
    "loan_applied",
)
# Display names of the three measures compared across segments.
COMPARISON_METRICS = ("Avg Investment ($K)", "Avg Satisfaction", "Loan Rate (%)")


def is_set(value: str | None) -> bool:
    return value is not None and value != "" and value != ALL


def apply_filters(
    df: DataFrame,
    country: str | None = None,
    region: str | None = None,
    acquisition_purpose: str | None = None,
    client_type: str | None = None,
) -> DataFrame:
    """Keep rows whose columns equal every set filter exactly."""
    for col, value in zip(FILTER_COLUMNS, (country, region, acquisition_purpose, client_type)):
        if is_set(value):
            df = df.where(F.col(col) == F.lit(value))
    return df


def in_segment(df: DataFrame, segment: str | None) -> DataFrame:
    return df.where(F.col("segment_name").eqNullSafe(F.lit(segment).cast("string")))


def top_value(c: str) -> Column:
    """Most frequent non-null value; on a tie the smallest by code point."""
    return F.mode(F.col(c), True)


def segment_summary(segmented: DataFrame) -> DataFrame:
    """Per segment: buyers, rounded means and percentages, and the most common labels."""
    return segmented.groupBy("segment_id", "segment_name").agg(
        F.count("client_id").alias("buyers"),
        round_half_even(F.avg("age"), 2).alias("avg_age"),
        round_half_even(F.avg("is_investor") * 100, 1).alias("pct_investment"),
        round_half_even(F.avg("loan_applied_flag") * 100, 1).alias("pct_loan"),
        round_half_even(F.avg("satisfaction_score"), 2).alias("avg_satisfaction"),
        round_half_even(F.avg("total_investment"), 2).alias("avg_investment"),
        round_half_even(F.avg("num_properties"), 2).alias("avg_properties"),
        top_value("country").alias("top_country"),
        top_value("region").alias("top_region"),
        top_value("referral_channel").alias("top_referral"),
    )


def _share(count_col: str = "buyers", partition: tuple[str, ...] = ()) -> Column:
    total = F.sum(count_col).over(Window.partitionBy(*partition))
    return F.col(count_col) / total * 100


def segment_distribution(kept: DataFrame) -> DataFrame:
    """Buyers per segment and their share of all kept rows, largest first."""
    counts = kept.groupBy("segment_name").agg(F.count("*").alias("buyers"))
    return counts.withColumn("share_pct", _share()).orderBy(F.desc("buyers"), "segment_name")


def segment_comparison(kept: DataFrame) -> DataFrame:
    """Three scaled measures per segment, in long form."""
    wide = kept.groupBy("segment_name").agg(
        (F.avg("total_investment") / 1000).alias("m0"),
        F.avg("satisfaction_score").alias("m1"),
        (F.avg("loan_applied_flag") * 100).alias("m2"),
    )
    renamed = wide.select(
        "segment_name", *[F.col(f"m{i}").alias(name) for i, name in enumerate(COMPARISON_METRICS)]
    )
    return renamed.unpivot("segment_name", list(COMPARISON_METRICS), "metric", "value")


def overview_kpis(kept: DataFrame) -> DataFrame:
    """One row: matching clients and the number of segments they fall into."""
    return kept.agg(
        F.count("*").alias("clients"), F.count_distinct("segment_name").alias("segments")
    )


def investor_behaviour(kept: DataFrame) -> DataFrame:
    """Per segment: mean investment and properties, investor and loan rates, satisfaction."""
    return kept.groupBy("segment_name").agg(
        F.avg("total_investment").alias("avg_investment"),
        F.avg("num_properties").alias("avg_properties"),
        (F.avg("is_investor") * 100).alias("investment_rate"),
        (F.avg("loan_applied_flag") * 100).alias("loan_rate"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
    )


def purpose_mix(kept: DataFrame) -> DataFrame:
    """Buyers per segment and acquisition purpose; null purposes are left out."""
    return (
        kept.where(F.col("acquisition_purpose").isNotNull())
        .groupBy("segment_name", "acquisition_purpose")
        .agg(F.count("*").alias("buyers"))
    )


def top_regions(kept: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """The ``n`` regions with most rows, ties by region; ranked 1..n."""
    counts = kept.groupBy("region").agg(F.count("*").alias("buyers"))
    top = counts.orderBy(F.desc("buyers"), "region").limit(n)
    rank = F.row_number().over(Window.orderBy(F.desc("buyers"), "region")).cast("int")
    return top.select(rank.alias("rank"), "region", "buyers")


def region_segment_counts(kept: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Buyers per (region, segment) within the top regions, with the share of the region.

    One pass over the clients: the (region, segment) counts are aggregated
    first, and the top regions are ranked from those few rows.
    """
    pairs = kept.groupBy("region", "segment_name").agg(F.count("*").alias("buyers"))
    totals = pairs.withColumn("_total", F.sum("buyers").over(Window.partitionBy("region")))
    order = Window.orderBy(F.desc("_total"), "region")
    ranked = totals.withColumn("_rank", F.dense_rank().over(order))
    return ranked.where(F.col("_rank") <= n).select(
        "region",
        "segment_name",
        "buyers",
        round_half_even(F.col("buyers") / F.col("_total") * 100, 1).alias("share_pct"),
    )


def summarise_regions(pairs: DataFrame, keys: tuple[str, ...] = ()) -> DataFrame:
    """Per region of ``pairs``: total buyers, leading segment and its share as text."""
    lead = F.min(F.struct((-F.col("buyers")).alias("nb"), "segment_name", "share_pct"))
    return pairs.groupBy(*keys, "region").agg(
        F.sum("buyers").alias("total_buyers"), lead.alias("_lead")
    ).select(
        *keys,
        "region",
        F.col("total_buyers").cast("bigint").alias("total_buyers"),
        F.col("_lead.segment_name").alias("leading_segment"),
        percent_text(F.col("_lead.share_pct"), 1).alias("leading_share_pct"),
    )


def region_summary(kept: DataFrame, n: int = DEFAULT_TOP_N) -> DataFrame:
    """Top regions, largest first: total buyers and the leading segment's share."""
    return summarise_regions(region_segment_counts(kept, n)).orderBy(
        F.desc("total_buyers"), "region"
    )


def country_segment_counts(kept: DataFrame) -> DataFrame:
    """Buyers per (country, segment) over all countries."""
    return kept.groupBy("country", "segment_name").agg(F.count("*").alias("buyers"))


def segment_drilldown(kept_in_segment: DataFrame, segment: str) -> DataFrame:
    """One row profiling the chosen segment; zero buyers and null means when empty."""
    return kept_in_segment.agg(
        F.lit(segment).cast("string").alias("segment_name"),
        F.count("*").alias("buyers"),
        F.avg("age").alias("avg_age"),
        F.avg("total_investment").alias("avg_investment"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
        (F.avg("is_investor") * 100).alias("pct_investment"),
        (F.avg("loan_applied_flag") * 100).alias("pct_loan"),
        F.coalesce(top_value("country"), F.lit(NO_VALUE)).alias("top_country"),
        F.coalesce(top_value("region"), F.lit(NO_VALUE)).alias("top_region"),
        F.coalesce(top_value("referral_channel"), F.lit(NO_VALUE)).alias("top_referral"),
    )


def segment_drilldown_text(drilldown: DataFrame) -> DataFrame:
    """The drill-down figures as display text; no row when the segment is empty."""
    return drilldown.where(F.col("buyers") > 0).select(
        "segment_name",
        grouped_number("buyers", 0).alias("buyers_text"),
        grouped_number("avg_age", 1).alias("avg_age_text"),
        dollars_text("avg_investment").alias("avg_investment_text"),
        grouped_number("avg_satisfaction", 2).alias("avg_satisfaction_text"),
        percent_text("pct_investment", 1).alias("pct_investment_text"),
        percent_text("pct_loan", 1).alias("pct_loan_text"),
    )


def breakdown(kept_in_segment: DataFrame, column: str, drop_null: bool = False) -> DataFrame:
    """Buyers per value of ``column`` with their share, largest first."""
    rows = kept_in_segment.where(F.col(column).isNotNull()) if drop_null else kept_in_segment
    counts = rows.groupBy(column).agg(F.count("*").alias("buyers"))
    return counts.withColumn("share_pct", _share()).orderBy(F.desc("buyers"), column)


def filter_domains(segmented: DataFrame, **filters) -> DataFrame:
    """Distinct filter choices over all rows, and the segments left after filtering (one pass)."""
    keep = F.lit(True)
    for col, value in filters.items():
        if is_set(value):
            keep = keep & (F.col(col) == F.lit(value))
    pairs = [F.struct(F.lit(c).alias("column_name"), F.col(c).alias("value")) for c in FILTER_COLUMNS]
    pairs.append(
        F.struct(
            F.lit("segment_name").alias("column_name"),
            F.when(keep, F.col("segment_name")).alias("value"),
        )
    )
    values = (
        segmented.select(F.explode(F.array(*pairs)).alias("r"))
        .select("r.*")
        .where(F.col("value").isNotNull())
        .distinct()
    )
    position = F.row_number().over(Window.partitionBy("column_name").orderBy("value")).cast("int")
    return values.withColumn("position", position)


def segment_detail_preview(kept_in_segment: DataFrame, rows: int = PREVIEW_ROWS) -> DataFrame:
    """The first ``rows`` clients in export order, with the detail columns."""
    return kept_in_segment.orderBy("row_order").limit(rows).select(*PREVIEW_COLUMNS)


def cluster_profiles(segmented: DataFrame) -> DataFrame:
    """Per cluster: the measures that segment naming works from (rates as fractions)."""
    return segmented.groupBy("cluster").agg(
        F.count("*").alias("buyers"),
        F.avg("age").alias("avg_age"),
        F.avg("is_investor").alias("investment_rate"),
        F.avg(F.col("client_type").eqNullSafe("Company").cast("int")).alias("corporate_rate"),
        F.avg("total_investment").alias("avg_investment"),
        F.avg("satisfaction_score").alias("avg_satisfaction"),
        F.avg("loan_applied_flag").alias("loan_rate"),
        F.avg("num_properties").alias("avg_properties"),
    )


def unit_preferences(clients: DataFrame, sold: DataFrame) -> DataFrame:
    """Which unit categories the clients of each segment buy, and at what price.

    ``clients`` has one row per ``client_id`` with its ``segment_name``; ``sold``
    holds cleaned sold lines. Lines are summed per buyer and category before they
    meet the clients, so a buyer with very many lines is one row there.
    """
    per_buyer = sold.where("unit_category is not null").groupBy(F.col("client_ref").alias("client_id"), "unit_category").agg(
        F.count("*").alias("lines"), F.sum("sale_price").alias("price"), F.count("sale_price").alias("priced")
    )
    totals = per_buyer.join(clients, "client_id").groupBy("segment_name", "unit_category").agg(
        F.sum("lines").alias("purchases"), F.count("*").alias("buyers"), F.sum("price").alias("price"), F.sum("priced").alias("priced")
    )
    segment = F.sum("purchases").over(Window.partitionBy("segment_name"))
    return totals.select(
        "segment_name",
        "unit_category",
        "purchases",
        "buyers",
        (F.col("purchases") * 100.0 / segment).alias("share_pct"),
        F.when(F.col("priced") > 0, F.col("price") / F.col("priced")).alias("avg_price"),
    )


def purchase_cohorts(sold: DataFrame) -> DataFrame:
    """How many buyers of each first year buy again in later years, and for how much.

    ``sold`` holds cleaned sold lines; those without a date do not count. Lines are
    summed per buyer and year before buyers are followed through the years.
    """
    per_year = (
        sold.where("transaction_date is not null")
        .groupBy("client_ref", F.year("transaction_date").alias("year"))
        .agg(F.count("*").alias("purchases"), F.coalesce(F.sum("sale_price"), F.lit(0.0)).alias("investment"))
    )
    first = F.min("year").over(Window.partitionBy("client_ref"))
    cohorts = (
        per_year.withColumn("cohort_year", first)
        .groupBy("cohort_year", (F.col("year") - F.col("cohort_year")).alias("years_since"))
        .agg(F.count("*").alias("buyers"), F.sum("purchases").alias("purchases"), F.sum("investment").alias("investment"))
    )
    # Every buyer of a cohort buys in its first year.
    everyone = F.max(F.when(F.col("years_since") == 0, F.col("buyers"))).over(Window.partitionBy("cohort_year"))
    return cohorts.select(
        "cohort_year",
        "years_since",
        everyone.alias("cohort_buyers"),
        "buyers",
        (F.col("buyers") / everyone * 100).alias("buyers_pct"),
        "purchases",
        "investment",
    )
