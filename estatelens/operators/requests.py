"""Answer a batch of dashboard filter requests in one job.

A request sets each of four filters (country, region, purpose, client type)
to a value or leaves it open (null, empty or ``'All'``). Instead of scanning
the clients once per request, the clients are aggregated once over *every*
combination of open and set filters (the 16 grouping sets of a cube). Each
request then matches exactly one cube cell per segment: an equi-join on
"which filters are open" plus the null-safe filter values. The cube's size is
bounded by the distinct label combinations, not by the number of clients, and
the join is between two small tables, so the cost per request is constant.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.numeric import percent_text, round_half_even
from estatelens.operators.reports import ALL, DEFAULT_TOP_N, FILTER_COLUMNS

MEASURE_NAMES = ("n", "sum_investment", "sum_properties", "sum_investor", "sum_loan", "sum_satisfaction")


def _measures() -> list[Column]:
    return [
        F.count("*").alias("n"),
        F.sum("total_investment").alias("sum_investment"),
        F.sum("num_properties").alias("sum_properties"),
        F.sum("is_investor").alias("sum_investor"),
        F.sum("loan_applied_flag").alias("sum_loan"),
        F.sum("satisfaction_score").alias("sum_satisfaction"),
    ]


def _open(value: Column) -> Column:
    return value.isNull() | (value == "") | (value == ALL)


def request_keys(requests: DataFrame) -> DataFrame:
    """Per request: which filters are open (``o_*``) and the set values (``v_*``, null when open)."""
    cols = [F.col("request_id")]
    for c in FILTER_COLUMNS:
        is_open = _open(F.col(c))
        cols.append(is_open.cast("int").alias(f"o_{c}"))
        cols.append(F.when(~is_open, F.col(c)).alias(f"v_{c}"))
    for extra in ("segment_name", "top_n"):
        if extra in requests.columns:
            cols.append(F.col(extra))
    return requests.select(*cols)


def filter_cube(segmented: DataFrame, keys: tuple[str, ...]) -> DataFrame:
    """Measures per (combination of set filters, ``keys``) over all 16 grouping sets.

    The clients are first reduced to one row per distinct combination of
    filter values and keys (a plain aggregate, combined map-side), so the
    16-fold expansion of the grouping sets runs over those combinations, whose
    number is bounded by the label domains, instead of over every client.
    """
    key_cols = [f"k_{k}" for k in keys]
    combos = segmented.groupBy(*FILTER_COLUMNS, *[F.col(k).alias(f"k_{k}") for k in keys]).agg(*_measures())
    sets = [
        [*subset, *key_cols]
        for r in range(len(FILTER_COLUMNS) + 1)
        for subset in combinations(FILTER_COLUMNS, r)
    ]
    grouped = combos.groupingSets(sets, *FILTER_COLUMNS, *key_cols).agg(
        *[F.sum(m).alias(m) for m in MEASURE_NAMES],
        *[F.grouping(c).cast("int").alias(f"g_{c}") for c in FILTER_COLUMNS],
    )
    return grouped.select(
        *[F.col(f"g_{c}") for c in FILTER_COLUMNS],
        *[F.col(c).alias(f"c_{c}") for c in FILTER_COLUMNS],
        *[F.col(f"k_{k}").alias(k) for k in keys],
        *MEASURE_NAMES,
    )


def match_cube(requests: DataFrame, cube: DataFrame) -> DataFrame:
    """Join every request to the cube cells its filters select."""
    cond = None
    for c in FILTER_COLUMNS:
        part = (F.col(f"o_{c}") == F.col(f"g_{c}")) & F.col(f"v_{c}").eqNullSafe(F.col(f"c_{c}"))
        cond = part if cond is None else cond & part
    return requests.join(cube, cond, "inner")


def answer_requests(requests: DataFrame, segmented: DataFrame) -> DataFrame:
    """Per request: clients, segments, mean investment, loan rate and leading segment."""
    keys = request_keys(requests)
    cube = filter_cube(segmented, ("segment_name",)).withColumnRenamed("segment_name", "cell_segment")
    matched = match_cube(keys, cube).where(
        _open(F.col("segment_name")) | (F.col("cell_segment") == F.col("segment_name"))
    )
    per_request = matched.groupBy("request_id").agg(
        F.sum("n").alias("clients"),
        F.count("cell_segment").alias("segments"),
        F.sum("sum_investment").alias("inv"),
        F.sum("sum_loan").alias("loans"),
        F.min(F.struct((-F.col("n")).alias("nb"), F.col("cell_segment").alias("s"))).alias("lead"),
    )
    out = keys.select("request_id").join(per_request, "request_id", "left")
    return out.select(
        "request_id",
        F.coalesce(F.col("clients"), F.lit(0)).cast("bigint").alias("clients"),
        F.coalesce(F.col("segments"), F.lit(0)).cast("bigint").alias("segments"),
        F.when(F.col("clients") > 0, F.col("inv") / F.col("clients")).alias("avg_investment"),
        F.when(F.col("clients") > 0, F.col("loans") / F.col("clients") * 100).alias("loan_rate"),
        F.col("lead.s").alias("leading_segment"),
    )


def request_segment_profiles(requests: DataFrame, segmented: DataFrame) -> DataFrame:
    """Per request and segment: buyers and the investor-behaviour means."""
    keys = request_keys(requests.drop("segment_name"))
    matched = match_cube(keys, filter_cube(segmented, ("segment_name",)))
    return matched.where(F.col("n") > 0).select(
        "request_id",
        "segment_name",
        F.col("n").alias("buyers"),
        (F.col("sum_investment") / F.col("n")).alias("avg_investment"),
        (F.col("sum_properties") / F.col("n")).alias("avg_properties"),
        (F.col("sum_investor") / F.col("n") * 100).alias("investment_rate"),
        (F.col("sum_loan") / F.col("n") * 100).alias("loan_rate"),
        (F.col("sum_satisfaction") / F.col("n")).alias("avg_satisfaction"),
    )


def request_region_summary(requests: DataFrame, segmented: DataFrame) -> DataFrame:
    """Per request: the region summary of its top ``top_n`` regions (10 when unset).

    Regions are ranked once for each distinct set of filters and ``top_n``; the
    requests that ask for it share the result.
    """
    keys = request_keys(requests.drop("segment_name")).withColumn("top_n", F.coalesce("top_n", F.lit(DEFAULT_TOP_N)))
    asked = keys.select("request_id", F.struct(*[c for c in keys.columns if c != "request_id"]).alias("asked"))
    cube = filter_cube(
        segmented.withColumn("cell_region", F.col("region")), ("cell_region", "segment_name")
    )
    cells = match_cube(asked.select("asked").distinct().select("asked", "asked.*"), cube).select(
        "asked",
        "top_n",
        F.col("cell_region").alias("region"),
        "segment_name",
        F.col("n").alias("buyers"),
    )
    by_region = Window.partitionBy("asked", "region")
    with_totals = cells.withColumn("total", F.sum("buyers").over(by_region))
    regions = with_totals.select("asked", "region", "total", "top_n").distinct()
    rank = F.row_number().over(Window.partitionBy("asked").orderBy(F.desc("total"), "region"))
    top = regions.withColumn("rank", rank).where(F.col("rank") <= F.col("top_n"))
    pairs = with_totals.join(top.select("asked", "region"), ["asked", "region"], "left_semi")
    lead = pairs.groupBy("asked", "region").agg(
        F.first("total").alias("total_buyers"),
        F.min(F.struct((-F.col("buyers")).alias("nb"), "segment_name", "buyers")).alias("lead"),
    )
    share = round_half_even(F.col("lead.buyers") / F.col("total_buyers") * 100, 1)
    return lead.join(asked, "asked").select(
        "request_id",
        "region",
        F.col("total_buyers").cast("bigint").alias("total_buyers"),
        F.col("lead.segment_name").alias("leading_segment"),
        percent_text(share, 1).alias("leading_share_pct"),
    )
