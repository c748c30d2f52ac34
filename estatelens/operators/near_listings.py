"""Find lines that describe the same unit with slightly different prices or areas.

Two lines match if price and area each differ by little; chains of matches form a
group. Pairing the lines of a building would grow with the square of its lines, so
they are sorted into cells of a grid over price and area first. Cells are small
enough for all lines of one to match each other, and matches lie at most two cells
apart. That leaves one question for two cells near each other: does any line of the
one match any line of the other? Their extremes answer it, or else one pass over
their lines in order of price.
"""

from __future__ import annotations

import math
from decimal import Decimal

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.parse import decimal_text, money_text
from estatelens.functions.text import clean_label
from estatelens.operators.components import connected_components

NUMBER = "decimal(28,8)"
SCALED = "decimal(36,14)"  # a number times a share of at most six decimals, without rounding
UNIT = ("tower", "unit_category")
CELL = (*UNIT, "price_cell", "area_cell")


def priced_units(raw: DataFrame) -> DataFrame:
    """Lines that name a building, a category, a price and an area above 0, as ``line_id`` and those four."""
    texts = raw.select(
        "line_id",
        *[clean_label(x).alias(x) for x in UNIT],
        money_text("sale_price").alias("price_text"),
        money_text("floor_area_sqft").alias("area_text"),
    )
    lines = texts.select("line_id", *UNIT, decimal_text("price_text", NUMBER).alias("price"), decimal_text("area_text", NUMBER).alias("area"))
    return lines.where("tower <> '' and unit_category <> '' and price > 0 and area > 0")


def near_duplicate_lines(raw: DataFrame, tolerance: Decimal = Decimal("0.01")) -> DataFrame:
    """Lines that share a unit with another line: ``line_id, group_id, group_size``.

    Prices and areas match if they differ by at most ``tolerance`` (above 0, below 1, up
    to six decimals) of the larger one. ``group_id`` is the lowest line of the group.
    ``line_id`` must be unique. Numbers count up to 20 digits and 8 decimals.
    """
    share = F.lit(1 - tolerance).cast("decimal(7,6)")
    # Just over half of the largest distance of a match, on a logarithmic scale.
    width = -0.51 * math.log(1 - tolerance)

    def cell(name: str) -> Column:
        return F.floor(F.ln(F.col(name).cast("double")) / width)

    def near(low: str, high: str) -> Column:
        return F.col(low).cast(SCALED) >= F.col(high) * share

    lines = priced_units(raw).withColumns({"price_cell": cell("price"), "area_cell": cell("area")})
    # Of the lines at one price, only the smallest and the largest area can decide a match with another cell.
    prices = lines.groupBy(*CELL, "price").agg(
        F.min("line_id").alias("node"), F.count("*").alias("lines"), F.min("area").alias("area_min"), F.max("area").alias("area_max")
    )
    cells = prices.groupBy(*CELL).agg(
        F.min("node").alias("node"),
        F.sum("lines").alias("lines"),
        F.min("price").alias("price_min"),
        F.max("price").alias("price_max"),
        F.min("area_min").alias("area_min"),
        F.max("area_max").alias("area_max"),
    )

    # Every cell meets those up to two steps away, each pair once: `b` has the higher price, or the same and a larger area.
    steps = [(x, y) for x in range(3) for y in range(-2, 3) if x > 0 or y > 0]
    offsets = F.explode(F.array(*[F.struct(F.lit(x).alias("x"), F.lit(y).alias("y")) for x, y in steps]))
    ahead = cells.select("*", offsets.alias("step")).select(
        *UNIT,
        (F.col("price_cell") + F.col("step.x")).alias("price_cell"),
        (F.col("area_cell") + F.col("step.y")).alias("area_cell"),
        F.col("step").alias("step"),
        *[F.col(x).alias(f"a_{x}") for x in ("node", "price_min", "price_max", "area_min", "area_max")],
    )
    prices_near = (F.col("step.x") == 0) | near("a_price_max", "price_min")
    areas_near = (
        F.when(F.col("step.y") > 0, near("a_area_max", "area_min")).when(F.col("step.y") < 0, near("area_max", "a_area_min")).otherwise(True)
    )
    pairs = ahead.join(cells, list(CELL)).where(prices_near & areas_near)
    # With one step along a single side of the grid, the extremes are lines that match.
    straight = (F.col("step.x") == 0) | (F.col("step.y") == 0)
    certain = pairs.where(straight).select(F.col("a_node").alias("a"), F.col("node").alias("b"))

    slanted = pairs.where(~straight).select(*CELL, "step", F.col("a_node").alias("a"), F.col("node").alias("b"))
    back = slanted.select(
        *UNIT, (F.col("price_cell") - F.col("step.x")).alias("price_cell"), (F.col("area_cell") - F.col("step.y")).alias("area_cell"), "step", "a", "b"
    )
    lower = back.join(prices, list(CELL)).select(
        "a", "b", "step", F.col("price").cast(SCALED).alias("reach"), F.col("area_min").alias("least"), F.col("area_max").alias("most"), F.lit(False).alias("upper"), "area_min", "area_max"
    )
    upper = slanted.join(prices, list(CELL)).select(
        "a", "b", "step", (F.col("price") * share).cast(SCALED).alias("reach"), F.lit(None).cast(NUMBER).alias("least"), F.lit(None).cast(NUMBER).alias("most"), F.lit(True).alias("upper"), "area_min", "area_max"
    )
    # What comes before a line of `b` in this order, or level with it, are the lines of `a` whose price matches.
    so_far = Window.partitionBy("a", "b").orderBy(F.desc("reach")).rangeBetween(Window.unboundedPreceding, Window.currentRow)
    passed = lower.unionByName(upper).withColumns({"least": F.min("least").over(so_far), "most": F.max("most").over(so_far)})
    matched = F.when(F.col("step.y") > 0, near("most", "area_min")).otherwise(near("area_max", "least"))
    found = passed.where(F.col("upper") & matched).select("a", "b").distinct()

    groups = connected_components(raw.sparkSession, certain.unionByName(found))
    labelled = cells.join(groups, "node", "left").select(*CELL, "lines", F.coalesce("component", "node").alias("group_id"))
    sizes = labelled.groupBy("group_id").agg(F.sum("lines").alias("group_size")).where("group_size > 1")
    return lines.join(labelled.join(sizes, "group_id"), list(CELL)).select("line_id", "group_id", "group_size")
