"""Nearest-centroid scoring with a saved k-means model.

Each category value is joined with its code and with its coordinates in all
centroids, so a row's distance to a centroid is a few terms of plain arithmetic
however many values a category has. The nearest centroid is the minimum of
``(distance, cluster)`` structs, which also breaks ties towards the lowest cluster.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.functions.text import sql_name, sql_string
from estatelens.operators.features import (
    LABEL_COLUMNS,
    NUMERIC_FEATURES,
    ONEHOT_COLUMNS,
    FeatureState,
    code_column,
    compact_sql,
    scaled_sql,
    sql_number,
    with_codes,
)

# Business names of the four segments, by segment id.
SEGMENT_NAMES = {
    0: "Global Investors",
    1: "First-Time Buyers",
    2: "Corporate Buyers",
    3: "Luxury Investors",
}


class CentroidWidthError(ValueError):
    """A centroid's length differs from the feature width."""


@dataclass(frozen=True)
class Centroids:
    """A saved model: its table, and the same centroids in order of their cluster."""

    table: DataFrame
    clusters: tuple[int, ...]
    segment_ids: tuple[int, ...]
    vectors: tuple[tuple[float, ...], ...]

    @staticmethod
    def from_table(df: DataFrame) -> "Centroids":
        rows = sorted(df.select("cluster", "segment_id", "centroid").collect(), key=lambda r: r["cluster"])
        return Centroids(
            df,
            tuple(r["cluster"] for r in rows),
            tuple(r["segment_id"] for r in rows),
            tuple(tuple(float(x) for x in r["centroid"]) for r in rows),
        )

    def check_width(self, width: int) -> None:
        for c, v in zip(self.clusters, self.vectors):
            if len(v) != width:
                raise CentroidWidthError(f"centroid {c} has {len(v)} values, features have {width}")


def codes_with_coordinates(state: FeatureState, model: Centroids) -> DataFrame:
    """The state's codes, and each value's coordinate in every centroid by one-hot column (``at``)."""
    starts = [len(NUMERIC_FEATURES) + sum(state.slots[:i]) for i in range(len(ONEHOT_COLUMNS))]
    vectors = model.table.select(F.array_sort(F.collect_list(F.struct("cluster", "centroid")))).scalar()
    at = ", ".join(f"transform(__model, m -> get(m.centroid, codes[{i}] + {start}))" for i, start in enumerate(starts))
    return state.codes.withColumn("__model", vectors).select("value", "codes", F.expr(f"array({at}) AS at"))


def squared_distance_sql(state: FeatureState, centroid: tuple[float, ...], place: int, inputs: dict[str, str] | None = None) -> str:
    """Squared distance of a row with codes and coordinates to the ``place``-th centroid.

    A one-hot block adds ``sum(c^2) + 1 - 2 c`` with the coordinate ``c`` of the row's
    value, or only the sum if the state lacks the value. The result equals the
    slot-by-slot sum up to floating-point rounding.
    """
    terms = [f"pow({z} - {sql_number(c)}, 2)" for z, c in zip(scaled_sql(state, inputs), centroid)]
    start = len(NUMERIC_FEATURES)
    for at, (name, slots) in enumerate(zip(ONEHOT_COLUMNS, state.slots, strict=True)):
        base = sum(c * c for c in centroid[start : start + slots])
        terms.append(f"({sql_number(base)} + coalesce(1D - 2D * {sql_name('__found_' + name)}.at[{at}][{place}], 0D))")
        start += slots
    for name, c in zip(LABEL_COLUMNS, centroid[start:], strict=True):
        terms.append(f"pow(coalesce({sql_name(code_column(name))}, -1) - {sql_number(c)}, 2)")
    return "(" + " + ".join(terms) + ")"


def assign_from_columns(
    df: DataFrame, state: FeatureState, model: Centroids, overrides: dict[str, Column] | None = None, features: str | None = None
) -> DataFrame:
    """Append ``cluster``, ``segment_id``, ``segment_name`` and ``distance`` from the master columns.

    ``overrides`` replaces the values of numeric features. ``features`` names a column
    for the compact row that was scored.
    """
    inputs = {name: f"__input_{name}" for name in (overrides or {})}
    staged = df.withColumns({inputs[k]: v for k, v in overrides.items()}) if overrides else df
    coded = with_codes(staged, state, codes_with_coordinates(state, model))
    candidates = ", ".join(
        f"named_struct('d2', {squared_distance_sql(state, v, place, inputs)}, 'cluster', {int(c)})"
        for place, (c, v) in enumerate(zip(model.clusters, model.vectors))
    )
    segments = ", ".join(f"{int(c)}, {int(s)}" for c, s in zip(model.clusters, model.segment_ids))
    names = ", ".join(f"{int(k)}, {sql_string(v)}" for k, v in SEGMENT_NAMES.items())
    near = coded.withColumn("_near", F.expr(f"array_min(array({candidates}))"))
    segment = f"CAST(try_element_at(map({segments}), _near.cluster) AS INT)"
    return near.select(
        *[F.col(sql_name(c)) for c in df.columns],
        F.expr("CAST(_near.cluster AS INT)").alias("cluster"),
        F.expr(segment).alias("segment_id"),
        F.expr(f"try_element_at(map({names}), {segment})").alias("segment_name"),
        F.expr("sqrt(greatest(_near.d2, 0.0D))").alias("distance"),
        *([F.expr(compact_sql(state, inputs)).alias(features)] if features else []),
    )
