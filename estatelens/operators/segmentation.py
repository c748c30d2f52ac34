"""Segment every client with a saved model in one pass over the master rows.

The published master values use the medians of the current rows, while the
features fed to the saved model use the fill values saved with it. Both are
computed from the same pre-imputation rows, so there is no second pipeline
and no join back on the row key.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from estatelens.operators.features import FeatureState
from estatelens.operators.scoring import Centroids, assign_from_columns

SCORE_COLUMNS = ("row_order", "client_id", "cluster", "segment_id", "segment_name", "distance")


def batch_medians(pre: DataFrame) -> Column:
    """Struct ``(score, age)`` of the medians of the current rows, as one scalar subquery."""
    return pre.select(
        F.struct(
            F.median("satisfaction_score").alias("score"), F.median("age").alias("age")
        )
    ).scalar()


def segment_clients(
    pre: DataFrame,
    scalers: DataFrame,
    vocab: DataFrame,
    centroids: DataFrame,
    keep_features: bool = False,
    medians: Column | None = None,
) -> DataFrame:
    """Master rows (batch medians) plus cluster, segment and distance from the saved model.

    ``medians`` is the struct ``(score, age)`` of batch medians; by default it is
    computed over ``pre``. With ``keep_features`` the compact row that was scored
    stays as ``features``.
    """
    if medians is None:
        medians = batch_medians(pre)
    state = FeatureState.from_tables(scalers, vocab)
    fills = dict(state.fills)

    def fill(feature: str, median: Column) -> Column:
        saved = fills.get(feature)
        return F.lit(float(saved)) if saved is not None else median

    model = Centroids.from_table(centroids)
    model.check_width(state.width)
    overrides = {
        "satisfaction_score": F.coalesce(
            F.col("satisfaction_score"), fill("satisfaction_score", medians["score"])
        ),
        "age": F.coalesce(F.col("age"), fill("age", medians["age"])),
    }
    scored = assign_from_columns(pre, state, model, overrides, "features" if keep_features else None)
    return scored.withColumns(
        {
            "satisfaction_score": F.coalesce(F.col("satisfaction_score"), medians["score"]),
            "age": F.coalesce(F.col("age"), medians["age"]),
        }
    )
