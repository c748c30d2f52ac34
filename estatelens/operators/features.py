"""Feature state and the clustering feature vector.

The state is one (mean, scale) pair per numeric feature and one code per category
value. Fitting it is a single aggregate plus a ``distinct`` over the category values,
both combined map-side. To apply it, category values are joined with the table of
codes, which may have any number of values: Spark broadcasts a small one and shuffles
a large one. Only the scaling and the number of codes per column reach the driver.

Models read rows in a compact form: the ten scaled numbers and one code for each
category. The full vector, with a slot for every category value, is made on request.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from estatelens.functions.text import sql_name

# Numeric features, in vector order.
NUMERIC_FEATURES = (
    "age",
    "satisfaction_score",
    "num_properties",
    "total_investment",
    "avg_sale_price",
    "avg_floor_area",
    "max_sale_price",
    "price_per_sqft",
    "is_investor",
    "loan_applied_flag",
)
# Category columns encoded as one slot per value (null has its own slot), in vector order.
ONEHOT_COLUMNS = ("client_type", "region", "referral_channel", "country")
# Category columns encoded as a single integer code, in vector order.
LABEL_COLUMNS = ("acquisition_purpose", "gender")
# Text a missing label value is looked up as.
MISSING_LABEL = "nan"
ENCODED_COLUMNS = ONEHOT_COLUMNS + LABEL_COLUMNS

STATE_COLUMNS = ("column_name", "kind", "code", "value", "mean", "scale")


def fit_feature_state(master: DataFrame) -> DataFrame:
    """Fit scaling statistics and category vocabularies on ``master``.

    Rows ``(column_name, kind, code, value, mean, scale)``: kind ``scale`` per
    numeric feature (population deviation, 1 when it is 0), ``onehot`` per
    distinct value including null (code-point order, null last) and ``label``
    per distinct value with null read as ``'nan'``.
    """
    stats = master.agg(
        *[F.avg(c).alias(f"m{i}") for i, c in enumerate(NUMERIC_FEATURES)],
        *[F.stddev_pop(c).alias(f"s{i}") for i, c in enumerate(NUMERIC_FEATURES)],
    )
    scale_rows = stats.select(
        F.explode(
            F.array(
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit(i).alias("code"),
                        F.col(f"m{i}").alias("mean"),
                        F.when(F.col(f"s{i}") == 0, F.lit(1.0))
                        .otherwise(F.col(f"s{i}"))
                        .alias("scale"),
                    )
                    for i, c in enumerate(NUMERIC_FEATURES)
                ]
            )
        ).alias("r")
    ).select(
        "r.column_name",
        F.lit("scale").alias("kind"),
        "r.code",
        F.lit(None).cast("string").alias("value"),
        "r.mean",
        "r.scale",
    )

    values = master.select(
        F.explode(
            F.array(
                *[
                    F.struct(F.lit(c).alias("column_name"), F.lit("onehot").alias("kind"), F.col(c).alias("value"))
                    for c in ONEHOT_COLUMNS
                ],
                *[
                    F.struct(
                        F.lit(c).alias("column_name"),
                        F.lit("label").alias("kind"),
                        F.coalesce(F.col(c), F.lit(MISSING_LABEL)).alias("value"),
                    )
                    for c in LABEL_COLUMNS
                ],
            )
        ).alias("r")
    ).select("r.*").distinct()
    order = Window.partitionBy("column_name").orderBy(F.col("value").asc_nulls_last())
    vocab_rows = values.select(
        "column_name",
        "kind",
        (F.row_number().over(order) - 1).cast("int").alias("code"),
        "value",
        F.lit(None).cast("double").alias("mean"),
        F.lit(None).cast("double").alias("scale"),
    )
    return scale_rows.select(*STATE_COLUMNS).unionByName(vocab_rows.select(*STATE_COLUMNS))


@dataclass(frozen=True)
class FeatureState:
    """A fitted or saved state: the scaling, the slots of each one-hot column, and the table of codes.

    ``codes`` has a row per category value and its code in each of
    ``ENCODED_COLUMNS``, null where the column lacks it.
    """

    means: tuple[float, ...]
    scales: tuple[float, ...]
    slots: tuple[int, ...]
    codes: DataFrame
    fills: tuple[tuple[str, float | None], ...] = ()

    @property
    def width(self) -> int:
        return len(NUMERIC_FEATURES) + sum(self.slots) + len(LABEL_COLUMNS)

    @property
    def layout(self) -> tuple[int, ...]:
        """The slots that each number of a compact row stands for; 0 for a plain number."""
        return (0,) * len(NUMERIC_FEATURES) + self.slots + (0,) * len(LABEL_COLUMNS)

    @staticmethod
    def from_tables(scalers: DataFrame, vocab: DataFrame) -> "FeatureState":
        """Read the saved tables ``(feature, position, mean, scale, fill_value)`` and
        ``(column_name, value, code)``. A scale of 0 counts as 1."""
        means = [0.0] * len(NUMERIC_FEATURES)
        scales = [1.0] * len(NUMERIC_FEATURES)
        fill_col = F.col("fill_value") if "fill_value" in scalers.columns else F.lit(None).cast("double").alias("fill_value")
        fills = []
        rows = scalers.select("feature", "position", "mean", "scale", fill_col).limit(len(NUMERIC_FEATURES) + 1).collect()
        if len(rows) > len(NUMERIC_FEATURES):
            raise ValueError(f"a scaling table has one row per numeric feature ({len(NUMERIC_FEATURES)})")
        for r in rows:
            means[r["position"]] = r["mean"] or 0.0
            scales[r["position"]] = r["scale"] or 1.0
            fills.append((r["feature"], r["fill_value"]))

        def code_in(name: str) -> Column:
            return F.when(F.col("column_name") == name, F.col("code"))

        slots = vocab.agg(*[F.coalesce(F.max(code_in(c)) + 1, F.lit(0)) for c in ONEHOT_COLUMNS]).first()
        codes = vocab.groupBy("value").agg(F.array(*[F.max(code_in(c)) for c in ENCODED_COLUMNS]).alias("codes"))
        return FeatureState(tuple(means), tuple(scales), tuple(slots), codes, tuple(fills))

    @staticmethod
    def from_state_table(state: DataFrame) -> "FeatureState":
        """Read a table produced by :func:`fit_feature_state`."""
        return FeatureState.from_tables(*saved_tables(state))


def saved_tables(state: DataFrame, fills: dict[str, float | None] | None = None) -> tuple[DataFrame, DataFrame]:
    """A fitted state in the layout that scoring reads back: the scaling and the vocabulary.

    ``fills`` gives the values that stand in for missing ones, by feature.
    """
    filled = [F.when(F.col("column_name") == k, F.lit(v)) for k, v in (fills or {}).items()]
    scalers = state.where("kind = 'scale'").select(
        F.col("column_name").alias("feature"),
        F.col("code").alias("position"),
        "mean",
        "scale",
        F.coalesce(*filled, F.lit(None)).cast("double").alias("fill_value"),
    )
    return scalers, state.where("kind != 'scale'").select("column_name", "value", "code")


def sql_number(x: float) -> str:
    """A Spark SQL double literal holding ``x`` exactly."""
    x = float(x)
    if not math.isfinite(x):
        raise ValueError(f"feature state holds a non-finite number: {x}")
    return f"({x!r}D)"


def code_column(name: str) -> str:
    return f"__code_{name}"


def with_codes(df: DataFrame, state: FeatureState, codes: DataFrame | None = None) -> DataFrame:
    """Append each category's code as ``code_column``: null for a value that the state lacks.

    ``codes`` may be the state's table with more columns, which are appended as a
    struct ``__found_<column>``. All joins read the same table, so a small one is
    broadcast once.
    """
    found = state.codes if codes is None else codes
    row = F.struct(*[c for c in found.columns if c != "value"])
    for at, name in enumerate(ENCODED_COLUMNS):
        key = F.coalesce(name, F.lit(MISSING_LABEL)) if name in LABEL_COLUMNS else F.col(name)
        # A table of its own for each join, or the joins would confuse their columns.
        own = found.select(F.col("value").alias("__value"), row.alias(f"__found_{name}"))
        df = df.join(own, key.eqNullSafe(F.col("__value")), "left").drop("__value")
    return df.withColumns({code_column(name): F.col(f"__found_{name}")["codes"][at] for at, name in enumerate(ENCODED_COLUMNS)})


def scaled_sql(state: FeatureState, inputs: dict[str, str] | None = None) -> list[str]:
    """The scaled numeric features as SQL, in vector order.

    ``inputs`` maps a feature to the column that holds its value when that is not the
    feature's own column (for example an age imputed with a saved value).
    """
    inputs = inputs or {}
    return [
        f"((CAST({sql_name(inputs.get(name, name))} AS DOUBLE) - {sql_number(mean)}) / {sql_number(scale)})"
        for name, mean, scale in zip(NUMERIC_FEATURES, state.means, state.scales)
    ]


def _code_sql(name: str) -> str:
    return f"CAST(coalesce({sql_name(code_column(name))}, -1) AS DOUBLE)"


def compact_sql(state: FeatureState, inputs: dict[str, str] | None = None) -> str:
    """The compact row of a client that has its codes: scaled numbers, then codes (-1 if unknown)."""
    return f"array({', '.join([*scaled_sql(state, inputs), *map(_code_sql, ENCODED_COLUMNS)])})"


def vector_sql(state: FeatureState, inputs: dict[str, str] | None = None) -> str:
    """The full feature vector of a client that has its codes, with one slot per one-hot value."""
    parts = [f"array({', '.join(scaled_sql(state, inputs))})"]
    for name, slots in zip(ONEHOT_COLUMNS, state.slots, strict=True):
        code = sql_name(code_column(name))
        hit = f"concat(array_repeat(0D, {code}), array(1D), array_repeat(0D, {slots} - 1 - {code}))"
        parts.append(f"if({code} IS NULL, array_repeat(0D, {slots}), {hit})")
    parts.append(f"array({', '.join(map(_code_sql, LABEL_COLUMNS))})")
    return f"concat({', '.join(parts)})"


def with_features(master: DataFrame, state: FeatureState, name: str = "features", compact: bool = False) -> DataFrame:
    """Append the feature vector as ``array<double>``, or the compact row."""
    sql = compact_sql(state) if compact else vector_sql(state)
    return with_codes(master, state).select(*[F.col(sql_name(c)) for c in master.columns], F.expr(sql).alias(name))


def drift(master: DataFrame, scalers: DataFrame) -> DataFrame:
    """Compare the saved scaling with the master rows' own mean and deviation, feature by feature.

    ``shift`` is the move of the mean in saved deviations. A saved feature that
    the master table does not scale, and an empty master table, give nulls.
    """
    figures = master.agg(
        *[F.struct(F.avg(c).alias("current_mean"), F.stddev_pop(c).alias("current_scale")).alias(c) for c in NUMERIC_FEATURES]
    )
    current = figures.select(F.explode(F.create_map(*[x for c in NUMERIC_FEATURES for x in (F.lit(c), F.col(c))])).alias("feature", "now"))
    unit = F.when(F.col("scale") == 0, 1.0).otherwise(F.col("scale"))
    return scalers.select("feature", "mean", "scale").join(current, "feature", "left").select(
        "feature",
        F.col("mean").alias("saved_mean"),
        F.col("scale").alias("saved_scale"),
        "now.current_mean",
        "now.current_scale",
        ((F.col("now.current_mean") - F.col("mean")) / unit).alias("shift"),
    )
