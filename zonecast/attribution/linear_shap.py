"""Exact additive attributions of a linear forecaster.

With coefficients ``b``, intercept ``a`` and background mean ``m`` (the mean
scaled feature over the explained rows), the contribution of feature ``j`` is
``b_j * (x_j - m_j)`` and the base value is ``a + b . m``; base plus
contributions is the model output.  The coefficients are model parameters
and ``m`` is one aggregate row, both bounded by the feature count, so they
enter the plan as literals and every row is explained by one projection.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.models.design import Scaler


def linear_shap(
    rows: DataFrame,
    coefficients: Sequence[float],
    intercept: float,
    scaler: Scaler,
    model_name: str = "linear_regression",
    keys: Sequence[str] = ("zone_id", "time_window"),
) -> DataFrame:
    """Long table ``model, keys..., feature, feature_value, shap_value, base_value``."""
    features = list(scaler.features)
    keys = list(keys)
    scaled = rows.select(*keys, *[F.col(f).cast("double").alias(f"_raw_{f}") for f in features], *scaler.scaled_columns())
    means_row = scaled.agg(*[F.avg(f).alias(f) for f in features]).first()
    means = [float(means_row[f]) for f in features]
    base = float(intercept) + sum(b * m for b, m in zip(coefficients, means))
    items = [
        F.struct(
            F.lit(f).alias("feature"),
            F.col(f"_raw_{f}").alias("feature_value"),
            (F.lit(float(b)) * (F.col(f) - F.lit(m))).alias("shap_value"),
        )
        for f, b, m in zip(features, coefficients, means)
    ]
    long = scaled.select(*keys, F.explode(F.array(*items)).alias("a"))
    return long.select(
        F.lit(model_name).alias("model"),
        *keys,
        "a.feature",
        "a.feature_value",
        "a.shap_value",
        F.lit(base).alias("base_value"),
    )
