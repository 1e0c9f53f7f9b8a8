"""Model-agnostic sampled Shapley attributions (Kernel SHAP) as a Spark job.

Kernel SHAP (Lundberg and Lee, 2017) fits, per explained row, a weighted
linear model over feature coalitions: for a coalition ``z`` the forecaster
sees the row's values on ``z`` and a background row's values elsewhere, and
the outcome is averaged over the weighted background.  The Shapley kernel
weights coalitions so that the fitted coefficients are the Shapley values,
with the constraint that they add up to ``f(x) - E[f(background)]``.

The coalitions are drawn once, from a seed, and shared by every row: their
number and the background size are parameters, not data, so both travel to
the executors in a broadcast.  The rows to explain are streamed through
``mapInPandas`` one Arrow batch at a time; the forecaster is any NumPy
function from a feature matrix to predictions.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator, Sequence

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

Predict = Callable[[np.ndarray], np.ndarray]


def sample_coalitions(m: int, n_samples: int, seed: int = 42) -> np.ndarray:
    """``n_samples`` boolean coalitions of ``m`` features, drawn in complementary pairs.

    A coalition's size ``s`` is drawn with probability proportional to the
    Shapley kernel's total weight of that size, ``(m - 1) / (s (m - s))``,
    and its members uniformly, so every drawn coalition carries equal weight.
    """
    rng = np.random.default_rng(seed)
    sizes = np.arange(1, m)
    p = 1.0 / (sizes * (m - sizes))
    p = p / p.sum()
    half = max(1, n_samples // 2)
    out = np.zeros((2 * half, m), dtype=bool)
    for i in range(half):
        s = rng.choice(sizes, p=p)
        members = rng.choice(m, size=s, replace=False)
        out[2 * i, members] = True
        out[2 * i + 1] = ~out[2 * i]
    return out


def shapley_values(
    predict: Predict,
    x: np.ndarray,
    background: np.ndarray,
    weights: np.ndarray,
    coalitions: np.ndarray,
) -> tuple[np.ndarray, float]:
    """Attributions ``(n_rows, m)`` of ``x`` and the base value ``E[f(background)]``."""
    w = weights / weights.sum()
    base = float(predict(background) @ w)
    n, m = x.shape
    k = len(background)
    z = coalitions.astype(float)
    last = z[:, -1:]
    design = z[:, :-1] - last
    phi = np.empty((n, m))
    for r in range(n):
        mixed = np.where(coalitions[:, None, :], x[r][None, None, :], background[None, :, :])
        outcome = predict(mixed.reshape(-1, m)).reshape(len(z), k) @ w
        fx = float(predict(x[r : r + 1])[0])
        target = outcome - base - last[:, 0] * (fx - base)
        coef, *_ = np.linalg.lstsq(design, target, rcond=None)
        phi[r, :-1] = coef
        phi[r, -1] = (fx - base) - coef.sum()
    return phi, base


def kernel_shap(
    rows: DataFrame,
    predict: Predict,
    background: np.ndarray,
    weights: np.ndarray,
    features: Sequence[str],
    model_name: str,
    n_samples: int | None = None,
    seed: int = 42,
    keys: Sequence[str] = ("zone_id", "time_window"),
) -> DataFrame:
    """Long table ``model, keys..., feature, feature_value, shap_value, base_value``.

    ``background`` holds one row per background point (e.g. k-means centroids)
    with ``weights``; ``n_samples`` defaults to ``2 m + 2048`` coalitions.
    """
    spark = rows.sparkSession
    features = list(features)
    keys = list(keys)
    m = len(features)
    coalitions = sample_coalitions(m, n_samples or 2 * m + 2048, seed)
    background = np.asarray(background, dtype=float)
    weights = np.asarray(weights, dtype=float)
    base = float(predict(background) @ (weights / weights.sum()))
    bc = spark.sparkContext.broadcast((predict, background, weights, coalitions))
    key_fields = [f for f in rows.schema.fields if f.name in keys]
    out_schema = T.StructType(
        [
            *key_fields,
            T.StructField("feature", T.StringType()),
            T.StructField("feature_value", T.DoubleType()),
            T.StructField("shap_value", T.DoubleType()),
        ]
    )

    def explain(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        f, bg, wt, coal = bc.value
        for pdf in batches:
            if pdf.empty:
                continue
            x = pdf[features].to_numpy(dtype=float)
            phi, _ = shapley_values(f, x, bg, wt, coal)
            out = {k: np.repeat(pdf[k].to_numpy(), m) for k in keys}
            out["feature"] = np.tile(np.array(features, dtype=object), len(pdf))
            out["feature_value"] = x.reshape(-1)
            out["shap_value"] = phi.reshape(-1)
            yield pd.DataFrame(out)

    # Each row costs thousands of forecaster calls: spread the rows over
    # every core rather than leaving them in the few files they came from.
    data = rows.select(*keys, *[F.col(f).cast("double").alias(f) for f in features]).repartition(
        max(1, spark.sparkContext.defaultParallelism), *keys
    )
    long = data.mapInPandas(explain, out_schema)
    return long.select(F.lit(model_name).alias("model"), *keys, "feature", "feature_value", "shap_value", F.lit(base).alias("base_value"))


class LinearFunction:
    """``x @ coefficients + intercept`` as a picklable NumPy forecaster."""

    def __init__(self, coefficients: Sequence[float], intercept: float):
        self.coefficients = np.asarray(coefficients, dtype=float)
        self.intercept = float(intercept)

    def __call__(self, x: np.ndarray) -> np.ndarray:
        return x @ self.coefficients + self.intercept
