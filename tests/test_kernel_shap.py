"""Kernel SHAP against exact Shapley values computed by brute force."""

from __future__ import annotations

import itertools
import math

import numpy as np

from zonecast.attribution.kernel_shap import LinearFunction, kernel_shap, sample_coalitions, shapley_values


def _exact(predict, x, background, weights):
    """Interventional Shapley values by enumerating every coalition."""
    w = weights / weights.sum()
    m = len(x)

    def value(members):
        mixed = background.copy()
        mixed[:, list(members)] = x[list(members)]
        return float(predict(mixed) @ w)

    phi = np.zeros(m)
    for i in range(m):
        others = [j for j in range(m) if j != i]
        for s in range(m):
            for members in itertools.combinations(others, s):
                k = math.factorial(s) * math.factorial(m - s - 1) / math.factorial(m)
                phi[i] += k * (value(members + (i,)) - value(members))
    return phi


def _interacting(x):
    return x[:, 0] * x[:, 1] + np.maximum(x[:, 2], 0.0) - 2.0 * x[:, 3] + x[:, 1] * x[:, 3] ** 2


def test_coalitions_come_in_complementary_pairs():
    c = sample_coalitions(6, 40, seed=3)
    assert c.shape == (40, 6)
    assert np.all(c[0::2] == ~c[1::2])
    assert np.all(c.sum(axis=1) > 0) and np.all(c.sum(axis=1) < 6)


def test_linear_forecaster_gets_exact_attributions():
    rng = np.random.default_rng(0)
    coef = np.array([1.5, -2.0, 0.0, 0.7, 3.0])
    f = LinearFunction(coef, 4.0)
    background = rng.normal(size=(7, 5))
    weights = rng.uniform(0.1, 1.0, size=7)
    x = rng.normal(size=(3, 5))
    phi, base = shapley_values(f, x, background, weights, sample_coalitions(5, 64, seed=1))
    mean_bg = weights @ background / weights.sum()
    np.testing.assert_allclose(phi, coef * (x - mean_bg), atol=1e-9)
    np.testing.assert_allclose(phi.sum(axis=1) + base, f(x), atol=1e-9)


def test_interacting_forecaster_close_to_brute_force():
    rng = np.random.default_rng(5)
    background = rng.normal(size=(6, 4))
    weights = np.array([1.0, 2.0, 1.0, 0.5, 1.0, 3.0])
    x = np.array([[1.0, -0.5, 2.0, 1.5], [0.0, 0.0, 0.0, 0.0]])
    phi, base = shapley_values(_interacting, x, background, weights, sample_coalitions(4, 40_000, seed=2))
    for r in range(len(x)):
        exact = _exact(_interacting, x[r], background, weights)
        np.testing.assert_allclose(phi[r], exact, atol=0.05 * max(1.0, np.abs(exact).max()))
        assert abs(phi[r].sum() + base - _interacting(x[r : r + 1])[0]) < 1e-9


def test_spark_job_matches_local_values(spark):
    rng = np.random.default_rng(9)
    coef = np.array([0.5, -1.0, 2.0])
    f = LinearFunction(coef, 1.0)
    background = rng.normal(size=(4, 3))
    weights = np.ones(4)
    rows = [(i, float(i), -float(i) / 2, float(i % 3)) for i in range(20)]
    # A row with an extreme value, and a repeated key.
    rows.append((20, 1e6, 0.0, -1e6))
    rows.append((3, 3.0, -1.5, 0.0))
    df = spark.createDataFrame(rows, "zone_id INT, a DOUBLE, b DOUBLE, c DOUBLE")
    out = kernel_shap(df, f, background, weights, ["a", "b", "c"], "m", n_samples=32, keys=("zone_id",)).collect()
    assert len(out) == 3 * len(rows)
    mean_bg = background.mean(axis=0)
    for r in out:
        j = ["a", "b", "c"].index(r["feature"])
        assert abs(r["shap_value"] - coef[j] * (r["feature_value"] - mean_bg[j])) <= 1e-6 * max(1.0, abs(r["feature_value"]))
        assert abs(r["base_value"] - f(background).mean()) < 1e-9
