"""Exact percentiles against NumPy, for groups of all sizes and however poor the sketch is."""

from __future__ import annotations

import numpy as np
import pytest

from zonecast.operators.quantiles import exact_percentiles

SHARES = {"p0": 0.0, "p50": 0.5, "p85": 0.85, "p99": 0.99, "p100": 1.0}


@pytest.mark.parametrize("accuracy", [10_000, 1000])
def test_percentiles_are_exact_below_and_above_100_000_rows(spark, accuracy):
    draw = np.random.default_rng(7)
    groups = {"one": [3.5], "two": [1.0, 2.0], "ties": [0.0] * 900 + [7.0] * 100, "large": draw.exponential(4, 130_000).round(3), "few": draw.normal(size=77)}
    rows = [(name, float(v)) for name, values in groups.items() for v in values] + [("one", None), ("empty", None)]
    found = exact_percentiles(spark.createDataFrame(rows, "name string, v double").repartition(7), ["name"], "v", SHARES, accuracy).collect()
    assert {r["name"]: r["n"] for r in found} == {name: len(v) for name, v in groups.items()}
    for row in found:
        assert [row[s] for s in SHARES] == pytest.approx(np.quantile(groups[row["name"]], list(SHARES.values())).tolist(), rel=1e-12)
    whole = exact_percentiles(spark.createDataFrame(rows, "name string, v double"), [], "v", {"p85": 0.85}, accuracy).first()
    assert whole.p85 == pytest.approx(np.quantile(np.concatenate(list(groups.values())), 0.85))
