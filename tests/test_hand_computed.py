"""Small hand-computed cases of operators and stores."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest

from zonecast.attribution.reports import shap_failure_comparison
from zonecast.operators.explore import describe_demand, equal_width_histogram, nonzero_percentiles
from zonecast.operators.splits import filter_zones
from zonecast.session import fresh_folder
from zonecast.sources import stages

NOON = dt.datetime(2019, 12, 1, 12)


def test_histogram_puts_edge_values_into_the_bin_they_open(spark):
    values = spark.createDataFrame([(v,) for v in range(35)], "v int")
    bins = equal_width_histogram(values, "v", 100).collect()
    assert sum(r.n for r in bins) == 35
    for r in bins:
        inside = [v for v in range(35) if r.lower <= v < r.upper or r.bin == 99 and v == 34]
        assert r.n == len(inside), r


def test_demand_percentiles_interpolate_between_counts(spark):
    panel = spark.createDataFrame([(v,) for v in (0, 0, 0, 1, 2, 5, 10)], "trip_count long")
    r = describe_demand(panel).first()
    assert (r.n, r.min, r.p25, r.p50, r.p75, r.max) == (7, 0, 0.0, 1.0, 3.5, 10)
    assert {x.p: x.value for x in nonzero_percentiles(panel, (50,)).collect()} == {50: 3.5}
    assert "CartesianProduct" not in (plan := describe_demand(panel)._jdf.queryExecution().toString()) and "NestedLoop" not in plan


def test_importance_ratio_is_null_without_normal_rows(spark):
    rows = [("m", "f", 2.0, 1), ("m", "f", 4.0, 1), ("m", "g", 1.0, 0), ("m", "g", 3.0, 1)]
    flagged = spark.createDataFrame(rows, "model string, feature string, shap_value double, is_failure int")
    ratios = {r.feature: r.importance_ratio for r in shap_failure_comparison(flagged).collect()}
    assert ratios == {"f": None, "g": 3.0}


def test_filter_zones_keeps_the_order_of_columns(spark):
    rows = spark.createDataFrame([(NOON, 1, 5), (NOON, 2, 6)], "time_window timestamp_ntz, zone_id int, x int")
    kept = filter_zones(rows, rows.where("x = 6").select("zone_id"))
    assert kept.columns == rows.columns and kept.count() == 1


def test_a_stopped_marker_swap_leaves_the_old_version(spark, monkeypatch):
    folder = fresh_folder(spark, "stage")
    stages.write_stage(spark.range(3), folder)
    swap = stages._write_text_atomic
    monkeypatch.setattr(stages, "_write_text_atomic", lambda *a: (_ for _ in ()).throw(OSError("stopped")))
    with pytest.raises(OSError):
        stages.write_stage(spark.range(5), folder)
    assert stages.read_stage(spark, folder).count() == 3
    monkeypatch.setattr(stages, "_write_text_atomic", swap)
    stages.write_stage(spark.range(5), folder)
    assert stages.read_stage(spark, folder).count() == 5
