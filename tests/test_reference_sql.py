"""Every job with a reference SQL statement returns exactly what the SQL returns.

Forecast jobs are checked on every scale and on the dirty copy of the tables
(nulls, repeated rows, repeated keys); demand jobs, whose panel has the same
4.6 million cells at every scale, on the smallest scale and the dirty copy.
"""

from __future__ import annotations

import os

import pytest

from tests.oracle import assert_matches
from zonecast.plans import demand_jobs, forecast_jobs
from zonecast.plans.demand_sql import DEMAND_QUERIES
from zonecast.plans.forecast_sql import FORECAST_QUERIES

DEMAND_KEYS = {
    "valid_trips_per_file": ["source_file"],
    "trip_ingest": None,
    "demand_panel": ["zone_id", "time_window"],
    "cross_file_cells": ["zone_id", "time_window"],
    "holiday_calendar": ["day"],
    "zone_lookup": ["LocationID"],
    "calendar_features": ["zone_id", "time_window"],
    "lag_rolling_features": ["zone_id", "time_window"],
    "zone_profiles": ["zone_id", "hour", "day_of_week"],
    "feature_table": ["zone_id", "time_window"],
    "time_cutoffs": [],
    "split_summary": ["split"],
    "panel_summary": [],
    "zero_demand_share": [],
    "describe_demand": [],
    "demand_by_hour": ["hour"],
    "demand_by_day": ["day_of_week"],
    "demand_heatmap": ["day_of_week", "hour"],
    "demand_histogram": ["bin"],
    "nonzero_percentiles": ["p"],
    "monthly_demand": ["month"],
    "top_demand_zones": ["zone_id"],
    "hourly_failure_slice": ["hour"],
    "feature_correlation": ["feature"],
}

FORECAST_KEYS = {
    "prediction_errors": ["run_id", "model", "zone_id", "time_window", "y_true", "y_pred"],
    "model_metrics": ["run_id", "model"],
    "error_summary": ["run_id", "model"],
    "failures_by_hour": ["run_id", "model", "hour"],
    "failures_by_day": ["run_id", "model", "day_of_week"],
    "failures_by_weekend": ["run_id", "model", "is_weekend"],
    "failures_by_month": ["run_id", "model", "month"],
    "monthly_error_trend": ["run_id", "model", "month"],
    "failure_direction": ["run_id", "model"],
    "failures_by_zone": ["run_id", "model", "zone_id"],
    "failures_by_borough": ["run_id", "model", "Borough"],
    "failures_by_demand_level": ["run_id", "model", "bin_order"],
    "failure_heatmap": ["run_id", "model", "day_of_week", "hour"],
    "error_histogram": ["run_id", "model", "bin"],
    "high_failure_hours": ["run_id", "model", "hour"],
    "top_failure_zones": ["run_id", "model", "zone_id"],
    "peak_failure_periods": ["run_id", "model"],
    "worst_predictions": ["run_id", "model", "rank"],
    "common_failures": ["run_id", "zone_id", "time_window"],
    "any_failures": ["run_id", "zone_id", "time_window"],
    "failure_overlap": ["run_id"],
    "model_failure_counts": ["run_id", "model"],
    "top_common_failure_zones": ["run_id", "zone_id"],
    "predictions_wide": ["run_id", "zone_id", "time_window"],
    "failure_report": ["run_id", "model", "zone_id"],
    "failure_patterns": ["run_id", "model", "hour", "is_weekend", "demand_bin", "Borough"],
    "chart_series": ["run_id", "chart", "model", "point"],
    "model_choice": ["run_id", "strategy"],
}

# Rows of one group that repeat the same key: compare them as whole rows.
MULTISET = {"prediction_errors"}


@pytest.mark.parametrize("name", sorted(FORECAST_QUERIES))
@pytest.mark.parametrize("scale", ["sf0.001", "sf0.01", "odd"])
def test_forecast_jobs_match_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    df = getattr(forecast_jobs, name)(spark, tables)
    keys = FORECAST_KEYS[name]
    if scale == "odd" and name in MULTISET:
        keys = None
    assert_matches(df, FORECAST_QUERIES[name], tables, keys)


@pytest.mark.parametrize("name", sorted(DEMAND_QUERIES))
@pytest.mark.parametrize("scale", ["sf0.001", "odd"])
def test_demand_jobs_match_sql(spark, data_root, name, scale):
    tables = os.path.join(data_root, scale)
    df = getattr(demand_jobs, name)(spark, tables)
    keys = DEMAND_KEYS[name]
    assert_matches(df, DEMAND_QUERIES[name], tables, keys)
