"""Forecasts past the end of the data, and the month-by-month replay, against plain versions."""

from __future__ import annotations

import datetime as dt
import os

import numpy as np
import pytest
from pyspark.sql import functions as F
from zonecast.operators.features import feature_names
from zonecast.plans import outlook_jobs
from zonecast.settings import PipelineSettings

START = dt.datetime(2020, 1, 1)


def test_replay_fits_only_on_what_came_before(spark, tables_dir, monkeypatch):
    settings = PipelineSettings(zone_lo=130, zone_hi=133)
    tables = []
    keep = lambda df, name: tables.append((name, df)) or cut(df, name)
    cut = outlook_jobs.cut_lineage
    monkeypatch.setattr(outlook_jobs, "cut_lineage", keep)
    row = outlook_jobs.rolling_backtest(spark, tables_dir, months=(7,), settings=settings).first()
    windowed, profiles = (next(df for name, df in tables if name == wanted) for wanted in ("features", "profiles"))
    rows = windowed.join(profiles, ["zone_id", "hour", "day_of_week"]).where("time_window < '2019-08-01'").toPandas()
    x, y, before = rows[feature_names(settings)].to_numpy(float), rows.trip_count.to_numpy(float), (rows.time_window < "2019-07-01").to_numpy()
    scale = np.where(x[before].std(axis=0) == 0, 1, x[before].std(axis=0))
    x = np.column_stack([np.ones(len(x)), (x - x[before].mean(axis=0)) / scale])
    errors = np.abs(y - np.maximum(x @ np.linalg.lstsq(x[before], y[before], rcond=1e-9)[0], 0))[~before]
    assert (row.month, row.train_rows, row.test_rows) == (7, before.sum(), (~before).sum())
    assert row.MAE == pytest.approx(errors.mean(), rel=1e-6) and row.threshold == pytest.approx(np.quantile(errors, 0.85), rel=1e-6)
    assert row.profile_mae == pytest.approx(np.abs(y - rows.zone_hour_mean)[~before].mean())


def test_replay_stores_each_month_as_a_run(spark, tables_dir, tmp_path):
    settings = PipelineSettings(zone_lo=132, zone_hi=132)
    outlook_jobs.rolling_backtest(spark, tables_dir, str(tmp_path), months=(11, 12), settings=settings).collect()
    runs = [outlook_jobs.stages.read_stage(spark, os.path.join(tmp_path, f"run-{m}")) for m in (11, 12)]
    both = runs[0].unionByName(runs[1])
    assert both.columns == ["forecast_id", "run_id", "model", "zone_id", "time_window", "y_true", "y_pred"]
    assert both.agg(F.count_distinct("forecast_id"), F.count(F.lit(1))).first() == (61 * 48, 61 * 48)
