"""Jobs that forecast past the end of the data, and that replay how forecasts would have done month by month."""

from __future__ import annotations

import datetime as dt
import os
from dataclasses import replace
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.calendar import day_of_week, hour, ntz
from zonecast.models import forecasters as fc
from zonecast.models.recursive import forecast_steps
from zonecast.operators import features, panel as grid
from zonecast.operators.errors import failure_thresholds
from zonecast.operators.metrics import model_metrics
from zonecast.plans.demand_jobs import build_panel
from zonecast.plans.tables import TableFolder
from zonecast.session import cut_lineage, fresh_folder
from zonecast.settings import PipelineSettings
from zonecast.sources import stages

DEFAULT = PipelineSettings()


def next_day_forecast(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Forecast the day after the data ends for every zone, half hour by half hour, by least squares over all feature rows."""
    holidays = TableFolder(tables_dir).holidays(spark)
    panel = cut_lineage(build_panel(spark, tables_dir, settings), "panel")
    table = cut_lineage(features.feature_table(panel, holidays, settings), "features")
    model = fc.fit_linear(table, features.feature_names(settings))
    day = replace(settings, start=settings.end, end=settings.end + dt.timedelta(days=1))
    # Holidays count whatever their year, so the calendar takes in the days around.
    around = replace(settings, start=day.start - dt.timedelta(days=1), end=day.end + dt.timedelta(days=1))
    ahead = features.calendar_features(grid.bucket_grid(spark, day), holidays, around)
    profiles = features.zone_profiles(panel, features.time_cutoff(panel, settings.profile_share).scalar(), settings)
    return forecast_steps(features.attach_zone_profiles(ahead, profiles), panel, model, settings)


def rolling_backtest(spark: SparkSession, tables_dir: str, store: str | None = None, months: tuple[int, ...] = (7, 8, 9, 10, 11, 12), settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Refit the linear forecaster at the start of each month on all rows before it, and score that month.

    Each round takes its zone profiles from the demand before its month too.
    Its forecasts are stored as a run of their own, named by the month, in the
    columns of the table of forecasts.
    """
    store = store or fresh_folder(spark, "backtest")
    panel = cut_lineage(build_panel(spark, tables_dir, settings), "panel")
    windowed = features.calendar_features(features.lag_rolling_features(panel, settings), TableFolder(tables_dir).holidays(spark), settings)
    windowed = cut_lineage(features.drop_warmup(windowed, settings), "features")
    names = features.feature_names(settings)
    rounds = []
    for month in months:
        start = dt.datetime(settings.start.year, month, 1)
        end = dt.datetime(settings.start.year + month // 12, month % 12 + 1, 1)
        profiles = cut_lineage(features.zone_profiles(panel, ntz(start), settings), "profiles")
        rows = features.attach_zone_profiles(windowed.where(F.col("time_window") < ntz(end)), profiles)
        train, test = rows.where(F.col("time_window") < ntz(start)), rows.where(F.col("time_window") >= ntz(start))
        model = fc.fit_linear(train, names)
        scored = fc.scored("linear_regression", model.raw_predictions(test))
        forecast_id = (F.lit(month).cast("long") * 1000 + F.col("zone_id")) * 10_000 + F.dayofmonth("time_window") * 100 + F.hour("time_window") * 2 + F.minute("time_window") / 30
        run = scored.select(
            forecast_id.cast("long").alias("forecast_id"),
            F.lit(month).cast("long").alias("run_id"), "model", "zone_id", "time_window", "y_true", "y_pred",
        )
        folder = os.path.join(store, f"run-{month}")
        stages.write_stage(run, folder)
        run = stages.read_stage(spark, folder)
        with_profile = run.withColumns({"hour": hour("time_window"), "day_of_week": day_of_week("time_window")}).join(F.broadcast(profiles.select("zone_id", "hour", "day_of_week", "zone_hour_mean")), ["zone_id", "hour", "day_of_week"], "left")
        by_profile = with_profile.agg(F.count(F.lit(1)).alias("test_rows"), F.avg(F.abs(F.col("y_true") - F.coalesce("zone_hour_mean", F.lit(0.0)))).alias("profile_mae"))
        threshold = failure_thresholds(run.withColumn("abs_error", F.abs(F.col("y_true") - F.col("y_pred"))), ["run_id"])
        rounds.append(
            model_metrics(run, ["run_id"]).join(threshold, "run_id").crossJoin(by_profile).select(
                F.col("run_id").cast("int").alias("month"), F.lit(train.count()).cast("long").alias("train_rows"), "test_rows", "MAE", "RMSE", "MAPE", "threshold", "profile_mae"
            )
        )
    return reduce(DataFrame.unionByName, rounds)
