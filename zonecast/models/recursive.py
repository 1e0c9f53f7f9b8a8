"""Forecast several steps ahead, where each forecast becomes the lagged demand of the next."""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions.calendar import ntz
from zonecast.models.forecasters import LinearForecaster
from zonecast.operators.features import lag_feature_names, rolling_feature_names
from zonecast.settings import PipelineSettings


def demand_features(past: np.ndarray, settings: PipelineSettings) -> np.ndarray:
    """Lag and rolling features (features x zones), in table order, of the step after ``past`` (zones x steps)."""
    found = [past[:, -k] for k in settings.lags]
    for k in settings.windows:
        window = past[:, -k:]
        found += [window.mean(axis=1), window.std(axis=1, ddof=1) if k > 1 else np.zeros(len(past)), window.max(axis=1), window.min(axis=1)]
    return np.array(found)


def forecast_steps(ahead: DataFrame, panel: DataFrame, model: LinearForecaster, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """``zone_id, time_window, step, y_pred`` for the steps that follow a panel.

    ``ahead`` has a row for each zone and time to forecast, with the calendar and
    profile features.  Their part of each forecast is known beforehand, so Spark
    sums it for all rows; what depends on earlier forecasts is added zone by
    zone, from the panel's last counts on.  Forecasts below 0 become 0 before
    they count as demand.
    """
    moving = [*lag_feature_names(settings), *rolling_feature_names(settings)]
    weights = dict(zip(model.features, model.model.coefficients / np.array(model.scaler.scales), strict=True))
    means = dict(zip(model.features, model.scaler.means, strict=True))
    start = model.model.intercept - sum(weights[f] * means[f] for f in moving)
    known = sum(((F.col(f) - means[f]) * float(weights[f]) for f in model.features if f not in moving), F.lit(float(start)))
    steps = ahead.select("zone_id", F.struct("time_window", known.alias("known")).alias("s")).groupBy("zone_id").agg(F.array_sort(F.collect_list("s")).alias("steps"))

    reach = max(*settings.lags, *settings.windows)
    first = ahead.agg(F.min("time_window")).first()[0]
    recent = panel.where((F.col("time_window") < ntz(first)) & (F.col("time_window") >= ntz(first - reach * dt.timedelta(minutes=settings.bucket_minutes))))
    past = recent.groupBy("zone_id").agg(F.transform(F.array_sort(F.collect_list(F.struct("time_window", "trip_count"))), lambda p: p["trip_count"].cast("double")).alias("past"))
    moving_weights = np.array([weights[f] for f in moving])

    def each(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            if not len(batch):
                continue
            known, past = (np.array(batch[c].to_pylist(), float) for c in ("known", "past"))
            for step in range(known.shape[1]):
                forecast = known[:, step] + moving_weights @ demand_features(past, settings)
                past = np.column_stack([past, np.maximum(forecast, 0)])
            yield pa.RecordBatch.from_arrays([batch["zone_id"], batch["times"], pa.array(list(past[:, -known.shape[1] :]))], ["zone_id", "times", "y_pred"])

    rows = steps.join(past, "zone_id").select("zone_id", F.col("steps.time_window").alias("times"), F.col("steps.known").alias("known"), "past")
    found = rows.mapInArrow(each, "zone_id int, times array<timestamp_ntz>, y_pred array<double>")
    return found.select("zone_id", F.posexplode(F.arrays_zip("times", "y_pred")).alias("at", "f")).select("zone_id", F.col("f.times").alias("time_window"), (F.col("at") + 1).alias("step"), F.col("f.y_pred").alias("y_pred"))
