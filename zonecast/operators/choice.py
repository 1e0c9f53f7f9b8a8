"""Choose, for each zone and hour, the model that did best so far, and measure what that gains."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import hour
from zonecast.functions.numeric import clamp_at_zero
from zonecast.operators.metrics import model_metrics


def past_and_test(forecasts: DataFrame, past_share: float = 0.8) -> DataFrame:
    """Forecasts of cells that every model of the run scored, with hour, abs_error and ``past``.

    A cell is past if its time comes before the run's time at rank
    ``floor(past_share * n)`` of its n times.
    """
    rows = forecasts.select("run_id", "model", "zone_id", "time_window", "y_true", clamp_at_zero("y_pred").alias("y_pred"))
    models = rows.groupBy("run_id").agg(F.count_distinct("model").alias("n_models"))
    scored = rows.groupBy("run_id", "zone_id", "time_window").agg(F.count_distinct("model").alias("n"))
    full = scored.join(models, "run_id").where(F.col("n") == F.col("n_models")).select("run_id", "zone_id", "time_window")
    times = full.select("run_id", "time_window").distinct().withColumn("rank", F.row_number().over(Window.partitionBy("run_id").orderBy("time_window")) - 1)
    n_times = F.count(F.lit(1)).over(Window.partitionBy("run_id"))
    times = times.withColumn("past", F.col("rank") < F.floor(n_times.cast("double") * past_share)).drop("rank")
    rows = rows.join(full, ["run_id", "zone_id", "time_window"]).join(times, ["run_id", "time_window"])
    return rows.withColumns({"hour": hour("time_window"), "abs_error": F.abs(F.col("y_true") - F.col("y_pred"))})


def chosen_models(rows: DataFrame) -> DataFrame:
    """``run_id, zone_id, hour, chosen``: the model with the lowest mean error over past cells there, or over all of the run's.

    Ties go to the first name.
    """
    past = rows.where("past")
    lowest = F.min_by("model", F.struct("error", "model")).alias
    by_place = past.groupBy("run_id", "zone_id", "hour", "model").agg(F.avg("abs_error").alias("error"))
    by_run = past.groupBy("run_id", "model").agg(F.avg("abs_error").alias("error")).groupBy("run_id").agg(lowest("usual"))
    places = rows.select("run_id", "zone_id", "hour").distinct().join(by_run, "run_id")
    best = by_place.groupBy("run_id", "zone_id", "hour").agg(lowest("best"))
    return places.join(best, ["run_id", "zone_id", "hour"], "left").select("run_id", "zone_id", "hour", F.coalesce("best", "usual").alias("chosen"))


def compare_choices(rows: DataFrame, chosen: DataFrame) -> DataFrame:
    """Errors over the test cells of each model, of the chosen ones, and of the best possible choice.

    Runs without past cells have no rows.
    """
    cell = ["run_id", "zone_id", "time_window"]
    test = rows.where("NOT past").join(chosen, ["run_id", "zone_id", "hour"])
    first = F.row_number().over(Window.partitionBy(*cell).orderBy("abs_error", "model")) == 1
    strategy = F.array_compact(F.array(F.col("model"), F.when(F.col("model") == F.col("chosen"), F.lit("chosen")), F.when(F.col("first"), F.lit("best_possible"))))
    test = test.withColumn("first", first).select(*cell, "y_true", "y_pred", F.explode(strategy).alias("strategy"))
    by = ["run_id", "strategy"]
    return test.groupBy(*by).agg(F.count(F.lit(1)).alias("cells")).join(model_metrics(test, by), by).select(*by, "cells", "MAE", "RMSE", "MAPE")
