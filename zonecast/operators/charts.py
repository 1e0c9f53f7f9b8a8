"""The labelled points of all report charts in one table."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.operators import metrics, slices

MONTHS = ("Jan", "Feb", "Mar", "Apr", "May", "Jun", "Jul", "Aug", "Sep", "Oct", "Nov", "Dec")


def chart_series(errors: DataFrame, zones: DataFrame, top: int = 20) -> DataFrame:
    """One row per run, chart, model and point, from the flagged errors of stored forecasts.

    Charts: metrics, hour, day, demand, month and zone (the ``top`` zones by
    failure rate).  A point without value keeps its row.
    """

    def points(df: DataFrame, chart: str, point: Column, label: Column, value: str) -> DataFrame:
        return df.select("run_id", F.lit(chart).alias("chart"), "model", point.cast("int").alias("point"), label.alias("label"), F.col(value).cast("double").alias("value"))

    c = F.col
    measured = metrics.model_metrics(errors).select("run_id", "model", F.posexplode(F.array(*(F.struct(F.lit(m).alias("name"), c(m).alias("value")) for m in ("MAE", "RMSE", "MAPE")))).alias("at", "m"))
    worst = slices.top_failure_zones(slices.failures_by_zone(errors), zones, top)
    zone = c("zone_id").cast("string")
    charts = [
        points(measured.select("*", "m.*"), "metrics", c("at") + 1, c("name"), "value"),
        points(slices.failures_by_hour(errors), "hour", c("hour"), c("hour").cast("string"), "failure_rate"),
        points(slices.failures_by_day(errors), "day", c("day_of_week"), c("day_name"), "failure_rate"),
        points(slices.failures_by_demand_level(errors), "demand", c("bin_order"), c("demand_bin"), "failure_rate"),
        points(slices.monthly_error_trend(errors), "month", c("month"), F.element_at(F.array(*map(F.lit, MONTHS)), c("month")), "mae"),
        points(worst, "zone", c("rank"), F.coalesce(F.concat(zone, F.lit(" ("), c("Zone"), F.lit(")")), F.concat(F.lit("Zone "), zone)), "failure_rate"),
    ]
    title = F.initcap(F.translate("model", "_", " ")).alias("model_title")
    return reduce(DataFrame.unionByName, charts).select("run_id", "chart", "model", title, "point", "label", "value")
