"""Jobs over stored forecasts: errors, failure flags, slices and cross-model overlap.

The input is any table of ``(run_id, model, zone_id, time_window, y_true,
y_pred)`` rows, so the analysis serves forecasts made anywhere.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import errors as err
from zonecast.operators import charts, choice, metrics, overlap, patterns, slices
from zonecast.plans.tables import TableFolder
from zonecast.session import cut_lineage, fresh_folder
from zonecast.sources import stages


def flagged_errors(spark: SparkSession, tables_dir: str, percentile: float = 85.0) -> DataFrame:
    """Errors and failure flags of every stored forecast (lazy)."""
    return err.prediction_errors(TableFolder(tables_dir).forecasts(spark), percentile=percentile)


def prediction_errors(spark: SparkSession, tables_dir: str) -> DataFrame:
    return flagged_errors(spark, tables_dir)


def model_metrics(spark: SparkSession, tables_dir: str) -> DataFrame:
    return metrics.model_metrics(TableFolder(tables_dir).forecasts(spark))


def error_summary(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.error_summary(flagged_errors(spark, tables_dir))


def failures_by_hour(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.failures_by_hour(flagged_errors(spark, tables_dir))


def failures_by_day(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.failures_by_day(flagged_errors(spark, tables_dir))


def failures_by_weekend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.failures_by_weekend(flagged_errors(spark, tables_dir))


def failures_by_month(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.failures_by_month(flagged_errors(spark, tables_dir))


def monthly_error_trend(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.monthly_error_trend(flagged_errors(spark, tables_dir))


def failure_direction(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.failure_direction(flagged_errors(spark, tables_dir))


def failures_by_zone(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.failures_by_zone(flagged_errors(spark, tables_dir))


def failures_by_borough(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.failures_by_borough(flagged_errors(spark, tables_dir), TableFolder(tables_dir).zones(spark))


def failures_by_demand_level(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.failures_by_demand_level(flagged_errors(spark, tables_dir))


def failure_heatmap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return slices.failure_heatmap(flagged_errors(spark, tables_dir))


def error_histogram(spark: SparkSession, tables_dir: str, bins: int = 100) -> DataFrame:
    return slices.error_histogram(cut_lineage(flagged_errors(spark, tables_dir)), bins)


def actual_vs_predicted_sample(spark: SparkSession, tables_dir: str, n: int = 10_000, seed: int = 42) -> DataFrame:
    return slices.actual_vs_predicted_sample(flagged_errors(spark, tables_dir), n, seed)


def high_failure_hours(spark: SparkSession, tables_dir: str, rate: float = 20.0) -> DataFrame:
    return slices.high_failure_hours(failures_by_hour(spark, tables_dir), rate)


def top_failure_zones(spark: SparkSession, tables_dir: str, n: int = 20) -> DataFrame:
    return slices.top_failure_zones(failures_by_zone(spark, tables_dir), TableFolder(tables_dir).zones(spark), n)


def peak_failure_periods(spark: SparkSession, tables_dir: str) -> DataFrame:
    e = cut_lineage(flagged_errors(spark, tables_dir))
    return slices.peak_failure_periods(slices.failures_by_hour(e), slices.failures_by_day(e))


def worst_predictions(spark: SparkSession, tables_dir: str, n: int = 5) -> DataFrame:
    return slices.worst_predictions(flagged_errors(spark, tables_dir), n)


def common_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap.common_failures(flagged_errors(spark, tables_dir))


def any_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap.any_failures(flagged_errors(spark, tables_dir))


def failure_overlap(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap.failure_overlap(flagged_errors(spark, tables_dir))


def model_failure_counts(spark: SparkSession, tables_dir: str) -> DataFrame:
    return overlap.model_failure_counts(flagged_errors(spark, tables_dir))


def top_common_failure_zones(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return overlap.top_common_failure_zones(common_failures(spark, tables_dir), n)


def approx_failure_threshold(spark: SparkSession, tables_dir: str) -> DataFrame:
    return err.approx_failure_threshold(TableFolder(tables_dir).forecasts(spark))


def predictions_wide(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Store forecasts side by side, one ``pred_<model>`` column per model; returns the stored table."""
    out_dir = out_dir or fresh_folder(spark, "predictions-wide")
    wide = metrics.predictions_wide(TableFolder(tables_dir).forecasts(spark))
    stages.write_stage(wide, out_dir, partition_by=["run_id"])
    return stages.read_stage(spark, out_dir).select(
        F.col("run_id").cast("long"), "zone_id", "time_window", "y_true", "pred_linear_regression", "pred_random_forest", "pred_lstm"
    )


def failure_report(spark: SparkSession, tables_dir: str, out_dir: str | None = None) -> DataFrame:
    """Flag stored forecasts, store the error table and every report table.

    Written under ``out_dir``: ``errors`` (partitioned by model), ``zone_report``
    (per model), the hour, day, weekend, month and demand-level slices, the
    failure direction, the summary and the cross-model overlap.  The flagged
    error table is written once and every report reads it back, so the
    thresholds are computed a single time.  Returns the zone report with zone
    names.
    """
    out_dir = out_dir or fresh_folder(spark, "failure-report")
    tf = TableFolder(tables_dir)
    store_failure_report(spark, flagged_errors(spark, tables_dir), tf.zones(spark), out_dir)
    stored = stages.read_stage(spark, os.path.join(out_dir, "zone_report"))
    return stored.select(
        "run_id",
        "model",
        "zone_id",
        "total_predictions",
        "failures",
        "failure_rate",
        "mean_abs_error",
        "mean_demand",
        "max_error",
        "Zone",
        "Borough",
    )


def store_failure_report(
    spark: SparkSession, flagged: DataFrame, zones: DataFrame, out_dir: str, charts: bool = False
) -> tuple[DataFrame, list[str]]:
    """Write the flagged error table, then every report table read back from it.

    The error table is partitioned by model; the reports read the stored
    table, so the thresholds behind the flags are computed once.  With
    ``charts`` the tables behind the failure charts are stored too.  Returns
    the stored error table and the names of all stored tables.
    """
    stages.write_stage(flagged, os.path.join(out_dir, "errors"), partition_by=["model"])
    errors = stages.read_stage(spark, os.path.join(out_dir, "errors"))
    zone_report = slices.attach_zone_names(slices.failures_by_zone(errors), zones)
    stages.write_stage(zone_report, os.path.join(out_dir, "zone_report"), partition_by=["model"])
    tables = {
        "summary": slices.error_summary(errors),
        "by_hour": slices.failures_by_hour(errors),
        "by_day": slices.failures_by_day(errors),
        "by_weekend": slices.failures_by_weekend(errors),
        "by_month": slices.failures_by_month(errors),
        "by_demand_level": slices.failures_by_demand_level(errors),
        "direction": slices.failure_direction(errors),
        "overlap": overlap.failure_overlap(errors),
        "model_failure_counts": overlap.model_failure_counts(errors),
    }
    if charts:
        tables.update(
            {
                "by_borough": slices.failures_by_borough(errors, zones),
                "heatmap": slices.failure_heatmap(errors),
                "error_histogram": slices.error_histogram(errors),
                "monthly_error_trend": slices.monthly_error_trend(errors),
                "actual_vs_predicted": slices.actual_vs_predicted_sample(errors),
                "worst_predictions": slices.worst_predictions(errors),
            }
        )
    for name, df in tables.items():
        stages.write_stage(df, os.path.join(out_dir, name))
    return errors, ["errors", "zone_report", *tables]


def failure_patterns(spark: SparkSession, tables_dir: str) -> DataFrame:
    """Combinations of hour, weekend, demand level and borough, with their failure rate and the highest of their parts."""
    return patterns.failure_patterns(flagged_errors(spark, tables_dir), TableFolder(tables_dir).zones(spark))


def chart_series(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The labelled points of all report charts."""
    return charts.chart_series(cut_lineage(flagged_errors(spark, tables_dir), "flagged-errors"), TableFolder(tables_dir).zones(spark))


def model_choice(spark: SparkSession, tables_dir: str, store: str | None = None) -> DataFrame:
    """Choose a model for each run, zone and hour from past errors, store the choice, and measure it on later cells."""
    store = store or fresh_folder(spark, "chosen-models")
    rows = cut_lineage(choice.past_and_test(TableFolder(tables_dir).forecasts(spark)), "past-and-test")
    stages.write_stage(choice.chosen_models(rows), store)
    return choice.compare_choices(rows, stages.read_stage(spark, store))
