"""Per-row forecast errors and failure flags.

A failure is a forecast whose absolute error is at or above the exact,
interpolated 85th percentile of its group's absolute errors (a run and model
of stored forecasts, or one model of a fresh evaluation).  Ties at the
threshold fail, so a zero threshold flags every row.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonecast.functions import calendar as cal
from zonecast.functions.numeric import clamp_at_zero
from zonecast.operators.quantiles import approx_percentiles, exact_percentiles

GROUP = ("run_id", "model")
CELL = ("zone_id", "time_window")


def error_columns(preds: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Errors of ``(group..., zone_id, time_window, y_true, y_pred)`` rows.

    ``y_pred`` below 0 becomes 0 first.  ``error`` is positive for an
    under-forecast; ``pct_error`` is NULL where ``y_true`` is not positive.
    """
    y_pred = clamp_at_zero("y_pred")
    base = preds.select(*group, *CELL, F.col("y_true").cast("long").alias("y_true"), y_pred.alias("y_pred"))
    err = F.col("y_true") - F.col("y_pred")
    t = F.col("time_window")
    return base.withColumns(
        {
            "error": err,
            "abs_error": F.abs(err),
            "squared_error": err * err,
            "pct_error": F.when(F.col("y_true") > 0, F.abs(err) / F.col("y_true") * F.lit(100.0)),
            "hour": cal.hour(t),
            "day_of_week": cal.day_of_week(t),
            "is_weekend": cal.is_weekend(t),
            "month": F.month(t).cast("int"),
        }
    )


def failure_thresholds(errors: DataFrame, group: Sequence[str] = GROUP, percentile: float = 85.0) -> DataFrame:
    """Exact interpolated ``percentile`` of ``abs_error`` per group: ``(group..., threshold)``."""
    th = exact_percentiles(errors, list(group), "abs_error", {"threshold": percentile / 100.0})
    return th.select(*group, "threshold")


def flag_failures(errors: DataFrame, group: Sequence[str] = GROUP, percentile: float = 85.0) -> DataFrame:
    """Adds ``threshold`` and ``is_failure`` (``abs_error >= threshold``).

    The threshold table has one row per group; the join back is left to the
    adaptive planner, which broadcasts it when its measured size is small.
    """
    th = failure_thresholds(errors, group, percentile)
    out = errors.join(th, list(group), "left")
    return out.withColumn("is_failure", (F.col("abs_error") >= F.col("threshold")).cast("int"))


def prediction_errors(preds: DataFrame, group: Sequence[str] = GROUP, percentile: float = 85.0) -> DataFrame:
    """Errors plus threshold and failure flag, in report column order."""
    flagged = flag_failures(error_columns(preds, group), group, percentile)
    return flagged.select(
        *group,
        *CELL,
        "y_true",
        "y_pred",
        "error",
        "abs_error",
        "squared_error",
        "pct_error",
        "hour",
        "day_of_week",
        "is_weekend",
        "month",
        "threshold",
        "is_failure",
    )


def approx_failure_threshold(preds: DataFrame, group: Sequence[str] = GROUP, percentile: float = 85.0, accuracy: int = 10_000) -> DataFrame:
    """Sketch threshold (rank error at most ``n / accuracy``) and failure count per group."""
    errors = error_columns(preds, group)
    th = approx_percentiles(errors, list(group), "abs_error", {"threshold": percentile / 100.0}, accuracy)
    flagged = errors.join(th, list(group))
    return flagged.groupBy(*group).agg(
        F.first("n").alias("n_rows"),
        F.first("threshold").alias("threshold"),
        F.count_if(F.col("abs_error") >= F.col("threshold")).alias("failures"),
    )
