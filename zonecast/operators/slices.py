"""Failure breakdowns of a flagged error table by time, place and demand level.

Every slice groups by the error table's group columns (``run_id, model`` for
stored forecasts) plus one dimension, with all its measures in one
conditional aggregation, so each slice is one pass with map-side partial
aggregation.  ``failure_rate`` is ``100 * failures / total`` rounded to two
places, half to even.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import day_name, weekend_label
from zonecast.functions.numeric import demand_band_label, demand_band_order, percent, round_half_even

GROUP = ("run_id", "model")



def _is_failure() -> Column:
    return F.col("is_failure") == 1


def _total() -> Column:
    return F.count(F.lit(1))


def _failures() -> Column:
    return F.count_if(_is_failure())


def _rate(failures: str = "failures", total: str = "total_predictions") -> Column:
    return round_half_even(percent(F.col(failures), F.col(total)), 2)


def failures_by_hour(errors: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    g = list(group)
    agg = errors.groupBy(*g, "hour").agg(
        _total().alias("total_predictions"),
        _failures().alias("failures"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.coalesce(F.avg(F.when(_is_failure(), F.col("abs_error"))), F.lit(0.0)).alias("mean_abs_error_failures"),
    )
    return agg.select(
        *g, "hour", "total_predictions", "failures", _rate().alias("failure_rate"), "mean_abs_error", "mean_abs_error_failures"
    )


def failures_by_day(errors: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    g = list(group)
    agg = errors.groupBy(*g, "day_of_week").agg(
        _total().alias("total_predictions"), _failures().alias("failures"), F.avg("abs_error").alias("mean_abs_error")
    )
    return agg.select(
        *g,
        "day_of_week",
        day_name("day_of_week").alias("day_name"),
        "total_predictions",
        "failures",
        _rate().alias("failure_rate"),
        "mean_abs_error",
    )


def failures_by_weekend(errors: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    g = list(group)
    agg = errors.groupBy(*g, "is_weekend").agg(_total().alias("total_predictions"), _failures().alias("failures"))
    return agg.select(
        *g, "is_weekend", weekend_label("is_weekend").alias("type"), "total_predictions", "failures", _rate().alias("failure_rate")
    )


def failures_by_month(errors: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    g = list(group)
    agg = errors.groupBy(*g, "month").agg(
        _total().alias("total_predictions"), _failures().alias("failures"), F.avg("abs_error").alias("mean_abs_error")
    )
    return agg.select(*g, "month", "total_predictions", "failures", _rate().alias("failure_rate"), "mean_abs_error")


def monthly_error_trend(errors: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    g = list(group)
    return errors.groupBy(*g, "month").agg(F.avg("abs_error").alias("mae"))


def failure_direction(errors: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Among failures: under- (``error > 0``) and over-forecasts (``error < 0``)."""
    g = list(group)
    under = _is_failure() & (F.col("error") > 0)
    over = _is_failure() & (F.col("error") < 0)
    agg = errors.groupBy(*g).agg(
        _failures().alias("failures"),
        F.count_if(under).alias("underpredictions"),
        F.count_if(over).alias("overpredictions"),
        F.coalesce(F.avg(F.when(under, F.col("abs_error"))), F.lit(0.0)).alias("mean_under_error"),
        F.coalesce(F.avg(F.when(over, F.col("abs_error"))), F.lit(0.0)).alias("mean_over_error"),
    )
    return agg.select(
        *g,
        "failures",
        "underpredictions",
        "overpredictions",
        percent(F.col("underpredictions"), F.col("failures")).alias("under_pct"),
        "mean_under_error",
        "mean_over_error",
    )


def error_summary(errors: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    g = list(group)
    agg = errors.groupBy(*g).agg(
        _total().alias("total_predictions"),
        F.max("threshold").alias("threshold"),
        _failures().alias("failures"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.avg(F.when(_is_failure(), F.col("abs_error"))).alias("mean_abs_error_failures"),
        F.max("abs_error").alias("max_error"),
    )
    return agg.select(
        *g,
        "total_predictions",
        "threshold",
        "failures",
        percent(F.col("failures"), F.col("total_predictions")).alias("failure_pct"),
        "mean_abs_error",
        "mean_abs_error_failures",
        "max_error",
    )


def failures_by_zone(errors: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Per zone, worst failure rate first (``rank``, ties by zone id)."""
    g = list(group)
    agg = errors.groupBy(*g, "zone_id").agg(
        _total().alias("total_predictions"),
        _failures().alias("failures"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.avg("y_true").alias("mean_demand"),
        F.max("abs_error").alias("max_error"),
    )
    out = agg.select(
        *g,
        "zone_id",
        "total_predictions",
        "failures",
        _rate().alias("failure_rate"),
        round_half_even("mean_abs_error", 4).alias("mean_abs_error"),
        round_half_even("mean_demand", 2).alias("mean_demand"),
        round_half_even("max_error", 2).alias("max_error"),
    )
    w = Window.partitionBy(*g).orderBy(F.desc("failure_rate"), "zone_id")
    return out.select(
        *g,
        "zone_id",
        F.row_number().over(w).cast("int").alias("rank"),
        "total_predictions",
        "failures",
        "failure_rate",
        "mean_abs_error",
        "mean_demand",
        "max_error",
    )


def attach_zone_names(df: DataFrame, lookup: DataFrame) -> DataFrame:
    """Adds ``Zone`` and ``Borough`` by ``zone_id = LocationID``; missing zones get NULL.

    The lookup is a dimension of a few hundred zones; it is broadcast.
    """
    names = lookup.select(F.col("LocationID").alias("zone_id"), "Zone", "Borough")
    return df.join(F.broadcast(names), "zone_id", "left").select(*df.columns, "Zone", "Borough")


def top_failure_zones(zone_report: DataFrame, lookup: DataFrame, n: int = 20, group: Sequence[str] = GROUP) -> DataFrame:
    top = zone_report.where(F.col("rank") <= n)
    return attach_zone_names(top, lookup)


def failures_by_borough(errors: DataFrame, lookup: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Per borough of the zone lookup; zones missing there or without a borough drop out."""
    g = list(group)
    names = lookup.select(F.col("LocationID").alias("zone_id"), "Borough").where(F.col("Borough").isNotNull())
    joined = errors.join(F.broadcast(names), "zone_id", "inner")
    agg = joined.groupBy(*g, "Borough").agg(
        _total().alias("total"), _failures().alias("failures"), F.avg("abs_error").alias("mean_error")
    )
    out = agg.select(*g, "Borough", "total", "failures", "mean_error", _rate("failures", "total").alias("failure_rate"))
    w = Window.partitionBy(*g).orderBy(F.desc("failure_rate"), "Borough")
    return out.select(
        *g, "Borough", F.row_number().over(w).cast("int").alias("rank"), "total", "failures", "mean_error", "failure_rate"
    )


def failures_by_demand_level(errors: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    g = list(group)
    banded = errors.withColumn("bin_order", demand_band_order("y_true")).where(F.col("bin_order").isNotNull())
    agg = banded.groupBy(*g, "bin_order").agg(
        _total().alias("total"),
        _failures().alias("failures"),
        F.avg("abs_error").alias("mean_abs_error"),
        F.avg("y_true").alias("mean_true"),
        F.avg("y_pred").alias("mean_pred"),
    )
    return agg.select(
        *g,
        F.col("bin_order").cast("int").alias("bin_order"),
        demand_band_label("bin_order").alias("demand_bin"),
        "total",
        "failures",
        "mean_abs_error",
        "mean_true",
        "mean_pred",
        _rate("failures", "total").alias("failure_rate"),
    )


def failure_heatmap(errors: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    g = list(group)
    return errors.groupBy(*g, "day_of_week", "hour").agg(
        (F.avg(F.col("is_failure").cast("double")) * F.lit(100.0)).alias("failure_pct")
    )


def high_failure_hours(hourly: DataFrame, rate: float = 20.0, group: Sequence[str] = GROUP) -> DataFrame:
    g = list(group)
    return hourly.where(F.col("failure_rate") > rate).select(*g, "hour", "failure_rate", "mean_abs_error")


def peak_failure_periods(hourly: DataFrame, daily: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """The hour and the weekday with the highest rounded rate; the earliest wins a tie."""
    g = list(group)
    ph = hourly.groupBy(*g).agg(
        F.max_by("hour", F.struct(F.col("failure_rate"), -F.col("hour"))).alias("peak_hour")
    )
    pd_ = daily.groupBy(*g).agg(
        F.max_by("day_of_week", F.struct(F.col("failure_rate"), -F.col("day_of_week"))).alias("peak_day")
    )
    return ph.join(pd_, g).select(*g, "peak_hour", "peak_day", day_name("peak_day").alias("peak_day_name"))


def worst_predictions(errors: DataFrame, n: int = 5, group: Sequence[str] = GROUP) -> DataFrame:
    """The ``n`` largest absolute errors per group, ties by zone then time.

    ``row_number() <= n`` over a window is planned with a per-task group limit
    before the shuffle, so only ``n`` rows per group and task move.
    """
    g = list(group)
    w = Window.partitionBy(*g).orderBy(F.desc("abs_error"), "zone_id", "time_window")
    ranked = errors.select(
        *g, "zone_id", "time_window", "y_true", "y_pred", "abs_error", "error", F.row_number().over(w).alias("rank")
    ).where(F.col("rank") <= n)
    return ranked.select(*g, F.col("rank").cast("int"), "zone_id", "time_window", "y_true", "y_pred", "abs_error", "error")


def error_histogram(errors: DataFrame, bins: int = 100, group: Sequence[str] = GROUP) -> DataFrame:
    """Equal-width histogram of ``abs_error`` per group with exact p85 and p99 beside it."""
    from zonecast.operators.explore import equal_width_histogram
    from zonecast.operators.quantiles import exact_percentiles

    g = list(group)
    hist = equal_width_histogram(errors, "abs_error", bins, g)
    pct = exact_percentiles(errors, g, "abs_error", {"p85": 0.85, "p99": 0.99}).select(*g, "p85", "p99")
    return hist.join(pct, g).select(*g, "bin", "lower", "upper", "n", "p85", "p99")


#: Leading hex digits of a row's hash that name its slice.
SAMPLE_SLICE_DIGITS = 2


def actual_vs_predicted_sample(errors: DataFrame, n: int = 10_000, seed: int = 42, group: Sequence[str] = GROUP) -> DataFrame:
    """A seeded sample of ``min(n, rows)`` rows per group and its largest value.

    Each group is dealt over 256 slices by its rows' hashes, of which each keeps its
    first ``n`` rows in a seeded order; the group's first ``n`` are among them.
    So no task sorts a whole group.
    """
    from zonecast.operators.splits import seeded_order

    g = list(group)
    order = ("_h", "zone_id", "time_window", "y_true", "y_pred")
    w = Window.partitionBy(*g).orderBy(*order)
    in_slice = Window.partitionBy(*g, F.substring("_h", 1, SAMPLE_SLICE_DIGITS)).orderBy(*order)
    picked = (
        errors.select(*g, "zone_id", "time_window", "y_true", "y_pred", seeded_order(seed, *g, "zone_id", "time_window").alias("_h"))
        .withColumn("_rn", F.row_number().over(in_slice))
        .where(F.col("_rn") <= n)
        .withColumn("_rn", F.row_number().over(w))
        .where(F.col("_rn") <= n)
    )
    axis = Window.partitionBy(*g)
    return picked.select(
        *g,
        "zone_id",
        "time_window",
        "y_true",
        "y_pred",
        F.max(F.greatest(F.col("y_true").cast("double"), F.col("y_pred"))).over(axis).alias("axis_max"),
    )
