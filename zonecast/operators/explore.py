"""Demand exploration on the dense panel: the tables behind the overview charts.

Means run over all panel cells, zeros included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import day_name, day_of_week, hour
from zonecast.operators.quantiles import approx_percentiles

# Percentiles reported for positive demand.
NONZERO_PERCENTILES = (25, 50, 75, 90, 95, 99)


def panel_summary(panel: DataFrame) -> DataFrame:
    return panel.agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.min("time_window").alias("first_window"),
        F.max("time_window").alias("last_window"),
        F.count_distinct("zone_id").alias("n_zones"),
        F.sum("trip_count").cast("long").alias("total_trips"),
    )


def zero_demand_share(panel: DataFrame) -> DataFrame:
    agg = panel.agg(F.count_if(F.col("trip_count") == 0).alias("zero_cells"), F.count(F.lit(1)).alias("_n"))
    return agg.select("zero_cells", F.try_divide(F.col("zero_cells") * F.lit(100.0), F.col("_n")).alias("zero_pct"))


def describe_demand(panel: DataFrame) -> DataFrame:
    """Count, mean, sample std, min, exact quartiles and max of ``trip_count``.

    Trip counts are small integers, so each task keeps a count for each
    distinct value, and one pass finds the exact quartiles.
    """
    return panel.agg(
        F.count("trip_count").alias("n"),
        F.avg("trip_count").alias("mean"),
        F.stddev_samp("trip_count").alias("std"),
        F.min("trip_count").alias("min"),
        F.max("trip_count").alias("max"),
        *(F.percentile("trip_count", p / 100).alias(f"p{p}") for p in (25, 50, 75)),
    ).select("n", "mean", "std", "min", "p25", "p50", "p75", "max")


def demand_by_hour(panel: DataFrame) -> DataFrame:
    return panel.groupBy(hour("time_window").alias("hour")).agg(F.avg("trip_count").alias("mean_demand"))


def demand_by_day(panel: DataFrame) -> DataFrame:
    agg = panel.groupBy(day_of_week("time_window").alias("day_of_week")).agg(F.avg("trip_count").alias("mean_demand"))
    return agg.select("day_of_week", day_name("day_of_week").alias("day_name"), "mean_demand")


def demand_heatmap(panel: DataFrame) -> DataFrame:
    """Mean demand per weekday and hour, in long form (one row per pair)."""
    return panel.groupBy(
        day_of_week("time_window").alias("day_of_week"), hour("time_window").alias("hour")
    ).agg(F.avg("trip_count").alias("mean_demand"))


def monthly_demand(panel: DataFrame) -> DataFrame:
    return panel.groupBy(F.month("time_window").cast("int").alias("month")).agg(
        F.sum("trip_count").cast("long").alias("total_trips")
    )


def equal_width_histogram(df: DataFrame, value: str, bins: int = 100, group: Sequence[str] = ()) -> DataFrame:
    """Histogram of ``value`` per group with ``bins`` equal bins over [min, max].

    A constant range is widened by 0.5 each way; the last bin is closed.  Every
    bin is reported, empty ones with 0.  Two passes: range, then counts.
    """
    g = list(group) or ["_g"]
    data = df if group else df.withColumn("_g", F.lit(0))
    data = data.where(F.col(value).isNotNull())
    rng = data.groupBy(*g).agg(F.min(value).cast("double").alias("_lo0"), F.max(value).cast("double").alias("_hi0"))
    rng = rng.select(
        *g,
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_lo0") - 0.5).otherwise(F.col("_lo0")).alias("_lo"),
        F.when(F.col("_lo0") == F.col("_hi0"), F.col("_hi0") + 0.5).otherwise(F.col("_hi0")).alias("_hi"),
    ).withColumn("_w", (F.col("_hi") - F.col("_lo")) / F.lit(float(bins)))
    binned = data.select(*g, F.col(value).cast("double").alias("_x")).join(rng, g)
    # The quotient may round across an edge, so the guess is checked against the edges as reported.
    guess = F.floor((F.col("_x") - F.col("_lo")) / F.col("_w"))
    edge = lambda i: F.col("_lo") + i * F.col("_w")
    idx = F.when(F.col("_x") >= edge(guess + 1), guess + 1).when(F.col("_x") < edge(guess), guess - 1).otherwise(guess)
    idx = F.greatest(F.least(idx, F.lit(bins - 1)), F.lit(0)).cast("int")
    counts = binned.groupBy(*g, idx.alias("bin")).agg(F.count(F.lit(1)).alias("n"))
    slots = rng.select(*g, "_lo", "_w", F.explode(F.sequence(F.lit(0), F.lit(bins - 1))).alias("bin"))
    out = slots.join(counts, [*g, "bin"], "left").select(
        *g,
        F.col("bin").cast("int").alias("bin"),
        (F.col("_lo") + F.col("bin") * F.col("_w")).alias("lower"),
        (F.col("_lo") + (F.col("bin") + 1) * F.col("_w")).alias("upper"),
        F.coalesce("n", F.lit(0)).cast("long").alias("n"),
    )
    return out if group else out.drop("_g")


def demand_histogram(panel: DataFrame, bins: int = 100, nonzero: bool = False) -> DataFrame:
    kept = panel.where(F.col("trip_count") > 0) if nonzero else panel
    return equal_width_histogram(kept, "trip_count", bins)


def nonzero_percentiles(panel: DataFrame, percentiles: Sequence[int] = NONZERO_PERCENTILES) -> DataFrame:
    """Exact interpolated percentiles of positive demand, one row per percentile."""
    positive = panel.where(F.col("trip_count") > 0)
    pct = positive.agg(*(F.percentile("trip_count", p / 100).alias(f"p{p}") for p in percentiles))
    stacked = pct.select(
        F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"p{p}").alias("value")) for p in percentiles])).alias("s")
    )
    return stacked.select(F.col("s.p").cast("int").alias("p"), F.col("s.value").cast("double").alias("value"))


def approx_nonzero_percentiles(panel: DataFrame, percentiles: Sequence[int] = NONZERO_PERCENTILES, accuracy: int = 10_000) -> DataFrame:
    """Sketch percentiles of positive demand (rank error at most ``n / accuracy``)."""
    positive = panel.where(F.col("trip_count") > 0).select(F.lit(0).alias("_g"), "trip_count")
    pct = approx_percentiles(positive, ["_g"], "trip_count", {f"p{p}": p / 100.0 for p in percentiles}, accuracy)
    stacked = pct.select(
        "n",
        F.explode(F.array(*[F.struct(F.lit(p).alias("p"), F.col(f"p{p}").alias("value")) for p in percentiles])).alias("s"),
    )
    return stacked.select(
        F.col("s.p").cast("int").alias("p"), F.col("s.value").cast("long").alias("value"), F.col("n").alias("n_positive")
    )


def feature_correlation(features: DataFrame, columns: Sequence[str], target: str = "trip_count") -> DataFrame:
    """Sample Pearson correlation of each feature with the target, strongest positive first.

    One aggregation pass computes all of them; a constant column gives NULL
    (``try_divide`` instead of ``corr``, which fails on a zero spread).
    """
    y = F.col(target).cast("double")
    exprs = []
    for c in columns:
        x = F.col(c).cast("double")
        exprs.append(
            F.try_divide(F.covar_samp(x, y), F.stddev_samp(x) * F.stddev_samp(y)).alias(c)
        )
    wide = features.agg(*exprs)
    long = wide.select(
        F.explode(F.array(*[F.struct(F.lit(c).alias("feature"), F.col(c).cast("double").alias("corr")) for c in columns])).alias("s")
    ).select("s.feature", "s.corr")
    # The ranked table has one row per feature, so a global window is tiny.
    w = Window.orderBy(F.desc_nulls_last("corr"), "feature")
    return long.select("feature", "corr", F.row_number().over(w).cast("int").alias("rank"))


def top_demand_zones(panel: DataFrame, lookup: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` zones with the highest mean demand, with spread, peak and names."""
    per_zone = panel.groupBy("zone_id").agg(
        F.avg("trip_count").alias("mean_demand"),
        F.stddev_samp("trip_count").alias("std_demand"),
        F.max("trip_count").cast("long").alias("max_demand"),
    )
    top = per_zone.orderBy(F.desc("mean_demand"), "zone_id").limit(n)
    # At most n rows remain, so ranking them in one partition is free.
    ranked = top.select("*", F.row_number().over(Window.orderBy(F.desc("mean_demand"), "zone_id")).cast("int").alias("rank"))
    names = lookup.select(F.col("LocationID").alias("zone_id"), "Zone", "Borough")
    return ranked.join(F.broadcast(names), "zone_id", "left").select(
        "rank", "zone_id", "mean_demand", "std_demand", "max_demand", "Zone", "Borough"
    )
