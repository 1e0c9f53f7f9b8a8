"""What drives failing forecasts: rankings and comparisons over attribution rows.

Inputs are the long attribution table (``model, zone_id, time_window,
feature, feature_value, shap_value, base_value``) and each model's failure
flags from its full set of test forecasts.  Every ranking breaks ties by
feature name.  All are grouped aggregations and per-model windows over at
most one row per model and feature, except the dependence rows, which are a
semi join.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

KEY = ("model", "zone_id", "time_window")


def with_failure_flags(attributions: DataFrame, errors: DataFrame) -> DataFrame:
    """Attribution rows with the row's ``is_failure`` and ``abs_error``."""
    flags = errors.select(*KEY, "is_failure", "abs_error")
    return attributions.join(flags, list(KEY), "inner")


def shap_importance(flagged: DataFrame, n: int = 20, failures_only: bool = False, min_failures: int = 10) -> DataFrame:
    rows = flagged
    if failures_only:
        rows = flagged.where(F.col("is_failure") == 1)
        enough = (
            rows.select("model", "zone_id", "time_window").distinct().groupBy("model").count().where(F.col("count") > min_failures)
        )
        rows = rows.join(enough.select("model"), "model", "left_semi")
    agg = rows.groupBy("model", "feature").agg(F.avg(F.abs("shap_value")).alias("mean_abs_shap"))
    w = Window.partitionBy("model").orderBy(F.desc("mean_abs_shap"), "feature")
    ranked = agg.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("model", "feature", F.col("rank").cast("int"), "mean_abs_shap")


def shap_failure_comparison(flagged: DataFrame) -> DataFrame:
    """Mean |SHAP| on normal and on failing rows, and their ratio (normal floored at 1e-10; null without normal rows)."""
    fail = F.col("is_failure") == 1
    agg = flagged.groupBy("model", "feature").agg(
        F.avg(F.when(~fail, F.abs("shap_value"))).alias("normal_mean_shap"),
        F.avg(F.when(fail, F.abs("shap_value"))).alias("failure_mean_shap"),
        F.count_if(fail).alias("_n_fail"),
    )
    has_fail = agg.groupBy("model").agg(F.max("_n_fail").alias("_m")).where(F.col("_m") > 0).select("model")
    kept = agg.join(has_fail, "model", "left_semi")
    return kept.select(
        "model",
        "feature",
        "normal_mean_shap",
        "failure_mean_shap",
        F.when(F.col("normal_mean_shap").isNotNull(), F.col("failure_mean_shap") / F.greatest("normal_mean_shap", F.lit(1e-10))).alias("importance_ratio"),
    )


def top_failure_features(comparison: DataFrame, n: int = 15) -> DataFrame:
    w = Window.partitionBy("model").orderBy(F.desc("failure_mean_shap"), "feature")
    ranked = comparison.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("model", F.col("rank").cast("int"), "feature", "normal_mean_shap", "failure_mean_shap", "importance_ratio")


def amplified_features(comparison: DataFrame, n: int = 10) -> DataFrame:
    """Features above the model's median normal importance, ranked by their failure ratio."""
    med = comparison.groupBy("model").agg(F.percentile("normal_mean_shap", 0.5).alias("_median"))
    strong = comparison.join(med, "model").where(F.col("normal_mean_shap") > F.col("_median"))
    w = Window.partitionBy("model").orderBy(F.desc("importance_ratio"), "feature")
    ranked = strong.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
    return ranked.select("model", F.col("rank").cast("int"), "feature", "normal_mean_shap", "importance_ratio")


def shap_dependence(flagged: DataFrame, comparison: DataFrame, n: int = 4) -> DataFrame:
    top = top_failure_features(comparison, n).select("model", "feature")
    rows = flagged.join(top, ["model", "feature"], "left_semi")
    return rows.select("model", "feature", "zone_id", "time_window", "feature_value", "shap_value", "is_failure")


def worst_case_waterfall(flagged: DataFrame) -> DataFrame:
    """Per model, the explained row with the largest error, feature by feature.

    Steps follow ``|shap_value|`` descending; ``running`` adds the
    contributions to the base value and ends at the model output.
    """
    rows = flagged.select("model", "zone_id", "time_window", "abs_error").distinct()
    w = Window.partitionBy("model").orderBy(F.desc("abs_error"), "zone_id", "time_window")
    worst = rows.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).select("model", "zone_id", "time_window")
    picked = flagged.join(worst, ["model", "zone_id", "time_window"], "inner")
    order = Window.partitionBy("model").orderBy(F.desc(F.abs("shap_value")), "feature")
    stepped = picked.withColumn("step", F.row_number().over(order))
    running = F.col("base_value") + F.sum("shap_value").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow))
    return stepped.select(
        "model",
        F.col("step").cast("int"),
        "zone_id",
        "time_window",
        "feature",
        "feature_value",
        "shap_value",
        "base_value",
        running.alias("running"),
    )
