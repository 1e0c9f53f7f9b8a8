"""Jobs that attribute the linear and forest forecasts and compare failing with normal rows.

One explanation run: split and fit as in the model jobs, score every test
row, flag failures per model over all test forecasts, pick a seeded sample of
test rows (the same for both models), attribute each model on it and join
the failure flags.  The report jobs are views of that run.
"""

from __future__ import annotations

import os
from dataclasses import dataclass

import numpy as np
from pyspark.ml.clustering import KMeans
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.attribution import reports
from zonecast.attribution.kernel_shap import LinearFunction, kernel_shap as kernel_attributions
from zonecast.attribution.linear_shap import linear_shap as linear_attributions
from zonecast.attribution.tree_shap import tree_shap as tree_attributions
from zonecast.models import forecasters as fc
from zonecast.models.design import assemble
from zonecast.models.store import data_key
from zonecast.operators import features, splits
from zonecast.operators.errors import prediction_errors
from zonecast.plans.demand_jobs import build_features
from zonecast.plans.model_jobs import _split_tables, fitted_forest, fitted_linear
from zonecast.session import cut_lineage, storage_root
from zonecast.settings import ForestParams, PipelineSettings
from zonecast.sources import stages

DEFAULT = PipelineSettings()


@dataclass
class Explanation:
    attributions: DataFrame
    flagged: DataFrame
    errors: DataFrame


def explain(
    spark: SparkSession,
    tables_dir: str,
    n_rows: int = 5000,
    seed: int = 42,
    forest: ForestParams = ForestParams(),
    settings: PipelineSettings = DEFAULT,
) -> Explanation:
    """Attributions of both forecasters and all their test errors, stored by the data so that every report reads the same run."""
    table, train, test = _split_tables(spark, tables_dir, settings)
    linear, forest_model = fitted_linear(train, settings), fitted_forest(train, forest, settings)
    key = data_key(table, forest, n_rows, seed, settings)
    scored = fc.scored("linear_regression", linear.raw_predictions(test)).unionByName(
        fc.scored("random_forest", forest_model.raw_predictions(test))
    )
    stored = lambda name, build: stages.materialize_stage(spark, os.path.join(storage_root(spark), f"{name}-{key}"), build)
    errors = stored("test-errors", lambda: prediction_errors(scored, ["model"], settings.failure_percentile))
    sample = splits.sample_rows(test, n_rows, seed)
    explained = cut_lineage(test.join(sample, ["zone_id", "time_window"], "left_semi"), "explained-rows")
    lin = linear_attributions(
        explained, linear.model.coefficients.tolist(), linear.model.intercept, linear.scaler
    )
    attributions = stored("attributions", lambda: lin.unionByName(tree_attributions(explained, forest_model.forest)))
    flagged = reports.with_failure_flags(attributions, errors)
    return Explanation(attributions, flagged, errors)


def linear_shap(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    _, train, test = _split_tables(spark, tables_dir, settings)
    linear = fitted_linear(train, settings)
    explained = test.join(splits.sample_rows(test, 5000, 42), ["zone_id", "time_window"], "left_semi")
    return linear_attributions(explained, linear.model.coefficients.tolist(), linear.model.intercept, linear.scaler)


def tree_shap(spark: SparkSession, tables_dir: str, forest: ForestParams = ForestParams(), settings: PipelineSettings = DEFAULT) -> DataFrame:
    _, train, test = _split_tables(spark, tables_dir, settings)
    explained = test.join(splits.sample_rows(test, 5000, 42), ["zone_id", "time_window"], "left_semi")
    return tree_attributions(explained, fitted_forest(train, forest, settings).forest)


def kernel_shap(spark: SparkSession, tables_dir: str, n_rows: int = 5000, k: int = 50, seed: int = 42, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Sampled Shapley attributions of a forecaster seen only through its predictions.

    The forecaster here is the fitted least-squares model, called as a black
    box on raw feature rows; the background is the 50 weighted k-means
    centroids of the explained rows.  Because that forecaster is additive,
    the result must equal its exact attributions against the same background.
    """
    names = features.feature_names(settings)
    _, train, test = _split_tables(spark, tables_dir, settings)
    linear = fitted_linear(train, settings)
    explained = cut_lineage(test.join(splits.sample_rows(test, n_rows, seed), ["zone_id", "time_window"], "left_semi"), "explained-rows")
    centroids = kmeans_centroids(explained, names, k, seed).collect()
    background = np.array([list(r["features"]) for r in centroids], dtype=float)
    weights = np.array([r["weight"] for r in centroids], dtype=float)
    scaler = linear.scaler
    coef = linear.model.coefficients / np.asarray(scaler.scales)
    intercept = linear.model.intercept - float(coef @ np.asarray(scaler.means))
    return kernel_attributions(explained, LinearFunction(coef, intercept), background, weights, names, "linear_regression", seed=seed)


def explain_failures(spark: SparkSession, tables_dir: str) -> DataFrame:
    """The failure comparison of both models; the full attribution run behind it."""
    return reports.shap_failure_comparison(explain(spark, tables_dir).flagged)


def shap_importance(spark: SparkSession, tables_dir: str, n: int = 20, failures_only: bool = False) -> DataFrame:
    return reports.shap_importance(explain(spark, tables_dir).flagged, n, failures_only)


def shap_failure_comparison(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.shap_failure_comparison(explain(spark, tables_dir).flagged)


def top_failure_features(spark: SparkSession, tables_dir: str, n: int = 15) -> DataFrame:
    return reports.top_failure_features(shap_failure_comparison(spark, tables_dir), n)


def amplified_features(spark: SparkSession, tables_dir: str, n: int = 10) -> DataFrame:
    return reports.amplified_features(shap_failure_comparison(spark, tables_dir), n)


def shap_dependence(spark: SparkSession, tables_dir: str, n: int = 4) -> DataFrame:
    run = explain(spark, tables_dir)
    return reports.shap_dependence(run.flagged, reports.shap_failure_comparison(run.flagged), n)


def worst_case_waterfall(spark: SparkSession, tables_dir: str) -> DataFrame:
    return reports.worst_case_waterfall(explain(spark, tables_dir).flagged)


def kmeans_background(spark: SparkSession, tables_dir: str, k: int = 50, seed: int = 42, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Weighted, snapped k-means centroids of the rows to explain (raw features)."""
    names = features.feature_names(settings)
    ft = cut_lineage(build_features(spark, tables_dir, settings), "features")
    test = splits.test_rows(ft, settings)
    rows = cut_lineage(test.join(splits.sample_rows(test, 5000, seed), ["zone_id", "time_window"], "left_semi"), "explained-rows")
    return kmeans_centroids(rows, names, k, seed)


def kmeans_centroids(rows: DataFrame, names: list[str], k: int = 50, seed: int = 42) -> DataFrame:
    """``cluster, weight, features``: each centroid coordinate snapped to the nearest value
    its cluster's rows take; weight is the cluster's share of rows."""
    vec = assemble(rows.select(*[F.col(f).cast("double").alias(f) for f in names]), names)
    model = KMeans(k=k, seed=seed, featuresCol="vec", predictionCol="cluster").fit(vec)
    centers = model.clusterCenters()
    assigned = model.transform(vec)
    total = assigned.count()
    long = assigned.select(
        "cluster",
        F.posexplode(F.array(*[F.col(f) for f in names])).alias("pos", "value"),
    )
    center_rows = [(int(c), int(j), float(v)) for c, ctr in enumerate(centers) for j, v in enumerate(ctr)]
    ctr = rows.sparkSession.createDataFrame(center_rows, "cluster INT, pos INT, center DOUBLE")
    snapped = (
        long.join(F.broadcast(ctr), ["cluster", "pos"])
        .groupBy("cluster", "pos")
        .agg(F.min_by("value", F.struct(F.abs(F.col("value") - F.col("center")), F.col("value"))).alias("value"))
    )
    sizes = assigned.groupBy("cluster").agg((F.count(F.lit(1)) / F.lit(float(total))).alias("weight"))
    arr = snapped.groupBy("cluster").agg(F.sort_array(F.collect_list(F.struct("pos", "value"))).alias("_v"))
    return sizes.join(arr, "cluster").select(
        F.col("cluster").cast("int"), "weight", F.transform("_v", lambda s: s["value"]).alias("features")
    )
