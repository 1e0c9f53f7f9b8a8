"""Jobs that split the feature table by time, fit the forecasters and compare them."""

from __future__ import annotations

import os
import zlib

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.models import forecasters as fc
from zonecast.models import sequence as seq
from zonecast.models import store
from zonecast.models.design import design_matrix as build_design_matrix, fit_scaler
from zonecast.operators import features, metrics, sequences, splits
from zonecast.plans.demand_jobs import build_features
from zonecast.session import cut_lineage, fresh_folder, storage_root
from zonecast.settings import ForestParams, PipelineSettings, SequenceParams
from zonecast.sources import stages

DEFAULT = PipelineSettings()


def _split_tables(spark: SparkSession, tables_dir: str, settings: PipelineSettings) -> tuple[DataFrame, DataFrame, DataFrame]:
    """Stored feature table and its train and test parts."""
    ft = cut_lineage(build_features(spark, tables_dir, settings), "features")
    return ft, splits.train_rows(ft, settings), splits.test_rows(ft, settings)


def standardized_features(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Train-only mean and population scale of each feature, in table order."""
    train = splits.train_rows(build_features(spark, tables_dir, settings), settings)
    return fit_scaler(train, features.feature_names(settings)).to_frame(spark)


def design_matrix(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Every feature row as ordered raw and scaled vectors with label and split."""
    ft = cut_lineage(build_features(spark, tables_dir, settings), "features")
    scaler = fit_scaler(splits.train_rows(ft, settings), features.feature_names(settings))
    return build_design_matrix(splits.with_split(ft, settings), scaler)


def sequence_windows(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """48-step scaled sequences per zone within the fit, validation and test splits."""
    ft = cut_lineage(build_features(spark, tables_dir, settings), "features")
    scaler = fit_scaler(splits.train_rows(ft, settings), features.feature_names(settings))
    design = build_design_matrix(splits.with_split(ft, settings, validation=True), scaler)
    return sequences.sequence_windows(design, settings.sequence.length)


def _sequence_design(spark: SparkSession, tables_dir: str, settings: PipelineSettings, ft: DataFrame | None = None) -> DataFrame:
    """Design rows with the fit, validation and test split, stored once for the epochs to reread."""
    if ft is None:
        ft = cut_lineage(build_features(spark, tables_dir, settings), "features")
    scaler = fit_scaler(splits.train_rows(ft, settings), features.feature_names(settings))
    design = build_design_matrix(splits.with_split(ft, settings, validation=True), scaler)
    return cut_lineage(design.select("zone_id", "time_window", "split", "label", "scaled"), "sequence-design")


def _sequence_store(spark: SparkSession, tables_dir: str, params: SequenceParams, settings: PipelineSettings) -> str:
    """Model-store folder of the recurrent forecaster fitted on these inputs and settings."""
    key = zlib.crc32(repr((os.path.abspath(tables_dir), params, settings)).encode())
    return os.path.join(storage_root(spark), f"sequence-model-{key:08x}")


def fitted_sequence_model(
    spark: SparkSession,
    tables_dir: str,
    params: SequenceParams = SequenceParams(),
    force: bool = False,
    settings: PipelineSettings = DEFAULT,
    feature_rows: DataFrame | None = None,
) -> tuple[seq.SequenceModel, DataFrame]:
    """The stored recurrent forecaster for these inputs, fitting and storing it if absent.

    ``feature_rows`` is the feature table when the caller has it stored
    already.  Returns the model and the design rows it was fitted on.
    """
    design = _sequence_design(spark, tables_dir, settings, feature_rows)
    store = _sequence_store(spark, tables_dir, params, settings)
    current = stages.current_version(spark, store)
    if current is not None and not force:
        return seq.load_sequence_model(spark, current), design
    part = lambda name: design.where(F.col("split") == name)
    model = seq.fit_sequence_model(part("fit"), part("validation"), len(features.feature_names(settings)), params)
    version = stages.new_version_name()
    seq.save_sequence_model(spark, model, os.path.join(store, version))
    stages.publish_version(spark, store, version)
    return model, design


def sequence_model_fit(spark: SparkSession, tables_dir: str, params: SequenceParams = SequenceParams(), settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Fit (or reuse) the recurrent forecaster; one row per epoch with its losses."""
    model, _ = fitted_sequence_model(spark, tables_dir, params, settings=settings)
    return model.history_frame(spark)


def sequence_forecast(spark: SparkSession, tables_dir: str, params: SequenceParams = SequenceParams(), settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Score every test sequence with the stored (or newly fitted) recurrent forecaster."""
    model, design = fitted_sequence_model(spark, tables_dir, params, settings=settings)
    return seq.sequence_forecast(design.where(F.col("split") == "test"), model)


def fitted_linear(train: DataFrame, settings: PipelineSettings = DEFAULT) -> fc.LinearForecaster:
    """The stored least-squares forecaster for these rows, fitted if there is none."""
    names = features.feature_names(settings)
    return store.fitted(train.sparkSession, "linear-forecaster", train, tuple(names), lambda: fc.fit_linear(train, names), store.save_linear, store.load_linear)


def fitted_forest(train: DataFrame, params: ForestParams = ForestParams(), settings: PipelineSettings = DEFAULT) -> fc.ForestForecaster:
    """The stored forest forecaster for these rows, fitted if there is none."""
    names = features.feature_names(settings)
    return store.fitted(train.sparkSession, "forest-forecaster", train, (*names, params), lambda: fc.fit_forest(train, names, params), store.save_forest, store.load_forest)


def linear_forecast(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Score the test rows one step ahead by least squares; the fitted model is kept."""
    _, train, test = _split_tables(spark, tables_dir, settings)
    return fc.scored("linear_regression", fitted_linear(train, settings).raw_predictions(test))


def forest_forecast(spark: SparkSession, tables_dir: str, params: ForestParams = ForestParams(), settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Score the test rows one step ahead by the forest; the fitted model is kept."""
    _, train, test = _split_tables(spark, tables_dir, settings)
    return fc.scored("random_forest", fitted_forest(train, params, settings).raw_predictions(test))


def model_comparison(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    forest: ForestParams = ForestParams(),
    settings: PipelineSettings = DEFAULT,
) -> DataFrame:
    """Fit both forecasters, store test predictions side by side, metrics and models.

    Returns one metrics row per model.
    """
    out_dir = out_dir or fresh_folder(spark, "model-comparison")
    _, train, test = _split_tables(spark, tables_dir, settings)
    linear, forest_model = fitted_linear(train, settings), fitted_forest(train, forest, settings)
    preds = fc.scored("linear_regression", linear.raw_predictions(test)).unionByName(
        fc.scored("random_forest", forest_model.raw_predictions(test))
    )
    preds = cut_lineage(preds, "test-predictions")
    wide = metrics.predictions_wide(preds.withColumn("run_id", F.lit(0)), ("linear_regression", "random_forest"))
    stages.write_stage(wide.drop("run_id"), os.path.join(out_dir, "predictions"))
    table = metrics.model_metrics(preds, ["model"])
    stages.write_stage(table, os.path.join(out_dir, "metrics"))
    store.save_all({"linear_regression": linear, "random_forest": forest_model}, os.path.join(out_dir, "models"))
    return stages.read_stage(spark, os.path.join(out_dir, "metrics")).select("model", "MAE", "RMSE", "MAPE")


def model_store(
    spark: SparkSession,
    tables_dir: str,
    forest: ForestParams = ForestParams(),
    sequence: SequenceParams | None = SequenceParams(),
    settings: PipelineSettings = DEFAULT,
) -> DataFrame:
    """Fit, save, load back and rescore: per model, rows scored and the largest difference.

    Covers both regressors with the scaler and, unless ``sequence`` is None,
    the recurrent forecaster's weights.
    """
    out_dir = fresh_folder(spark, "model-store")
    ft, train, test = _split_tables(spark, tables_dir, settings)
    models = {"linear_regression": fitted_linear(train, settings), "random_forest": fitted_forest(train, forest, settings)}
    store.save_all(models, os.path.join(out_dir, "models"))
    loaded = store.load_all(spark, os.path.join(out_dir, "models"))
    keys = ["zone_id", "time_window"]
    pairs = []
    for name, model in models.items():
        pa = model.raw_predictions(test).select(*keys, F.col("y_pred_raw").alias("a"))
        pb = loaded[name].raw_predictions(test).select(*keys, F.col("y_pred_raw").alias("b"))
        pairs.append((name, pa, pb))
    if sequence is not None:
        lstm, design = fitted_sequence_model(spark, tables_dir, sequence, settings=settings, feature_rows=ft)
        folder = os.path.join(out_dir, "models", "lstm")
        seq.save_sequence_model(spark, lstm, folder)
        lstm2 = seq.load_sequence_model(spark, folder)
        test_rows = design.where(F.col("split") == "test")
        pa = seq.sequence_forecast(test_rows, lstm).select(*keys, F.col("y_pred").alias("a"))
        pb = seq.sequence_forecast(test_rows, lstm2).select(*keys, F.col("y_pred").alias("b"))
        pairs.append(("lstm", pa, pb))
    parts = [
        pa.join(pb, keys).agg(
            F.lit(name).alias("model"),
            F.count(F.lit(1)).alias("n_rows"),
            F.max(F.abs(F.col("a") - F.col("b"))).alias("max_abs_difference"),
        )
        for name, pa, pb in pairs
    ]
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
