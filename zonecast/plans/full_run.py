"""The whole workflow in one job: trip files to panel, features, forecasters,
failure report, attributions and the tables behind every chart.

Every stage is stored under one output folder as a stage table that a reader
never sees half written, and later stages read the stored tables rather than
recomputing them.  The job returns a manifest: one row per stored table with
its row count and folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.attribution import reports
from zonecast.attribution.linear_shap import linear_shap
from zonecast.attribution.tree_shap import tree_shap
from zonecast.models import forecasters as fc, store
from zonecast.models import sequence as seq
from zonecast.operators import explore, features, metrics, splits
from zonecast.operators.errors import prediction_errors
from zonecast.plans import demand_jobs, forecast_jobs, model_jobs
from zonecast.plans.tables import TableFolder
from zonecast.session import fresh_folder
from zonecast.settings import ForestParams, PipelineSettings, SequenceParams
from zonecast.sources import stages

DEFAULT = PipelineSettings()


def _store(tables: dict[str, DataFrame], folder: str, manifest: list[tuple[str, str]], prefix: str) -> None:
    for name, df in tables.items():
        path = os.path.join(folder, name)
        stages.write_stage(df, path)
        manifest.append((f"{prefix}/{name}", path))


def full_run(
    spark: SparkSession,
    tables_dir: str,
    out_dir: str | None = None,
    forest: ForestParams = ForestParams(),
    sequence: SequenceParams | None = SequenceParams(),
    explain_rows: int = 5000,
    settings: PipelineSettings = DEFAULT,
) -> DataFrame:
    """Run and store every stage; ``sequence=None`` leaves out the recurrent forecaster.

    Returns ``stage, rows, folder`` for every stored table.
    """
    out_dir = out_dir or fresh_folder(spark, "full-run")
    tf = TableFolder(tables_dir)
    zones = tf.zones(spark)
    manifest: list[tuple[str, str]] = []

    # Panel and feature table, reused if a complete earlier run left them.
    ft = demand_jobs.feature_table(spark, tables_dir, store=os.path.join(out_dir, "stages"), settings=settings)
    manifest += [("stages/panel", os.path.join(out_dir, "stages", "panel")), ("stages/features", os.path.join(out_dir, "stages", "features"))]
    panel = stages.read_stage(spark, os.path.join(out_dir, "stages", "panel"))

    names = features.feature_names(settings)
    _store(
        {
            "panel_summary": explore.panel_summary(panel),
            "zero_demand_share": explore.zero_demand_share(panel),
            "describe_demand": explore.describe_demand(panel),
            "demand_by_hour": explore.demand_by_hour(panel),
            "demand_by_day": explore.demand_by_day(panel),
            "demand_heatmap": explore.demand_heatmap(panel),
            "demand_histogram": explore.demand_histogram(panel),
            "nonzero_demand_histogram": explore.demand_histogram(panel, nonzero=True),
            "nonzero_percentiles": explore.nonzero_percentiles(panel),
            "monthly_demand": explore.monthly_demand(panel),
            "top_demand_zones": explore.top_demand_zones(panel, zones),
            "feature_correlation": explore.feature_correlation(ft, names),
            "split_summary": splits.split_summary(ft, settings),
        },
        os.path.join(out_dir, "exploration"),
        manifest,
        "exploration",
    )

    # Forecasters on the time-ordered split; test forecasts of every model.
    train, test = splits.train_rows(ft, settings), splits.test_rows(ft, settings)
    linear, forest_model = model_jobs.fitted_linear(train, settings), model_jobs.fitted_forest(train, forest, settings)
    models_dir = os.path.join(out_dir, "models")
    store.save_all({"linear_regression": linear, "random_forest": forest_model}, models_dir)
    preds = fc.scored("linear_regression", linear.raw_predictions(test)).unionByName(
        fc.scored("random_forest", forest_model.raw_predictions(test))
    ).select("model", "zone_id", "time_window", "y_true", "y_pred")
    if sequence is not None:
        lstm, design = model_jobs.fitted_sequence_model(spark, tables_dir, sequence, settings=settings, feature_rows=ft)
        seq.save_sequence_model(spark, lstm, os.path.join(models_dir, "lstm"))
        preds = preds.unionByName(seq.sequence_forecast(design.where(F.col("split") == "test"), lstm))
    preds_dir = os.path.join(out_dir, "predictions")
    stages.write_stage(preds.withColumn("run_id", F.lit(0).cast("long")), preds_dir, partition_by=["model"])
    preds = stages.read_stage(spark, preds_dir).select("run_id", "model", "zone_id", "time_window", "y_true", "y_pred")
    manifest.append(("predictions", preds_dir))
    _store(
        {"metrics": metrics.model_metrics(preds), "predictions_wide": metrics.predictions_wide(preds)},
        os.path.join(out_dir, "comparison"),
        manifest,
        "comparison",
    )

    # Failure report over all test forecasts, with the chart tables.
    report_dir = os.path.join(out_dir, "failures")
    errors, written = forecast_jobs.store_failure_report(spark, prediction_errors(preds), zones, report_dir, charts=True)
    for name in written:
        manifest.append((f"failures/{name}", os.path.join(report_dir, name)))

    # Attributions of the linear and forest forecasts on one seeded sample.
    explained = test.join(splits.sample_rows(test, explain_rows, settings.seed), ["zone_id", "time_window"], "left_semi")
    lin = linear_shap(explained, linear.model.coefficients.tolist(), linear.model.intercept, linear.scaler)
    tree = tree_shap(explained, forest_model.forest)
    attr_dir = os.path.join(out_dir, "attributions")
    stages.write_stage(lin.unionByName(tree), os.path.join(attr_dir, "values"), partition_by=["model"])
    manifest.append(("attributions/values", os.path.join(attr_dir, "values")))
    attributions = stages.read_stage(spark, os.path.join(attr_dir, "values"))
    flagged = reports.with_failure_flags(attributions, errors.where(F.col("model").isin("linear_regression", "random_forest")).drop("run_id"))
    comparison = reports.shap_failure_comparison(flagged)
    _store(
        {
            "importance": reports.shap_importance(flagged),
            "failure_importance": reports.shap_importance(flagged, failures_only=True),
            "failure_comparison": comparison,
            "top_failure_features": reports.top_failure_features(comparison),
            "amplified_features": reports.amplified_features(comparison),
            "dependence": reports.shap_dependence(flagged, comparison),
            "worst_case_waterfall": reports.worst_case_waterfall(flagged),
        },
        attr_dir,
        manifest,
        "attributions",
    )

    counted = [(name, stages.read_stage(spark, path).count(), path) for name, path in manifest]
    return spark.createDataFrame(counted, "stage STRING, rows BIGINT, folder STRING")
