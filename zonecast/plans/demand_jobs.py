"""Jobs from trip files to the demand panel, the feature table and the splits.

Each job takes a session and the folder holding the input tables and returns
a DataFrame.  Jobs that store tables write under the shared storage folder
(``spark.checkpoint.dir``) unless given a folder.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators import explore, features, panel, splits
from zonecast.operators.errors import error_columns, flag_failures
from zonecast.operators.slices import failures_by_hour
from zonecast.plans.tables import TableFolder
from zonecast.session import cut_lineage, fresh_folder
from zonecast.settings import PipelineSettings
from zonecast.sources import stages
from zonecast.sources import trips as trip_src

DEFAULT = PipelineSettings()


# ---------------------------------------------------------------- ingest


def trip_ingest(spark: SparkSession, tables_dir: str, out_dir: str | None = None, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Validate trip rows; store clean trips and the rejected rows with a reason.

    Returns the stored clean trips ``(pickup_datetime, zone_id, source_file)``.
    """
    out_dir = out_dir or fresh_folder(spark, "trip-ingest")
    raw = TableFolder(tables_dir).trips(spark)
    stages.write_stage(trip_src.quarantined_trips(raw, settings), os.path.join(out_dir, "rejected_trips"))
    stages.write_stage(trip_src.clean_trips(raw, settings), os.path.join(out_dir, "clean_trips"))
    return stages.read_stage(spark, os.path.join(out_dir, "clean_trips"))


def valid_trips_per_file(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return trip_src.trips_per_file(TableFolder(tables_dir).trips(spark), settings)


# ---------------------------------------------------------------- panel


def build_panel(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Lazy dense panel from the trip table."""
    return panel.demand_panel(TableFolder(tables_dir).clean_trips(spark, settings), settings)


def stored_panel(spark: SparkSession, tables_dir: str, store: str | None = None, force: bool = False, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """The stored panel if a complete one exists, else build, store and return it.

    The panel is stored partitioned by zone and sorted by zone and time.
    """
    store = store or fresh_folder(spark, "panel")
    return stages.materialize_stage(
        spark,
        store,
        lambda: panel.panel_in_zone_order(build_panel(spark, tables_dir, settings)),
        force=force,
    )


def demand_panel(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return stored_panel(spark, tables_dir, settings=settings)


def monthly_folder_panel(spark: SparkSession, folder: str, store: str | None = None, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Build and store the panel from a folder of monthly trip files, and report each month.

    A missing month is logged and skipped.  Returns, for each month, whether
    its file was found, the file's valid trips and the month's trips in the
    panel; late trips count where they were picked up.
    """
    store = store or fresh_folder(spark, "folder-panel")
    files = trip_src.monthly_trip_files(spark, folder, settings.start.year)
    clean = trip_src.clean_trips(trip_src.read_monthly_files(spark, files, settings), settings)
    stages.write_stage(panel.panel_in_zone_order(panel.demand_panel(clean, settings)), store)
    months = spark.createDataFrame([(m, m in files) for m in range(1, 13)], "month int, file_found boolean")
    delivered = clean.groupBy(F.col("source_file").cast("int").alias("month")).agg(F.count(F.lit(1)).alias("file_trips"))
    counted = stages.read_stage(spark, store).groupBy(F.month("time_window").alias("month")).agg(F.sum("trip_count").alias("panel_trips"))
    joined = months.join(delivered, "month", "left").join(counted, "month", "left")
    return joined.select("month", "file_found", *(F.coalesce(c, F.lit(0).cast("long")).alias(c) for c in ("file_trips", "panel_trips")))


def cross_file_cells(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return panel.cross_file_cells(TableFolder(tables_dir).clean_trips(spark, settings), settings)


def _materialised_panel(spark: SparkSession, tables_dir: str, settings: PipelineSettings) -> DataFrame:
    """The panel checkpointed in shared storage: later stages read it several times."""
    return cut_lineage(build_panel(spark, tables_dir, settings), "panel")


# ---------------------------------------------------------------- features


def holiday_calendar(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return features.holiday_calendar(TableFolder(tables_dir).holidays(spark), settings)


def zone_lookup(spark: SparkSession, tables_dir: str) -> DataFrame:
    return TableFolder(tables_dir).zones(spark)


def calendar_features(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    p = build_panel(spark, tables_dir, settings).select("time_window", "zone_id")
    cal = features.calendar_features(p, TableFolder(tables_dir).holidays(spark), settings)
    return cal.select("time_window", "zone_id", *features.CALENDAR_FEATURES)


def lag_rolling_features(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    lr = features.lag_rolling_features(build_panel(spark, tables_dir, settings), settings)
    return lr.drop("trip_count")


def zone_profiles(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    p = _materialised_panel(spark, tables_dir, settings)
    cutoff = features.time_cutoff(p, settings.profile_share).scalar()
    return features.zone_profiles(p, cutoff, settings)


def build_features(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Lazy feature table over a panel written once to shared storage.

    Left lazy so that a reader selecting a few columns only computes those.
    """
    p = _materialised_panel(spark, tables_dir, settings)
    return features.feature_table(p, TableFolder(tables_dir).holidays(spark), settings)


def feature_table(spark: SparkSession, tables_dir: str, store: str | None = None, force: bool = False, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Build (or reuse) the stored panel and the stored feature table.

    Fails when no panel is stored and none can be built from the trip table.
    """
    store = store or fresh_folder(spark, "stages")
    p = stored_panel(spark, tables_dir, os.path.join(store, "panel"), force, settings)
    holidays = TableFolder(tables_dir).holidays(spark)
    return stages.materialize_stage(
        spark,
        os.path.join(store, "features"),
        lambda: features.feature_table(p, holidays, settings),
        force=force,
        repartition_by=["zone_id"],
        sort_within=["zone_id", "time_window"],
    )


def time_cutoffs(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return splits.time_cutoffs(build_panel(spark, tables_dir, settings), settings)


def split_summary(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return splits.split_summary(build_features(spark, tables_dir, settings), settings)


def sample_zones(spark: SparkSession, tables_dir: str, n: int = 20, seed: int = 42, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return splits.sample_zones(build_panel(spark, tables_dir, settings), n, seed)


def zone_features(spark: SparkSession, tables_dir: str, n: int = 20, seed: int = 42, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Feature rows of a seeded sample of zones (the modelling restriction)."""
    p = _materialised_panel(spark, tables_dir, settings)
    ft = features.feature_table(p, TableFolder(tables_dir).holidays(spark), settings)
    return splits.filter_zones(ft, splits.sample_zones(p, n, seed))


def sample_rows(spark: SparkSession, tables_dir: str, n: int = 5000, seed: int = 42, settings: PipelineSettings = DEFAULT) -> DataFrame:
    ft = build_features(spark, tables_dir, settings)
    return splits.sample_rows(splits.test_rows(ft, settings), n, seed)


# ---------------------------------------------------------------- exploration


def panel_summary(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return explore.panel_summary(build_panel(spark, tables_dir, settings))


def zero_demand_share(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return explore.zero_demand_share(build_panel(spark, tables_dir, settings))


def describe_demand(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return explore.describe_demand(_materialised_panel(spark, tables_dir, settings))


def demand_by_hour(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return explore.demand_by_hour(build_panel(spark, tables_dir, settings))


def demand_by_day(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return explore.demand_by_day(build_panel(spark, tables_dir, settings))


def demand_heatmap(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return explore.demand_heatmap(build_panel(spark, tables_dir, settings))


def demand_histogram(spark: SparkSession, tables_dir: str, bins: int = 100, nonzero: bool = False, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return explore.demand_histogram(_materialised_panel(spark, tables_dir, settings), bins, nonzero)


def nonzero_percentiles(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return explore.nonzero_percentiles(_materialised_panel(spark, tables_dir, settings))


def approx_nonzero_percentiles(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return explore.approx_nonzero_percentiles(build_panel(spark, tables_dir, settings))


def monthly_demand(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    return explore.monthly_demand(build_panel(spark, tables_dir, settings))


def feature_correlation(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    ft = build_features(spark, tables_dir, settings)
    return explore.feature_correlation(ft, features.feature_names(settings))


def top_demand_zones(spark: SparkSession, tables_dir: str, n: int = 20, settings: PipelineSettings = DEFAULT) -> DataFrame:
    tf = TableFolder(tables_dir)
    return explore.top_demand_zones(build_panel(spark, tables_dir, settings), tf.zones(spark), n)


# ---------------------------------------------------------------- the profile forecast


def hourly_failure_slice(spark: SparkSession, tables_dir: str, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """In which hours does a zone-hour profile forecast fail most?

    From the trip table: panel, features, the test split, then each test cell
    forecast by its ``zone_hour_mean``; errors flagged at the 85th percentile
    over all test rows, reported per hour with the threshold.
    """
    ft = build_features(spark, tables_dir, settings)
    test = splits.test_rows(ft, settings)
    preds = test.select(
        F.lit("zone_hour_mean").alias("model"),
        "zone_id",
        "time_window",
        F.col("trip_count").alias("y_true"),
        F.col("zone_hour_mean").alias("y_pred"),
    )
    # The thresholds read the errors several times: store them once.
    errors = cut_lineage(error_columns(preds, ["model"]), "profile-errors")
    flagged = flag_failures(errors, ["model"], settings.failure_percentile)
    hourly = failures_by_hour(flagged, ["model", "threshold"])
    return hourly.select(
        "hour", "total_predictions", "failures", "failure_rate", "mean_abs_error", "mean_abs_error_failures", "threshold"
    )
