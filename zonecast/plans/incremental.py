"""Incremental stores: the demand panel fed file by file, the error table run by run.

The panel store publishes versions atomically (see ``sources.stages``); each
version holds the panel and the manifest of files merged into it, so the two
never disagree and a round stopped midway leaves the previous version whole.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.operators.errors import prediction_errors
from zonecast.operators.panel import bucket_grid, bucketed_trips
from zonecast.settings import PipelineSettings
from zonecast.sources import stages
from zonecast.sources.trips import clean_trips

DEFAULT = PipelineSettings()


def merge_into_panel(spark: SparkSession, store: str, trips: DataFrame, settings: PipelineSettings = DEFAULT) -> DataFrame:
    """Add the valid-trip counts of files not merged yet to the stored panel.

    ``trips`` holds raw trip rows with ``source_file``.  Rows of files already
    in the manifest are ignored, so a file arriving twice counts once.  The
    first round starts from the all-zero grid.  Returns the new stored panel.
    """
    current = stages.current_version(spark, store)
    if current is None:
        panel = bucket_grid(spark, settings).select("time_window", "zone_id", F.lit(0).cast("long").alias("trip_count"))
        merged = spark.createDataFrame([], "source_file STRING")
    else:
        panel = spark.read.parquet(os.path.join(current, "panel"))
        merged = spark.read.parquet(os.path.join(current, "manifest"))
    fresh = trips.join(merged, "source_file", "left_anti")
    counts = bucketed_trips(clean_trips(fresh, settings), settings).groupBy("time_window", "zone_id").agg(
        F.count(F.lit(1)).alias("trip_count")
    )
    new_panel = panel.unionByName(counts).groupBy("time_window", "zone_id").agg(F.sum("trip_count").alias("trip_count"))
    new_manifest = merged.unionByName(fresh.select("source_file").distinct()).distinct()
    version = stages.new_version_name()
    folder = os.path.join(store, version)
    new_panel.repartition("zone_id").sortWithinPartitions("zone_id", "time_window").write.parquet(os.path.join(folder, "panel"))
    # The manifest is small: one row per merged file.
    new_manifest.coalesce(1).write.parquet(os.path.join(folder, "manifest"))
    stages.publish_version(spark, store, version)
    return stored_panel(spark, store)


def stored_panel(spark: SparkSession, store: str) -> DataFrame:
    current = stages.current_version(spark, store)
    if current is None:
        raise FileNotFoundError(f"no complete panel in {store}")
    return spark.read.parquet(os.path.join(current, "panel")).select("time_window", "zone_id", "trip_count")


def merged_files(spark: SparkSession, store: str) -> DataFrame:
    current = stages.current_version(spark, store)
    return spark.read.parquet(os.path.join(current, "manifest"))


ERROR_TABLE_COLUMNS = ("run_id", "model", "zone_id", "time_window", "y_true", "y_pred", "abs_error", "threshold", "is_failure")


ERROR_TABLE_TYPES = ("bigint", "string", "int", "timestamp_ntz", "bigint", "double", "double", "double", "int")
#: Names the folder that holds each run's rows.
RUNS = "_RUNS.json"


def append_error_runs(spark: SparkSession, table_dir: str, forecasts: DataFrame, percentile: float = 85.0) -> None:
    """Flag the arriving runs and store them, replacing any earlier rows of those runs.

    Each round writes a folder of its own, partitioned by model.  Then one
    small file, replaced in a single step, points the arriving runs to it: a
    reader sees a run's old rows or its new ones, never both, even if the run
    comes back with fewer models.  Earlier runs aren't touched.
    """
    flagged = prediction_errors(forecasts, percentile=percentile).select(*ERROR_TABLE_COLUMNS)
    arrival = stages.new_version_name()
    folder = os.path.join(table_dir, f"arrival={arrival}")
    flagged.write.partitionBy("model").parquet(folder)
    # One number for each run: a short list, not data.
    arrived = [r[0] for r in spark.read.schema(flagged.schema).parquet(folder).select("run_id").distinct().collect()]
    runs = dict(stages.read_json(spark, os.path.join(table_dir, RUNS)) or [])
    stages.write_json(spark, os.path.join(table_dir, RUNS), [*(runs | dict.fromkeys(arrived, arrival)).items()])


def read_error_table(spark: SparkSession, table_dir: str) -> DataFrame:
    """The stored error table: each run's rows from its latest arrival."""
    runs = stages.read_json(spark, os.path.join(table_dir, RUNS)) or []
    schema = ", ".join(f"{c} {t}" for c, t in zip(ERROR_TABLE_COLUMNS, ERROR_TABLE_TYPES, strict=True))
    if not runs:
        return spark.createDataFrame([], schema)
    folders = sorted({os.path.join(table_dir, f"arrival={arrival}") for _, arrival in runs})
    rows = spark.read.schema(f"{schema}, arrival string").option("basePath", table_dir).parquet(*folders)
    current = spark.createDataFrame([tuple(r) for r in runs], "run_id long, arrival string")
    return rows.join(current, ["run_id", "arrival"], "left_semi").select(*ERROR_TABLE_COLUMNS)
