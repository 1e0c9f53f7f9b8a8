"""Streaming jobs: live demand counts and live hourly failure rates.

Both use the same exactly-once pattern.  Spark's checkpoint keeps source
offsets and aggregation state; each micro-batch is written by
``foreachBatch`` into a folder named after its batch id, overwriting it, so a
batch replayed after a restart replaces its own output instead of adding to
it.  Readers take, per key, the row of the latest batch.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from zonecast.operators.errors import prediction_errors
from zonecast.operators.panel import bucketed_trips
from zonecast.operators.slices import failures_by_hour
from zonecast.settings import PipelineSettings
from zonecast.sources.tables import FORECAST_SCHEMA
from zonecast.sources.trips import TRIP_SCHEMA, clean_trips

DEFAULT = PipelineSettings()


def _arriving(spark: SparkSession, schema: StructType, source_dir: str, files_per_batch: int | None) -> DataFrame:
    """The files of ``source_dir`` as a stream.

    A batch takes all files present unless ``files_per_batch`` limits it.  Each
    batch has fixed costs, so their number should follow how often a job is
    started, not into how many files its writers split their rows.
    """
    reader = spark.readStream.schema(schema)
    if files_per_batch is not None:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    return reader.parquet(source_dir)


def _latest_per_key(df: DataFrame, keys: list[str]) -> DataFrame:
    w = Window.partitionBy(*keys).orderBy(F.desc("batch_id"))
    return df.withColumn("_r", F.row_number().over(w)).where(F.col("_r") == 1).drop("_r", "batch_id")


# ---------------------------------------------------------------- demand counts


def start_demand_stream(
    spark: SparkSession,
    source_dir: str,
    sink_dir: str,
    checkpoint_dir: str,
    settings: PipelineSettings = DEFAULT,
    files_per_batch: int | None = None,
):
    """Count valid trips per zone and bucket as trip files arrive in ``source_dir``.

    No watermark: a late trip still updates its bucket, however old.  The
    state holds one count per zone and bucket seen, which the calendar
    bounds.  Runs until the files present are consumed.
    """
    cols = ["tpep_pickup_datetime", "PULocationID", "source_file"]
    schema = TRIP_SCHEMA.__class__([f for f in TRIP_SCHEMA.fields if f.name in cols])
    stream = _arriving(spark, schema, source_dir, files_per_batch)
    counts = (
        bucketed_trips(clean_trips(stream, settings), settings)
        .groupBy("time_window", "zone_id")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        batch.write.mode("overwrite").parquet(os.path.join(sink_dir, f"batch_id={batch_id}"))

    return (
        counts.writeStream.outputMode("update")
        .foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_demand_counts(spark: SparkSession, sink_dir: str) -> DataFrame:
    """Latest count of every zone and bucket written by the stream."""
    rows = spark.read.parquet(sink_dir)
    return _latest_per_key(rows, ["zone_id", "time_window"]).select("time_window", "zone_id", "trip_count")


# ---------------------------------------------------------------- failure rates


def start_failure_rate_stream(spark: SparkSession, source_dir: str, store_dir: str, checkpoint_dir: str, files_per_batch: int | None = None):
    """Keep per-hour failure rates of stored forecasts current as rows arrive.

    A failure threshold depends on every row of its run and model, so each
    batch first stores its rows, then recomputes the hourly report of just the
    run and model groups the batch touched, over all their stored rows.  Small
    batches would therefore read the stored rows again and again.
    """
    stream = _arriving(spark, FORECAST_SCHEMA, source_dir, files_per_batch)
    rows_dir = os.path.join(store_dir, "rows")
    report_dir = os.path.join(store_dir, "reports")

    def write_batch(batch: DataFrame, batch_id: int) -> None:
        session = batch.sparkSession
        batch.select("run_id", "model", "zone_id", "time_window", "y_true", "y_pred").write.mode("overwrite").parquet(
            os.path.join(rows_dir, f"batch_id={batch_id}")
        )
        touched = session.read.parquet(os.path.join(rows_dir, f"batch_id={batch_id}")).select("run_id", "model").distinct()
        stored = session.read.parquet(rows_dir).where(F.col("batch_id") <= batch_id).drop("batch_id")
        rows = stored.join(touched, ["run_id", "model"], "left_semi")
        report = failures_by_hour(prediction_errors(rows))
        report.write.mode("overwrite").parquet(os.path.join(report_dir, f"batch_id={batch_id}"))

    return (
        stream.writeStream.foreachBatch(write_batch)
        .option("checkpointLocation", checkpoint_dir)
        .trigger(availableNow=True)
        .start()
    )


def current_failure_rates(spark: SparkSession, store_dir: str) -> DataFrame:
    """Per run and model, the hourly report of the latest batch that touched it."""
    reports = spark.read.parquet(os.path.join(store_dir, "reports"))
    latest = reports.groupBy("run_id", "model").agg(F.max("batch_id").alias("batch_id"))
    current = reports.join(latest, ["run_id", "model", "batch_id"], "left_semi").drop("batch_id")
    return current.select(
        "run_id", "model", "hour", "total_predictions", "failures", "failure_rate", "mean_abs_error", "mean_abs_error_failures"
    )
