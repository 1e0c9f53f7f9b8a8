"""Events to a dense zone x time-bucket demand panel.

The panel has one row for every bucket of the period and every zone of the
declared domain, zero where no trip started.  It is built in a single shuffle:
clean trips contribute a 1 per row, a generated grid contributes a 0 per cell,
and one ``groupBy`` sums them.  Map-side partial aggregation collapses the
trips of each cell before the exchange, so even a zone holding a third of all
trips sends at most one partial count per cell and task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.functions.calendar import ntz, time_bucket
from zonecast.settings import PipelineSettings

KEYS = ("zone_id", "time_window")


def bucket_grid(spark: SparkSession, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Every ``(time_window, zone_id)`` of the period and zone domain.

    Generated from ``spark.range`` (no join, no scan): cell ``i`` is zone
    ``lo + i div n_buckets`` at bucket ``i mod n_buckets``.  Buckets are the
    half-open ``[start, end)`` grid in zone-free wall-clock time, so every day
    has the same number of buckets, daylight-saving days included.
    """
    nb = settings.n_buckets
    ids = spark.range(settings.n_zones * nb)
    return ids.select(
        (ntz(settings.start) + F.make_dt_interval(mins=((F.col("id") % nb) * settings.bucket_minutes).cast("int"))).alias(
            "time_window"
        ),
        (F.floor(F.col("id") / nb) + settings.zone_lo).cast("int").alias("zone_id"),
    )


def bucketed_trips(clean: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Clean trips with the start of their bucket as ``time_window``."""
    return clean.select(
        time_bucket("pickup_datetime", settings.bucket_minutes).alias("time_window"),
        "zone_id",
        *[c for c in ("source_file",) if c in clean.columns],
    )


def count_demand(clean: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """``trip_count`` of the cells that have trips (sparse form of the panel)."""
    return (
        bucketed_trips(clean, settings)
        .groupBy("time_window", "zone_id")
        .agg(F.count(F.lit(1)).alias("trip_count"))
    )


def demand_panel(clean: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Dense panel ``(time_window, zone_id, trip_count)``; trip counts sum to the valid rows."""
    spark = clean.sparkSession
    trips = bucketed_trips(clean, settings).select("time_window", "zone_id", F.lit(1).cast("long").alias("n"))
    grid = bucket_grid(spark, settings).select("time_window", "zone_id", F.lit(0).cast("long").alias("n"))
    return (
        trips.unionByName(grid)
        .groupBy("time_window", "zone_id")
        .agg(F.sum("n").alias("trip_count"))
    )


def densify(counts: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Dense panel from sparse per-cell counts (cells may repeat: they are summed)."""
    spark = counts.sparkSession
    grid = bucket_grid(spark, settings).select("time_window", "zone_id", F.lit(0).cast("long").alias("trip_count"))
    return (
        counts.select("time_window", "zone_id", F.col("trip_count").cast("long"))
        .unionByName(grid)
        .groupBy("time_window", "zone_id")
        .agg(F.sum("trip_count").alias("trip_count"))
    )


def cross_file_cells(clean: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Cells whose trips came in two or more source files, with the largest file's share."""
    per_file = (
        bucketed_trips(clean, settings)
        .groupBy("zone_id", "time_window", "source_file")
        .agg(F.count(F.lit(1)).alias("c"))
    )
    return (
        per_file.groupBy("zone_id", "time_window")
        .agg(
            F.count(F.lit(1)).alias("n_files"),
            F.sum("c").alias("trip_count"),
            F.max("c").alias("largest"),
        )
        .where(F.col("n_files") >= 2)
        .select(
            "zone_id",
            "time_window",
            "n_files",
            "trip_count",
            (F.col("largest") / F.col("trip_count")).alias("largest_file_share"),
        )
    )


def panel_in_zone_order(panel: DataFrame) -> DataFrame:
    """Panel laid out for storage: ordered by zone and time, within files and from file to file.

    Readers that window over zones then find each zone's rows together.
    """
    return panel.repartitionByRange("zone_id").sortWithinPartitions("zone_id", "time_window")
