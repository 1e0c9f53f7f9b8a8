"""Trip records: declared schema, per-row validation and clean-trip extraction.

Only the pickup time and zone decide whether a row counts as demand; the file
that delivered it never does, so a late row filed under a later month stays.
"""

from __future__ import annotations

import logging
import os
from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from zonecast.functions.calendar import ntz
from zonecast.settings import PipelineSettings
from zonecast.sources.stages import path_exists

log = logging.getLogger(__name__)

# Columns of a monthly trip file, as delivered.
TRIP_SCHEMA = T.StructType(
    [
        T.StructField("VendorID", T.LongType()),
        T.StructField("tpep_pickup_datetime", T.TimestampNTZType()),
        T.StructField("tpep_dropoff_datetime", T.TimestampNTZType()),
        T.StructField("passenger_count", T.DoubleType()),
        T.StructField("trip_distance", T.DoubleType()),
        T.StructField("RatecodeID", T.DoubleType()),
        T.StructField("store_and_fwd_flag", T.StringType()),
        T.StructField("PULocationID", T.LongType()),
        T.StructField("DOLocationID", T.LongType()),
        T.StructField("payment_type", T.LongType()),
        T.StructField("fare_amount", T.DoubleType()),
        T.StructField("extra", T.DoubleType()),
        T.StructField("mta_tax", T.DoubleType()),
        T.StructField("tip_amount", T.DoubleType()),
        T.StructField("tolls_amount", T.DoubleType()),
        T.StructField("improvement_surcharge", T.DoubleType()),
        T.StructField("total_amount", T.DoubleType()),
        T.StructField("congestion_surcharge", T.DoubleType()),
        T.StructField("source_file", T.StringType()),
    ]
)

# The columns demand is built from.
DEMAND_COLUMNS = ("tpep_pickup_datetime", "PULocationID", "source_file")

# Reasons a trip row is rejected, in the order the tests are applied.
REJECT_REASONS = ("null_time", "out_of_year", "null_zone", "zone_out_of_range")


def read_trips(spark: SparkSession, path: str | Sequence[str], columns: Sequence[str] = DEMAND_COLUMNS) -> DataFrame:
    """Read trip files with the declared schema, keeping only ``columns``.

    Reading with a declared schema skips inference; selecting the columns first
    lets the Parquet scan read just those.  A table without ``source_file``
    gets the name of the file each row came from.
    """
    paths = [path] if isinstance(path, str) else list(path)
    probe = spark.read.parquet(*paths)
    present = set(probe.columns)
    wanted = [c for c in columns if c in present]
    schema = T.StructType([f for f in TRIP_SCHEMA.fields if f.name in wanted])
    df = spark.read.schema(schema).parquet(*paths)
    if "source_file" in columns and "source_file" not in present:
        df = df.withColumn("source_file", F.col("_metadata.file_name"))
    return df.select(*[c for c in columns])


def monthly_trip_files(spark: SparkSession, folder: str, year: int) -> dict[int, str]:
    """Paths of ``yellow_tripdata_<year>-<MM>.parquet`` by month, on any storage Spark reads.

    A missing month is logged and skipped; no file at all is an error.
    """
    found = {}
    for month in range(1, 13):
        path = os.path.join(folder, f"yellow_tripdata_{year}-{month:02d}.parquet")
        if path_exists(spark, path):
            found[month] = path
        else:
            log.warning("trip file for %d-%02d not found: %s", year, month, path)
    if not found:
        raise FileNotFoundError(f"no trip files for {year} in {folder}")
    return found


def read_monthly_files(spark: SparkSession, files: dict[int, str], settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Read monthly files, whose zone may be stored as any number type, as one table.

    ``source_file`` is the month of the file that a row came from.
    """
    parts = []
    for month, path in files.items():
        zone = F.nanvl(F.col("PULocationID").cast("double"), F.lit(None).cast("double"))
        # A fraction is dropped, but never brings a zone into the range.
        zone = F.when(zone > settings.zone_hi, F.ceil(zone)).otherwise(F.floor(zone)).cast("long")
        time = F.col("tpep_pickup_datetime").cast("timestamp_ntz")
        parts.append(spark.read.parquet(path).select(time.alias("tpep_pickup_datetime"), zone.alias("PULocationID"), F.lit(str(month)).alias("source_file")))
    return reduce(DataFrame.unionByName, parts)


def reject_reason(trips: DataFrame, settings: PipelineSettings = PipelineSettings()) -> Column:
    """The first failing test of a trip row, or NULL for a valid row."""
    t = F.col("tpep_pickup_datetime")
    z = F.col("PULocationID")
    in_period = (t >= ntz(settings.start)) & (t < ntz(settings.end))
    return (
        F.when(t.isNull(), F.lit("null_time"))
        .when(~in_period, F.lit("out_of_year"))
        .when(z.isNull(), F.lit("null_zone"))
        .when(~z.between(settings.zone_lo, settings.zone_hi), F.lit("zone_out_of_range"))
    )


def valid_trip_filter(settings: PipelineSettings = PipelineSettings()) -> Column:
    """Pushable predicate for valid rows: a plain range test on time and zone."""
    t = F.col("tpep_pickup_datetime")
    z = F.col("PULocationID")
    return (
        t.isNotNull()
        & (t >= ntz(settings.start))
        & (t < ntz(settings.end))
        & z.isNotNull()
        & (z >= settings.zone_lo)
        & (z <= settings.zone_hi)
    )


def clean_trips(trips: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Valid rows as ``(pickup_datetime, zone_id, source_file)``; repeats all kept."""
    return trips.where(valid_trip_filter(settings)).select(
        F.col("tpep_pickup_datetime").alias("pickup_datetime"),
        F.col("PULocationID").cast("int").alias("zone_id"),
        F.col("source_file"),
    )


def quarantined_trips(trips: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Rejected rows with their ``reject_reason``."""
    return trips.withColumn("reject_reason", reject_reason(trips, settings)).where(
        F.col("reject_reason").isNotNull()
    )


def trips_per_file(trips: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Valid and rejected row counts per ``source_file``, rejects split by reason."""
    reason = reject_reason(trips, settings)
    return (
        trips.select("source_file", reason.alias("reason"))
        .groupBy("source_file")
        .agg(
            F.count(F.lit(1)).alias("input_rows"),
            F.count_if(F.col("reason").isNull()).alias("valid_trips"),
            F.count_if(F.col("reason").isNotNull()).alias("rejected_rows"),
            *[F.count_if(F.col("reason") == r).alias(r) for r in REJECT_REASONS],
        )
    )
