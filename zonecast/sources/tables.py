"""Dimension and forecast tables: zone lookup, holiday list, stored forecasts."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

# Stored one-step-ahead forecasts, one row per run, model, zone and bucket.
FORECAST_SCHEMA = T.StructType(
    [
        T.StructField("forecast_id", T.LongType()),
        T.StructField("run_id", T.LongType()),
        T.StructField("model", T.StringType()),
        T.StructField("zone_id", T.IntegerType()),
        T.StructField("time_window", T.TimestampNTZType()),
        T.StructField("y_true", T.LongType()),
        T.StructField("y_pred", T.DoubleType()),
    ]
)


def read_zone_lookup(spark: SparkSession, path: str) -> DataFrame:
    """Zone dimension from Parquet or a headed CSV: ``LocationID, Zone, Borough``.

    Columns are picked by name and names are kept exactly as stored (blanks,
    case, Unicode and NULL included).
    """
    if path.lower().endswith(".csv"):
        raw = spark.read.option("header", True).csv(path)
    else:
        raw = spark.read.parquet(path)
    return zone_lookup(raw)


def zone_lookup(raw: DataFrame) -> DataFrame:
    return raw.select(
        F.col("LocationID").try_cast("int").alias("LocationID"),
        F.col("Zone").cast("string").alias("Zone"),
        F.col("Borough").cast("string").alias("Borough"),
    )


def read_holidays(spark: SparkSession, path: str) -> DataFrame:
    """Holiday list: ``holiday_date DATE`` plus name and country."""
    return spark.read.parquet(path).select(
        F.col("holiday_date").cast("date").alias("holiday_date"), "holiday_name", "country"
    )


def read_forecasts(spark: SparkSession, path: str) -> DataFrame:
    """Stored forecasts with the declared schema (the id is not needed downstream)."""
    return spark.read.schema(FORECAST_SCHEMA).parquet(path).select(
        "run_id", "model", "zone_id", "time_window", "y_true", "y_pred"
    )
