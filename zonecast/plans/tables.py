"""A folder of input tables, one Parquet file or folder per table name."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from zonecast.settings import PipelineSettings
from zonecast.sources import tables as src
from zonecast.sources import trips as trip_src


@dataclass(frozen=True)
class TableFolder:
    """Inputs of the workflow: ``trips``, ``taxi_zones``, ``holiday_dates``, ``forecasts``."""

    root: str

    def path(self, name: str) -> str:
        return os.path.join(self.root, f"{name}.parquet")

    def trips(self, spark: SparkSession, columns=trip_src.DEMAND_COLUMNS) -> DataFrame:
        return trip_src.read_trips(spark, self.path("trips"), columns)

    def clean_trips(self, spark: SparkSession, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
        return trip_src.clean_trips(self.trips(spark), settings)

    def zones(self, spark: SparkSession) -> DataFrame:
        return src.read_zone_lookup(spark, self.path("taxi_zones"))

    def holidays(self, spark: SparkSession) -> DataFrame:
        return src.read_holidays(spark, self.path("holiday_dates"))

    def forecasts(self, spark: SparkSession) -> DataFrame:
        return src.read_forecasts(spark, self.path("forecasts"))
