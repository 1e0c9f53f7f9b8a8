"""Keep fitted models in shared storage, so that later jobs on the same data load them instead of fitting anew."""

from __future__ import annotations

import os
import zlib
from collections.abc import Callable
from typing import TypeVar

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from zonecast.models.design import Scaler
from zonecast.models.forecasters import ForestForecaster, LeastSquares, LinearForecaster
from zonecast.models.forest import Forest
from zonecast.session import storage_root
from zonecast.sources import stages

Model = TypeVar("Model")


def data_key(rows: DataFrame, *settings) -> str:
    """A name for these rows, whatever their order and files, and these settings."""
    # Sums can differ in their last digits from run to run, so fractions are compared as floats.
    columns = [F.col(f"`{c}`").cast("float") if t == "double" else F.col(f"`{c}`") for c, t in rows.dtypes]
    count, mixed = rows.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64(*columns))).first()
    return f"{zlib.crc32(repr((count, rows.columns, settings)).encode()):08x}{(mixed or 0) & (1 << 64) - 1:016x}"


def fitted(spark: SparkSession, kind: str, rows: DataFrame, settings: tuple, fit: Callable[[], Model], save: Callable[[Model, str], None], load: Callable[[SparkSession, str], Model]) -> Model:
    """The model of this kind for these rows and settings, fitted and stored as one version if there is none."""
    stage = os.path.join(storage_root(spark), f"{kind}-{data_key(rows, *settings)}")
    if not stages.is_complete(spark, stage):
        version = stages.new_version_name()
        save(fit(), os.path.join(stage, version))
        stages.publish_version(spark, stage, version)
    return load(spark, stages.current_version(spark, stage))


def save_linear(model: LinearForecaster, folder: str) -> None:
    """Coefficients and scaler, each with the ordered feature list."""
    spark = SparkSession.active()
    model.model.to_frame(spark).coalesce(1).write.parquet(os.path.join(folder, "coefficients"))
    model.scaler.to_frame(spark).coalesce(1).write.parquet(os.path.join(folder, "scaler"))


def load_linear(spark: SparkSession, folder: str) -> LinearForecaster:
    read = lambda name: spark.read.parquet(os.path.join(folder, name))
    return LinearForecaster(LeastSquares.from_frame(read("coefficients")), Scaler.from_frame(read("scaler")))


def save_forest(model: ForestForecaster, folder: str) -> None:
    """Nodes of all trees, and the ordered feature list their numbers refer to."""
    spark, forest = model.forest.nodes.sparkSession, model.forest
    spark.createDataFrame(list(enumerate(forest.features)), "position int, feature string").coalesce(1).write.parquet(os.path.join(folder, "features"))
    forest.nodes.write.parquet(os.path.join(folder, "nodes"))


def load_forest(spark: SparkSession, folder: str) -> ForestForecaster:
    names = sorted(spark.read.parquet(os.path.join(folder, "features")).collect())
    return ForestForecaster(Forest(tuple(n for _, n in names), spark.read.parquet(os.path.join(folder, "nodes"))))


def save_all(models: dict[str, LinearForecaster | ForestForecaster], stage: str) -> None:
    """Store several models as one version: a reader finds all of them or those before."""
    version = stages.new_version_name()
    for name, model in models.items():
        (save_linear if isinstance(model, LinearForecaster) else save_forest)(model, os.path.join(stage, version, name))
    stages.publish_version(SparkSession.active(), stage, version)


def load_all(spark: SparkSession, stage: str, names: tuple[str, ...] = ("linear_regression", "random_forest")) -> dict[str, LinearForecaster | ForestForecaster]:
    """The models that ``save_all`` stored last."""
    folder = stages.current_version(spark, stage)
    if folder is None:
        raise FileNotFoundError(f"no complete version of the models in {stage}")
    return {n: (load_forest if n == "random_forest" else load_linear)(spark, os.path.join(folder, n)) for n in names}
