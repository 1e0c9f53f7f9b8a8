"""Design matrix: ordered feature vectors, train-only standardisation, labels.

The scaler is fitted in one aggregation pass over the training rows: a mean
and a population standard deviation per feature (scale 1 for a constant
feature).  Its 2 x 43 parameters are small and bounded by the feature list,
so they travel to the driver and back into the plan as literals, like any
fitted model's parameters.
"""

from __future__ import annotations

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.ml.feature import VectorAssembler
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


@dataclass(frozen=True)
class Scaler:
    """Per-feature centring and scaling, in feature order."""

    features: tuple[str, ...]
    means: tuple[float, ...]
    scales: tuple[float, ...]

    def scaled_columns(self) -> list[Column]:
        return [
            ((F.col(f).cast("double") - F.lit(m)) / F.lit(s)).alias(f)
            for f, m, s in zip(self.features, self.means, self.scales)
        ]

    def to_frame(self, spark: SparkSession) -> DataFrame:
        rows = [(i + 1, f, m, s) for i, (f, m, s) in enumerate(zip(self.features, self.means, self.scales))]
        return spark.createDataFrame(rows, "position INT, feature STRING, mean DOUBLE, scale DOUBLE")

    @staticmethod
    def from_frame(df: DataFrame) -> "Scaler":
        rows = sorted(df.collect(), key=lambda r: r["position"])
        return Scaler(tuple(r["feature"] for r in rows), tuple(r["mean"] for r in rows), tuple(r["scale"] for r in rows))


def fit_scaler(train: DataFrame, features: Sequence[str]) -> Scaler:
    """Mean and population standard deviation of each feature over ``train``."""
    aggs = []
    for f in features:
        x = F.col(f).cast("double")
        aggs += [F.avg(x).alias(f"m_{f}"), F.stddev_pop(x).alias(f"s_{f}")]
    row = train.agg(*aggs).first()
    means = tuple(float(row[f"m_{f}"]) for f in features)
    scales = tuple(1.0 if not row[f"s_{f}"] else float(row[f"s_{f}"]) for f in features)
    return Scaler(tuple(features), means, scales)


def design_matrix(features_df: DataFrame, scaler: Scaler, split_col: str = "split") -> DataFrame:
    """``zone_id, time_window, split, label, features, scaled`` with arrays in feature order."""
    raw = F.array(*[F.col(f).cast("double") for f in scaler.features])
    scaled = F.array(*scaler.scaled_columns())
    return features_df.select(
        "zone_id",
        "time_window",
        F.col(split_col).alias("split"),
        F.col("trip_count").cast("double").alias("label"),
        raw.alias("features"),
        scaled.alias("scaled"),
    )


def assemble(df: DataFrame, columns: Sequence[str], output: str = "vec") -> DataFrame:
    """Adds an MLlib vector of ``columns`` in order."""
    return VectorAssembler(inputCols=list(columns), outputCol=output, handleInvalid="error").transform(df)


def scaled_frame(df: DataFrame, scaler: Scaler, keep: Sequence[str]) -> DataFrame:
    """``keep`` columns plus the scaled features under their own names."""
    return df.select(*keep, *scaler.scaled_columns())
