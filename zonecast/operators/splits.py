"""Time-ordered splits, cutoffs, zone restriction and seeded samples."""

from __future__ import annotations

from datetime import timedelta

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.calendar import ntz
from zonecast.operators.features import time_cutoff
from zonecast.settings import PipelineSettings

SPLITS = ("train", "fit", "validation", "test")


def _bucket(index: int, settings: PipelineSettings) -> Column:
    return ntz(settings.start + timedelta(minutes=index * settings.bucket_minutes))


def _first_test_bucket(settings: PipelineSettings) -> tuple[int, int]:
    """The feature table's first bucket, and its first test bucket.

    The panel has every bucket of the period, and the warm-up takes as many as
    the longest lag, so the ranks follow from the settings and no feature has
    to be computed for them.
    """
    warmup = max(settings.lags, default=0)
    return warmup, warmup + int((settings.n_buckets - warmup) * (1 - settings.test_share))


def test_cutoff(settings: PipelineSettings = PipelineSettings()) -> Column:
    return _bucket(_first_test_bucket(settings)[1], settings)


def validation_cutoff(settings: PipelineSettings = PipelineSettings()) -> Column:
    warmup, test = _first_test_bucket(settings)
    return _bucket(warmup + int((test - warmup) * settings.validation_share), settings)


def time_cutoffs(panel: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """One row: ``profile_cutoff, test_cutoff, validation_cutoff``.

    The profile cutoff ranks the panel's buckets at the profile share; the test
    cutoff ranks the feature table's buckets at ``1 - test_share``; the
    validation cutoff ranks the buckets before the test cutoff at the
    validation share.
    """
    return time_cutoff(panel, settings.profile_share).select(
        F.col("cutoff").alias("profile_cutoff"),
        test_cutoff(settings).alias("test_cutoff"),
        validation_cutoff(settings).alias("validation_cutoff"),
    )


def with_split(features: DataFrame, settings: PipelineSettings = PipelineSettings(), validation: bool = False) -> DataFrame:
    """Adds ``split``: ``train`` or ``test``; with ``validation`` the train rows
    are ``fit`` or ``validation`` instead."""
    test = test_cutoff(settings)
    t = F.col("time_window")
    if not validation:
        return features.withColumn("split", F.when(t >= test, F.lit("test")).otherwise(F.lit("train")))
    val = validation_cutoff(settings)
    return features.withColumn(
        "split",
        F.when(t >= test, F.lit("test")).when(t >= val, F.lit("validation")).otherwise(F.lit("fit")),
    )


def train_rows(features: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    return features.where(F.col("time_window") < test_cutoff(settings))


def test_rows(features: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    return features.where(F.col("time_window") >= test_cutoff(settings))


def split_summary(features: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Rows, zones and time range of the train, fit, validation and test parts."""
    parts = with_split(features, settings, validation=True).select(
        "zone_id",
        "time_window",
        F.explode(
            F.when(F.col("split") == "test", F.array(F.lit("test"))).otherwise(
                F.array(F.lit("train"), F.col("split"))
            )
        ).alias("split"),
    )
    return parts.groupBy("split").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_distinct("zone_id").alias("n_zones"),
        F.min("time_window").alias("first_window"),
        F.max("time_window").alias("last_window"),
    )


def filter_zones(df: DataFrame, zones: DataFrame) -> DataFrame:
    """Rows of ``df`` whose ``zone_id`` is in ``zones`` (a semi join: repeats add nothing)."""
    return df.join(zones.select("zone_id"), "zone_id", "left_semi").select(*df.columns)


def seeded_order(seed: int, *keys: str) -> Column:
    """A reproducible pseudo-random sort key: md5 of the seed and the key values.

    Timestamps are rendered with ``cast('string')``, which does not move a
    zone-free time, so the order is the same on any cluster and time zone.
    """
    parts = [F.lit(str(seed))] + [F.coalesce(F.col(k).cast("string"), F.lit("\u0000")) for k in keys]
    return F.md5(F.concat_ws("|", *parts))


def sample_zones(panel: DataFrame, n: int = 20, seed: int = 42) -> DataFrame:
    """Exactly ``min(n, zones)`` distinct zones, drawn without replacement."""
    zones = panel.select("zone_id").distinct()
    return zones.orderBy(seeded_order(seed, "zone_id"), "zone_id").limit(n)


def sample_rows(rows: DataFrame, n: int = 5000, seed: int = 42, keys: tuple[str, ...] = ("zone_id", "time_window")) -> DataFrame:
    """Exactly ``min(n, rows)`` distinct keys, the same for any model and layout.

    ``orderBy(...).limit(n)`` plans as a distributed top-k: each task keeps its
    ``n`` best rows and only those reach the final merge.
    """
    distinct = rows.select(*keys).distinct()
    return distinct.orderBy(seeded_order(seed, *keys), *keys).limit(n)
