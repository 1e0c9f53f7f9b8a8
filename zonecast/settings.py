"""Pipeline settings: every default of the workflow as a keyword parameter."""

from __future__ import annotations

import datetime as dt
from dataclasses import dataclass, field

# Lag offsets in buckets used as features, shortest first.
DEFAULT_LAGS = (1, 2, 3, 6, 12, 24, 48)
# Trailing-window widths in buckets for the rolling statistics.
DEFAULT_WINDOWS = (6, 12, 24, 48)
# Model keys, in report order.
MODEL_NAMES = ("linear_regression", "random_forest", "lstm")


@dataclass(frozen=True)
class ForestParams:
    """Random-forest settings: 200 trees, depth 20, 5 rows per leaf; all features are tried at each split."""

    num_trees: int = 200
    max_depth: int = 20
    min_instances_per_node: int = 5
    max_bins: int = 64
    seed: int = 42


@dataclass(frozen=True)
class SequenceParams:
    """Recurrent forecaster settings (two stacked layers of 64 units)."""

    length: int = 48
    hidden: int = 64
    layers: int = 2
    dense: int = 32
    dropout: float = 0.2
    learning_rate: float = 0.001
    batch_size: int = 256
    epochs: int = 30
    patience: int = 5
    clip_norm: float = 1.0
    seed: int = 42


@dataclass(frozen=True)
class PipelineSettings:
    """Period, zone domain, feature windows, split shares and report parameters."""

    start: dt.datetime = dt.datetime(2019, 1, 1)
    end: dt.datetime = dt.datetime(2020, 1, 1)
    bucket_minutes: int = 30
    zone_lo: int = 1
    zone_hi: int = 263
    lags: tuple[int, ...] = DEFAULT_LAGS
    windows: tuple[int, ...] = DEFAULT_WINDOWS
    test_share: float = 0.2
    profile_share: float = 0.8
    validation_share: float = 0.85
    failure_percentile: float = 85.0
    top_zones: int = 20
    shap_rows: int = 5000
    seed: int = 42
    forest: ForestParams = field(default_factory=ForestParams)
    sequence: SequenceParams = field(default_factory=SequenceParams)

    @property
    def n_buckets(self) -> int:
        return int((self.end - self.start) / dt.timedelta(minutes=self.bucket_minutes))

    @property
    def n_zones(self) -> int:
        return self.zone_hi - self.zone_lo + 1
