"""zonecast: zone-level demand forecasting and forecast-failure analysis on Spark.

The library turns raw timestamped trip events into a gap-free zone x 30-minute
demand panel, derives calendar, lag, rolling and zone-profile features, fits
forecasters on a time-ordered split, flags the worst forecasts and breaks the
failures down by time, place and demand level, compares them across models and
explains them with Shapley-value attributions.  Every step is a DataFrame job:
operators take DataFrames and return DataFrames, and only the modules in
``sources`` and ``plans`` touch storage.
"""

from zonecast.settings import PipelineSettings

__all__ = ["PipelineSettings"]
__version__ = "0.1.0"
