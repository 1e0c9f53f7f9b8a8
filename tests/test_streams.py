"""The streaming jobs take all files present at once, go on after a restart, and lose or repeat no row."""

from __future__ import annotations

import datetime as dt
import os

import pytest

from zonecast.session import fresh_folder
from zonecast.streaming import demand as streams


@pytest.fixture
def folders(spark) -> tuple[str, str, str]:
    return tuple(fresh_folder(spark, name) for name in ("landing", "store", "checkpoint"))


def test_demand_counts_take_a_batch_for_each_start_not_for_each_file(spark, folders):
    landing, sink, checkpoint = folders
    # Made-up trips: zone 7 has one in each of these half hours, and each delivery repeats them.
    trips = [(dt.datetime(2019, 3, 5, 8) + dt.timedelta(minutes=30 * i), 7, "yellow_tripdata_2019-03.parquet") for i in range(12)]
    for start in range(2):
        arriving = spark.createDataFrame(trips, "tpep_pickup_datetime timestamp_ntz, PULocationID long, source_file string")
        arriving.repartition(6).write.parquet(os.path.join(landing, str(start)))
        streams.start_demand_stream(spark, os.path.join(landing, "*"), sink, checkpoint).awaitTermination()
        assert sorted(r.trip_count for r in streams.current_demand_counts(spark, sink).collect()) == [start + 1] * 12
    assert sorted(f for f in os.listdir(sink) if "=" in f) == ["batch_id=0", "batch_id=1"]


def test_failure_rates_are_computed_once_for_each_start(spark, folders):
    landing, store, checkpoint = folders
    for start in range(2):
        # Made-up forecasts: all are off by less than 1 but the last ten, which are off by 5.
        rows = [(100 * start + i, 1, "m", i, dt.datetime(2019, 11, 1, 8), 5, 0.0 if i >= 30 else 5 - i / 40) for i in range(40)]
        arriving = spark.createDataFrame(rows, "forecast_id long, run_id long, model string, zone_id int, time_window timestamp_ntz, y_true long, y_pred double")
        arriving.repartition(5).write.parquet(os.path.join(landing, str(start)))
        streams.start_failure_rate_stream(spark, os.path.join(landing, "*"), store, checkpoint).awaitTermination()
        (report,) = streams.current_failure_rates(spark, store).collect()
        assert (report.hour, report.total_predictions, report.failures) == (8, 40 * (start + 1), 10 * (start + 1))
    assert sorted(f for f in os.listdir(os.path.join(store, "reports")) if "=" in f) == ["batch_id=0", "batch_id=1"]
