"""Stores that replace runs as a unit, samples of groups, and the order of the stored panel."""

from __future__ import annotations

from datetime import datetime

from pyspark.sql import functions as F

from zonecast.operators.panel import panel_in_zone_order
from zonecast.operators.slices import actual_vs_predicted_sample
from zonecast.plans.incremental import append_error_runs, read_error_table
from zonecast.session import fresh_folder


def forecasts(spark, rows):
    cells = [(run, model, zone, datetime(2019, 1, 1, zone % 24), zone, float(zone % 5)) for run, model, zones in rows for zone in range(1, zones + 1)]
    return spark.createDataFrame(cells, "run_id long, model string, zone_id int, time_window timestamp_ntz, y_true long, y_pred double")


def test_a_run_that_comes_back_with_fewer_models_replaces_all_its_rows(spark):
    table = fresh_folder(spark, "errors")
    assert read_error_table(spark, table).count() == 0
    append_error_runs(spark, table, forecasts(spark, [(1, "a", 5), (1, "b", 5), (2, "a", 4)]))
    append_error_runs(spark, table, forecasts(spark, [(1, "a", 3)]))
    append_error_runs(spark, table, forecasts(spark, []))
    rows = read_error_table(spark, table).groupBy("run_id", "model").count().collect()
    assert {tuple(r) for r in rows} == {(1, "a", 3), (2, "a", 4)}


def test_samples_have_their_size_and_repeat(spark):
    errors = forecasts(spark, [(1, "a", 3000), (1, "b", 20)])
    first, again = (actual_vs_predicted_sample(errors.repartition(k), n=100) for k in (2, 5))
    assert {tuple(r) for r in first.collect()} == {tuple(r) for r in again.collect()}
    sizes = first.groupBy("model").agg(F.count_distinct("zone_id"), F.count("*"), F.max("axis_max") == F.max(F.greatest("y_true", "y_pred")))
    assert {tuple(r) for r in sizes.collect()} == {("a", 100, 100, True), ("b", 20, 20, True)}


def test_panel_is_in_order_across_partitions(spark):
    rows = spark.createDataFrame([(zone, hour) for hour in range(5) for zone in range(50)], "zone_id int, time_window int")
    found = [tuple(r) for r in panel_in_zone_order(rows.repartition(4)).collect()]
    assert found == sorted(found) and len(found) == 250
