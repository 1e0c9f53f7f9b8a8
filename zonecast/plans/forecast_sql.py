"""Reference SQL (DuckDB dialect) for the jobs over stored forecasts, used to test them.

Views: ``forecasts`` and ``taxi_zones``.  Thresholds are DuckDB's
``quantile_cont`` (exact, interpolated); rates round half to even.
"""

from __future__ import annotations

FLAGGED_CTE = """
e0 AS (
    SELECT run_id, model, zone_id, time_window, y_true,
           CASE WHEN y_pred < 0 THEN 0.0 ELSE y_pred END AS y_pred
    FROM forecasts
),
e1 AS (
    SELECT *, y_true - y_pred AS error, abs(y_true - y_pred) AS abs_error,
           (y_true - y_pred) * (y_true - y_pred) AS squared_error,
           CASE WHEN y_true > 0 THEN abs(y_true - y_pred) / y_true * 100.0 END AS pct_error,
           CAST(hour(time_window) AS INTEGER) AS hour,
           CAST(isodow(time_window) - 1 AS INTEGER) AS day_of_week,
           CAST(isodow(time_window) - 1 >= 5 AS INTEGER) AS is_weekend,
           CAST(month(time_window) AS INTEGER) AS month
    FROM e0
),
th AS (SELECT run_id, model, quantile_cont(abs_error, 0.85) AS threshold FROM e1 GROUP BY run_id, model),
fe AS (
    SELECT e1.*, th.threshold, CAST(e1.abs_error >= th.threshold AS INTEGER) AS is_failure
    FROM e1 JOIN th ON th.run_id = e1.run_id AND th.model = e1.model
)"""

SHARED_KEYS_CTE = """
pm AS (SELECT run_id, zone_id, time_window, model, max(is_failure) AS failed FROM fe GROUP BY ALL),
nm AS (SELECT run_id, count(DISTINCT model) AS n_models FROM fe GROUP BY run_id),
pk AS (
    SELECT pm.run_id, zone_id, time_window, count(*) AS n_scored, sum(failed) AS n_failing, any_value(nm.n_models) AS n_models
    FROM pm JOIN nm ON nm.run_id = pm.run_id GROUP BY pm.run_id, zone_id, time_window
),
sk AS (SELECT * FROM pk WHERE n_scored = n_models AND n_models >= 2)"""

RATE = "round_even(100.0 * {f} / {t}, 2)"


def _w(*ctes: str) -> str:
    return "WITH" + ",".join(ctes)


PREDICTION_ERRORS_SQL = _w(FLAGGED_CTE) + """
SELECT run_id, model, zone_id, time_window, y_true, y_pred, error, abs_error, squared_error, pct_error,
       hour, day_of_week, is_weekend, month, threshold, is_failure
FROM fe
"""

MODEL_METRICS_SQL = _w(FLAGGED_CTE) + """
SELECT run_id, model, avg(abs_error) AS MAE, sqrt(avg(squared_error)) AS RMSE,
       100.0 * avg(CASE WHEN y_true > 0 THEN least(abs_error / y_true, 10.0) END) AS MAPE
FROM fe GROUP BY run_id, model
"""

ERROR_SUMMARY_SQL = _w(FLAGGED_CTE) + """
SELECT run_id, model, count(*) AS total_predictions, max(threshold) AS threshold, CAST(sum(is_failure) AS BIGINT) AS failures,
       100.0 * sum(is_failure) / count(*) AS failure_pct, avg(abs_error) AS mean_abs_error,
       avg(abs_error) FILTER (WHERE is_failure = 1) AS mean_abs_error_failures, max(abs_error) AS max_error
FROM fe GROUP BY run_id, model
"""

FAILURES_BY_HOUR_SQL = _w(FLAGGED_CTE) + """
SELECT run_id, model, hour, count(*) AS total_predictions, CAST(sum(is_failure) AS BIGINT) AS failures,
       """ + RATE.format(f="sum(is_failure)", t="count(*)") + """ AS failure_rate,
       avg(abs_error) AS mean_abs_error, coalesce(avg(abs_error) FILTER (WHERE is_failure = 1), 0.0) AS mean_abs_error_failures
FROM fe GROUP BY run_id, model, hour
"""

FAILURES_BY_DAY_SQL = _w(FLAGGED_CTE) + """
SELECT run_id, model, day_of_week, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][day_of_week + 1] AS day_name,
       count(*) AS total_predictions, CAST(sum(is_failure) AS BIGINT) AS failures,
       """ + RATE.format(f="sum(is_failure)", t="count(*)") + """ AS failure_rate, avg(abs_error) AS mean_abs_error
FROM fe GROUP BY run_id, model, day_of_week
"""

FAILURES_BY_WEEKEND_SQL = _w(FLAGGED_CTE) + """
SELECT run_id, model, is_weekend, CASE WHEN is_weekend = 1 THEN 'Weekend' ELSE 'Weekday' END AS type,
       count(*) AS total_predictions, CAST(sum(is_failure) AS BIGINT) AS failures,
       """ + RATE.format(f="sum(is_failure)", t="count(*)") + """ AS failure_rate
FROM fe GROUP BY run_id, model, is_weekend
"""

FAILURES_BY_MONTH_SQL = _w(FLAGGED_CTE) + """
SELECT run_id, model, month, count(*) AS total_predictions, CAST(sum(is_failure) AS BIGINT) AS failures,
       """ + RATE.format(f="sum(is_failure)", t="count(*)") + """ AS failure_rate, avg(abs_error) AS mean_abs_error
FROM fe GROUP BY run_id, model, month
"""

MONTHLY_ERROR_TREND_SQL = _w(FLAGGED_CTE) + """
SELECT run_id, model, month, avg(abs_error) AS mae FROM fe GROUP BY run_id, model, month
"""

FAILURE_DIRECTION_SQL = _w(FLAGGED_CTE) + """
SELECT run_id, model, CAST(sum(is_failure) AS BIGINT) AS failures,
       count(*) FILTER (WHERE is_failure = 1 AND error > 0) AS underpredictions,
       count(*) FILTER (WHERE is_failure = 1 AND error < 0) AS overpredictions,
       CASE WHEN sum(is_failure) > 0 THEN 100.0 * count(*) FILTER (WHERE is_failure = 1 AND error > 0) / sum(is_failure) END AS under_pct,
       coalesce(avg(abs_error) FILTER (WHERE is_failure = 1 AND error > 0), 0.0) AS mean_under_error,
       coalesce(avg(abs_error) FILTER (WHERE is_failure = 1 AND error < 0), 0.0) AS mean_over_error
FROM fe GROUP BY run_id, model
"""

ZONE_REPORT_CTE = """
zr AS (
    SELECT run_id, model, zone_id, count(*) AS total_predictions, CAST(sum(is_failure) AS BIGINT) AS failures,
           """ + RATE.format(f="sum(is_failure)", t="count(*)") + """ AS failure_rate,
           round_even(avg(abs_error), 4) AS mean_abs_error, round_even(avg(y_true), 2) AS mean_demand,
           round_even(max(abs_error), 2) AS max_error
    FROM fe GROUP BY run_id, model, zone_id
),
zrr AS (
    SELECT *, CAST(row_number() OVER (PARTITION BY run_id, model ORDER BY failure_rate DESC, zone_id) AS INTEGER) AS rank FROM zr
)"""

FAILURES_BY_ZONE_SQL = _w(FLAGGED_CTE, ZONE_REPORT_CTE) + """
SELECT run_id, model, zone_id, rank, total_predictions, failures, failure_rate, mean_abs_error, mean_demand, max_error FROM zrr
"""

TOP_FAILURE_ZONES_SQL = _w(FLAGGED_CTE, ZONE_REPORT_CTE) + """
SELECT run_id, model, zone_id, rank, total_predictions, failures, failure_rate, mean_abs_error, mean_demand, max_error,
       t.Zone, t.Borough
FROM zrr LEFT JOIN taxi_zones t ON t.LocationID = zrr.zone_id WHERE rank <= 20
"""

FAILURE_REPORT_SQL = _w(FLAGGED_CTE, ZONE_REPORT_CTE) + """
SELECT run_id, model, zone_id, total_predictions, failures, failure_rate, mean_abs_error, mean_demand, max_error,
       t.Zone, t.Borough
FROM zrr LEFT JOIN taxi_zones t ON t.LocationID = zrr.zone_id
"""

FAILURES_BY_BOROUGH_SQL = _w(FLAGGED_CTE) + """
, b AS (
    SELECT run_id, model, t.Borough, count(*) AS total, CAST(sum(is_failure) AS BIGINT) AS failures,
           avg(abs_error) AS mean_error, """ + RATE.format(f="sum(is_failure)", t="count(*)") + """ AS failure_rate
    FROM fe JOIN taxi_zones t ON t.LocationID = fe.zone_id
    WHERE t.Borough IS NOT NULL
    GROUP BY run_id, model, t.Borough
)
SELECT run_id, model, Borough,
       CAST(row_number() OVER (PARTITION BY run_id, model ORDER BY failure_rate DESC, Borough) AS INTEGER) AS rank,
       total, failures, mean_error, failure_rate
FROM b
"""

FAILURES_BY_DEMAND_LEVEL_SQL = _w(FLAGGED_CTE) + """
, banded AS (
    SELECT *, CASE WHEN y_true >= 500 THEN 9 WHEN y_true >= 250 THEN 8 WHEN y_true >= 100 THEN 7
                   WHEN y_true >= 50 THEN 6 WHEN y_true >= 25 THEN 5 WHEN y_true >= 10 THEN 4
                   WHEN y_true >= 5 THEN 3 WHEN y_true >= 1 THEN 2 WHEN y_true >= 0 THEN 1 END AS bin_order
    FROM fe
)
SELECT run_id, model, CAST(bin_order AS INTEGER) AS bin_order,
       ['0','1-4','5-9','10-24','25-49','50-99','100-249','250-499','500+'][bin_order] AS demand_bin,
       count(*) AS total, CAST(sum(is_failure) AS BIGINT) AS failures, avg(abs_error) AS mean_abs_error,
       avg(y_true) AS mean_true, avg(y_pred) AS mean_pred,
       """ + RATE.format(f="sum(is_failure)", t="count(*)") + """ AS failure_rate
FROM banded WHERE bin_order IS NOT NULL GROUP BY run_id, model, bin_order
"""

FAILURE_HEATMAP_SQL = _w(FLAGGED_CTE) + """
SELECT run_id, model, day_of_week, hour, 100.0 * avg(is_failure) AS failure_pct FROM fe GROUP BY ALL
"""

ERROR_HISTOGRAM_SQL = _w(FLAGGED_CTE) + """
, rng AS (
    SELECT run_id, model,
           CASE WHEN min(abs_error) = max(abs_error) THEN min(abs_error) - 0.5 ELSE min(abs_error) END AS lo,
           CASE WHEN min(abs_error) = max(abs_error) THEN max(abs_error) + 0.5 ELSE max(abs_error) END AS hi,
           quantile_cont(abs_error, 0.85) AS p85, quantile_cont(abs_error, 0.99) AS p99
    FROM fe GROUP BY run_id, model
),
b AS (
    SELECT fe.run_id, fe.model, i AS bin, count(*) AS n
    FROM fe JOIN rng ON rng.run_id = fe.run_id AND rng.model = fe.model CROSS JOIN range(0, 100) r(i)
    WHERE abs_error >= lo + i * ((hi - lo) / 100.0) AND (i = 99 OR abs_error < lo + (i + 1) * ((hi - lo) / 100.0)) GROUP BY ALL
)
SELECT rng.run_id, rng.model, CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 100.0) AS lower,
       lo + (i + 1) * ((hi - lo) / 100.0) AS upper, CAST(coalesce(b.n, 0) AS BIGINT) AS n, p85, p99
FROM rng CROSS JOIN range(0, 100) r(i)
LEFT JOIN b ON b.run_id = rng.run_id AND b.model = rng.model AND b.bin = i
"""

HIGH_FAILURE_HOURS_SQL = "SELECT run_id, model, hour, failure_rate, mean_abs_error FROM (" + FAILURES_BY_HOUR_SQL + ") WHERE failure_rate > 20"

PEAK_FAILURE_PERIODS_SQL = (
    "WITH h AS (" + FAILURES_BY_HOUR_SQL + "), d AS (" + FAILURES_BY_DAY_SQL + """)
SELECT h1.run_id, h1.model, h1.peak_hour, d1.peak_day, ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][d1.peak_day + 1] AS peak_day_name
FROM (SELECT run_id, model, arg_max(hour, (failure_rate, -hour)) AS peak_hour FROM h GROUP BY ALL) h1
JOIN (SELECT run_id, model, arg_max(day_of_week, (failure_rate, -day_of_week)) AS peak_day FROM d GROUP BY ALL) d1
  ON d1.run_id = h1.run_id AND d1.model = h1.model
"""
)

WORST_PREDICTIONS_SQL = _w(FLAGGED_CTE) + """
SELECT run_id, model, CAST(rank AS INTEGER) AS rank, zone_id, time_window, y_true, y_pred, abs_error, error FROM (
    SELECT *, row_number() OVER (PARTITION BY run_id, model ORDER BY abs_error DESC, zone_id, time_window) AS rank FROM fe
) WHERE rank <= 5
"""

COMMON_FAILURES_SQL = _w(FLAGGED_CTE, SHARED_KEYS_CTE) + """
SELECT run_id, zone_id, time_window FROM sk WHERE n_failing = n_models
"""

ANY_FAILURES_SQL = _w(FLAGGED_CTE, SHARED_KEYS_CTE) + """
SELECT run_id, zone_id, time_window, CAST(n_failing AS BIGINT) AS n_models FROM pk WHERE n_scored = n_models AND n_failing >= 1
"""

FAILURE_OVERLAP_SQL = _w(FLAGGED_CTE, SHARED_KEYS_CTE) + """
SELECT run_id, CAST(any_value(n_models) AS BIGINT) AS n_models,
       count(*) FILTER (WHERE n_failing = n_models) AS common_size,
       count(*) FILTER (WHERE n_failing >= 1) AS union_size,
       CASE WHEN count(*) FILTER (WHERE n_failing >= 1) > 0
            THEN 100.0 * count(*) FILTER (WHERE n_failing = n_models) / count(*) FILTER (WHERE n_failing >= 1) END AS overlap_pct
FROM sk GROUP BY run_id
"""

MODEL_FAILURE_COUNTS_SQL = _w(FLAGGED_CTE, SHARED_KEYS_CTE) + """
SELECT pm.run_id, pm.model, CAST(sum(pm.failed) AS BIGINT) AS failures
FROM pm JOIN pk ON pk.run_id = pm.run_id AND pk.zone_id = pm.zone_id AND pk.time_window = pm.time_window
WHERE pk.n_scored = pk.n_models
GROUP BY pm.run_id, pm.model
"""

TOP_COMMON_FAILURE_ZONES_SQL = _w(FLAGGED_CTE, SHARED_KEYS_CTE) + """
, c AS (SELECT run_id, zone_id, count(*) AS common_failures FROM sk WHERE n_failing = n_models GROUP BY run_id, zone_id),
r AS (SELECT *, row_number() OVER (PARTITION BY run_id ORDER BY common_failures DESC, zone_id) AS rank FROM c)
SELECT run_id, zone_id, CAST(rank AS INTEGER) AS rank, common_failures FROM r WHERE rank <= 10
"""

PREDICTIONS_WIDE_SQL = """
SELECT run_id, zone_id, time_window, max(y_true) AS y_true,
       max(CASE WHEN model = 'linear_regression' THEN greatest(y_pred, 0.0) END) AS pred_linear_regression,
       max(CASE WHEN model = 'random_forest' THEN greatest(y_pred, 0.0) END) AS pred_random_forest,
       max(CASE WHEN model = 'lstm' THEN greatest(y_pred, 0.0) END) AS pred_lstm
FROM forecasts GROUP BY run_id, zone_id, time_window
"""

FAILURE_PATTERNS_SQL = _w(FLAGGED_CTE) + """,
named AS (
    SELECT run_id, model, hour, is_weekend, is_failure, Borough,
           CASE WHEN y_true >= 500 THEN '500+' WHEN y_true >= 250 THEN '250-499' WHEN y_true >= 100 THEN '100-249'
                WHEN y_true >= 50 THEN '50-99' WHEN y_true >= 25 THEN '25-49' WHEN y_true >= 10 THEN '10-24'
                WHEN y_true >= 5 THEN '5-9' WHEN y_true >= 1 THEN '1-4' WHEN y_true >= 0 THEN '0' END AS demand_bin
    FROM fe LEFT JOIN taxi_zones ON LocationID = zone_id
),
rates AS (
    SELECT run_id, model, hour, is_weekend, demand_bin, Borough, grouping(hour, is_weekend, demand_bin, Borough) AS unused,
           count(*) AS total, CAST(sum(is_failure) AS BIGINT) AS failures, round_even(100.0 * sum(is_failure) / count(*), 2) AS failure_rate
    FROM named GROUP BY run_id, model, CUBE (hour, is_weekend, demand_bin, Borough)
    HAVING (grouping(demand_bin) = 1 OR demand_bin IS NOT NULL) AND (grouping(Borough) = 1 OR Borough IS NOT NULL)
)
SELECT c.run_id, c.model, c.hour, c.is_weekend, c.demand_bin, c.Borough, c.total, c.failures, c.failure_rate, max(p.failure_rate) AS parent_rate
FROM rates c JOIN rates p
  ON p.run_id = c.run_id AND p.model = c.model AND bit_count(p.unused) = bit_count(c.unused) + 1 AND (p.unused & c.unused) = c.unused
 AND (p.hour IS NULL OR p.hour = c.hour) AND (p.is_weekend IS NULL OR p.is_weekend = c.is_weekend)
 AND (p.demand_bin IS NULL OR p.demand_bin = c.demand_bin) AND (p.Borough IS NULL OR p.Borough = c.Borough)
WHERE bit_count(c.unused) <= 2
GROUP BY ALL
"""

CHART_SERIES_SQL = (
    "WITH m AS (" + MODEL_METRICS_SQL + "), h AS (" + FAILURES_BY_HOUR_SQL + "), d AS (" + FAILURES_BY_DAY_SQL + "), b AS (" + FAILURES_BY_DEMAND_LEVEL_SQL
    + "), t AS (" + MONTHLY_ERROR_TREND_SQL + "), z AS (" + TOP_FAILURE_ZONES_SQL + """),
points AS (
    SELECT run_id, 'metrics' AS chart, model, 1 AS point, 'MAE' AS label, MAE AS value FROM m
    UNION ALL SELECT run_id, 'metrics', model, 2, 'RMSE', RMSE FROM m
    UNION ALL SELECT run_id, 'metrics', model, 3, 'MAPE', MAPE FROM m
    UNION ALL SELECT run_id, 'hour', model, hour, CAST(hour AS VARCHAR), failure_rate FROM h
    UNION ALL SELECT run_id, 'day', model, day_of_week, day_name, failure_rate FROM d
    UNION ALL SELECT run_id, 'demand', model, bin_order, demand_bin, failure_rate FROM b
    UNION ALL SELECT run_id, 'month', model, month, strftime(make_date(2019, month, 1), '%b'), mae FROM t
    UNION ALL SELECT run_id, 'zone', model, rank, CASE WHEN Zone IS NULL THEN 'Zone ' || zone_id ELSE zone_id || ' (' || Zone || ')' END, failure_rate FROM z
)
SELECT run_id, chart, model,
       array_to_string(list_transform(string_split(model, '_'), lambda w: upper(w[1]) || lower(w[2:])), ' ') AS model_title, CAST(point AS INTEGER) AS point, label, value
FROM points
"""
)

MODEL_CHOICE_SQL = _w(FLAGGED_CTE) + """,
nm AS (SELECT run_id, count(DISTINCT model) AS n FROM e1 GROUP BY run_id),
cells AS (
    SELECT e1.run_id, zone_id, time_window FROM e1 JOIN nm ON nm.run_id = e1.run_id
    GROUP BY e1.run_id, zone_id, time_window HAVING count(DISTINCT model) = max(nm.n)
),
times AS (
    SELECT run_id, time_window, row_number() OVER (PARTITION BY run_id ORDER BY time_window) - 1 < floor(0.8::DOUBLE * count(*) OVER (PARTITION BY run_id)) AS past
    FROM (SELECT DISTINCT run_id, time_window FROM cells)
),
r AS (SELECT e1.*, past FROM e1 JOIN cells USING (run_id, zone_id, time_window) JOIN times USING (run_id, time_window)),
place AS (SELECT run_id, zone_id, hour, model, avg(abs_error) AS e FROM r WHERE past GROUP BY ALL),
run AS (SELECT run_id, model, avg(abs_error) AS e FROM r WHERE past GROUP BY ALL),
best AS (SELECT run_id, zone_id, hour, model FROM place QUALIFY row_number() OVER (PARTITION BY run_id, zone_id, hour ORDER BY e, model) = 1),
usual AS (SELECT run_id, model FROM run QUALIFY row_number() OVER (PARTITION BY run_id ORDER BY e, model) = 1),
test AS (
    SELECT r.*, coalesce(best.model, usual.model) AS chosen, row_number() OVER (PARTITION BY r.run_id, r.zone_id, r.time_window ORDER BY abs_error, r.model) AS place
    FROM r JOIN usual ON usual.run_id = r.run_id
    LEFT JOIN best ON best.run_id = r.run_id AND best.zone_id = r.zone_id AND best.hour = r.hour
    WHERE NOT past
),
s AS (
    SELECT model AS strategy, * FROM test
    UNION ALL SELECT 'chosen', * FROM test WHERE model = chosen
    UNION ALL SELECT 'best_possible', * FROM test WHERE place = 1
)
SELECT run_id, strategy, count(*) AS cells, avg(abs_error) AS MAE, sqrt(avg(squared_error)) AS RMSE,
       100.0 * avg(CASE WHEN y_true > 0 THEN least(abs_error / y_true, 10.0) END) AS MAPE
FROM s GROUP BY run_id, strategy
"""

FORECAST_QUERIES = {
    "failure_patterns": FAILURE_PATTERNS_SQL,
    "chart_series": CHART_SERIES_SQL,
    "model_choice": MODEL_CHOICE_SQL,
    "prediction_errors": PREDICTION_ERRORS_SQL,
    "model_metrics": MODEL_METRICS_SQL,
    "error_summary": ERROR_SUMMARY_SQL,
    "failures_by_hour": FAILURES_BY_HOUR_SQL,
    "failures_by_day": FAILURES_BY_DAY_SQL,
    "failures_by_weekend": FAILURES_BY_WEEKEND_SQL,
    "failures_by_month": FAILURES_BY_MONTH_SQL,
    "monthly_error_trend": MONTHLY_ERROR_TREND_SQL,
    "failure_direction": FAILURE_DIRECTION_SQL,
    "failures_by_zone": FAILURES_BY_ZONE_SQL,
    "failures_by_borough": FAILURES_BY_BOROUGH_SQL,
    "failures_by_demand_level": FAILURES_BY_DEMAND_LEVEL_SQL,
    "failure_heatmap": FAILURE_HEATMAP_SQL,
    "error_histogram": ERROR_HISTOGRAM_SQL,
    "high_failure_hours": HIGH_FAILURE_HOURS_SQL,
    "top_failure_zones": TOP_FAILURE_ZONES_SQL,
    "peak_failure_periods": PEAK_FAILURE_PERIODS_SQL,
    "worst_predictions": WORST_PREDICTIONS_SQL,
    "common_failures": COMMON_FAILURES_SQL,
    "any_failures": ANY_FAILURES_SQL,
    "failure_overlap": FAILURE_OVERLAP_SQL,
    "model_failure_counts": MODEL_FAILURE_COUNTS_SQL,
    "top_common_failure_zones": TOP_COMMON_FAILURE_ZONES_SQL,
    "predictions_wide": PREDICTIONS_WIDE_SQL,
    "failure_report": FAILURE_REPORT_SQL,
}
