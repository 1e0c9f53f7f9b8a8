"""Reference SQL (DuckDB dialect) for the demand-side jobs, used to test them.

Each constant states, over views named after the input tables (``trips``,
``taxi_zones``, ``holiday_dates``), what one job returns for the default
settings: 2019, 30-minute buckets, zones 1..263.
"""

from __future__ import annotations

# Valid trips, their buckets, and the dense zone x bucket panel.
PANEL_CTE = """
valid AS (
    SELECT tpep_pickup_datetime AS pickup_datetime,
           CAST(PULocationID AS INTEGER) AS zone_id,
           source_file
    FROM trips
    WHERE tpep_pickup_datetime IS NOT NULL
      AND tpep_pickup_datetime >= TIMESTAMP '2019-01-01 00:00:00'
      AND tpep_pickup_datetime < TIMESTAMP '2020-01-01 00:00:00'
      AND PULocationID IS NOT NULL
      AND PULocationID BETWEEN 1 AND 263
),
bucketed AS (
    SELECT date_trunc('hour', pickup_datetime)
             + to_minutes(CAST(30 * CAST(minute(pickup_datetime) >= 30 AS INTEGER) AS BIGINT)) AS time_window,
           zone_id, source_file
    FROM valid
),
counts AS (
    SELECT time_window, zone_id, count(*) AS n FROM bucketed GROUP BY time_window, zone_id
),
grid AS (
    SELECT TIMESTAMP '2019-01-01 00:00:00' + to_minutes(CAST(30 * (i % 17520) AS BIGINT)) AS time_window,
           CAST(1 + i // 17520 AS INTEGER) AS zone_id
    FROM range(0, 263 * 17520) r(i)
),
panel AS (
    SELECT g.time_window, g.zone_id, CAST(coalesce(c.n, 0) AS BIGINT) AS trip_count
    FROM grid g LEFT JOIN counts c ON c.time_window = g.time_window AND c.zone_id = g.zone_id
)"""

HOLIDAY_CTE = """
hol AS (
    SELECT DISTINCT CAST(holiday_date AS DATE) AS h FROM holiday_dates
    WHERE holiday_date >= DATE '2019-01-01' AND holiday_date < DATE '2020-01-01'
)"""

CALENDAR_CTE = """
cal AS (
    SELECT time_window, zone_id, trip_count,
           CAST(hour(time_window) AS INTEGER) AS hour,
           CAST(minute(time_window) >= 30 AS INTEGER) AS minute_30,
           CAST(isodow(time_window) - 1 AS INTEGER) AS day_of_week,
           CAST(isodow(time_window) - 1 >= 5 AS INTEGER) AS is_weekend,
           CAST(month(time_window) AS INTEGER) AS month,
           CAST(day(time_window) AS INTEGER) AS day_of_month,
           CAST(weekofyear(time_window) AS INTEGER) AS week_of_year,
           CAST(isodow(time_window) - 1 < 5
                AND (hour(time_window) BETWEEN 7 AND 9 OR hour(time_window) BETWEEN 17 AND 19) AS INTEGER) AS is_rush_hour,
           CAST(hour(time_window) >= 23 OR hour(time_window) <= 5 AS INTEGER) AS is_night,
           sin(2 * pi() * (2 * hour(time_window) + CAST(minute(time_window) >= 30 AS INTEGER)) / 48.0) AS time_sin,
           cos(2 * pi() * (2 * hour(time_window) + CAST(minute(time_window) >= 30 AS INTEGER)) / 48.0) AS time_cos,
           sin(2 * pi() * (isodow(time_window) - 1) / 7.0) AS dow_sin,
           cos(2 * pi() * (isodow(time_window) - 1) / 7.0) AS dow_cos,
           CAST(CAST(time_window AS DATE) IN (SELECT h FROM hol) AS INTEGER) AS is_holiday,
           CAST(CAST(time_window AS DATE) - 1 IN (SELECT h FROM hol)
                OR CAST(time_window AS DATE) + 1 IN (SELECT h FROM hol) AS INTEGER) AS is_holiday_adjacent
    FROM panel
)"""


def _rolling(k: int) -> str:
    frame = f"(PARTITION BY zone_id ORDER BY time_window ROWS BETWEEN {k} PRECEDING AND 1 PRECEDING)"
    return (
        f"avg(trip_count) OVER {frame} AS rolling_mean_{k},\n"
        f"           coalesce(stddev_samp(trip_count) OVER {frame}, 0.0) AS rolling_std_{k},\n"
        f"           CAST(max(trip_count) OVER {frame} AS DOUBLE) AS rolling_max_{k},\n"
        f"           CAST(min(trip_count) OVER {frame} AS DOUBLE) AS rolling_min_{k}"
    )


LAGS_CTE = (
    """
lr AS (
    SELECT time_window, zone_id,
"""
    + ",\n".join(
        f"           CAST(lag(trip_count, {k}) OVER (PARTITION BY zone_id ORDER BY time_window) AS DOUBLE) AS lag_{k}"
        for k in (1, 2, 3, 6, 12, 24, 48)
    )
    + ",\n           "
    + ",\n           ".join(_rolling(k) for k in (6, 12, 24, 48))
    + """
    FROM panel
)"""
)

# Distinct panel buckets ranked, and the profile cutoff at share 0.8.
PROFILE_CUTOFF_CTE = """
pbuckets AS (
    SELECT t, row_number() OVER (ORDER BY t) - 1 AS r, count(*) OVER () AS n
    FROM (SELECT DISTINCT time_window AS t FROM panel)
),
pcut AS (SELECT t AS profile_cutoff FROM pbuckets WHERE r = CAST(floor(n * 0.8) AS BIGINT))"""

PROFILES_CTE = """
prow AS (
    SELECT zone_id, CAST(hour(time_window) AS INTEGER) AS hour,
           CAST(isodow(time_window) - 1 AS INTEGER) AS day_of_week, trip_count
    FROM panel WHERE time_window < (SELECT profile_cutoff FROM pcut)
),
zstat AS (
    SELECT zone_id, avg(trip_count) AS zone_mean, coalesce(stddev_samp(trip_count), 0.0) AS zone_std,
           CAST(quantile_cont(trip_count, 0.5) AS DOUBLE) AS zone_median
    FROM prow GROUP BY zone_id
),
zh AS (SELECT zone_id, hour, avg(trip_count) AS zone_hour_mean FROM prow GROUP BY zone_id, hour),
zd AS (SELECT zone_id, day_of_week, avg(trip_count) AS zone_dow_mean FROM prow GROUP BY zone_id, day_of_week),
prof AS (
    SELECT s.zone_id, CAST(slot // 7 AS INTEGER) AS hour, CAST(slot % 7 AS INTEGER) AS day_of_week,
           s.zone_mean, s.zone_std, s.zone_median,
           coalesce(zh.zone_hour_mean, 0.0) AS zone_hour_mean,
           coalesce(zd.zone_dow_mean, 0.0) AS zone_dow_mean
    FROM zstat s
    CROSS JOIN range(0, 168) sl(slot)
    LEFT JOIN zh ON zh.zone_id = s.zone_id AND zh.hour = slot // 7
    LEFT JOIN zd ON zd.zone_id = s.zone_id AND zd.day_of_week = slot % 7
)"""

FEATURES_CTE = """
ft AS (
    SELECT cal.time_window, cal.zone_id, cal.trip_count,
           cal.hour, minute_30, cal.day_of_week, is_weekend, month, day_of_month, week_of_year, is_rush_hour, is_night,
           time_sin, time_cos, dow_sin, dow_cos, is_holiday, is_holiday_adjacent,
           lag_1, lag_2, lag_3, lag_6, lag_12, lag_24, lag_48,
           rolling_mean_6, rolling_std_6, rolling_max_6, rolling_min_6,
           rolling_mean_12, rolling_std_12, rolling_max_12, rolling_min_12,
           rolling_mean_24, rolling_std_24, rolling_max_24, rolling_min_24,
           rolling_mean_48, rolling_std_48, rolling_max_48, rolling_min_48,
           coalesce(p.zone_mean, 0.0) AS zone_mean, coalesce(p.zone_std, 0.0) AS zone_std,
           coalesce(p.zone_median, 0.0) AS zone_median, coalesce(p.zone_hour_mean, 0.0) AS zone_hour_mean,
           coalesce(p.zone_dow_mean, 0.0) AS zone_dow_mean
    FROM cal
    JOIN lr ON lr.zone_id = cal.zone_id AND lr.time_window = cal.time_window
    LEFT JOIN prof p ON p.zone_id = cal.zone_id AND p.hour = cal.hour AND p.day_of_week = cal.day_of_week
    WHERE lag_48 IS NOT NULL
),
fbuckets AS (
    SELECT t, row_number() OVER (ORDER BY t) - 1 AS r, count(*) OVER () AS n
    FROM (SELECT DISTINCT time_window AS t FROM ft)
),
tcut AS (SELECT t AS test_cutoff FROM fbuckets WHERE r = CAST(floor(n * (1 - 0.2)) AS BIGINT)),
vbuckets AS (
    SELECT t, row_number() OVER (ORDER BY t) - 1 AS r, count(*) OVER () AS n
    FROM (SELECT DISTINCT time_window AS t FROM ft WHERE time_window < (SELECT test_cutoff FROM tcut))
),
vcut AS (SELECT t AS validation_cutoff FROM vbuckets WHERE r = CAST(floor(n * 0.85) AS BIGINT))"""

ALL_FEATURES = "WITH" + ",".join([PANEL_CTE, HOLIDAY_CTE, CALENDAR_CTE, LAGS_CTE, PROFILE_CUTOFF_CTE, PROFILES_CTE, FEATURES_CTE])


def _with(*ctes: str) -> str:
    return "WITH" + ",".join(ctes)


VALID_TRIPS_PER_FILE_SQL = """
SELECT source_file,
       count(*) AS input_rows,
       count(*) FILTER (WHERE reason IS NULL) AS valid_trips,
       count(*) FILTER (WHERE reason IS NOT NULL) AS rejected_rows,
       count(*) FILTER (WHERE reason = 'null_time') AS null_time,
       count(*) FILTER (WHERE reason = 'out_of_year') AS out_of_year,
       count(*) FILTER (WHERE reason = 'null_zone') AS null_zone,
       count(*) FILTER (WHERE reason = 'zone_out_of_range') AS zone_out_of_range
FROM (
    SELECT source_file,
           CASE WHEN tpep_pickup_datetime IS NULL THEN 'null_time'
                WHEN tpep_pickup_datetime < TIMESTAMP '2019-01-01' OR tpep_pickup_datetime >= TIMESTAMP '2020-01-01' THEN 'out_of_year'
                WHEN PULocationID IS NULL THEN 'null_zone'
                WHEN PULocationID NOT BETWEEN 1 AND 263 THEN 'zone_out_of_range' END AS reason
    FROM trips
)
GROUP BY source_file
"""

TRIP_INGEST_SQL = _with(PANEL_CTE) + "\nSELECT pickup_datetime, zone_id, source_file FROM valid"

DEMAND_PANEL_SQL = _with(PANEL_CTE) + "\nSELECT time_window, zone_id, trip_count FROM panel"

CROSS_FILE_CELLS_SQL = _with(PANEL_CTE) + """
, per_file AS (SELECT zone_id, time_window, source_file, count(*) AS c FROM bucketed GROUP BY ALL)
SELECT zone_id, time_window, count(*) AS n_files, sum(c)::BIGINT AS trip_count, max(c) / sum(c) AS largest_file_share
FROM per_file GROUP BY zone_id, time_window HAVING count(*) >= 2
"""

HOLIDAY_CALENDAR_SQL = _with(HOLIDAY_CTE) + """
SELECT CAST(d AS DATE) AS day,
       CAST(CAST(d AS DATE) IN (SELECT h FROM hol) AS INTEGER) AS is_holiday,
       CAST(CAST(d AS DATE) - 1 IN (SELECT h FROM hol) OR CAST(d AS DATE) + 1 IN (SELECT h FROM hol) AS INTEGER) AS is_holiday_adjacent
FROM range(DATE '2019-01-01', DATE '2020-01-01', INTERVAL 1 DAY) r(d)
"""

ZONE_LOOKUP_SQL = "SELECT CAST(LocationID AS INTEGER) AS LocationID, Zone, Borough FROM taxi_zones"

CALENDAR_FEATURES_SQL = _with(PANEL_CTE, HOLIDAY_CTE, CALENDAR_CTE) + """
SELECT * EXCLUDE (trip_count) FROM cal
"""

LAG_ROLLING_FEATURES_SQL = _with(PANEL_CTE, LAGS_CTE) + "\nSELECT * FROM lr"

ZONE_PROFILES_SQL = _with(PANEL_CTE, PROFILE_CUTOFF_CTE, PROFILES_CTE) + "\nSELECT * FROM prof"

FEATURE_TABLE_SQL = ALL_FEATURES + "\nSELECT * FROM ft"

TIME_CUTOFFS_SQL = ALL_FEATURES + """
SELECT (SELECT profile_cutoff FROM pcut) AS profile_cutoff,
       (SELECT test_cutoff FROM tcut) AS test_cutoff,
       (SELECT validation_cutoff FROM vcut) AS validation_cutoff
"""

SPLIT_SUMMARY_SQL = ALL_FEATURES + """
, parts AS (
    SELECT 'train' AS split, zone_id, time_window FROM ft WHERE time_window < (SELECT test_cutoff FROM tcut)
    UNION ALL
    SELECT 'test', zone_id, time_window FROM ft WHERE time_window >= (SELECT test_cutoff FROM tcut)
    UNION ALL
    SELECT 'fit', zone_id, time_window FROM ft WHERE time_window < (SELECT validation_cutoff FROM vcut)
    UNION ALL
    SELECT 'validation', zone_id, time_window FROM ft
    WHERE time_window >= (SELECT validation_cutoff FROM vcut) AND time_window < (SELECT test_cutoff FROM tcut)
)
SELECT split, count(*) AS n_rows, count(DISTINCT zone_id) AS n_zones, min(time_window) AS first_window,
       max(time_window) AS last_window
FROM parts GROUP BY split
"""

PANEL_SUMMARY_SQL = _with(PANEL_CTE) + """
SELECT count(*) AS n_rows, min(time_window) AS first_window, max(time_window) AS last_window,
       count(DISTINCT zone_id) AS n_zones, CAST(sum(trip_count) AS BIGINT) AS total_trips
FROM panel
"""

ZERO_DEMAND_SHARE_SQL = _with(PANEL_CTE) + """
SELECT count(*) FILTER (WHERE trip_count = 0) AS zero_cells,
       100.0 * count(*) FILTER (WHERE trip_count = 0) / count(*) AS zero_pct
FROM panel
"""

DESCRIBE_DEMAND_SQL = _with(PANEL_CTE) + """
SELECT count(trip_count) AS n, avg(trip_count) AS mean, stddev_samp(trip_count) AS std,
       min(trip_count) AS min, CAST(quantile_cont(trip_count, 0.25) AS DOUBLE) AS p25,
       CAST(quantile_cont(trip_count, 0.5) AS DOUBLE) AS p50, CAST(quantile_cont(trip_count, 0.75) AS DOUBLE) AS p75,
       max(trip_count) AS max
FROM panel
"""

DEMAND_BY_HOUR_SQL = _with(PANEL_CTE) + """
SELECT CAST(hour(time_window) AS INTEGER) AS hour, avg(trip_count) AS mean_demand FROM panel GROUP BY 1
"""

DEMAND_BY_DAY_SQL = _with(PANEL_CTE) + """
SELECT CAST(isodow(time_window) - 1 AS INTEGER) AS day_of_week,
       ['Mon','Tue','Wed','Thu','Fri','Sat','Sun'][isodow(time_window)] AS day_name,
       avg(trip_count) AS mean_demand
FROM panel GROUP BY 1, 2
"""

DEMAND_HEATMAP_SQL = _with(PANEL_CTE) + """
SELECT CAST(isodow(time_window) - 1 AS INTEGER) AS day_of_week, CAST(hour(time_window) AS INTEGER) AS hour,
       avg(trip_count) AS mean_demand
FROM panel GROUP BY 1, 2
"""

DEMAND_HISTOGRAM_SQL = _with(PANEL_CTE) + """
, rng AS (
    SELECT CASE WHEN min(trip_count) = max(trip_count) THEN min(trip_count) - 0.5 ELSE CAST(min(trip_count) AS DOUBLE) END AS lo,
           CASE WHEN min(trip_count) = max(trip_count) THEN max(trip_count) + 0.5 ELSE CAST(max(trip_count) AS DOUBLE) END AS hi
    FROM panel
),
b AS (
    SELECT i AS bin, sum(c) AS n
    FROM (SELECT trip_count, count(*) AS c FROM panel GROUP BY 1), rng, range(0, 100) r(i)
    WHERE trip_count >= lo + i * ((hi - lo) / 100.0) AND (i = 99 OR trip_count < lo + (i + 1) * ((hi - lo) / 100.0)) GROUP BY 1
)
SELECT CAST(i AS INTEGER) AS bin, lo + i * ((hi - lo) / 100.0) AS lower, lo + (i + 1) * ((hi - lo) / 100.0) AS upper,
       CAST(coalesce(b.n, 0) AS BIGINT) AS n
FROM rng, range(0, 100) r(i) LEFT JOIN b ON b.bin = i
"""

NONZERO_PERCENTILES_SQL = _with(PANEL_CTE) + """
, q AS (SELECT quantile_cont(trip_count, [0.25, 0.5, 0.75, 0.9, 0.95, 0.99]) AS v FROM panel WHERE trip_count > 0 HAVING count(*) > 0)
SELECT CAST(p AS INTEGER) AS p, CAST(v[idx] AS DOUBLE) AS value
FROM q, (VALUES (25, 1), (50, 2), (75, 3), (90, 4), (95, 5), (99, 6)) t(p, idx)
"""

MONTHLY_DEMAND_SQL = _with(PANEL_CTE) + """
SELECT CAST(month(time_window) AS INTEGER) AS month, CAST(sum(trip_count) AS BIGINT) AS total_trips FROM panel GROUP BY 1
"""

TOP_DEMAND_ZONES_SQL = _with(PANEL_CTE) + """
, z AS (
    SELECT zone_id, avg(trip_count) AS mean_demand, stddev_samp(trip_count) AS std_demand, max(trip_count) AS max_demand
    FROM panel GROUP BY zone_id
),
r AS (SELECT *, row_number() OVER (ORDER BY mean_demand DESC, zone_id) AS rank FROM z)
SELECT CAST(rank AS INTEGER) AS rank, r.zone_id, mean_demand, std_demand, max_demand, t.Zone, t.Borough
FROM r LEFT JOIN taxi_zones t ON t.LocationID = r.zone_id
WHERE rank <= 20
"""

HOURLY_FAILURE_SLICE_SQL = ALL_FEATURES + """
, e AS (
    SELECT hour, abs(trip_count - zone_hour_mean) AS abs_error
    FROM ft WHERE time_window >= (SELECT test_cutoff FROM tcut)
),
th AS (SELECT quantile_cont(abs_error, 0.85) AS threshold FROM e),
f AS (SELECT e.*, th.threshold, CAST(abs_error >= th.threshold AS INTEGER) AS is_failure FROM e, th)
SELECT hour, count(*) AS total_predictions, CAST(sum(is_failure) AS BIGINT) AS failures,
       round_even(100.0 * sum(is_failure) / count(*), 2) AS failure_rate,
       avg(abs_error) AS mean_abs_error,
       coalesce(avg(abs_error) FILTER (WHERE is_failure = 1), 0.0) AS mean_abs_error_failures,
       max(threshold) AS threshold
FROM f GROUP BY hour
"""

FEATURE_COLUMNS = (
    "hour minute_30 day_of_week is_weekend month day_of_month week_of_year is_rush_hour is_night "
    "time_sin time_cos dow_sin dow_cos is_holiday is_holiday_adjacent "
    "lag_1 lag_2 lag_3 lag_6 lag_12 lag_24 lag_48 "
    "rolling_mean_6 rolling_std_6 rolling_max_6 rolling_min_6 rolling_mean_12 rolling_std_12 rolling_max_12 rolling_min_12 "
    "rolling_mean_24 rolling_std_24 rolling_max_24 rolling_min_24 rolling_mean_48 rolling_std_48 rolling_max_48 rolling_min_48 "
    "zone_mean zone_std zone_median zone_hour_mean zone_dow_mean"
).split()

FEATURE_CORRELATION_SQL = ALL_FEATURES + """
, c AS (
    SELECT * FROM (
        SELECT """ + ", ".join(
    f"CASE WHEN stddev_samp({c}) = 0 OR stddev_samp(trip_count) = 0 THEN NULL ELSE corr({c}, trip_count) END AS {c}"
    for c in FEATURE_COLUMNS
) + """ FROM ft
    ) UNPIVOT INCLUDE NULLS (corr FOR feature IN (""" + ", ".join(FEATURE_COLUMNS) + """))
)
SELECT feature, CASE WHEN isnan(corr) THEN NULL ELSE corr END AS corr,
       CAST(row_number() OVER (ORDER BY CASE WHEN isnan(corr) THEN NULL ELSE corr END DESC NULLS LAST, feature) AS INTEGER) AS rank
FROM c
"""

DEMAND_QUERIES = {
    "valid_trips_per_file": VALID_TRIPS_PER_FILE_SQL,
    "trip_ingest": TRIP_INGEST_SQL,
    "demand_panel": DEMAND_PANEL_SQL,
    "cross_file_cells": CROSS_FILE_CELLS_SQL,
    "holiday_calendar": HOLIDAY_CALENDAR_SQL,
    "zone_lookup": ZONE_LOOKUP_SQL,
    "calendar_features": CALENDAR_FEATURES_SQL,
    "lag_rolling_features": LAG_ROLLING_FEATURES_SQL,
    "zone_profiles": ZONE_PROFILES_SQL,
    "feature_table": FEATURE_TABLE_SQL,
    "time_cutoffs": TIME_CUTOFFS_SQL,
    "split_summary": SPLIT_SUMMARY_SQL,
    "panel_summary": PANEL_SUMMARY_SQL,
    "zero_demand_share": ZERO_DEMAND_SHARE_SQL,
    "describe_demand": DESCRIBE_DEMAND_SQL,
    "demand_by_hour": DEMAND_BY_HOUR_SQL,
    "demand_by_day": DEMAND_BY_DAY_SQL,
    "demand_heatmap": DEMAND_HEATMAP_SQL,
    "demand_histogram": DEMAND_HISTOGRAM_SQL,
    "nonzero_percentiles": NONZERO_PERCENTILES_SQL,
    "monthly_demand": MONTHLY_DEMAND_SQL,
    "top_demand_zones": TOP_DEMAND_ZONES_SQL,
    "hourly_failure_slice": HOURLY_FAILURE_SLICE_SQL,
    "feature_correlation": FEATURE_CORRELATION_SQL,
}
