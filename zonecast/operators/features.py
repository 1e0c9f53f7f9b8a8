"""Panel to the 43-column feature table.

Order of work, chosen so that the only shuffle of the panel is the one the
per-zone window needs, and it carries just the three panel columns:

1. lag and trailing-window statistics per zone (one window operator);
2. calendar and day-part columns (projections) and holiday flags (a join to a
   day calendar whose size is bounded by the days of the period);
3. zone profiles from the profile period (a join to a table of at most
   zones x 24 x 7 rows);
4. the warm-up rows, which lack the longest lag, drop out.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from zonecast.functions.calendar import calendar_columns, day_of_week, hour
from zonecast.settings import PipelineSettings

CALENDAR_FEATURES = (
    "hour",
    "minute_30",
    "day_of_week",
    "is_weekend",
    "month",
    "day_of_month",
    "week_of_year",
    "is_rush_hour",
    "is_night",
    "time_sin",
    "time_cos",
    "dow_sin",
    "dow_cos",
    "is_holiday",
    "is_holiday_adjacent",
)
PROFILE_FEATURES = ("zone_mean", "zone_std", "zone_median", "zone_hour_mean", "zone_dow_mean")


def lag_feature_names(settings: PipelineSettings = PipelineSettings()) -> list[str]:
    return [f"lag_{k}" for k in settings.lags]


def rolling_feature_names(settings: PipelineSettings = PipelineSettings()) -> list[str]:
    return [f"rolling_{s}_{k}" for k in settings.windows for s in ("mean", "std", "max", "min")]


def feature_names(settings: PipelineSettings = PipelineSettings()) -> list[str]:
    """The model inputs, in table order."""
    return [
        *CALENDAR_FEATURES,
        *lag_feature_names(settings),
        *rolling_feature_names(settings),
        *PROFILE_FEATURES,
    ]


def feature_table_columns(settings: PipelineSettings = PipelineSettings()) -> list[str]:
    return ["time_window", "zone_id", "trip_count", *feature_names(settings)]


# ---------------------------------------------------------------- holidays


def holiday_calendar(holidays: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """One row per day of the period: ``day, is_holiday, is_holiday_adjacent``.

    Only holidays inside the period count, so the last day of a year is not
    adjacent to the next year's first holiday.  A holiday next to another one
    is also adjacent.
    """
    spark = holidays.sparkSession
    start = settings.start.date()
    n_days = (settings.end.date() - start).days
    days = spark.range(n_days).select(F.date_add(F.lit(start), F.col("id").cast("int")).alias("day"))
    h = (
        holidays.select(F.col("holiday_date").cast("date").alias("h"))
        .where((F.col("h") >= F.lit(start)) & (F.col("h") < F.lit(settings.end.date())))
        .distinct()
    )
    marks = (
        h.select(
            F.explode(
                F.array(
                    F.struct(F.col("h").alias("day"), F.lit(1).alias("hol"), F.lit(0).alias("adj")),
                    F.struct(F.date_sub("h", 1).alias("day"), F.lit(0).alias("hol"), F.lit(1).alias("adj")),
                    F.struct(F.date_add("h", 1).alias("day"), F.lit(0).alias("hol"), F.lit(1).alias("adj")),
                )
            ).alias("m")
        )
        .select("m.*")
        .groupBy("day")
        .agg(F.max("hol").alias("is_holiday"), F.max("adj").alias("is_holiday_adjacent"))
    )
    return days.join(marks, "day", "left").select(
        "day",
        F.coalesce("is_holiday", F.lit(0)).cast("int").alias("is_holiday"),
        F.coalesce("is_holiday_adjacent", F.lit(0)).cast("int").alias("is_holiday_adjacent"),
    )


# ---------------------------------------------------------------- calendar


def calendar_features(panel: DataFrame, holidays: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Panel rows plus the 15 calendar, day-part, cyclical and holiday columns."""
    t = F.col("time_window")
    with_parts = panel.withColumns(calendar_columns(t)).withColumn("_day", F.to_date(t))
    # The day calendar has one row per day of the period, so it is safe to
    # broadcast whatever the number of trips.
    days = F.broadcast(holiday_calendar(holidays, settings).withColumnRenamed("day", "_day"))
    joined = with_parts.join(days, "_day", "left").drop("_day")
    return joined.fillna(0, subset=["is_holiday", "is_holiday_adjacent"])


# ---------------------------------------------------------------- lags and rolling windows


def lag_rolling_features(panel: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Panel rows plus ``lag_k`` and trailing ``rolling_{mean,std,max,min}_k``.

    The frame of width ``k`` is the up-to-``k`` rows just before the current
    row of the same zone; partial frames count, the first row has none.  Rows
    are positions, which equal time steps because the panel is dense.

    Every column costs O(1) per row instead of re-aggregating a sliding frame:

    * means and standard deviations come from running sums of the count and
      its square and their lags ``k`` rows back (exact in integer arithmetic);
    * maxima and minima double up: the extreme of the previous ``2a`` rows is
      the extreme of the previous ``a`` rows now and ``a`` rows earlier; a
      width that is not a doubling of a smaller one starts from its lags.

    All windows share one partitioning and order, so the plan has a single
    exchange and a single sort; the stacked window operators stream in order.
    """
    w = Window.partitionBy("zone_id").orderBy("time_window")
    y = F.col("trip_count").cast("long")
    widths = sorted(set(settings.windows))
    # Widths whose half is also built are doubled; the others come from lags.
    plan: dict[int, int | None] = {}
    for k in widths:
        plan[k] = k // 2 if (k % 2 == 0 and k // 2 in plan) else None
    direct = [k for k in widths if plan[k] is None]
    depth = max(direct) if direct else 0
    lag_ids = sorted(set(range(1, depth + 1)) | set(settings.lags))
    upto = w.rowsBetween(Window.unboundedPreceding, Window.currentRow)
    base_cols = list(panel.columns)
    # First window pass: lags, row number and running sums (count and square).
    df = panel.select(
        *base_cols,
        *[F.lag(y, i).over(w).alias(f"_l{i}") for i in lag_ids],
        F.row_number().over(w).alias("_rn"),
        F.sum(y).over(upto).alias("_cs"),
        F.sum(y * y).over(upto).alias("_cq"),
    )
    for k in direct:
        prev = [F.col(f"_l{i}") for i in range(1, k + 1)]
        df = df.withColumns({f"_mx{k}": F.greatest(*prev), f"_mn{k}": F.least(*prev)})
    # Later passes: each doubling needs the level below it, so one pass per
    # level; the lags of the running sums ride along with the first of them.
    sums_done = False
    levels = [k for k in widths if plan[k] is not None]
    for k in levels or [None]:
        cols = {}
        if k is not None:
            half = plan[k]
            cols[f"_mx{k}"] = F.greatest(F.col(f"_mx{half}"), F.lag(f"_mx{half}", half).over(w))
            cols[f"_mn{k}"] = F.least(F.col(f"_mn{half}"), F.lag(f"_mn{half}", half).over(w))
        if not sums_done:
            # Sums over the previous k rows from the running sums one row back.
            cols["_ps"] = F.coalesce(F.lag("_cs", 1).over(w), F.lit(0))
            cols["_pq"] = F.coalesce(F.lag("_cq", 1).over(w), F.lit(0))
            for j in widths:
                cols[f"_ps{j}"] = F.coalesce(F.lag("_cs", j + 1).over(w), F.lit(0))
                cols[f"_pq{j}"] = F.coalesce(F.lag("_cq", j + 1).over(w), F.lit(0))
            sums_done = True
        df = df.withColumns(cols)
    feats: dict[str, Column] = {f"lag_{k}": F.col(f"_l{k}").cast("double") for k in settings.lags}
    for k in widths:
        m = F.least(F.col("_rn") - 1, F.lit(k)).cast("long")
        s = F.col("_ps") - F.col(f"_ps{k}")
        q = F.col("_pq") - F.col(f"_pq{k}")
        # Sample variance from exact integer sums: (m*q - s^2) / (m*(m-1)).
        var = F.when(m > 1, (m * q - s * s).cast("double") / (m * (m - 1)).cast("double"))
        feats[f"rolling_mean_{k}"] = F.when(m > 0, s.cast("double") / m.cast("double"))
        feats[f"rolling_std_{k}"] = F.coalesce(F.sqrt(var), F.lit(0.0))
        feats[f"rolling_max_{k}"] = F.col(f"_mx{k}").cast("double")
        feats[f"rolling_min_{k}"] = F.col(f"_mn{k}").cast("double")
    names = [*lag_feature_names(settings), *rolling_feature_names(settings)]
    return df.select(*base_cols, *[feats[n].alias(n) for n in names])


# ---------------------------------------------------------------- cutoffs and profiles


def time_cutoff(df: DataFrame, share: float, column: str = "time_window") -> DataFrame:
    """One row: the distinct ``column`` value at 0-based rank ``floor(n_distinct * share)``.

    ``n * share`` is evaluated in binary double and truncated, so
    ``floor(90 * 0.7)`` is 62.  The distinct values are time buckets, whose
    number is fixed by the calendar (17,520 a year at 30 minutes) and not by
    the data volume, so they are ranked in one sorted array.
    """
    distinct = df.select(F.col(column).alias("_t")).distinct()
    agg = distinct.agg(F.sort_array(F.collect_list("_t")).alias("_a"))
    rank = F.floor(F.size("_a").cast("double") * F.lit(float(share))).cast("int")
    return agg.select(F.try_element_at("_a", rank + 1).alias("cutoff"))


def zone_profiles(panel: DataFrame, cutoff: Column, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Per zone, hour and weekday: the zone's profile-period demand statistics.

    ``zone_mean``, sample ``zone_std`` (0 when undefined) and exact
    ``zone_median`` per zone; ``zone_hour_mean`` and ``zone_dow_mean`` per
    zone and hour or weekday.  Only rows before ``cutoff`` are used, so the
    test period never shapes a feature.  The result has one row per zone of
    the profile period and each of the 168 hour and weekday pairs, with 0
    where a pair never occurs; its size is bounded by the zone domain.
    """
    rows = panel.where(F.col("time_window") < cutoff).select(
        "zone_id",
        hour("time_window").alias("hour"),
        day_of_week("time_window").alias("day_of_week"),
        F.col("trip_count"),
    )
    cells = rows.groupBy("zone_id", "hour", "day_of_week").agg(
        F.sum("trip_count").alias("s"), F.count(F.lit(1)).alias("c")
    )
    # A zone's profile rows are one per bucket of the profile period, a number
    # bounded by the calendar and not by trip volume, so the exact median can
    # hold them in one aggregation buffer.
    zone_stats = rows.groupBy("zone_id").agg(
        F.avg("trip_count").alias("zone_mean"),
        F.coalesce(F.stddev_samp("trip_count"), F.lit(0.0)).alias("zone_std"),
        F.median("trip_count").cast("double").alias("zone_median"),
    )
    by_hour = cells.groupBy("zone_id", "hour").agg((F.sum("s") / F.sum("c")).alias("zone_hour_mean"))
    by_dow = cells.groupBy("zone_id", "day_of_week").agg((F.sum("s") / F.sum("c")).alias("zone_dow_mean"))
    slots = zone_stats.select(
        "*", F.explode(F.sequence(F.lit(0), F.lit(24 * 7 - 1))).alias("_slot")
    )
    slots = slots.select(
        "zone_id",
        (F.floor(F.col("_slot") / 7)).cast("int").alias("hour"),
        (F.col("_slot") % 7).cast("int").alias("day_of_week"),
        "zone_mean",
        "zone_std",
        "zone_median",
    )
    out = slots.join(by_hour, ["zone_id", "hour"], "left").join(by_dow, ["zone_id", "day_of_week"], "left")
    return out.select(
        "zone_id",
        "hour",
        "day_of_week",
        *[F.coalesce(F.col(c).cast("double"), F.lit(0.0)).alias(c) for c in PROFILE_FEATURES],
    )


def attach_zone_profiles(df: DataFrame, profiles: DataFrame) -> DataFrame:
    """Left-join the profile columns onto rows by zone, hour and weekday; missing is 0.

    Existing profile columns are replaced.  The profile table has at most
    zones x 168 rows, so it is broadcast.
    """
    base = df.drop(*[c for c in PROFILE_FEATURES if c in df.columns])
    joined = base.join(F.broadcast(profiles), ["zone_id", "hour", "day_of_week"], "left")
    return joined.fillna(0.0, subset=list(PROFILE_FEATURES))


# ---------------------------------------------------------------- the table


def feature_table(
    panel: DataFrame,
    holidays: DataFrame,
    settings: PipelineSettings = PipelineSettings(),
    profile_cutoff: Column | None = None,
) -> DataFrame:
    """The panel with all 43 features, warm-up rows dropped, columns in table order."""
    if profile_cutoff is None:
        profile_cutoff = time_cutoff(panel, settings.profile_share).scalar()
    windowed = lag_rolling_features(panel, settings)
    with_calendar = calendar_features(windowed, holidays, settings)
    profiles = zone_profiles(panel, profile_cutoff, settings)
    full = attach_zone_profiles(with_calendar, profiles)
    return drop_warmup(full.select(*feature_table_columns(settings)), settings)


def drop_warmup(features: DataFrame, settings: PipelineSettings = PipelineSettings()) -> DataFrame:
    """Drop the rows with any NULL feature: the first rows of every zone.

    Calendar and profile columns are never NULL, and on a dense panel every
    lag or rolling column that is NULL on a row makes the longest lag NULL
    there too, so testing the longest lag is the same as testing them all.
    Testing one column keeps the other window columns prunable for readers
    that do not select them.
    """
    if settings.lags:
        return features.where(F.col(f"lag_{max(settings.lags)}").isNotNull())
    nullable = [*lag_feature_names(settings), *rolling_feature_names(settings)]
    return features.na.drop("any", subset=nullable)
