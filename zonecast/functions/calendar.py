"""Column expressions on a zone-free timestamp: buckets, calendar parts, day parts.

All of them stay JVM-side and inside whole-stage code generation.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column
from pyspark.sql import functions as F

# Day names, Monday first, as reports show them.
DAY_NAMES = ("Mon", "Tue", "Wed", "Thu", "Fri", "Sat", "Sun")


def ntz(value: dt.datetime | dt.date | str) -> Column:
    """A TIMESTAMP_NTZ literal that does not depend on the session time zone."""
    if isinstance(value, dt.datetime):
        value = value.strftime("%Y-%m-%d %H:%M:%S.%f")
    elif isinstance(value, dt.date):
        value = value.strftime("%Y-%m-%d 00:00:00")
    return F.lit(value).cast("timestamp_ntz")


def time_bucket(ts: Column | str, minutes: int = 30) -> Column:
    """Start of the tumbling bucket of ``minutes`` holding ``ts`` (left closed)."""
    return F.window(ts, f"{minutes} minutes").start


def add_minutes(ts: Column, minutes: Column) -> Column:
    return ts + F.make_dt_interval(mins=minutes)


def hour(t: Column | str) -> Column:
    return F.hour(t).cast("int")


def minute_30(t: Column | str) -> Column:
    """1 in the second half of the hour."""
    return (F.minute(t) >= 30).cast("int")


def day_of_week(t: Column | str) -> Column:
    """Monday 0 .. Sunday 6."""
    return F.weekday(t).cast("int")


def is_weekend(t: Column | str) -> Column:
    return (day_of_week(t) >= 5).cast("int")


def is_rush_hour(t: Column | str) -> Column:
    """Weekday and hour in 7..9 or 17..19, bounds inclusive (09:30 counts)."""
    h = F.hour(t)
    return ((day_of_week(t) < 5) & (h.between(7, 9) | h.between(17, 19))).cast("int")


def is_night(t: Column | str) -> Column:
    h = F.hour(t)
    return ((h >= 23) | (h <= 5)).cast("int")


def time_of_day_angle(t: Column | str) -> Column:
    """2*pi*(2*hour + minute_30)/48: the half-hour slot on the unit circle."""
    return F.lit(2 * math.pi) * (F.hour(t) * 2 + minute_30(t)) / F.lit(48.0)


def day_of_week_angle(t: Column | str) -> Column:
    return F.lit(2 * math.pi) * day_of_week(t) / F.lit(7.0)


def calendar_columns(t: Column | str) -> dict[str, Column]:
    """The fifteen calendar features but the two holiday flags, in table order."""
    return {
        "hour": hour(t),
        "minute_30": minute_30(t),
        "day_of_week": day_of_week(t),
        "is_weekend": is_weekend(t),
        "month": F.month(t).cast("int"),
        "day_of_month": F.dayofmonth(t).cast("int"),
        "week_of_year": F.weekofyear(t).cast("int"),
        "is_rush_hour": is_rush_hour(t),
        "is_night": is_night(t),
        "time_sin": F.sin(time_of_day_angle(t)),
        "time_cos": F.cos(time_of_day_angle(t)),
        "dow_sin": F.sin(day_of_week_angle(t)),
        "dow_cos": F.cos(day_of_week_angle(t)),
    }


def day_name(day: Column | str) -> Column:
    """``Mon`` .. ``Sun`` for a Monday-0 day number."""
    if isinstance(day, str):
        day = F.col(day)
    return F.element_at(F.array(*[F.lit(d) for d in DAY_NAMES]), day + 1)


def weekend_label(flag: Column | str) -> Column:
    if isinstance(flag, str):
        flag = F.col(flag)
    return F.when(flag == 1, F.lit("Weekend")).otherwise(F.lit("Weekday"))
