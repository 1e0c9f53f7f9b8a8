"""Numeric column helpers: rounding, clamping, demand bands."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

# Left-closed bands of true demand: (label, lower bound), in band order 1..9.
DEMAND_BANDS = (
    ("0", 0),
    ("1-4", 1),
    ("5-9", 5),
    ("10-24", 10),
    ("25-49", 25),
    ("50-99", 50),
    ("100-249", 100),
    ("250-499", 250),
    ("500+", 500),
)


def _col(c: Column | str) -> Column:
    return F.col(c) if isinstance(c, str) else c


def round_half_even(c: Column | str, places: int) -> Column:
    """Scale, round half to even and unscale, the way report tables round.

    ``rint(x * 10**places) / 10**places`` keeps the result a double; Spark's
    ``round`` rounds half up and ``bround`` works on the decimal value, which
    disagree with this on inputs like 3.125 and 1.015.
    """
    scale = float(10**places)
    return F.rint(_col(c) * F.lit(scale)) / F.lit(scale)


def clamp_at_zero(c: Column | str) -> Column:
    """``max(x, 0)`` that keeps NULL as NULL (``greatest`` would give 0)."""
    c = _col(c)
    return F.when(c < 0, F.lit(0.0)).otherwise(c.cast("double"))


def percent(part: Column, whole: Column) -> Column:
    """``100 * part / whole`` as a double, NULL when ``whole`` is 0."""
    return F.try_divide(part.cast("double") * F.lit(100.0), whole.cast("double"))


def demand_band_order(y: Column | str) -> Column:
    """Band number 1..9 of a count; NULL for a negative or NULL count."""
    y = _col(y)
    expr = F.when(y < 0, F.lit(None).cast("int"))
    for order in range(len(DEMAND_BANDS), 0, -1):
        expr = expr.when(y >= DEMAND_BANDS[order - 1][1], F.lit(order))
    return expr


def demand_band_label(order: Column | str) -> Column:
    return F.element_at(F.array(*[F.lit(label) for label, _ in DEMAND_BANDS]), _col(order))
