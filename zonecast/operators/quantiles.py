"""Exact order statistics per group without holding a large group in one task.

Spark's ``percentile`` keeps every value of a group in one aggregation buffer,
which breaks down when one group holds a large share of a very large table.
``values_at_ranks`` instead

1. counts each group, and sketches only the groups too large to rank whole
   with ``percentile_approx`` (mergeable, map-side partial aggregation),
   taking a narrow bracket of values around each target rank;
2. counts, in one more pass, the rows below, inside and between the brackets,
   collapsing equal values with a map-side partial aggregation so that heavy
   ties cost nothing;
3. ranks the compact table of bracketed distinct values, which is small (a
   few per ten thousand rows of the group, or the whole group when the group
   is small enough to hold anyway).

The result is exact: the sketch is off by at most one part in ``accuracy`` of a
group's rows, and the bracket reaches four such parts to either side.
"""

from __future__ import annotations

from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

# Groups up to this many rows are ranked whole; larger ones are bracketed.
SMALL_GROUP_ROWS = 100_000
# Relative rank error of the sketch is 1 / accuracy.
DEFAULT_ACCURACY = 10_000

RankFn = Callable[[Column], Column]


def values_at_ranks(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    targets: dict[str, tuple[float, RankFn]],
    accuracy: int = DEFAULT_ACCURACY,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Value at a 0-based rank of the sorted non-null ``value`` per group.

    ``targets`` maps an output column to ``(fraction, rank_of_n)``: ``fraction``
    is roughly ``rank / n`` (it places the sketch bracket) and ``rank_of_n``
    turns the group's row count into the exact rank wanted.  The result has the
    keys, ``_n`` (non-null rows) and one column per target.
    """
    keys = list(keys)
    if not keys:
        df = df.withColumn("_g", F.lit(0))
        out = values_at_ranks(df, ["_g"], value, targets, accuracy, small_group_rows)
        return out.drop("_g")
    v = F.col(value)
    margin = 4.0 / accuracy
    fracs: list[float] = []
    for frac, _ in targets.values():
        for f in (max(0.0, frac - margin), min(1.0, frac + margin)):
            if f not in fracs:
                fracs.append(f)
    rows = df.select(*keys, v.alias("_v")).where(F.col("_v").isNotNull())
    # Count first; only groups too large to rank whole get a sketch.
    counts = rows.groupBy(*keys).agg(F.count(F.lit(1)).alias("_n"))
    large = counts.where(F.col("_n") > small_group_rows)
    sketches = (
        rows.join(large.select(*keys), keys, "left_semi")
        .groupBy(*keys)
        .agg(F.percentile_approx("_v", fracs, accuracy).alias("_q"))
    )
    stats = counts.join(sketches, keys, "left")
    small = F.col("_q").isNull()
    lows, highs = [], []
    for frac, _ in targets.values():
        lo_i = fracs.index(max(0.0, frac - margin))
        hi_i = fracs.index(min(1.0, frac + margin))
        lows.append(F.col("_q")[lo_i])
        highs.append(F.col("_q")[hi_i])
    stats = stats.select(
        *keys,
        "_n",
        small.alias("_small"),
        F.array(*lows).alias("_lo"),
        F.array(*highs).alias("_hi"),
    )

    joined = rows.join(stats, keys)
    in_bracket = F.col("_small") | F.exists(
        F.arrays_zip(F.col("_lo").alias("lo"), F.col("_hi").alias("hi")),
        lambda b: (F.col("_v") >= b["lo"]) & (F.col("_v") <= b["hi"]),
    )
    below_rep = F.array_max(F.filter(F.col("_hi"), lambda h: h < F.col("_v")))
    compact = (
        joined.select(
            *keys,
            "_n",
            F.when(in_bracket, F.col("_v")).otherwise(below_rep).alias("_rep"),
            F.when(in_bracket, F.lit(0))
            .when(below_rep.isNull(), F.lit(-1))
            .otherwise(F.lit(1))
            .alias("_flag"),
        )
        .groupBy(*keys, "_n", "_rep", "_flag")
        .agg(F.count(F.lit(1)).alias("_c"))
    )
    order = Window.partitionBy(*keys).orderBy(F.col("_rep").asc_nulls_first(), "_flag")
    compact = compact.select(
        "*",
        F.sum("_c").over(order.rowsBetween(Window.unboundedPreceding, Window.currentRow)).alias("_cum"),
        F.row_number().over(order).alias("_ord"),
    )
    aggs = [F.first("_n").alias("_n")]
    for name, (_, rank_of_n) in targets.items():
        rank = rank_of_n(F.col("_n"))
        hit = F.col("_cum") > rank
        aggs.append(F.min(F.when(hit & (F.col("_flag") == 0), F.col("_ord"))).alias(f"_o_{name}"))
        aggs.append(F.min(F.when(hit, F.col("_ord"))).alias(f"_a_{name}"))
        # In-bracket rows hold distinct values in ascending order, so the
        # smallest one past the rank is the value at the rank.
        aggs.append(F.min(F.when(hit & (F.col("_flag") == 0), F.col("_rep"))).alias(f"_x_{name}"))
    picked = compact.groupBy(*keys).agg(*aggs)
    return picked.select(
        *keys,
        "_n",
        *[
            F.when(F.col(f"_o_{n}") == F.col(f"_a_{n}"), F.col(f"_x_{n}")).alias(n)
            for n in targets
        ],
    )


def exact_percentiles(
    df: DataFrame,
    keys: Sequence[str],
    value: str,
    probs: dict[str, float],
    accuracy: int = DEFAULT_ACCURACY,
    small_group_rows: int = SMALL_GROUP_ROWS,
) -> DataFrame:
    """Linearly interpolated percentiles per group: rank ``p*(n-1)`` of sorted values.

    ``probs`` maps output names to fractions in [0, 1].  Returns the keys,
    ``n`` (non-null rows) and one DOUBLE column per name.  Matches Spark's
    ``percentile`` and DuckDB's ``quantile_cont``.
    """
    targets: dict[str, tuple[float, RankFn]] = {}
    for name, p in probs.items():
        targets[f"{name}__lo"] = (p, lambda n, p=p: F.floor((n - 1).cast("double") * F.lit(p)))
        targets[f"{name}__hi"] = (p, lambda n, p=p: F.ceil((n - 1).cast("double") * F.lit(p)))
    ranked = values_at_ranks(df, keys, value, targets, accuracy, small_group_rows)
    out = [*keys, F.col("_n").alias("n")]
    for name, p in probs.items():
        h = (F.col("_n") - 1).cast("double") * F.lit(p)
        lo = F.col(f"{name}__lo").cast("double")
        hi = F.col(f"{name}__hi").cast("double")
        out.append((lo + (h - F.floor(h)) * (hi - lo)).alias(name))
    return ranked.select(*out)


def kth_smallest(df: DataFrame, value: str, fraction: float, rank_of_n: RankFn, name: str = "value") -> DataFrame:
    """One-row DataFrame with the value at rank ``rank_of_n(n)`` of the whole column."""
    keyed = df.select(F.lit(0).alias("_g"), value)
    out = values_at_ranks(keyed, ["_g"], value, {name: (fraction, rank_of_n)})
    return out.select(F.col("_n").alias("n"), name)


def approx_percentiles(df: DataFrame, keys: Sequence[str], value: str, probs: dict[str, float], accuracy: int = DEFAULT_ACCURACY) -> DataFrame:
    """Sketch-based percentiles per group: the rank error is at most ``n / accuracy``."""
    names = list(probs)
    agg = df.groupBy(*keys).agg(
        F.count(value).alias("n"),
        F.percentile_approx(value, [probs[n] for n in names], accuracy).alias("_q"),
    )
    return agg.select(*keys, "n", *[F.col("_q")[i].alias(n) for i, n in enumerate(names)])
