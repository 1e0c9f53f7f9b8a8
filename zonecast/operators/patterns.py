"""Which combinations of hour, weekend, demand level and borough fail more often than their parts."""

from __future__ import annotations

from collections.abc import Sequence
from itertools import combinations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonecast.functions.numeric import demand_band_label, demand_band_order, percent, round_half_even
from zonecast.operators.errors import GROUP
from zonecast.operators.slices import attach_zone_names

ATTRIBUTES = ("hour", "is_weekend", "demand_bin", "Borough")


def pattern_key(used: Sequence[str]) -> Column:
    """Text that names a pattern: the attributes it uses and their values."""
    return F.to_json(F.struct(*(F.col(a) for a in ATTRIBUTES if a in used)))


def failure_patterns(errors: DataFrame, zones: DataFrame, group: Sequence[str] = GROUP) -> DataFrame:
    """Failure rate of every combination of two or more attributes that covers a row, beside the highest of its parents.

    A parent leaves one attribute out.  Rows are counted once by all four
    attributes; all patterns are sums of these few counts.  A row without
    borough or demand level is in no pattern that uses it.
    """
    g = list(group)
    named = attach_zone_names(errors, zones).withColumn("demand_bin", demand_band_label(demand_band_order("y_true")))
    cells = named.groupBy(*g, *ATTRIBUTES).agg(F.count(F.lit(1)).alias("n"), F.count_if(F.col("is_failure") == 1).alias("f"))

    patterns = []
    for size in range(1, len(ATTRIBUTES) + 1):
        for used in combinations(ATTRIBUTES, size):
            parents = F.array(*(pattern_key([a for a in used if a != left_out]) for left_out in used)) if size > 1 else F.array().cast("array<string>")
            whole = [F.col(a).isNotNull() for a in used]
            patterns.append(F.when(F.forall(F.array(*whole), lambda known: known), F.struct(pattern_key(used).alias("key"), parents.alias("parents"), *((F.col(a) if a in used else F.lit(None).cast(t)).alias(a) for a, t in zip(ATTRIBUTES, ("int", "int", "string", "string"), strict=True)))))
    covered = cells.select(*g, "n", "f", F.explode(F.array_compact(F.array(*patterns))).alias("p"))
    counted = covered.groupBy(*g, "p").agg(F.sum("n").alias("total"), F.sum("f").alias("failures"))
    rated = counted.select(*g, "p.*", "total", "failures", round_half_even(percent(F.col("failures"), F.col("total")), 2).alias("failure_rate"))

    above = rated.select(*g, F.col("key").alias("parent"), F.col("failure_rate").alias("rate"))
    linked = rated.where(F.size("parents") > 0).select(*g, "key", F.explode("parents").alias("parent"))
    best = linked.join(above, [*g, "parent"]).groupBy(*g, "key").agg(F.max("rate").alias("parent_rate"))
    return rated.join(best, [*g, "key"]).select(*g, *ATTRIBUTES, "total", "failures", "failure_rate", "parent_rate")
