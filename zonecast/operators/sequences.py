"""Fixed-length feature sequences per zone for the recurrent forecaster.

Each sequence is built with one window pass: rows are partitioned by split
and zone, ordered by time, and the scaled vectors of the ``length`` rows
before each row are gathered oldest first.  A zone's rows stay in one task,
so no sequence is ever stitched across tasks; the panel is dense, so every
zone holds the same number of rows and no task gets a hot zone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def sequence_windows(design: DataFrame, length: int = 48) -> DataFrame:
    """``split, zone_id, time_window, first_window, y, steps`` from design rows.

    ``design`` holds ``zone_id, time_window, split, label, scaled``.  A row
    with at least ``length`` earlier rows in its zone and split gets the
    scaled vectors of those rows; ``y`` is its own trip count.
    """
    w = Window.partitionBy("split", "zone_id").orderBy("time_window").rowsBetween(-length, -1)
    gathered = design.select(
        "split",
        "zone_id",
        "time_window",
        F.min("time_window").over(w).alias("first_window"),
        F.col("label").cast("long").alias("y"),
        F.collect_list("scaled").over(w).alias("steps"),
    )
    return gathered.where(F.size("steps") == length)
