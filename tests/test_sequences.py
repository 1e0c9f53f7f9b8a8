"""Sequence windows agree with a brute-force gathering of earlier rows."""

from __future__ import annotations

import datetime as dt

from zonecast.operators.sequences import sequence_windows


def _rows():
    t0 = dt.datetime(2019, 3, 1)
    rows = []
    # Zone 1: six fit rows and four test rows; zone 2: two fit rows only,
    # fewer than the sequence length; zone 3 has rows listed out of time order.
    for i in range(6):
        rows.append((1, t0 + dt.timedelta(minutes=30 * i), "fit", float(i), [float(i), -float(i)]))
    for i in range(6, 10):
        rows.append((1, t0 + dt.timedelta(minutes=30 * i), "test", float(i), [float(i), 0.5]))
    for i in range(2):
        rows.append((2, t0 + dt.timedelta(minutes=30 * i), "fit", 1.0, [1.0, 1.0]))
    for i in (4, 0, 3, 1, 2):
        rows.append((3, t0 + dt.timedelta(minutes=30 * i), "fit", float(10 + i), [float(10 + i), 0.0]))
    return rows


def _brute(rows, length):
    out = {}
    groups = {}
    for z, t, s, y, v in rows:
        groups.setdefault((s, z), []).append((t, y, v))
    for (s, z), items in groups.items():
        items.sort()
        for k in range(length, len(items)):
            prev = items[k - length : k]
            out[(s, z, items[k][0])] = (prev[0][0], int(items[k][1]), [p[2] for p in prev])
    return out


def test_sequence_windows_match_brute_force(spark):
    rows = _rows()
    design = spark.createDataFrame(
        rows, "zone_id INT, time_window TIMESTAMP_NTZ, split STRING, label DOUBLE, scaled ARRAY<DOUBLE>"
    )
    got = {
        (r["split"], r["zone_id"], r["time_window"]): (r["first_window"], r["y"], [list(s) for s in r["steps"]])
        for r in sequence_windows(design, 3).collect()
    }
    assert got == _brute(rows, 3)
    assert ("fit", 2, dt.datetime(2019, 3, 1, 0, 30)) not in got
