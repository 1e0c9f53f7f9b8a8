"""Compare a Spark result with a DuckDB SQL statement of the same result.

The Spark result is written to Parquet and joined with the SQL result inside
DuckDB, so even a multi-million-row table is compared without pulling it into
Python.  Doubles match within a relative tolerance; everything else exactly.
"""

from __future__ import annotations

import os
import tempfile

import duckdb
from pyspark.sql import DataFrame

TABLES = ("trips", "taxi_zones", "holiday_dates", "forecasts")


def duckdb_with_tables(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def compare(df: DataFrame, sql: str, tables_dir: str, keys: list[str] | None, rel: float = 1e-9) -> dict:
    """Return mismatch counts: ``missing``, ``extra`` and per-column ``diff``."""
    out = tempfile.mkdtemp(prefix="zonecast-cmp-")
    df.write.mode("overwrite").parquet(os.path.join(out, "actual"))
    con = duckdb_with_tables(tables_dir)
    con.execute(f"CREATE TABLE expected AS {sql}")
    con.execute(f"CREATE TABLE actual AS SELECT * FROM read_parquet('{out}/actual/*.parquet')")
    exp_cols = [r[0] for r in con.execute("DESCRIBE expected").fetchall()]
    act_cols = [r[0] for r in con.execute("DESCRIBE actual").fetchall()]
    result = {"columns": (exp_cols == act_cols, exp_cols, act_cols)}
    n_exp = con.execute("SELECT count(*) FROM expected").fetchone()[0]
    n_act = con.execute("SELECT count(*) FROM actual").fetchone()[0]
    result["rows"] = (n_exp, n_act)
    types = dict(con.execute("SELECT column_name, column_type FROM (DESCRIBE expected)").fetchall())
    if keys is None:
        keys = exp_cols
        values = []
    else:
        values = [c for c in exp_cols if c not in keys and c in act_cols]
    on = " AND ".join(f"e.{k} IS NOT DISTINCT FROM a.{k}" for k in keys) or "TRUE"
    result["missing"] = con.execute(
        f"SELECT count(*) FROM expected e ANTI JOIN actual a ON {on}"
    ).fetchone()[0]
    result["extra"] = con.execute(f"SELECT count(*) FROM actual a ANTI JOIN expected e ON {on}").fetchone()[0]
    diffs = {}
    for c in values:
        if types[c] in ("DOUBLE", "FLOAT") or types[c].startswith("DECIMAL"):
            cond = (
                f"NOT ((e.{c} IS NULL AND a.{c} IS NULL) OR "
                f"abs(e.{c} - a.{c}) <= {rel} * greatest(1.0, abs(e.{c})))"
            )
        else:
            cond = f"e.{c} IS DISTINCT FROM a.{c}"
        n = con.execute(f"SELECT count(*) FROM expected e JOIN actual a ON {on} WHERE {cond}").fetchone()[0]
        if n:
            diffs[c] = n
    result["diff"] = diffs
    return result


def assert_matches(df: DataFrame, sql: str, tables_dir: str, keys: list[str] | None, rel: float = 1e-9) -> None:
    r = compare(df, sql, tables_dir, keys, rel)
    assert r["columns"][0], r["columns"]
    assert r["rows"][0] == r["rows"][1], r
    assert r["missing"] == 0 and r["extra"] == 0, r
    assert not r["diff"], r
