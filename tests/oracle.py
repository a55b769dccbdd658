"""Compare a Spark DataFrame with SQL run by DuckDB over the same tables.

DuckDB runs in a child process: it has been seen to crash inside some
queries, and a crash there should fail one test, not the whole session.
"""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math
import os
import subprocess
import sys
import tempfile

import pandas as pd

_RUNNER = r"""
import json, sys, duckdb
folder, sql_path, out_path = sys.argv[1:4]
con = duckdb.connect()
con.execute("SET TimeZone='UTC'")
import glob, os
for path in glob.glob(os.path.join(folder, "*.parquet")):
    name = os.path.basename(path)[:-len(".parquet")]
    con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
sql = open(sql_path).read()
con.execute(f"COPY ({sql}) TO '{out_path}' (FORMAT PARQUET)")
"""


def duckdb_frame(folder: str, sql: str) -> pd.DataFrame:
    """Run ``sql`` in DuckDB over every ``*.parquet`` of ``folder``."""
    with tempfile.TemporaryDirectory(prefix="oracle-") as tmp:
        sql_path = os.path.join(tmp, "q.sql")
        out_path = os.path.join(tmp, "out.parquet")
        with open(sql_path, "w") as f:
            f.write(sql.strip().rstrip(";"))
        proc = subprocess.run(
            [sys.executable, "-c", _RUNNER, folder, sql_path, out_path],
            capture_output=True, text=True, timeout=600,
        )
        if proc.returncode != 0:
            raise RuntimeError(f"duckdb failed ({proc.returncode}): {proc.stderr[-2000:]}")
        return pd.read_parquet(out_path)


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, (pd.Timestamp, dt.datetime)):
        return pd.Timestamp(v).tz_localize(None).isoformat() if pd.Timestamp(v).tzinfo else pd.Timestamp(v).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist") and not isinstance(v, (str, bytes)):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item())
    return v


def rows_of(frame: pd.DataFrame) -> list[tuple]:
    rows = [tuple(_norm(v) for v in row) for row in frame.itertuples(index=False, name=None)]
    return sorted(rows, key=lambda r: json.dumps(r, default=str))


def spark_rows(df) -> list[tuple]:
    return rows_of(pd.DataFrame([tuple(r) for r in df.collect()], columns=df.columns))


def assert_same_rows(actual: list[tuple], expected: list[tuple], rel: float = 1e-6) -> None:
    """Multiset equality, with a relative tolerance for floats."""
    assert len(actual) == len(expected), f"{len(actual)} rows, expected {len(expected)}"
    for a, e in zip(actual, expected):
        assert len(a) == len(e), (a, e)
        for x, y in zip(a, e):
            if isinstance(x, float) or isinstance(y, float):
                assert x is not None and y is not None, (a, e)
                assert math.isclose(float(x), float(y), rel_tol=rel, abs_tol=1e-6), (a, e)
            else:
                assert x == y, (a, e)
