"""Comparison helpers: run reference SQL in DuckDB and compare with Spark."""

from __future__ import annotations

import datetime
import math
import os

import duckdb
import numpy as np
import pandas as pd

INPUT_TABLES = ["transactions", "txn_feed", "text_lines", "value_events", "countdowns"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in INPUT_TABLES:
        path = os.path.join(tables_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    """Python value in a form both engines agree on: naive UTC datetimes,
    lists for arrays; None stays None and NaN stays NaN."""
    if isinstance(v, datetime.datetime) and v.tzinfo is not None:
        return v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
    if isinstance(v, pd.Timestamp):
        return _norm(v.to_pydatetime())
    if isinstance(v, (list, tuple, np.ndarray)):
        return [_norm(x) for x in v]
    if isinstance(v, np.generic):
        return v.item()
    return v


def _sort_key(row, idx):
    out = []
    for i in idx:
        v = row[i]
        if v is None:
            out.append((0, 0, ""))
        elif isinstance(v, float) and math.isnan(v):
            out.append((2, 0, ""))
        elif isinstance(v, (int, float)):
            out.append((1, v, ""))
        else:
            out.append((1, 0, str(v)))
    return out


def _equal(a, b) -> bool:
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, float) and math.isnan(a):
        return isinstance(b, float) and math.isnan(b)
    if isinstance(b, float) and math.isnan(b):
        return False
    if isinstance(a, list):
        return isinstance(b, list) and len(a) == len(b) and all(_equal(x, y) for x, y in zip(a, b))
    if isinstance(a, float) or isinstance(b, float):
        try:
            return math.isclose(float(a), float(b), rel_tol=1e-12, abs_tol=1e-9)
        except (TypeError, ValueError):
            return False
    return a == b


def assert_same_tuples(got_cols, got_rows, exp_cols, exp_rows, key) -> None:
    assert list(got_cols) == list(exp_cols), (list(got_cols), list(exp_cols))
    assert len(got_rows) == len(exp_rows), f"row count {len(got_rows)} != {len(exp_rows)}"
    idx = [list(got_cols).index(k) for k in key]
    got = sorted(([_norm(v) for v in r] for r in got_rows), key=lambda r: _sort_key(r, idx))
    exp = sorted(([_norm(v) for v in r] for r in exp_rows), key=lambda r: _sort_key(r, idx))
    for c, name in enumerate(got_cols):
        bad = [i for i in range(len(got)) if not _equal(got[i][c], exp[i][c])]
        assert not bad, f"column {name}: {len(bad)} mismatches, first {[(got[i][c], exp[i][c]) for i in bad[:3]]}"


def assert_same_rows(spark_df, expected: pd.DataFrame, key: list[str]) -> None:
    """Same columns, same rows as a pandas frame (nulls and NaN both read as
    missing on the pandas side, so prefer :func:`assert_matches_sql`)."""
    exp_rows = [[None if (isinstance(v, float) and math.isnan(v)) or v is pd.NaT else v for v in r]
                for r in expected.itertuples(index=False, name=None)]
    got_rows = [[None if isinstance(v, float) and math.isnan(v) else v for v in r] for r in spark_df.collect()]
    assert_same_tuples(spark_df.columns, got_rows, list(expected.columns), exp_rows, key)


def assert_matches_sql(spark_df, tables_dir: str, sql: str, key: list[str]) -> None:
    """Compare a Spark result with a DuckDB statement row by row, telling
    null from NaN."""
    cur = duck(tables_dir).execute(sql)
    exp_cols = [d[0] for d in cur.description]
    exp_rows = cur.fetchall()
    assert_same_tuples(spark_df.columns, [tuple(r) for r in spark_df.collect()], exp_cols, exp_rows, key)


def write_replay(spark, tables_dir: str, table: str, out_dir: str, n_files: int,
                 order=("arrival_ts", "seq")) -> list[str]:
    """Write a table as ``n_files`` parquet files in arrival order, oldest file
    first by modification time, the way a producer would land them."""
    from ledgerflow.sources.tables import read_table

    df = read_table(spark, tables_dir, table)
    tmp = os.path.join(out_dir, "_write")
    df.repartitionByRange(n_files, *order).sortWithinPartitions(*order).write.parquet(tmp)
    parts = sorted(f for f in os.listdir(tmp) if f.startswith("part-") and f.endswith(".parquet"))
    src = os.path.join(out_dir, "files")
    os.makedirs(src, exist_ok=True)
    names = []
    for i, f in enumerate(parts):
        name = os.path.join(src, f"{i:05d}.parquet")
        os.replace(os.path.join(tmp, f), name)
        os.utime(name, (1_700_000_000 + i, 1_700_000_000 + i))
        names.append(name)
    return names


def stage_files(files: list[str], src_dir: str) -> None:
    """Make the given replay files visible in ``src_dir`` (as hard links)."""
    os.makedirs(src_dir, exist_ok=True)
    for f in files:
        target = os.path.join(src_dir, os.path.basename(f))
        if not os.path.exists(target):
            os.link(f, target)
            st = os.stat(f)
            os.utime(target, (st.st_atime, st.st_mtime))
