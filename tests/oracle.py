"""Compare a Spark result with a DuckDB result row by row."""

from __future__ import annotations

import math

import numpy as np
import pandas as pd

from tests.conftest import duck


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (list, tuple, np.ndarray)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, (np.integer,)):
        return int(v)
    if isinstance(v, (np.floating,)):
        return float(v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    return v


def _close(a, b, rtol, atol):
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rtol, atol) for x, y in zip(a, b))
    if isinstance(a, (int, float)) and isinstance(b, (int, float)) and not isinstance(a, bool):
        return math.isclose(float(a), float(b), rel_tol=rtol, abs_tol=atol)
    return a == b


def rows(table, columns):
    """Python rows from an Arrow table (Spark ``toArrow`` or DuckDB ``arrow``)."""
    data = [table.column(i).to_pylist() for i in range(table.num_columns)]
    return [tuple(_norm(v) for v in rec) for rec in zip(*data)] if data else []


def _key(r, idx):
    return tuple((0, "") if r[i] is None else (1, str(r[i])) for i in idx)


def assert_matches(spark_df, sql: str, root: str, key: list[str], rtol=1e-7, atol=1e-9):
    """Same columns, same row count and equal values row by row after
    sorting both sides by ``key``."""
    con = duck(root)
    expected = con.sql(sql).to_arrow_table()
    cols = list(spark_df.columns)
    assert cols == list(expected.column_names), (cols, list(expected.column_names))
    got = rows(spark_df.toArrow(), cols)
    exp = rows(expected, cols)
    assert len(got) == len(exp), (len(got), len(exp))
    idx = [cols.index(k) for k in key]
    got.sort(key=lambda r: _key(r, idx))
    exp.sort(key=lambda r: _key(r, idx))
    for g, e in zip(got, exp):
        assert all(_close(a, b, rtol, atol) for a, b in zip(g, e)), (g, e)
