"""Helpers shared by the tests: table folders, and comparison with plain SQL.

``TEST_DATA_DIR`` names the folder that holds ``sf0.001``, ``sf0.01`` and
``sf0.1`` (and ``odd``, a small copy with NULLs and repeated rows).
"""

from __future__ import annotations

import math
import os
from decimal import Decimal

import duckdb
import pandas as pd

from fundledger.schemas import ALL_TABLES


def data_dir(name: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for name in ALL_TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(value):
    if value is None:
        return None
    if isinstance(value, float):
        if math.isnan(value):
            return None
        return round(value, 6)
    if isinstance(value, Decimal):
        return round(float(value), 6)
    if isinstance(value, pd.Timestamp):
        return value.to_pydatetime().replace(tzinfo=None)
    if hasattr(value, "tolist"):
        return tuple(value.tolist())
    if isinstance(value, (list, tuple)):
        return tuple(value)
    return value


def rows_of(records) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in records),
                  key=lambda r: tuple((v is None, str(type(v)), v if v is not None else 0)
                                      for v in r))


def assert_same_rows(spark_df, sql: str, tables_dir: str, ordered: bool = False):
    """The Spark result equals the SQL result, as a multiset of rows (or in
    order when ``ordered``); floats compare to 6 decimals."""
    got = [tuple(r) for r in spark_df.collect()]
    con = duck(tables_dir)
    want = con.execute(sql).fetchall()
    cols = spark_df.columns
    assert len(got) == len(want), f"{len(got)} rows, expected {len(want)}"
    if ordered:
        g = [tuple(_norm(v) for v in r) for r in got]
        w = [tuple(_norm(v) for v in r) for r in want]
    else:
        g, w = rows_of(got), rows_of(want)
    for i, (a, b) in enumerate(zip(g, w)):
        assert a == b, f"row {i} differs on {cols}:\n got  {a}\n want {b}"
