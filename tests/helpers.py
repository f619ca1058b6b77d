"""Helpers for comparing Spark results with DuckDB SQL over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from collections import Counter

import duckdb

from shelfmark.plans import sql as sql_files
from shelfmark.tables import TABLES


def data_root(sf: str) -> str:
    """Folder of the test tables at scale ``sf`` (e.g. 'sf0.01' or 'odd')."""
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck_rows(sql: str, root: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for name in os.listdir(root):
        if name.endswith(".parquet"):
            con.execute(f"CREATE VIEW {name[:-8]} AS SELECT * FROM read_parquet('{root}/{name}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def norm(v, digits: int = 9):
    """A hashable, engine-neutral form of a value."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return norm(v.asDict(), digits)
    if isinstance(v, dict):
        return tuple(sorted(((str(k), norm(x, digits)) for k, x in v.items()), key=repr))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x, digits) for x in v)
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        r = round(v, digits)
        return 0.0 if r == 0 else r
    if isinstance(v, decimal.Decimal):
        return norm(float(v), digits)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same_rows(df, sql: str, root: str, map_columns: tuple[str, ...] = ()) -> int:
    """Assert the Spark DataFrame and the SQL give the same multiset of rows."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duck_rows(sql, root)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = Counter(tuple(norm(v) for v in r) for r in s_rows)
    d = Counter(tuple(norm(v) for v in r) for r in d_rows)
    only_s = list((s - d).elements())[:5]
    only_d = list((d - s).elements())[:5]
    assert s == d, f"{sum(s.values())} spark rows vs {sum(d.values())} sql rows; only spark: {only_s}; only sql: {only_d}"
    return sum(s.values())


def oracle(name: str) -> str:
    return sql_files.load(name)


__all__ = ["TABLES", "assert_same_rows", "data_root", "duck_rows", "norm", "oracle"]
