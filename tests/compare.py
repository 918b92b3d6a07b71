"""Comparing Spark results with DuckDB reference SQL, ignoring row order."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal
from pathlib import Path

import duckdb

BRONZE_AND_LANDED = [
    "order_events", "payment_events", "inventory_events", "delivery_events", "cart_events",
    "activity_events", "view_events", "landed_files",
]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in BRONZE_AND_LANDED:
        path = Path(tables_dir) / f"{name}.parquet"
        if path.exists():
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return (0, "")
    if isinstance(v, bool):
        return (1, str(v))
    if isinstance(v, float):
        if math.isnan(v):
            return (2, "nan")
        return (2, f"{v:.6g}")
    if isinstance(v, (int, Decimal)):
        return (2, f"{Decimal(v).normalize():f}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return (3, v.isoformat())
    if isinstance(v, dt.date):
        return (3, v.isoformat())
    return (4, str(v))


def normalise(rows) -> list[tuple]:
    return sorted(tuple(_norm(v) for v in r) for r in rows)


def spark_rows(df, drop=()):
    cols = [c for c in df.columns if c not in drop]
    return [tuple(r) for r in df.select(*cols).collect()], cols


def assert_same(df, con, sql: str, drop=(), ordered: bool = False):
    got, cols = spark_rows(df, drop)
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    want = rel.fetchall()
    assert names == cols, f"columns differ: {names} vs {cols}"
    if ordered:
        assert [tuple(map(_norm, r)) for r in got] == [tuple(map(_norm, r)) for r in want]
    else:
        g, w = normalise(got), normalise(want)
        assert len(g) == len(w), f"row counts differ: spark {len(g)} vs duckdb {len(w)}"
        assert g == w
