"""Helpers that compare a Spark result with a DuckDB statement over the same files."""

from __future__ import annotations

import datetime as dt
import decimal
import math

import duckdb

TABLES = ["shop_orders", "order_channels", "product_costs", "price_test_users", "price_test_visits", "prescribers", "job_postings",
          "surgical_cases", "store_catalog", "store_signups", "store_requests",
          "boutique_products", "films", "chocolate_bars"]


def duckdb_rows(sql: str, data_dir: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{data_dir}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, (decimal.Decimal, float)):
        if v == 0:
            return 0.0
        f = float(v)
        return float(f"{f:.{digits}g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, list):
        return tuple(_norm(x, digits) for x in v)
    return v


def normalized(rows, digits: int = 9) -> list[tuple]:
    out = [tuple(_norm(v, digits) for v in r) for r in rows]
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), x if x is not None else 0)
                                           for x in r))


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-7, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    return a == b


def assert_matches_sql(df, sql: str, data_dir: str, digits: int = 6) -> None:
    cols, expected = duckdb_rows(sql, data_dir)
    assert df.columns == cols, (df.columns, cols)
    raw_got = [tuple(_norm(v, 17) for v in r) for r in df.collect()]
    raw_want = [tuple(_norm(v, 17) for v in r) for r in expected]
    key = lambda r: normalized([r], digits)[0]
    order = lambda r: tuple((x is None, str(type(x)), x if x is not None else 0) for x in key(r))
    got, want = sorted(raw_got, key=order), sorted(raw_want, key=order)
    assert len(got) == len(want), (len(got), len(want))
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    assert not bad, bad[:5]
