"""Helpers that compare a Spark DataFrame with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

SOURCE_VIEWS = ("src_customers", "src_suppliers", "src_categories", "src_shippers", "src_products", "src_orders",
                "src_order_details", "src_line_entries", "dq_log")


def data_dir(name: str) -> str:
    """A folder of test tables under TEST_DATA_DIR (sf0.001, sf0.01, sf0.1 or odd)."""
    return os.path.join(os.environ["TEST_DATA_DIR"], name)


def duckdb_rows(source_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in SOURCE_VIEWS:
        path = os.path.join(source_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, decimal.Decimal):
        return ("num", v.normalize())
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        return ("float", round(v, 9))
    if isinstance(v, int):
        return ("num", decimal.Decimal(v).normalize())
    if isinstance(v, dt.datetime):
        return ("ts", v.replace(tzinfo=None))
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def _key(row):
    return tuple((x is None, repr(x)) for x in row)


def compare(df, source_dir: str, sql: str, float_cols: tuple[str, ...] = ()) -> list[str]:
    """Differences between the DataFrame and the SQL result as a bag of rows (empty when equal)."""
    cols, expected = duckdb_rows(source_dir, sql)
    actual_cols = df.columns
    problems = []
    if [c.lower() for c in actual_cols] != [c.lower() for c in cols]:
        problems.append(f"columns differ: {actual_cols} vs {cols}")
        return problems
    got = sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)
    want = sorted((tuple(_norm(v) for v in r) for r in expected), key=_key)
    if len(got) != len(want):
        problems.append(f"row count {len(got)} vs {len(want)}")
    from collections import Counter

    gc, wc = Counter(got), Counter(want)
    missing = list((wc - gc).elements())
    extra = list((gc - wc).elements())
    if missing or extra:
        problems.append(f"{len(missing)} expected rows missing, e.g. {missing[:3]}")
        problems.append(f"{len(extra)} unexpected rows, e.g. {extra[:3]}")
    return problems
