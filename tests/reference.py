"""Run a job and its reference SQL on the same tables and compare the results as multisets."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb

from tillroll.plans import reference_sql

TABLES = ("purchases", "purchase_feed", "item_taxonomy", "shelf_sections")


def data_dir(scale: str) -> str:
    """Folder of the tables at ``scale`` (e.g. 'sf0.01') under ``TEST_DATA_DIR``."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def duckdb_rows(sql: str, tables: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(tables, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    con.execute("SET TimeZone = 'UTC'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v, digits: int):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, digits) + 0.0
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, digits) for x in v)
    if hasattr(v, "tolist"):
        return _norm(v.tolist(), digits)
    if hasattr(v, "isoformat") and not isinstance(v, str):
        return v.isoformat()[:10] if type(v).__name__ == "date" else v.isoformat()
    return v


def normalise(rows, digits: int = 6) -> Counter:
    return Counter(tuple(_norm(v, digits) for v in row) for row in rows)


def compare(df, name: str, tables: str, digits: int = 6) -> tuple[bool, str]:
    """Compare a Spark DataFrame with the job's reference SQL; returns (ok, message)."""
    sql = reference_sql(name)
    cols, expected = duckdb_rows(sql, tables)
    got_cols = df.columns
    if [c.lower() for c in got_cols] != [c.lower() for c in cols]:
        return False, f"columns differ: {got_cols} vs {cols}"
    got = [tuple(r) for r in df.collect()]
    a, b = normalise(got, digits), normalise(expected, digits)
    if a == b:
        return True, f"{len(got)} rows match"
    extra = list((a - b).items())[:3]
    missing = list((b - a).items())[:3]
    return False, f"{len(got)} vs {len(expected)} rows; only in job: {extra}; only in SQL: {missing}"
