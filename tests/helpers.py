"""Comparison helpers: Spark results against DuckDB statements and literal rows."""

from __future__ import annotations

import datetime as dt
import json
from collections import Counter

import duckdb

TABLES = (
    "enumeration_value", "resource", "archival_object", "object_date", "extent", "note",
    "object_instance", "digital_object", "record_json", "edit_row", "write_response",
)


def _norm(v):
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, bytearray):
        return bytes(v)
    return v


def spark_rows(df, columns=None):
    columns = columns or df.columns
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(tables_dir: str, sql: str, columns=None):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{tables_dir}/{t}.parquet')")
    rel = con.execute(sql)
    names = [d[0] for d in rel.description]
    rows = rel.fetchall()
    columns = columns or names
    idx = [names.index(c) for c in columns]
    return Counter(tuple(_norm(r[i]) for i in idx) for r in rows)


def assert_same(left: Counter, right: Counter, limit: int = 5):
    if left == right:
        return
    def short(rows):
        return [tuple(v[:80] + "..." if isinstance(v, str) and len(v) > 80 else v for v in r) for r in rows]

    only_l = short(list((left - right).elements())[:limit])
    only_r = short(list((right - left).elements())[:limit])
    raise AssertionError(
        f"results differ: {sum(left.values())} vs {sum(right.values())} rows\n"
        f"only in first: {only_l}\nonly in second: {only_r}"
    )


def canon(text):
    """Canonical JSON text for comparing documents as JSON values."""
    if text is None:
        return None
    return json.dumps(json.loads(text), sort_keys=True, separators=(",", ":"))
