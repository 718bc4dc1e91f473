"""Compare a Spark result with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter

import duckdb

TABLES = ("sensor_readings", "device_registry", "raw_telemetry", "archive_lines", "sensor_messages", "events")


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    rel = con.sql(sql)
    return list(rel.columns), rel.fetchall()


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return "NaN"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (bytes, bytearray)):
        return bytes(v)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def _sort_key(row):
    key = []
    for v in row:
        if isinstance(v, float):
            key.append((1, float(f"{v:.4g}") if math.isfinite(v) else v, ""))
        elif v is None:
            key.append((0, 0, ""))
        else:
            key.append((2, 0, repr(v)))
    return key


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return a == b or math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-12)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b))
    if isinstance(a, float) and isinstance(b, int) or isinstance(a, int) and isinstance(b, float):
        return math.isclose(a, b, rel_tol=1e-9)
    return a == b


def same_rows(got_rows, want_rows) -> tuple[bool, str]:
    got = sorted((tuple(_norm(v) for v in r) for r in got_rows), key=_sort_key)
    want = sorted((tuple(_norm(v) for v in r) for r in want_rows), key=_sort_key)
    if len(got) != len(want):
        gc, wc = Counter(got), Counter(want)
        return False, f"{len(got)} rows, expected {len(want)}; e.g. extra {list(gc - wc)[:3]} missing {list(wc - gc)[:3]}"
    bad = [(g, w) for g, w in zip(got, want) if not _close(g, w)]
    if bad:
        return False, f"{len(bad)} rows differ, e.g. {bad[:3]}"
    return True, ""


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    cols, expected = duckdb_rows(folder, sql)
    assert [c.lower() for c in spark_df.columns] == [c.lower() for c in cols], (spark_df.columns, cols)
    ok, why = same_rows(spark_df.collect(), expected)
    assert ok, why
