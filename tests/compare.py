"""Helpers that compare a Spark result with rows from DuckDB."""

from __future__ import annotations

import datetime
import math
import os

import duckdb

TABLES = [
    "follow_lines", "wiki_page_xml", "feature_points", "crawl_pages", "crawl_seeds",
    "life_boards", "life_cells", "diners", "meal_events",
]


def _norm(v, places):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, places) + 0.0
    if isinstance(v, datetime.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(datetime.timezone.utc).replace(tzinfo=None)
        return v
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x, places) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x, places)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(_norm(x, places) for x in v)
    return v


def rows(df, columns=None, places=6):
    cols = columns or df.columns
    return sorted((tuple(_norm(r[c], places) for c in cols) for r in df.select(*cols).collect()), key=repr)


def duck_rows(con, sql, columns, places=6):
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return sorted((tuple(_norm(r[i], places) for i in idx) for r in rel.fetchall()), key=repr)


def assert_same(df, con, sql, columns=None, places=6):
    cols = columns or df.columns
    got = rows(df, cols, places)
    want = duck_rows(con, sql, cols, places)
    assert len(got) == len(want), (len(got), len(want))
    for g, w in zip(got, want):
        assert g == w, (g, w)


def duck(tables_dir):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(tables_dir, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con
