"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

TABLES = ("release_members", "release_lines", "bank_panel", "fts_batches", "load_requests", "mergers")


def duck_rows(sql: str, root: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def canon(rows):
    return sorted((tuple(_norm(v) for v in r) for r in rows),
                  key=lambda r: tuple((x is None, str(x)) for x in r))


def assert_same(df, sql: str, root: str):
    cols, expected = duck_rows(sql, root)
    assert df.columns == cols, (df.columns, cols)
    got = canon([tuple(r) for r in df.collect()])
    exp = canon(expected)
    assert len(got) == len(exp), (len(got), len(exp))
    diff = [(a, b) for a, b in zip(got, exp) if a != b]
    assert not diff, diff[:5]
