"""Multiset comparison of a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import datetime
import decimal

import duckdb

TABLES = ("load_runs", "staged_ratings", "staged_amazon_books", "staged_bx_books")


def duck(sf_dir: str):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf_dir}/{t}.parquet')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        return str(v.normalize()) if v == v.to_integral() else format(v.normalize(), "f")
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, (datetime.date, datetime.datetime)):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def rows_of_spark(df, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in df.collect()), key=repr)


def rows_of_duck(con, sql, columns):
    cur = con.execute(f"SELECT {', '.join(columns)} FROM ({sql})")
    return sorted((tuple(_norm(v) for v in row) for row in cur.fetchall()), key=repr)


def assert_same(df, con, sql):
    columns = df.columns
    got = rows_of_spark(df, columns)
    want = rows_of_duck(con, sql, columns)
    if got != want:
        gs, ws = set(got), set(want)
        only_got = [r for r in got if r not in ws][:5]
        only_want = [r for r in want if r not in gs][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only in Spark: {only_got}; only in SQL: {only_want}"
        )
