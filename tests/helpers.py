"""Comparison helpers: Spark results against DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

TABLES = ["mark", "student", "study_group", "teacher", "subject", "season",
          "mark_archive", "mark_change", "student_edit"]


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        path = os.path.join(root, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{path}'")
    return con


def norm(v):
    if isinstance(v, float):
        return round(v, 9)
    if isinstance(v, decimal.Decimal):
        return v.quantize(decimal.Decimal("0.01"))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((norm(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    return v


def rows_of(df, columns=None) -> list[str]:
    if columns is not None:
        df = df.select(*columns)
    return sorted(repr(tuple(norm(x) for x in r)) for r in df.collect())


def sql_rows(con, sql: str) -> tuple[list[str], list[str]]:
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, sorted(repr(tuple(norm(x) for x in r)) for r in cur.fetchall())
