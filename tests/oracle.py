"""Compare a Spark result with the SQL statement of that result, run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os

import duckdb

from shopfloor.sources.schemas import TABLES

SQL_DIRS = [
    os.path.join(os.path.dirname(__file__), "..", "shopfloor", d, "sql")
    for d in ("operators", "plans", "streaming")
]


def sql_for(name: str) -> str:
    for d in SQL_DIRS:
        p = os.path.join(d, f"{name}.sql")
        if os.path.exists(p):
            with open(p) as f:
                return f.read()
    raise FileNotFoundError(name)


def has_sql(name: str) -> bool:
    try:
        sql_for(name)
        return True
    except FileNotFoundError:
        return False


def duck(base: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        p = os.path.join(base, f"{t}.parquet")
        if os.path.exists(p):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{p}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    return v


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=repr)


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    return cols, sorted((tuple(_norm(v) for v in r) for r in res.fetchall()), key=repr)


def compare(df, base: str, name: str) -> tuple[bool, str]:
    con = duck(base)
    cols, expected = rows_of_duck(con, sql_for(name))
    got = rows_of_spark(df)
    if list(df.columns) != cols:
        return False, f"columns differ: spark {df.columns} sql {cols}"
    if got == expected:
        return True, f"{len(got)} rows equal"
    gs, es = set(got), set(expected)
    only_g = [r for r in got if r not in es][:3]
    only_e = [r for r in expected if r not in gs][:3]
    return False, f"spark {len(got)} rows, sql {len(expected)}; only spark {only_g}; only sql {only_e}"
