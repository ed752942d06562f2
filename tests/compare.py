"""Row-multiset comparison of a Spark result with a DuckDB query."""

from __future__ import annotations

import datetime as dt
from collections import Counter
from decimal import Decimal


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (Decimal, float)) and not isinstance(v, bool):
        return f"{Decimal(str(v)):.4f}"
    if isinstance(v, int):
        return f"{Decimal(v):.4f}"
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat(sep=" ")
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return str(v)


def spark_rows(df, columns):
    return Counter(tuple(_norm(r[c]) for c in columns) for r in df.select(*columns).collect())


def duck_rows(con, sql, columns):
    quoted = ", ".join(f'"{c}"' for c in columns)
    rel = con.execute(f"SELECT {quoted} FROM ({sql}) AS q")
    return Counter(tuple(_norm(v) for v in row) for row in rel.fetchall())


def assert_same(df, con, sql, columns=None, show=8):
    columns = columns or df.columns
    got, want = spark_rows(df, columns), duck_rows(con, sql, columns)
    if got != want:
        extra = list((got - want).items())[:show]
        missing = list((want - got).items())[:show]
        raise AssertionError(
            f"rows differ: spark {sum(got.values())} vs sql {sum(want.values())}\n"
            f"only in spark: {extra}\nonly in sql: {missing}"
        )
