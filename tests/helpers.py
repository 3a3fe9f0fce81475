"""Comparison helpers shared by the tests."""

from __future__ import annotations

import datetime as dt
import decimal
import os

import duckdb

from laurel.schemas import TABLE_NAMES


def normalise(value):
    """A comparable, hashable form of a result value."""
    if isinstance(value, dt.datetime):
        if value.tzinfo is not None:
            value = value.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return value.isoformat()
    if isinstance(value, (decimal.Decimal, float)):
        return round(float(value), 6)
    if hasattr(value, "asDict"):
        return normalise(value.asDict())
    if isinstance(value, (list, tuple)):
        return tuple(normalise(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalise(v)) for k, v in value.items()))
    return value


def rows_of(records, columns) -> list[tuple]:
    out = [tuple(normalise(r[c]) for c in columns) for r in records]
    return sorted(out, key=repr)


def duckdb_rows(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLE_NAMES:
        path = os.path.join(data_dir, f"{name}.parquet")
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    res = con.execute(sql)
    cols = [d[0] for d in res.description]
    records = [dict(zip(cols, r)) for r in res.fetchall()]
    return cols, rows_of(records, cols)


def spark_rows(df, columns) -> list[tuple]:
    return rows_of([r.asDict() for r in df.select(*columns).collect()], columns)
