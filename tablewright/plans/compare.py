"""Comparing a job's rows with the rows its reference SQL returns in DuckDB."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal


def normalize(value):
    """A comparable form of one value: instants as naive UTC, floats rounded, lists as tuples."""
    if isinstance(value, dt.datetime) and value.tzinfo is not None:
        return value.astimezone(dt.timezone.utc).replace(tzinfo=None)
    if isinstance(value, float):
        return None if math.isnan(value) else round(value, 6)
    if isinstance(value, Decimal):
        return value.normalize() if value == value.to_integral_value() else value
    if isinstance(value, (list, tuple)):
        return tuple(normalize(v) for v in value)
    if isinstance(value, dict):
        return tuple(sorted((k, normalize(v)) for k, v in value.items()))
    return value


def sort_key(row):
    return tuple((v is None, repr(v)) for v in row)


def normalize_rows(rows, ordered: bool = False) -> list[tuple]:
    out = [tuple(normalize(v) for v in row) for row in rows]
    return out if ordered else sorted(out, key=sort_key)


def duckdb_rows(sql: str, root: str, tables) -> tuple[list[str], list[tuple]]:
    """Run ``sql`` in a fresh in-process DuckDB with one view per table below ``root``."""
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in tables:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    rel = con.sql(sql)
    return rel.columns, rel.fetchall()
