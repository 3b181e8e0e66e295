"""Compare a Spark result with a DuckDB result as multisets of rows.

Values are normalised so the two engines agree on representation:
timestamps become epoch microseconds, floats are rounded to 12 significant
digits and compared with a tolerance (NaN and infinities become text), lists become tuples and maps
sorted tuples.
"""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import functions as F

TABLES = [
    "page_events",
    "event_lines",
    "text_lines",
    "user_tallies",
    "profile_updates",
    "profile_records",
    "stored_events",
]


def norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        delta = v - dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)
        return (delta.days * 86_400 + delta.seconds) * 1_000_000 + delta.microseconds
    if isinstance(v, dict):
        return tuple(sorted((k, norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if hasattr(v, "asDict"):
        return tuple(norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def spark_rows(df) -> Counter:
    # Microseconds, as Python has no datetime for far times.
    micros = {f.name: F.unix_micros(f"`{f.name}`") for f in df.schema if f.dataType.typeName() == "timestamp"}
    df = df.withColumns(micros) if micros else df
    return Counter(tuple(norm(x) for x in row) for row in df.collect())


def duck_connection(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def duck_rows(con, sql: str) -> Counter:
    found = con.sql(sql)
    shown = [f'epoch_us("{c}") AS "{c}"' if str(t).startswith("TIMESTAMP") else f'"{c}"' for c, t in zip(found.columns, found.types)]
    return Counter(tuple(norm(x) for x in row) for row in found.project(", ".join(shown)).fetchall())


def _close(x, y) -> bool:
    if isinstance(x, float) and isinstance(y, float):
        return math.isclose(x, y, rel_tol=1e-9, abs_tol=1e-9)
    if isinstance(x, tuple) and isinstance(y, tuple):
        return len(x) == len(y) and all(_close(a, b) for a, b in zip(x, y))
    return x == y


def _sort_key(row: tuple):
    return tuple((0, "") if v is None else (1, repr(round(v, 3)) if isinstance(v, float) else repr(v)) for v in row)


def same_rows(a: Counter, b: Counter) -> bool:
    """Equal multisets, floats compared with a relative tolerance of 1e-9."""
    if a == b:
        return True
    left, right = sorted(a.elements(), key=_sort_key), sorted(b.elements(), key=_sort_key)
    return len(left) == len(right) and all(_close(x, y) for x, y in zip(left, right))


def diff(a: Counter, b: Counter, limit: int = 5) -> str:
    only_a = list((a - b).elements())[:limit]
    only_b = list((b - a).elements())[:limit]
    return f"spark-only {sum((a - b).values())}: {only_a}\nduckdb-only {sum((b - a).values())}: {only_b}"
