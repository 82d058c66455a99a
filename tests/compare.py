"""Order-insensitive comparison of a Spark DataFrame with DuckDB rows."""

from __future__ import annotations

import datetime as dt
import math
from collections import Counter


def _norm(v):
    if v is None:
        return ("null",)
    if isinstance(v, float):
        if math.isnan(v):
            return ("nan",)
        if v == 0:
            return ("num", 0.0)
        return ("num", float(f"{v:.9g}"))
    if isinstance(v, bool):
        return ("bool", v)
    if isinstance(v, int):
        return ("num", float(v)) if abs(v) < 2**53 else ("int", v)
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return ("ts", v)
    if isinstance(v, dt.date):
        return ("date", v)
    if isinstance(v, dict):
        return ("map", tuple(sorted((k, _norm(x)) for k, x in v.items())))
    if isinstance(v, (list, tuple)):
        return ("list", tuple(_norm(x) for x in v))
    if hasattr(v, "asDict"):
        return ("row", tuple(_norm(x) for x in v))
    return ("str", str(v))


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(x) for x in r) for r in df.collect()]


def rows_of_duck(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, [tuple(_norm(x) for x in r) for r in cur.fetchall()]


def diff(df, con, sql: str, limit: int = 5) -> str | None:
    """None when equal, else a short description of the difference."""
    names, expected = rows_of_duck(con, sql)
    if [n.lower() for n in names] != [c.lower() for c in df.columns]:
        return f"columns differ: spark {df.columns} vs sql {names}"
    got = rows_of_spark(df)
    a, b = Counter(got), Counter(expected)
    if a == b:
        return None
    extra = list((a - b).elements())[:limit]
    missing = list((b - a).elements())[:limit]
    return (f"rows differ: spark {len(got)} vs sql {len(expected)}\n"
            f"  only in spark: {extra}\n  only in sql: {missing}")
