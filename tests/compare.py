"""Comparison of Spark results with reference results, tolerant of rounding ties."""

from __future__ import annotations

import datetime as dt
import math
from decimal import Decimal

TABLES = ("creator_roster", "api_landing", "youtube_raw", "youtube_raw_legacy", "tiktok_raw")


def duck_result(root: str, sql: str):
    import duckdb

    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def spark_result(df):
    return df.columns, [tuple(r) for r in df.collect()]


def _norm(v):
    if isinstance(v, float) and math.isnan(v):
        return None
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _decimals(x: float) -> int:
    exponent = Decimal(repr(float(x))).normalize().as_tuple().exponent
    return max(0, -exponent) if isinstance(exponent, int) else 0


def close(a, b, places: int) -> bool:
    """Equal, or one unit apart at ``places``: a decimal tie rounded either way."""
    a, b = _norm(a), _norm(b)
    if a is None or b is None:
        return a is None and b is None
    if isinstance(a, bool) or isinstance(b, bool):
        return a == b
    if isinstance(a, float) or isinstance(b, float):
        diff = abs(float(a) - float(b))
        if diff <= 1e-9 * max(1.0, abs(float(a)), abs(float(b))):
            return True
        return places <= 8 and diff <= 10.0 ** (-places) * (1 + 1e-6)
    return a == b


def _places(rows) -> list:
    """Most decimals that any value of each column has."""
    columns = zip(*rows)
    return [max((_decimals(_norm(v)) for v in c if isinstance(_norm(v), float)), default=0) for c in columns]


def _sort_key(row):
    out = []
    for v in row:
        v = _norm(v)
        if v is None:
            out.append((0, ""))
        elif isinstance(v, float):
            out.append((1, ""))
        else:
            out.append((2, str(v)))
    return out


def _float_key(row):
    return [round(_norm(v), 3) if isinstance(_norm(v), float) else 0 for v in row]


def mismatches(got, want, ordered: bool = False, limit: int = 5) -> list:
    """Rows that differ; empty when the results match."""
    gcols, grows = got
    wcols, wrows = want
    if list(gcols) != list(wcols):
        return [f"columns differ: {gcols} != {wcols}"]
    if len(grows) != len(wrows):
        return [f"row counts differ: {len(grows)} != {len(wrows)}"]
    if not ordered:
        grows = sorted(grows, key=lambda r: (_sort_key(r), _float_key(r)))
        wrows = sorted(wrows, key=lambda r: (_sort_key(r), _float_key(r)))
    out, places = [], _places([*grows, *wrows])
    for g, w in zip(grows, wrows):
        if not all(close(a, b, p) for a, b, p in zip(g, w, places)):
            out.append((g, w))
            if len(out) >= limit:
                break
    return out
