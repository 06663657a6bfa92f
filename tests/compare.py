"""Order-insensitive comparison of query results with a float tolerance."""

from __future__ import annotations

import datetime as dt
import math

import duckdb
import pandas as pd


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return v.item()
    return v


def _key(row):
    return tuple((0, "", 0.0) if v is None else
                 (1, f"{v:.4f}", v) if isinstance(v, float) else (1, str(v), 0.0) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return [tuple(_norm(v) for v in r) for r in df.collect()]


def rows_of_duckdb(con, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    return rel.columns, [tuple(_norm(v) for v in r) for r in rel.fetchall()]


def same_rows(a: list[tuple], b: list[tuple], rel: float = 1e-9, abs_tol: float = 1e-6) -> str | None:
    """None when equal as multisets, else a short description of the first difference."""
    if len(a) != len(b):
        return f"row counts differ: {len(a)} vs {len(b)}"
    sa, sb = sorted(a, key=_key), sorted(b, key=_key)
    for ra, rb in zip(sa, sb):
        for x, y in zip(ra, rb):
            if isinstance(x, float) and isinstance(y, (float, int)) or isinstance(y, float) and isinstance(x, (float, int)):
                if not math.isclose(x, y, rel_tol=rel, abs_tol=abs_tol):
                    return f"{ra} != {rb}"
            elif x != y:
                return f"{ra} != {rb}"
    return None


def duckdb_views(root: str):
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in ("card_txn", "txn_lines", "txn_messages", "holder_requests"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{root}/{t}.parquet')")
    return con
