"""Comparison helpers: order-insensitive rows with timestamps and doubles normalised."""

from __future__ import annotations

import datetime as dt

import duckdb

TABLES = ("behavior_log", "behavior_feed", "log_lines", "promo_days", "item_prices")


def normalise(rows) -> list[tuple]:
    out = []
    for r in rows:
        vals = []
        for v in r:
            if isinstance(v, float):
                v = round(v, 6)
            elif isinstance(v, dt.datetime) and v.tzinfo is not None:
                v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
            vals.append(v)
        out.append(tuple(vals))
    return sorted(out, key=lambda r: tuple((x is None, str(x)) for x in r))


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def rows_of(df) -> list[tuple]:
    return normalise(tuple(r) for r in df.collect())
