"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import decimal
import json
import math
import os

import duckdb

TABLES = ["player_seasons", "player_links", "actor_films", "games", "game_details", "teams", "web_events",
          "devices", "matches", "match_details", "medals_matches_players", "medals", "maps", "web_loads"]


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def norm(v, json_cols_value=False):
    """A hashable, order-independent form of a value; floats rounded, JSON parsed."""
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, (int,)):
        return v
    if isinstance(v, (float, decimal.Decimal)):
        f = float(v)
        if math.isnan(f):
            return "nan"
        return round(f, 4) if abs(f) < 1e6 else float(f"{f:.9g}")
    if isinstance(v, _dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, _dt.date):
        return v.isoformat()
    if isinstance(v, dict):
        return tuple(sorted((str(k), norm(x)) for k, x in v.items()))
    if hasattr(v, "asDict"):
        return tuple(sorted((str(k), norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, (list, tuple)):
        return tuple(norm(x) for x in v)
    if json_cols_value and isinstance(v, str):
        return norm(json.loads(v))
    return v


def spark_rows(df, json_cols=()):
    cols = df.columns
    out = []
    for r in df.collect():
        out.append(tuple(norm(r[c], c in json_cols) for c in cols))
    return out


def duck_rows(con, sql, json_cols=()):
    rel = con.sql(sql)
    cols = rel.columns
    out = []
    for r in rel.fetchall():
        out.append(tuple(norm(v, c in json_cols) for c, v in zip(cols, r)))
    return cols, out


def key(t):
    return tuple((x is None, str(x)) for x in t)


def assert_same(df, con, sql, json_cols=()):
    got = sorted(spark_rows(df, json_cols), key=key)
    cols, want = duck_rows(con, sql, json_cols)
    want = sorted(want, key=key)
    assert list(df.columns) == list(cols), f"columns {df.columns} != {cols}"
    if got != want:
        gs, ws = set(got), set(want)
        raise AssertionError(
            f"{len(got)} rows vs {len(want)} expected; only ours: {sorted(gs - ws, key=key)[:5]}; "
            f"only expected: {sorted(ws - gs, key=key)[:5]}")
