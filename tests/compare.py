"""Order-insensitive comparison of a Spark result with a DuckDB check query."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb

TABLES = (
    "race_events", "race_distances", "race_results", "result_pages", "listing_pages", "event_pages",
    "rule_lines", "runner_searches", "time_targets",
)


def duck(root: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every stored table under ``root`` as a view of its name."""
    con = duckdb.connect()
    for name in TABLES:
        path = os.path.join(root, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6)
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    return v


def _key(row):
    return tuple((v is None, "" if v is None else str(v)) for v in row)


def rows_of_spark(df) -> list[tuple]:
    return sorted((tuple(_norm(v) for v in r) for r in df.collect()), key=_key)


def rows_of_sql(con, sql: str) -> tuple[list[str], list[tuple]]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    return names, sorted((tuple(_norm(v) for v in r) for r in cur.fetchall()), key=_key)


def assert_same(df, con, sql: str) -> None:
    names, want = rows_of_sql(con, sql)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df)
    assert len(got) == len(want), f"{len(got)} rows, check query {len(want)}"
    for g, w in zip(got, want):
        for a, b in zip(g, w):
            if isinstance(a, float) and isinstance(b, float):
                assert math.isclose(a, b, rel_tol=1e-9, abs_tol=1e-6), (g, w)
            else:
                assert a == b, (g, w)
