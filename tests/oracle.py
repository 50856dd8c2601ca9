"""Compare a Spark result with a DuckDB statement over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "readings", "meter_messages", "batch_partials", "hourly_usage", "web_pages",
    "page_labels", "score_requests", "annotated_articles", "pos_corpus",
]


def duckdb_rows(sql: str, folder: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def _norm(v):
    if v is None or v is pd.NaT:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else v
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        if v.time() == dt.time(0):
            return v.date().isoformat()
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if hasattr(v, "tolist"):
        v = v.tolist()
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if hasattr(v, "item"):
        return v.item()
    return v


def _key(row):
    return tuple((x is None, f"{x:.6g}" if isinstance(x, float) else str(x)) for x in row)


def normalise(rows, columns):
    return sorted((tuple(_norm(r[c]) for c in columns) for r in rows), key=_key)


def _close(a, b, rel):
    if isinstance(a, float) or isinstance(b, float):
        if a is None or b is None:
            return a is b
        return math.isclose(a, b, rel_tol=rel, abs_tol=1e-9)
    if isinstance(a, tuple) and isinstance(b, tuple):
        return len(a) == len(b) and all(_close(x, y, rel) for x, y in zip(a, b))
    return a == b


def spark_rows(df):
    return [r.asDict(recursive=True) for r in df.collect()]


def assert_same(df, sql: str, folder: str, rel: float = 1e-9) -> int:
    """Assert the Spark frame and the DuckDB statement give the same multiset of rows."""
    cols = df.columns
    got = normalise(spark_rows(df), cols)
    exp_df = duckdb_rows(sql, folder)
    assert list(exp_df.columns) == cols, (list(exp_df.columns), cols)
    exp = normalise(exp_df.to_dict("records"), cols)
    bad = [(g, e) for g, e in zip(got, exp) if not _close(g, e, rel)]
    if len(got) != len(exp) or bad:
        gs, es = set(got), set(exp)
        raise AssertionError(
            f"{len(got)} vs {len(exp)} rows; first differing pairs: {bad[:3]}; "
            f"only spark: {sorted(gs - es, key=_key)[:3]}; only duckdb: {sorted(es - gs, key=_key)[:3]}"
        )
    return len(got)
