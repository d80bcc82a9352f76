"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import math
import os
from collections import Counter

import duckdb
import pandas as pd

TABLES = (
    "incident_reports",
    "report_corrections",
    "field_corrections",
    "area_population",
    "offense_codes",
    "community_areas",
    "police_districts",
)


def duck(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(data_dir, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            v = v.tz_convert("UTC").tz_localize(None)
        return v.to_pydatetime().replace(tzinfo=None).isoformat()
    if hasattr(v, "isoformat") and hasattr(v, "tzinfo"):
        if v.tzinfo is not None:
            import datetime as _dt

            v = v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if hasattr(v, "isoformat"):
        return v.isoformat()
    if isinstance(v, (list, tuple)) or (hasattr(v, "tolist") and not isinstance(v, str)):
        seq = v.tolist() if hasattr(v, "tolist") else v
        return tuple(_norm(x, digits) for x in seq)
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    try:
        if pd.isna(v):
            return None
    except (TypeError, ValueError):
        pass
    if hasattr(v, "item"):
        return _norm(v.item(), digits)
    return v


def rows_of(records, columns, digits: int):
    return [tuple(_norm(r[c], digits) for c in columns) for r in records]


def spark_rows(df, digits: int = 9):
    cols = df.columns
    return cols, rows_of([r.asDict() for r in df.collect()], cols, digits)


def duck_rows(con, sql: str, digits: int = 9):
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    recs = [dict(zip(cols, r)) for r in cur.fetchall()]
    return cols, rows_of(recs, cols, digits)


def assert_same(df, con, sql: str, digits: int = 9, ordered: bool = False) -> None:
    s_cols, s_rows = spark_rows(df, digits)
    d_cols, d_rows = duck_rows(con, sql, digits)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    if ordered:
        assert s_rows == d_rows
        return
    cs, cd = Counter(s_rows), Counter(d_rows)
    if cs != cd:
        only_s = list((cs - cd).items())[:5]
        only_d = list((cd - cs).items())[:5]
        raise AssertionError(
            f"{len(s_rows)} vs {len(d_rows)} rows; only in Spark: {only_s}; only in SQL: {only_d}"
        )
