"""Helpers shared by the tests: building frames and comparing results as multisets."""

from __future__ import annotations

import datetime as dt
import math

import duckdb

from drivelog import schema as S

LOAD = dt.datetime(2026, 3, 2, 12, 0, 0)


def canon(v):
    """A comparable text form of a value: floats rounded, rows and structs by field."""
    if v is None:
        return "~"
    if isinstance(v, float):
        return "NaN" if math.isnan(v) else f"{v:.9g}"
    if hasattr(v, "asDict"):
        return canon(v.asDict())
    if isinstance(v, dict):
        return "{" + ",".join(f"{k}:{canon(x)}" for k, x in v.items()) + "}"
    if isinstance(v, (list, tuple)):
        return "[" + ",".join(canon(x) for x in v) + "]"
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat(sep=" ")
    return str(v)


def rows_of(df):
    cols = df.columns
    return sorted("|".join(canon(r[c]) for c in cols) for r in df.collect())


def duck_rows(tables_dir: str, sql: str):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in ("frames", "recording_files", "stored_summaries", "api_requests", "drives"):
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{tables_dir}/{t}.parquet'")
    rel = con.execute(sql)
    cols = [c[0] for c in rel.description]
    return cols, sorted("|".join(canon(x) for x in r) for r in rel.fetchall())


def frame(record, pos, seq, ts, signal="None", objects=(), loaded_at=LOAD, car_null=False, signal_null=False):
    """One frame row in the store schema. ``objects`` are (id, type, time) triples."""
    car = None if car_null else (ts, None, None, None, None)
    sig = None if signal_null else (signal,)
    obj = None if objects is None else [tuple(o) for o in objects]
    return (f"{record}-{pos}-{loaded_at:%H%M%S}", record, f"{record}.json", pos, seq, car, sig, obj, loaded_at)


def frames_df(spark, rows):
    return spark.createDataFrame(rows, S.FRAMES)


def pattern_frames(spark, patterns: dict[str, str]):
    """Frames from letter patterns: R, G, U are signal values, N is "None", - is a null value."""
    values = {"R": "RED", "G": "GREEN", "U": "UNKNOWN", "N": "None", "-": None}
    rows = []
    for name, pattern in patterns.items():
        for i, ch in enumerate(pattern):
            rows.append(frame(name, i, 100 + i, 1_600_000_000.0 + i, values[ch]))
    return frames_df(spark, rows)
