"""Compare a Spark DataFrame with the result of reference SQL run by DuckDB."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd

TABLES = ("geo_events", "geo_events_late", "geo_cities")


def data_dir(sf: str) -> str:
    return os.path.join(os.environ["TEST_DATA_DIR"], sf)


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v, digits: int):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        return round(v, digits)
    if isinstance(v, dict):
        return tuple(_norm(x, digits) for x in v.values())
    if isinstance(v, (list, tuple)) or type(v).__name__ == "ndarray":
        return tuple(_norm(x, digits) for x in v)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item(), digits)
        except (ValueError, AttributeError):
            pass
    if v is pd.NaT:
        return None
    return v


def rows_of(records, columns, digits: int) -> list:
    out = [tuple(_norm(r[c], digits) for c in columns) for r in records]
    return sorted(out, key=lambda t: tuple((x is None, str(type(x)), str(x)) for x in t))


def spark_rows(df, digits: int = 6):
    cols = df.columns
    return cols, rows_of([r.asDict(recursive=False) for r in df.collect()], cols, digits)


def duck_rows(con, query: str, digits: int = 6):
    rel = con.sql(query)
    cols = rel.columns
    fetched = rel.fetchall()
    return cols, rows_of([dict(zip(cols, r)) for r in fetched], cols, digits)


def assert_same(df, con, query: str, digits: int = 6) -> int:
    """Assert equal column names and equal row multisets; return the row count."""
    scols, srows = spark_rows(df, digits)
    dcols, drows = duck_rows(con, query, digits)
    assert scols == dcols, f"columns differ: {scols} vs {dcols}"
    if srows != drows:
        sset, dset = pd.Series(srows).value_counts(), pd.Series(drows).value_counts()
        only_s = [r for r in sset.index if sset.get(r, 0) != dset.get(r, 0)][:5]
        only_d = [r for r in dset.index if sset.get(r, 0) != dset.get(r, 0)][:5]
        raise AssertionError(
            f"rows differ: spark {len(srows)} vs sql {len(drows)}\nspark-only sample {only_s}\nsql-only sample {only_d}"
        )
    return len(srows)
