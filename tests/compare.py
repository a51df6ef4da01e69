"""Order-insensitive comparison of Spark results with DuckDB reference SQL."""

from __future__ import annotations

import math
import os

import duckdb
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

TABLES = ("access_lines", "log_messages", "isp_replies", "location_replies", "ip_ranges", "cities")


def duckdb_rows(tables_dir: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for name in TABLES:
        path = os.path.join(tables_dir, f"{name}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).fetchdf()


def spark_rows(df: DataFrame) -> pd.DataFrame:
    cols = []
    for field in df.schema.fields:
        c = F.col(f"`{field.name}`")
        if isinstance(field.dataType, T.TimestampType):
            c = F.unix_micros(c)
        elif isinstance(field.dataType, (T.TimestampNTZType, T.DateType)):
            c = c.cast("string")
        cols.append(c.alias(field.name))
    return df.select(*cols).toPandas()


def _norm_value(v):
    if v is None or v is pd.NA or v is pd.NaT:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return float(f"{v:.12g}")
    if isinstance(v, pd.Timestamp):
        if v.tzinfo is not None:
            return int(v.tz_convert("UTC").value // 1000)
        return str(v)
    if hasattr(v, "item"):
        return _norm_value(v.item())
    if isinstance(v, bool):
        return v
    return v


def _norm_frame(df: pd.DataFrame) -> list[tuple]:
    rows = []
    for rec in df.itertuples(index=False, name=None):
        rows.append(tuple(_norm_value(v) for v in rec))
    return sorted(rows, key=lambda r: tuple((x is None, str(x)) for x in r))


def _norm_date_text(df: pd.DataFrame) -> pd.DataFrame:
    out = df.copy()
    for col in out.columns:
        if str(out[col].dtype).startswith("datetime64") and getattr(out[col].dt, "tz", None) is None:
            out[col] = out[col].astype(str).where(out[col].notna(), None)
        elif out[col].dtype == object:
            sample = out[col].dropna()
            if len(sample) and hasattr(sample.iloc[0], "isoformat") and not isinstance(sample.iloc[0], pd.Timestamp):
                out[col] = out[col].map(lambda v: None if v is None else str(v))
    return out


def assert_same_rows(spark_df: DataFrame, tables_dir: str, sql: str) -> None:
    got = spark_rows(spark_df)
    want = _norm_date_text(duckdb_rows(tables_dir, sql))
    assert list(got.columns) == list(want.columns), (list(got.columns), list(want.columns))
    g, w = _norm_frame(got), _norm_frame(want)
    assert len(g) == len(w), f"{len(g)} rows from Spark, {len(w)} from the reference SQL"
    for a, b in zip(g, w):
        assert a == b, f"first difference:\n spark: {a}\n   sql: {b}"
