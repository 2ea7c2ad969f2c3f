"""Compare a Spark result with the reference SQL run by DuckDB over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter
from importlib import resources

import duckdb
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import TimestampType

TABLES = ("sensor_messages", "landed_lines", "raw_readings", "bronze_readings", "silver_readings", "device_registry")
_EPOCH = dt.datetime(1970, 1, 1, tzinfo=dt.timezone.utc)


def reference_sql(name: str) -> str:
    return resources.files("gaugeflow.plans").joinpath("sql", f"{name}.sql").read_text()


def duckdb_rows(sql: str, folder: str, views: dict[str, str] | None = None) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    for name, body in (views or {}).items():
        con.execute(f"CREATE OR REPLACE VIEW {name} AS {body}")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, float):
        if math.isnan(v):
            return "NaN"
        if math.isinf(v):
            return "inf" if v > 0 else "-inf"
        return float(f"{v:.12g}")
    if isinstance(v, dt.datetime):
        if v.tzinfo is None:
            v = v.replace(tzinfo=dt.timezone.utc)
        return (v - _EPOCH) // dt.timedelta(microseconds=1)
    if isinstance(v, (bytes, bytearray, memoryview)):
        return bytes(v)
    if isinstance(v, int):
        return int(v)
    return v


def spark_rows(df: DataFrame) -> tuple[list[str], list[tuple]]:
    """Collect with instants as epoch microseconds, so no time zone takes part."""
    cols = [
        F.unix_micros(F.col(f.name)).alias(f.name) if isinstance(f.dataType, TimestampType) else F.col(f.name)
        for f in df.schema.fields
    ]
    rows = df.select(*cols).collect()
    return list(df.columns), [tuple(r) for r in rows]


def assert_same_rows(df: DataFrame, name: str, folder: str, views: dict[str, str] | None = None, ordered: bool = False) -> int:
    """The Spark result equals the reference SQL's result as a multiset (or a list when ``ordered``)."""
    s_cols, s_rows = spark_rows(df)
    d_cols, d_rows = duckdb_rows(reference_sql(name), folder, views)
    assert s_cols == d_cols, f"columns differ: {s_cols} vs {d_cols}"
    s = [tuple(_norm(v) for v in r) for r in s_rows]
    d = [tuple(_norm(v) for v in r) for r in d_rows]
    if ordered:
        assert s == d
    else:
        cs, cd = Counter(s), Counter(d)
        only_s = list((cs - cd).elements())[:5]
        only_d = list((cd - cs).elements())[:5]
        assert cs == cd, f"{len(s)} vs {len(d)} rows; only in Spark: {only_s}; only in SQL: {only_d}"
    return len(s)
