"""Run reference SQL on DuckDB over the same parquet tables and compare results as multisets."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter

import duckdb
import pandas as pd


def duckdb_rows(folder: str, sql: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in glob.glob(os.path.join(folder, "*.parquet")):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    return cols, [tuple(r) for r in cur.fetchall()]


def canon(v):
    if v is None:
        return None
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if isinstance(v, pd.Timestamp):
        v = v.to_pydatetime()
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if hasattr(v, "item"):
        return canon(v.item())
    return v


def spark_rows(df) -> tuple[list[str], list[tuple]]:
    rows = df.collect()
    return df.columns, [tuple(r) for r in rows]


def assert_same(df, folder: str, sql: str, max_report: int = 5) -> None:
    scols, srows = spark_rows(df)
    dcols, drows = duckdb_rows(folder, sql)
    assert scols == dcols, f"columns differ:\n spark {scols}\n sql   {dcols}"
    sc = Counter(tuple(canon(v) for v in r) for r in srows)
    dc = Counter(tuple(canon(v) for v in r) for r in drows)
    only_spark = list((sc - dc).elements())[:max_report]
    only_sql = list((dc - sc).elements())[:max_report]
    assert sc == dc, (f"{len(srows)} spark rows vs {len(drows)} sql rows\n"
                      f" only in spark: {only_spark}\n only in sql:   {only_sql}")
