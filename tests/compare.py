"""Compare a Spark result with a DuckDB query over the same tables."""

from __future__ import annotations

import datetime as dt
import math
import os
from collections import Counter

import duckdb
from pyspark.sql import DataFrame, functions as F, types as T

TABLES = ["line_messages", "report_messages", "socket_lines", "report_archive", "offset_commits", "record_arrivals"]


def duck(tables_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{os.path.join(tables_dir, t + '.parquet')}')")
    return con


def spark_rows(df: DataFrame) -> list[tuple]:
    cols = []
    for f in df.schema.fields:
        c = F.col(f"`{f.name}`")
        if isinstance(f.dataType, (T.TimestampType, T.TimestampNTZType)):
            c = F.unix_micros(c.cast("timestamp"))
        elif isinstance(f.dataType, T.DateType):
            c = c.cast("string")
        elif isinstance(f.dataType, T.BinaryType):
            c = F.hex(c)
        cols.append(c.alias(f.name))
    return [tuple(r) for r in df.select(*cols).collect()]


def duck_rows(con: duckdb.DuckDBPyConnection, sql: str) -> tuple[list[str], list[tuple]]:
    rel = con.sql(sql)
    names, types = rel.columns, [str(t) for t in rel.types]
    sel = []
    for n, t in zip(names, types):
        q = f'"{n}"'
        if t.startswith("TIMESTAMP"):
            sel.append(f"epoch_us({q}) AS {q}")
        elif t == "DATE":
            sel.append(f"CAST({q} AS VARCHAR) AS {q}")
        elif t == "BLOB":
            sel.append(f"hex({q}) AS {q}")
        else:
            sel.append(q)
    rows = con.sql(f"SELECT {', '.join(sel)} FROM ({sql}) q").fetchall()
    return names, rows


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, (bytes, bytearray)):
        return bytes(v).hex().upper()
    return v


def assert_same(df: DataFrame, con: duckdb.DuckDBPyConnection, sql: str, name: str = "") -> int:
    got = Counter(tuple(_norm(v) for v in r) for r in spark_rows(df))
    names, rows = duck_rows(con, sql)
    assert list(names) == list(df.columns), f"{name}: columns {df.columns} vs {names}"
    want = Counter(tuple(_norm(v) for v in r) for r in rows)
    if got != want:
        extra = list((got - want).items())[:5]
        missing = list((want - got).items())[:5]
        raise AssertionError(f"{name}: {sum(got.values())} rows vs {sum(want.values())}; "
                             f"only in Spark {extra}; only in SQL {missing}")
    return sum(got.values())
