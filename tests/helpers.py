"""Comparison of Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as _dt
import math
from decimal import Decimal

import duckdb

TABLES = ["sale_rows", "product_dim", "delivery_lines", "resent_lines", "sale_corrections", "corpus_lines", "snapshot_log", "snapshot_refs"]


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 6)
    if isinstance(v, Decimal):
        return v.normalize()
    if isinstance(v, _dt.datetime) and v.tzinfo is not None:
        return v.astimezone(_dt.timezone.utc).replace(tzinfo=None)
    return v


def _key(row):
    return tuple((x is None, str(x)) for x in row)


def duck_rows(data_dir: str, sql: str, ignore=()):
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM '{data_dir}/{t}.parquet'")
    cur = con.execute(sql)
    cols = [d[0] for d in cur.description]
    keep = [i for i, c in enumerate(cols) if c not in ignore]
    return [cols[i] for i in keep], sorted((tuple(_norm(r[i]) for i in keep) for r in cur.fetchall()), key=_key)


def spark_rows(df, ignore=()):
    cols = [c for c in df.columns if c not in ignore]
    return cols, sorted((tuple(_norm(r[c]) for c in cols) for r in df.collect()), key=_key)


def assert_same(df, data_dir: str, sql: str, ignore=()):
    s_cols, s_rows = spark_rows(df, ignore)
    d_cols, d_rows = duck_rows(data_dir, sql, ignore)
    assert s_cols == d_cols
    assert len(s_rows) == len(d_rows)
    if s_rows != d_rows:
        only_s = [r for r in s_rows if r not in set(d_rows)][:5]
        only_d = [r for r in d_rows if r not in set(s_rows)][:5]
        raise AssertionError(f"rows differ; only in Spark: {only_s}; only in DuckDB: {only_d}")
