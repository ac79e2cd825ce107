"""Compare a DataFrame with DuckDB SQL over Parquet tables."""

from __future__ import annotations

import math
from collections import Counter

import duckdb

TABLES = ["auditable_entities", "auditors", "audits", "findings", "audit_risks", "finding_risks",
          "finding_updates"]


def duck(folder: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone='UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    return con


def _norm(v):
    if isinstance(v, float):
        return "nan" if math.isnan(v) else round(v, 9) + 0.0
    if getattr(v, "tzinfo", None) is not None:
        return v.replace(tzinfo=None)
    if isinstance(v, list):
        return tuple(_norm(x) for x in v)
    return v


def assert_same_rows(df, con, sql):
    got = Counter(tuple(_norm(v) for v in r) for r in df.collect())
    want = Counter(tuple(_norm(v) for v in r) for r in con.execute(sql).fetchall())
    only_spark, only_sql = list((got - want).elements())[:3], list((want - got).elements())[:3]
    assert not only_spark and not only_sql, f"spark only {only_spark}; sql only {only_sql}"
