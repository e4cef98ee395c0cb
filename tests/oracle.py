"""Compare a Spark result with DuckDB SQL over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import glob
import math
import os
from collections import Counter
from importlib import resources

import duckdb


def duck(root: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for path in sorted(glob.glob(os.path.join(root, "*.parquet"))):
        name = os.path.basename(path)[: -len(".parquet")]
        con.execute(f"CREATE VIEW {name} AS SELECT * FROM read_parquet('{path}')")
    return con


def sql_text(package: str, name: str) -> str:
    return resources.files(package).joinpath(f"{name}.sql").read_text(encoding="utf-8")


def _norm(v, places: int):
    if v is None:
        return None
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        return str(v.quantize(decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_EVEN))
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return str(decimal.Decimal(repr(round(v, places))).quantize(
            decimal.Decimal(1).scaleb(-places), rounding=decimal.ROUND_HALF_EVEN))
    if isinstance(v, int):
        return str(decimal.Decimal(v).quantize(decimal.Decimal(1).scaleb(-places)))
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None).isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    return v


def rows_of(records, places: int) -> Counter:
    return Counter(tuple(_norm(v, places) for v in r) for r in records)


def assert_matches(spark_df, con, sql: str, places: int = 6, columns=None) -> int:
    """Spark rows equal the SQL's rows as a multiset, over the SQL's columns (or ``columns``)."""
    rel = con.sql(sql)
    want_cols = rel.columns
    cols = list(columns or want_cols)
    missing_cols = [c for c in cols if c not in spark_df.columns]
    assert not missing_cols, f"columns absent from the job's output: {missing_cols}"
    got = rows_of([tuple(r[c] for c in cols) for r in spark_df.select(*cols).collect()], places)
    index = [want_cols.index(c) for c in cols]
    want = rows_of([tuple(r[i] for i in index) for r in rel.fetchall()], places)
    missing = want - got
    extra = got - want
    assert not missing and not extra, (
        f"{sum(missing.values())} rows missing, {sum(extra.values())} unexpected; "
        f"missing e.g. {list(missing)[:3]}; unexpected e.g. {list(extra)[:3]}")
    return sum(got.values())
