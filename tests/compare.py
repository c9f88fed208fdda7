"""Compare a Spark result with reference SQL run by DuckDB on the same files."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = [
    "shop_orders", "order_items", "order_payments", "order_reviews",
    "customers", "products", "sellers", "category_names",
]


def duck_rows(folder: str, sql: str) -> pd.DataFrame:
    con = duckdb.connect()
    for t in TABLES:
        path = os.path.join(folder, f"{t}.parquet")
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con.execute(sql).df()


def _norm(v):
    if v is None:
        return None
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return None
        if v.is_integer() and abs(v) < 2**53:
            return int(v)
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        return _norm(v.item())
    return v


def _key(row):
    return tuple((x is None, str(type(x)), x if x is not None else 0) for x in row)


def _missing(v) -> bool:
    if v is None or isinstance(v, (str, bytes)) or hasattr(v, "__len__"):
        return v is None
    return bool(pd.isna(v))


def rows_of(df: pd.DataFrame, columns: list[str]) -> list[tuple]:
    """Rows as sorted tuples of normalised values (NULL, NaN and NaT alike)."""
    out = [tuple(None if _missing(v) else _norm(v) for v in rec)
           for rec in df[columns].itertuples(index=False, name=None)]
    return sorted(out, key=_key)


def assert_same_rows(spark_df, folder: str, sql: str) -> None:
    expected = duck_rows(folder, sql)
    got = spark_df.toPandas()
    assert list(got.columns) == list(expected.columns), (list(got.columns), list(expected.columns))
    g = rows_of(got, list(got.columns))
    e = rows_of(expected, list(expected.columns))
    assert len(g) == len(e), (len(g), len(e))
    for a, b in zip(g, e):
        assert a == b, (a, b)
