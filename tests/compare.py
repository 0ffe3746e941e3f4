"""Helpers to compare Spark results with DuckDB over the same Parquet tables."""

from __future__ import annotations

import datetime as dt
import decimal
import json
import math

import duckdb
from pyspark.sql import DataFrame, Row

TABLES = [
    "activities",
    "deals",
    "organizations",
    "crm_users",
    "leads",
    "notes",
    "deals_published",
    "deal_versions",
    "exchange_rates",
    "api_pages",
]


def duck(base_dir: str) -> duckdb.DuckDBPyConnection:
    """A DuckDB connection with every table registered as a view under its name."""
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{base_dir}/{t}.parquet')")
    return con


def _norm(v, json_text: bool = False):
    if v is None:
        return None
    if json_text and isinstance(v, str):
        return _norm_json(json.loads(v))
    if isinstance(v, Row):
        return tuple(_norm(x) for x in v)
    if isinstance(v, dict):
        return tuple(_norm(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return float(f"{v:.9g}")
    if isinstance(v, dt.datetime):
        return v.replace(tzinfo=None)
    if isinstance(v, dt.date):
        return dt.datetime(v.year, v.month, v.day)
    return v


def _norm_json(v):
    if isinstance(v, dict):
        return tuple(sorted((k, _norm_json(x)) for k, x in v.items()))
    if isinstance(v, list):
        return tuple(_norm_json(x) for x in v)
    return _norm(v)


def _key(row):
    return repr(row)


def rows_of_spark(df: DataFrame, json_cols=()) -> list[tuple]:
    cols = df.columns
    return sorted(
        (tuple(_norm(r[c], c in json_cols) for c in cols) for r in df.collect()), key=_key
    )


def rows_of_duck(con, sql: str, json_cols=()) -> tuple[list[str], list[tuple]]:
    res = con.execute(sql)
    names = [d[0] for d in res.description]
    rows = sorted((tuple(_norm(v, n in json_cols) for n, v in zip(names, r)) for r in res.fetchall()), key=_key)
    return names, rows


def _aligned(rows: list[tuple]) -> list[tuple]:
    """Rows in an order that small differences in floats do not change, unless nothing else tells rows apart."""
    return sorted(rows, key=lambda r: (repr([v for v in r if not isinstance(v, float)]), [v for v in r if isinstance(v, float)]))


def _close(a: tuple, b: tuple) -> bool:
    """Equal but for the last digits of floats, which depend on the order of a sum."""
    return all(math.isclose(x, y, rel_tol=1e-8) if isinstance(x, float) and isinstance(y, float) else x == y for x, y in zip(a, b, strict=True))


def assert_same(df: DataFrame, con, sql: str, json_cols=()) -> int:
    """Assert the Spark result and the SQL result hold the same rows (as multisets) and columns."""
    names, expected = rows_of_duck(con, sql, json_cols)
    assert df.columns == names, (df.columns, names)
    got = rows_of_spark(df, json_cols)
    if len(got) == len(expected) and all(_close(a, b) for a, b in zip(_aligned(got), _aligned(expected), strict=True)):
        return len(got)
    if got != expected:
        missing = [r for r in expected if r not in set(got)][:5]
        extra = [r for r in got if r not in set(expected)][:5]
        raise AssertionError(
            f"{len(got)} rows vs {len(expected)} expected; missing {missing}; unexpected {extra}"
        )
    return len(got)
