"""Helpers that compare a Spark result with a DuckDB statement over the same tables."""

from __future__ import annotations

import decimal
import math
import os

import duckdb
import pandas as pd

TABLES = (
    "accident_records", "employment_rows", "income_rows", "indicator_table_rows", "catalog_packages",
    "download_manifest", "portal_pages", "landed_files", "bike_readings", "chat_turns",
    "customer", "part", "lineitem", "orders", "documents", "pages", "events",
)


def data_root() -> str:
    return os.environ["TEST_DATA_DIR"]


def duck_for(data_dir: str) -> duckdb.DuckDBPyConnection:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in TABLES:
        path = f"{data_dir}/{t}.parquet"
        if os.path.exists(path):
            con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{path}')")
    return con


def _norm(v):
    if v is None:
        return None
    if isinstance(v, float):
        if math.isnan(v):
            return None
        return round(v, 6)
    if isinstance(v, pd.Timestamp):
        return v.to_pydatetime().replace(tzinfo=None)
    if isinstance(v, decimal.Decimal):
        return round(float(v), 6)
    if hasattr(v, "item") and not isinstance(v, (str, bytes)):
        try:
            return _norm(v.item())
        except (ValueError, AttributeError):
            pass
    if isinstance(v, bool):
        return v
    if isinstance(v, int):
        return v
    return v


def rows_of(pdf: pd.DataFrame, columns: list[str]) -> list[tuple]:
    out = []
    for rec in pdf[columns].itertuples(index=False, name=None):
        out.append(tuple(_norm(v) for v in rec))
    return sorted(out, key=lambda r: tuple((x is None, str(type(x)), str(x)) for x in r))


def spark_rows(df, columns=None) -> tuple[list[str], list[tuple]]:
    columns = columns or df.columns
    pdf = pd.DataFrame([tuple(r) for r in df.select(*columns).collect()], columns=columns, dtype=object)
    return columns, rows_of(pdf, columns)


def duck_rows(con, sql: str, columns: list[str]) -> list[tuple]:
    cur = con.execute(sql)
    names = [d[0] for d in cur.description]
    pdf = pd.DataFrame(cur.fetchall(), columns=names, dtype=object)
    return rows_of(pdf, columns)


def _close(a, b) -> bool:
    if isinstance(a, float) and isinstance(b, float):
        return abs(a - b) <= 1.01e-3 + 1e-9 * max(abs(a), abs(b))
    return a == b


def _coarse(r: tuple) -> tuple:
    return tuple((x is None, str(type(x)), str(round(x, 1)) if isinstance(x, float) else str(x)) for x in r)


def assert_same(df, con, sql: str, columns: list[str] | None = None) -> None:
    """Same rows as the statement, in any order; doubles may differ in the last rounded digit."""
    cols, got = spark_rows(df, columns)
    want = duck_rows(con, sql, cols)
    got, want = sorted(got, key=_coarse), sorted(want, key=_coarse)
    if len(got) == len(want) and all(len(a) == len(b) and all(_close(x, y) for x, y in zip(a, b)) for a, b in zip(got, want)):
        return
    gs, ws = set(got), set(want)
    only_spark = [r for r in got if r not in ws][:5]
    only_duck = [r for r in want if r not in gs][:5]
    raise AssertionError(
        f"rows differ: spark {len(got)} duckdb {len(want)}\nonly spark: {only_spark}\nonly duckdb: {only_duck}"
    )
