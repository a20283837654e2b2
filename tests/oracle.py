"""Helpers that compare a Spark query with the DuckDB SQL stating its result."""

from __future__ import annotations

import datetime as dt
import decimal
import math
from pathlib import Path

import duckdb

SQL_DIR = Path(__file__).resolve().parents[1] / "shelfwise" / "plans" / "sql"

TABLES = [
    "onix_product", "crossref_metadata", "irus_oapen", "jstor_country", "jstor_institution", "google_analytics", "muse_report",
    "google_books_sales", "country_lookup", "bic_lookup", "bisac_lookup", "thema_lookup", "onix_feed", "onix_codes", "item_reports",
]


def sql_names() -> list[str]:
    return sorted(p.stem for p in SQL_DIR.glob("*.sql"))


def duckdb_rows(folder: str, name: str) -> tuple[list[str], list[tuple]]:
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{folder}/{t}.parquet')")
    cur = con.execute((SQL_DIR / f"{name}.sql").read_text())
    cols = [d[0] for d in cur.description]
    return cols, cur.fetchall()


def canon(v):
    """A hashable, order-stable form of a value from Spark or DuckDB."""
    if v is None:
        return None
    if hasattr(v, "asDict"):
        return tuple(canon(x) for x in v)
    if isinstance(v, dict):
        return tuple(canon(x) for x in v.values())
    if isinstance(v, (list, tuple)):
        return tuple(canon(x) for x in v)
    if isinstance(v, dt.datetime):
        return v.isoformat()
    if isinstance(v, dt.date):
        return v.isoformat()
    if isinstance(v, bool):
        return v
    if isinstance(v, decimal.Decimal):
        v = float(v)
    if isinstance(v, float):
        return None if math.isnan(v) else round(v, 6)
    if isinstance(v, int):
        return v
    return v


def _key(row):
    return repr(row)


def compare(spark_rows, sql_rows) -> str | None:
    """None when equal as multisets of canonical rows, else a short report."""
    a = sorted((canon(tuple(r)) for r in spark_rows), key=_key)
    b = sorted((canon(tuple(r)) for r in sql_rows), key=_key)
    if a == b:
        return None
    sa, sb = set(map(repr, a)), set(map(repr, b))
    only_a = [r for r in a if repr(r) not in sb][:3]
    only_b = [r for r in b if repr(r) not in sa][:3]
    return f"spark {len(a)} rows, sql {len(b)} rows; only spark: {only_a}; only sql: {only_b}"
