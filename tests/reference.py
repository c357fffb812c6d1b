"""Helpers that compare a Spark query with its reference SQL run by DuckDB."""

from __future__ import annotations

import datetime as dt
import decimal
import math
import os
from pathlib import Path

import duckdb

PACKAGE = Path(__file__).resolve().parent.parent / "activity_warehouse"
SOURCE_TABLES = ("app_results", "integer_app_results", "range_app_results", "datetime_app_results",
                 "result_changes", "access_grants", "partners")


def data_dir(scale: str) -> str:
    """The folder of one scale of the test tables, under $TEST_DATA_DIR."""
    return os.path.join(os.environ["TEST_DATA_DIR"], scale)


def reference_sql(name: str) -> str:
    for folder in ("plans", "streaming"):
        p = PACKAGE / folder / f"{name}.sql"
        if p.exists():
            return p.read_text()
    raise FileNotFoundError(name)


def reference_names() -> list[str]:
    return sorted(p.stem for folder in ("plans", "streaming") for p in (PACKAGE / folder).glob("*.sql"))


def duckdb_rows(source_dir: str, sql: str, columns: list[str]) -> list[tuple]:
    con = duckdb.connect()
    con.execute("SET TimeZone = 'UTC'")
    for t in SOURCE_TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{source_dir}/{t}.parquet')")
    rel = con.sql(sql)
    names = rel.columns
    idx = [names.index(c) for c in columns]
    return [tuple(r[i] for i in idx) for r in rel.fetchall()]


def _norm(v):
    if isinstance(v, float):
        if math.isnan(v):
            return "nan"
        return round(v, 6) if abs(v) < 1e6 else float(f"{v:.9g}")
    if isinstance(v, decimal.Decimal):
        return _norm(float(v))
    if isinstance(v, dt.datetime):
        if v.tzinfo is not None:
            v = v.astimezone(dt.timezone.utc).replace(tzinfo=None)
        return v
    if hasattr(v, "asDict"):
        return tuple(sorted((k, _norm(x)) for k, x in v.asDict().items()))
    if isinstance(v, dict):
        return tuple(sorted((k, _norm(x)) for k, x in v.items()))
    if isinstance(v, (list, tuple)):
        return tuple(_norm(x) for x in v)
    return v


def normalise(rows) -> list:
    return sorted((tuple(_norm(v) for v in r) for r in rows), key=repr)


def spark_rows(df) -> list[tuple]:
    return [tuple(r) for r in df.collect()]


def compare(spark_df, source_dir: str, sql: str) -> tuple[int, int, list, list]:
    """(spark rows, reference rows, only in Spark, only in reference), normalised."""
    cols = spark_df.columns
    a = normalise(spark_rows(spark_df))
    b = normalise(duckdb_rows(source_dir, sql, cols))
    from collections import Counter
    ca, cb = Counter(a), Counter(b)
    return len(a), len(b), list((ca - cb).elements()), list((cb - ca).elements())
