"""Incremental-load building blocks: marks, change filters, per-key survivors, upserts.

Marks are one aggregate value per table (or per group), collected as epoch
microseconds so that no time-zone conversion happens on the way through Python,
then applied as literals so that the filter is pushed into the Parquet scan.
"""

from __future__ import annotations

from datetime import datetime, timedelta

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from ..functions.expressions import naive_literal

_EPOCH = datetime(1970, 1, 1)


def micros_to_text(micros: int) -> str:
    """Epoch microseconds as naive ``YYYY-MM-DD HH:MM:SS.ffffff`` text."""
    return (_EPOCH + timedelta(microseconds=int(micros))).isoformat(sep=" ", timespec="microseconds")


def _as_micros(c: Column, dtype: T.DataType) -> Column:
    if isinstance(dtype, T.TimestampNTZType):
        c = c.cast(T.TimestampType())
    return F.unix_micros(c)


def high_water_mark(target: DataFrame | None, cursor: str = "modified_time") -> str | None:
    """Greatest value of ``cursor`` in the target as naive text; None when the
    target is missing or empty (the caller then loads everything)."""
    if target is None:
        return None
    dtype = target.schema[cursor].dataType
    row = target.agg(_as_micros(F.max(cursor), dtype).alias("m")).first()
    return None if row is None or row["m"] is None else micros_to_text(row["m"])


def high_water_mark_by_group(target: DataFrame | None, group: str,
                             col: str = "created_time") -> dict:
    """Greatest ``col`` per value of ``group``; groups are few (types or slugs)."""
    if target is None:
        return {}
    dtype = target.schema[col].dataType
    rows = target.groupBy(group).agg(_as_micros(F.max(col), dtype).alias("m")).collect()
    return {r[group]: (None if r["m"] is None else micros_to_text(r["m"])) for r in rows}


def changed_since(df: DataFrame, mark: str | None, cursor: str = "modified_time",
                  lookback_seconds: float = 0.0) -> DataFrame:
    """Rows whose cursor is strictly after the mark (minus an optional lookback).

    ``mark`` None keeps every row.  The mark is a literal, so Catalyst pushes the
    comparison into the scan and Parquet row groups outside it are skipped.
    """
    if mark is None:
        return df
    bound = naive_literal(mark)
    if lookback_seconds:
        bound = bound - F.make_dt_interval(secs=F.lit(float(lookback_seconds)))
    c = F.col(cursor)
    if isinstance(df.schema[cursor].dataType, T.TimestampType):
        bound = bound.cast(T.TimestampType())
    return df.where(c > bound)


def changed_since_by_group(df: DataFrame, marks: dict, group: str, cursor: str = "modified_time",
                           lookback_seconds: float = 0.0) -> DataFrame:
    """Per-group change filter: each group compared with its own mark.

    Groups with no mark (absent from the target) load in full.  The groups are a
    handful, so the marks travel as literals in one OR-ed predicate.
    """
    if not marks:
        return df
    c = F.col(cursor)
    is_ts = isinstance(df.schema[cursor].dataType, T.TimestampType)
    conds = []
    for value, mark in marks.items():
        g = F.col(group).isNull() if value is None else (F.col(group) == F.lit(value))
        if mark is None:
            conds.append(g)
            continue
        bound = naive_literal(mark)
        if lookback_seconds:
            bound = bound - F.make_dt_interval(secs=F.lit(float(lookback_seconds)))
        if is_ts:
            bound = bound.cast(T.TimestampType())
        conds.append(g & (c > bound))
    known = [v for v in marks if v is not None]
    unmarked = ~F.coalesce(F.col(group).isin(*known), F.lit(False)) if known else F.lit(True)
    if None in marks:
        unmarked = unmarked & F.col(group).isNotNull()
    cond = unmarked
    for c_ in conds:
        cond = cond | c_
    return df.where(cond)


def latest_per_key(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """One row per key: the greatest by ``order_by`` (all descending, NULLs last).

    Implemented as an aggregate of ``max_by`` over a struct, which Spark
    pre-aggregates map-side, instead of a window that must sort every key.
    """
    others = [c for c in df.columns if c not in keys]
    if not others:
        return df.dropDuplicates(keys)
    order = F.struct(*[F.col(c) for c in order_by])
    picked = df.groupBy(*keys).agg(F.max_by(F.struct(*[F.col(c) for c in others]), order).alias("_row"))
    return picked.select(*keys, *[F.col("_row").getField(c).alias(c) for c in others])


def latest_per_key_window(df: DataFrame, keys: list[str], order_by: list[str]) -> DataFrame:
    """Window form of :func:`latest_per_key`, for inputs already partitioned by key."""
    w = Window.partitionBy(*keys).orderBy(*[F.col(c).desc_nulls_last() for c in order_by])
    return df.withColumn("_rn", F.row_number().over(w)).where("_rn = 1").drop("_rn")


def merge_upsert(target: DataFrame, delta: DataFrame, keys: list[str],
                 order_by: list[str] | None = None) -> DataFrame:
    """Replace target rows whose keys are in the batch, insert new ones, keep the rest.

    The batch is first reduced to one row per key (by ``order_by`` when given).
    """
    batch = latest_per_key(delta, keys, order_by) if order_by else delta.dropDuplicates(keys)
    return delete_insert(target, batch, keys)


def delete_insert(target: DataFrame, delta: DataFrame, keys: list[str]) -> DataFrame:
    """Delete target rows whose keys are in the batch, then insert the whole batch."""
    return target.join(delta.select(*keys).distinct(), keys, "left_anti").unionByName(delta)
