"""The daily refresh: land three subtypes, build staging, dimension and fact, test each layer.

Every layer reads its mark from its own published table, writes through the
warehouse's staged publish and is tested right after its write.  With the gate
on, a layer whose tests fail stops every later layer, and marks never advance
past unpublished rows, so a refresh that stops anywhere can simply be run
again (after :meth:`Warehouse.recover` replays a half-finished publish).
"""

from __future__ import annotations

import uuid
from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass, field

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.evolution import enforce_contract
from ..functions.expressions import naive_literal
from ..operators.incremental import high_water_mark, high_water_mark_by_group, micros_to_text
from ..operators.quality import run_tests
from ..sources.warehouse import Warehouse
from . import models


@dataclass
class TableResult:
    table_name: str
    status: str = "skipped"
    batch_rows: int | None = None
    new_rows: int | None = None     # batch rows whose key the table did not hold before
    total_rows: int | None = None
    failed_tests: int | None = None


@dataclass
class RefreshResult:
    tables: dict = field(default_factory=dict)
    test_results: list = field(default_factory=list)

    def report(self, spark: SparkSession) -> DataFrame:
        order = list(schemas.LANDING_TABLES) + [schemas.STAGING_TABLE, schemas.DIMENSION_TABLE,
                                                schemas.FACT_TABLE]
        rows = []
        for name in order:
            r = self.tables.get(name, TableResult(name))
            rows.append((r.table_name, r.status, r.batch_rows, r.total_rows, r.failed_tests))
        schema = "table_name string, status string, batch_rows bigint, total_rows bigint, failed_tests int"
        return spark.createDataFrame(rows, schema)


def land(wh: Warehouse, app: dict[str, DataFrame], spec: schemas.Subtype, load_id: str,
         lookback_seconds: float = 0.0, mark: str | None = ..., extra_parent_columns=()) -> int:
    """Upsert one subtype's changed readings into its landing table; returns the batch size."""
    schema = schemas.widened(schemas.landing_schema(spec), extra_parent_columns)
    if mark is ...:
        mark = high_water_mark(wh.read(spec.landing_table, schema))
    batch = models.changed_readings(app, spec, mark, lookback_seconds, extra_parent_columns)
    return wh.delete_insert(spec.landing_table, batch, ["app_result_id"], schema,
                            derive=lambda rows: models.stamped(rows, load_id))


def landed_tables(wh: Warehouse, extra: tuple[str, ...] = ()) -> dict[str, DataFrame]:
    out = {}
    for spec in schemas.SUBTYPES:
        df = wh.read(spec.landing_table, schemas.widened(schemas.landing_schema(spec), extra))
        if df is not None:
            out[spec.landing_table] = df
    return out


def build_staging(wh: Warehouse, lookback_seconds: float = 0.0, extra: tuple[str, ...] = ()) -> int:
    """Delete-insert the changed landing rows into staging, after the contract check.

    Each activity type has its own mark: the greatest ``created_time`` already in
    staging for that type, compared with the landing ``modified_time``.  Columns in
    ``extra`` widen the contract; rows written without them read as NULL there.
    """
    schema = schemas.widened(schemas.STAGING, extra)
    staging = wh.read(schemas.STAGING_TABLE, schema)
    marks = None
    if staging is not None:
        found = high_water_mark_by_group(staging, "activity_type", "created_time")
        marks = {s.activity_type: found.get(s.activity_type) for s in schemas.SUBTYPES}
    batch = models.staging_batch(landed_tables(wh, extra), marks, lookback_seconds, extra)
    return wh.delete_insert(schemas.STAGING_TABLE, enforce_contract(batch, schema), ["user_activity_key"], schema,
                            read_by_day=True)


def build_dimension(wh: Warehouse) -> tuple[int, int]:
    """Replace the dimension; returns its rows, and how many slugs it did not hold before."""
    rows = models.dimension(wh.read(schemas.STAGING_TABLE, schemas.STAGING))
    held = wh.read(schemas.DIMENSION_TABLE, schemas.DIMENSION, partitioned=False)
    if held is None:
        held = rows.limit(0)
    held = held.select(F.col("content_slug").alias("_slug"), F.lit(True).alias("_held"))
    seen = Observation(f"dimension_{uuid.uuid4().hex[:8]}")
    wh.replace(schemas.DIMENSION_TABLE, rows.join(held, F.col("content_slug").eqNullSafe(F.col("_slug")), "left").observe(
        seen, F.count(F.lit(1)).alias("rows"), F.count("_held").alias("held")).drop("_slug", "_held"), partitioned=False)
    return seen.get["rows"], seen.get["rows"] - seen.get["held"]


def fact_batch(staging: DataFrame, fact: DataFrame | None, lookback_seconds: float = 0.0,
               staged_slugs: DataFrame | None = None) -> DataFrame:
    """Staging rows past their slug's mark in the fact (all rows of unseen slugs).

    The marks are one row per slug, compared by a null-safe join (a NULL slug has its
    own mark).  When the fact holds every slug of ``staged_slugs``, the smallest mark
    becomes a literal filter, so Parquet statistics skip staging files untouched since
    the last load.
    """
    rows = models.fact_rows(staging)
    if fact is None:
        return rows
    back = F.make_dt_interval(secs=F.lit(float(lookback_seconds)))
    marks = fact.groupBy(F.col("content_slug").alias("_slug")).agg((F.max("modified_time") - back).alias("_mark"))
    if staged_slugs is not None:
        known = staged_slugs.join(marks, F.col("content_slug").eqNullSafe(F.col("_slug")), "left")
        least = known.agg(F.unix_micros(F.min("_mark")).alias("floor"),
                          F.count_if(F.col("_mark").isNull()).alias("unseen")).first()
        if least["floor"] is not None and not least["unseen"]:
            rows = rows.where(F.col("modified_time") > naive_literal(micros_to_text(least["floor"])).cast("timestamp"))
    return rows.join(marks, F.col("content_slug").eqNullSafe(F.col("_slug")), "left").where(
        F.col("_mark").isNull() | (F.col("modified_time") > F.col("_mark"))).drop("_slug", "_mark")


def build_fact(wh: Warehouse, lookback_seconds: float = 0.0, extra: tuple[str, ...] = ()) -> int:
    schema = schemas.widened(schemas.FACT, extra)
    staging = wh.read(schemas.STAGING_TABLE, schemas.widened(schemas.STAGING, extra))
    # The dimension holds exactly the slugs of staging, so it tells which slugs
    # the fact has not seen without scanning staging.
    dim = wh.read(schemas.DIMENSION_TABLE, schemas.DIMENSION, partitioned=False)
    slugs = dim.select("content_slug") if dim is not None else None
    batch = fact_batch(staging, wh.read(schemas.FACT_TABLE, schema), lookback_seconds, slugs)
    return wh.delete_insert(schemas.FACT_TABLE, batch, ["user_activity_key"], schema, read_by_day=True)


def _tables_for_tests(wh: Warehouse) -> dict[str, DataFrame]:
    out = landed_tables(wh)
    for name, schema, part in ((schemas.STAGING_TABLE, schemas.STAGING, True),
                               (schemas.DIMENSION_TABLE, schemas.DIMENSION, False),
                               (schemas.FACT_TABLE, schemas.FACT, True)):
        df = wh.read(name, schema, partitioned=part)
        if df is not None:
            out[name] = df
    return out


def refresh(spark: SparkSession, app: dict[str, DataFrame], wh: Warehouse, gate: bool = True,
            lookback_seconds: float = 0.0, load_id: str | None = None,
            extra_parent_columns: tuple[str, ...] = ()) -> RefreshResult:
    """One refresh of all six tables, in layer order, with tests between layers.

    Every layer takes rows later than its own mark minus the lookback.  Columns named in
    ``extra_parent_columns`` are carried from ``app_results`` through landing, staging and
    fact; rows of earlier runs without them keep NULL.
    """
    load_id = load_id or uuid.uuid4().hex
    wh.recover()
    result = RefreshResult()

    def test_layer(names: list[str], tests) -> bool:
        tables = _tables_for_tests(wh)
        counts: dict = {}
        outcome = run_tests(tables, tests, counts)
        result.test_results.extend(outcome)
        ok = True
        for name in names:
            failed = sum(1 for t, n in outcome if t.table_name == name and n > 0)
            r = result.tables[name]
            r.failed_tests = failed
            r.total_rows = counts.get(name, 0)
            r.status = "built" if failed == 0 else "failed_tests"
            ok = ok and failed == 0
        return ok or not gate

    def loaded(name: str, n: int) -> None:
        result.tables[name] = TableResult(name, batch_rows=n, new_rows=n - wh.replaced_rows[name])

    extra = tuple(extra_parent_columns)
    # The landing tables don't depend on each other: their jobs share the cluster.
    with ThreadPoolExecutor(len(schemas.SUBTYPES)) as pool:
        batches = [pool.submit(inheritable_thread_target(spark)(land), wh, app, spec, load_id, lookback_seconds,
                               extra_parent_columns=extra) for spec in schemas.SUBTYPES]
    for spec, batch in zip(schemas.SUBTYPES, batches):
        loaded(spec.landing_table, batch.result())
    if not test_layer(list(schemas.LANDING_TABLES), models.LANDING_TESTS):
        wh.flush()
        return result

    loaded(schemas.STAGING_TABLE, build_staging(wh, lookback_seconds, extra))
    if not test_layer([schemas.STAGING_TABLE], models.STAGING_TESTS):
        wh.flush()
        return result

    n, new = build_dimension(wh)
    result.tables[schemas.DIMENSION_TABLE] = TableResult(
        schemas.DIMENSION_TABLE, status="built", batch_rows=n, new_rows=new, total_rows=n, failed_tests=0)
    loaded(schemas.FACT_TABLE, build_fact(wh, lookback_seconds, extra))
    test_layer([schemas.FACT_TABLE], models.FACT_TESTS)
    wh.flush()
    return result
