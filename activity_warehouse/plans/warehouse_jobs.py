"""Runnable warehouse jobs.  Each takes a session and the folder of the
application tables and returns a DataFrame.

Jobs that maintain tables write into a fresh warehouse folder (see
:func:`activity_warehouse.session.warehouse_root`) and return what they wrote,
read back from storage.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..operators.quality import run_tests, test_report
from ..session import prepare_session, warehouse_root
from ..sources.tables import application_tables
from ..sources.warehouse import InterruptedWrite, Warehouse
from . import models, refresh as rf


def _warehouse(spark: SparkSession, job: str, root: str | None = None, fault_hook=None) -> Warehouse:
    return Warehouse(spark, root or warehouse_root(spark, job), fault_hook)


def full_model(app: dict[str, DataFrame]) -> dict[str, DataFrame]:
    """Landing, staging, dimension and fact of a first run, as one lazy plan (no writes)."""
    landed = {s.landing_table: models.landing_batch(app, s, None, "full") for s in schemas.SUBTYPES}
    staging = models.staging_batch(landed)
    return {**landed, schemas.STAGING_TABLE: staging,
            schemas.DIMENSION_TABLE: models.dimension(staging),
            schemas.FACT_TABLE: models.fact_rows(staging)}


def _report(wh: Warehouse, name: str, rows: DataFrame) -> None:
    """Add rows to a report kept beside the warehouse's tables."""
    rows.coalesce(1).write.mode("append").parquet(wh.path(name))


LOADS, TESTS = "load_report", "test_report"


# ------------------------------------------------------------------ landing
def _land_job(spark: SparkSession, source_dir: str, spec: schemas.Subtype, root=None) -> DataFrame:
    prepare_session(spark)
    wh = _warehouse(spark, spec.landing_table, root)
    app = application_tables(spark, source_dir)
    load_id = uuid.uuid4().hex
    n = rf.land(wh, app, spec, load_id)
    wh.flush()
    _report(wh, LOADS, spark.createDataFrame([(spec.landing_table, load_id, n)],
                                             "table_name string, load_id string, batch_rows long"))
    landed = wh.read(spec.landing_table, schemas.landing_schema(spec))
    failures = run_tests({spec.landing_table: landed},
                         [t for t in models.LANDING_TESTS if t.table_name == spec.landing_table])
    if any(n for _, n in failures):
        raise RuntimeError(f"{spec.landing_table} failed its tests: {failures}")
    return landed


def land_integer_results(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Extract changed integer readings and upsert them into their landing table."""
    return _land_job(spark, source_dir, schemas.INTEGER, root)


def land_datetime_results(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Extract changed date-time readings and upsert them into their landing table."""
    return _land_job(spark, source_dir, schemas.DATETIME, root)


def land_range_results(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Extract changed range readings and upsert them into their landing table."""
    return _land_job(spark, source_dir, schemas.RANGE, root)


def landing_row_counts(spark: SparkSession, source_dir: str, mark: str | None = None) -> DataFrame:
    """Rows each landing batch carries for one mark (None: a first load), not table totals.

    The three batch counts come from one pass: the batch sizes are the number of
    distinct readings each extract keeps.
    """
    prepare_session(spark)
    app = application_tables(spark, source_dir)
    parts = []
    for spec in (schemas.INTEGER, schemas.DATETIME, schemas.RANGE):
        batch = models.landing_batch(app, spec, mark, "count")
        parts.append(batch.agg(F.count(F.lit(1)).alias("batch_rows"))
                     .select(F.lit(spec.landing_table).alias("table_name"), "batch_rows"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


# ------------------------------------------------------------------ models
def build_user_activity_staging(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land all three subtypes, then build and test the staging table (first run).

    The outcome of each test goes to a report beside the table; a refresh goes no further
    than staging when one fails.
    """
    prepare_session(spark)
    wh = _warehouse(spark, "staging", root)
    app = application_tables(spark, source_dir)
    load_id = uuid.uuid4().hex
    for spec in schemas.SUBTYPES:
        rf.land(wh, app, spec, load_id)
    rf.build_staging(wh)
    wh.flush()
    staging = wh.read(schemas.STAGING_TABLE, schemas.STAGING)
    _report(wh, TESTS, test_report(run_tests({schemas.STAGING_TABLE: staging}, models.STAGING_TESTS), spark))
    return staging


def build_content_dimension(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build staging, then replace the content dimension from it."""
    prepare_session(spark)
    wh = _warehouse(spark, "dimension")
    app = application_tables(spark, source_dir)
    load_id = uuid.uuid4().hex
    for spec in schemas.SUBTYPES:
        rf.land(wh, app, spec, load_id)
    rf.build_staging(wh)
    rf.build_dimension(wh)
    wh.flush()
    return wh.read(schemas.DIMENSION_TABLE, schemas.DIMENSION, partitioned=False)


def build_user_activity_fact(spark: SparkSession, source_dir: str) -> DataFrame:
    """Build staging and the dimension, then load the fact (first run)."""
    prepare_session(spark)
    wh = _warehouse(spark, "fact")
    app = application_tables(spark, source_dir)
    rf.refresh(spark, app, wh, gate=False)
    return wh.read(schemas.FACT_TABLE, schemas.FACT)


def labeled_activity(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every reading, whatever its shape, with its rendered value and content label."""
    prepare_session(spark)
    m = full_model(application_tables(spark, source_dir))
    return models.labeled(m[schemas.FACT_TABLE])


# ------------------------------------------------------------------ refresh
def refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """One gated refresh into an empty warehouse; one report row per table."""
    prepare_session(spark)
    wh = _warehouse(spark, "refresh")
    result = rf.refresh(spark, application_tables(spark, source_dir), wh, gate=True)
    return result.report(spark)


def full_refresh(spark: SparkSession, app: dict[str, DataFrame], wh: Warehouse) -> DataFrame | None:
    """Rebuild all six tables from the whole source, ignoring existing tables and marks.

    The new tables are built in a side folder and tested there; only when the
    landing and staging tests pass are they published over the old ones, so a
    failing rebuild leaves the previous fact in place.  Returns the fact.
    """
    side = Warehouse(wh.spark, wh.root + f"/_rebuild/{uuid.uuid4().hex}", wh.fault_hook)
    result = rf.refresh(wh.spark, app, side, gate=True)
    ok = all(result.tables.get(t, rf.TableResult(t)).status == "built"
             for t in list(schemas.LANDING_TABLES) + [schemas.STAGING_TABLE])
    if ok:
        for spec in schemas.SUBTYPES:
            wh.replace(spec.landing_table, side.read(spec.landing_table, schemas.landing_schema(spec)))
        wh.replace(schemas.STAGING_TABLE, side.read(schemas.STAGING_TABLE, schemas.STAGING))
        wh.replace(schemas.DIMENSION_TABLE,
                   side.read(schemas.DIMENSION_TABLE, schemas.DIMENSION, partitioned=False),
                   partitioned=False)
        wh.replace(schemas.FACT_TABLE, side.read(schemas.FACT_TABLE, schemas.FACT))
    wh.flush()
    return wh.read(schemas.FACT_TABLE, schemas.FACT)


def full_refresh_warehouse(spark: SparkSession, source_dir: str) -> DataFrame:
    """Rebuild every table from the whole source and return the fact."""
    prepare_session(spark)
    wh = _warehouse(spark, "full_refresh")
    fact = full_refresh(spark, application_tables(spark, source_dir), wh)
    if fact is None:
        return spark.createDataFrame([], schemas.FACT)
    return fact


def resume_refresh_after_failure(spark: SparkSession, source_dir: str,
                                 stop_at: tuple[str, str] = ("during_publish", schemas.STAGING_TABLE)
                                 ) -> DataFrame:
    """Stop a refresh at ``stop_at`` (event, table), restart it, return the fact.

    The restart replays the unfinished publish and continues from the marks of
    the published tables, ending with the tables of an uninterrupted refresh.
    """
    prepare_session(spark)
    root = warehouse_root(spark, "resume")
    app = application_tables(spark, source_dir)

    def crash(event, table):
        if (event, table) == stop_at:
            raise InterruptedWrite(f"stopped at {event} of {table}")

    try:
        rf.refresh(spark, app, Warehouse(spark, root, crash), gate=True)
    except InterruptedWrite:
        pass
    wh = Warehouse(spark, root)
    rf.refresh(spark, app, wh, gate=True)
    fact = wh.read(schemas.FACT_TABLE, schemas.FACT)
    return fact if fact is not None else spark.createDataFrame([], schemas.FACT)


def warehouse_quality_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fifteen data tests over one ungated refresh; one row per test."""
    prepare_session(spark)
    wh = _warehouse(spark, "quality")
    result = rf.refresh(spark, application_tables(spark, source_dir), wh, gate=False)
    return test_report(result.test_results, spark)
