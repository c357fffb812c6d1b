"""The warehouse models: landing extracts, the staging union, the dimension and the fact.

These are pure DataFrame functions; the refresh plan decides what is written
where.  Every model is one declarative plan, so Catalyst prunes columns and
pushes the change filters into the scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .. import schemas
from ..functions.expressions import (content_description, content_name, render_integer,
                                     render_range, render_timestamp, stamp_lineage, surrogate_key)
from ..operators.incremental import changed_since_by_group
from ..operators.subtypes import extract_subtype, union_subtypes
from ..schemas import Subtype

# The fifteen declared data tests of the warehouse.
from ..operators.quality import Test

LANDING_TESTS = [t for s in schemas.SUBTYPES for t in (
    Test(s.landing_table, "not_null", "app_result_id"),
    Test(s.landing_table, "unique", "app_result_id"))]
STAGING_TESTS = [Test(schemas.STAGING_TABLE, "not_null", c) for c in schemas.STAGING.fieldNames()] + [
    Test(schemas.STAGING_TABLE, "unique", "user_activity_key")]
FACT_TESTS = [Test(schemas.FACT_TABLE, "relationships", "content_slug",
                   parent=schemas.DIMENSION_TABLE, field="content_slug")]
ALL_TESTS = LANDING_TESTS + STAGING_TESTS + FACT_TESTS


def changed_readings(app: dict[str, DataFrame], spec: Subtype, mark: str | None,
                     lookback_seconds: float = 0.0, extra_parent_columns: tuple[str, ...] = ()
                     ) -> DataFrame:
    """One subtype's readings changed since the mark, not yet lineage-stamped."""
    return extract_subtype(app["app_results"], app[spec.child_table], spec, mark,
                           lookback_seconds, extra_parent_columns)


def stamped(readings: DataFrame, load_id: str) -> DataFrame:
    """Readings with the lineage columns of the landing tables."""
    return stamp_lineage(readings, load_id, ["app_result_id"])


def landing_batch(app: dict[str, DataFrame], spec: Subtype, mark: str | None, load_id: str,
                  lookback_seconds: float = 0.0, extra_parent_columns: tuple[str, ...] = ()
                  ) -> DataFrame:
    """The batch one landing load upserts: changed readings, lineage-stamped."""
    return stamped(changed_readings(app, spec, mark, lookback_seconds, extra_parent_columns), load_id)


def render_value(spec: Subtype) -> F.Column:
    if spec.activity_type == "integer":
        return render_integer("value")
    if spec.activity_type == "range":
        return render_range("from_value", "to_value")
    return render_timestamp("value")


def staging_rows(landing: DataFrame, spec: Subtype, extra: tuple[str, ...] = ()) -> DataFrame:
    """Key, tag and render one landing table into the seven staging columns
    (followed by any ``extra`` columns carried through from the landing rows)."""
    return landing.select(
        surrogate_key("app_result_id", "content_slug").alias("user_activity_key"),
        F.col("app_result_id").cast("long").alias("app_result_id"),
        F.col("content_slug"),
        F.col("created_time"),
        F.col("modified_time"),
        F.lit(spec.activity_type).alias("activity_type"),
        render_value(spec).alias("value"),
        *extra,
    )


def staging_batch(landed: dict[str, DataFrame], marks: dict | None = None,
                  lookback_seconds: float = 0.0, extra: tuple[str, ...] = ()) -> DataFrame:
    """Rows to delete-insert into staging.

    ``marks`` maps activity_type to the greatest ``created_time`` in staging
    (None or a missing type loads the whole landing table); each landing table
    is compared on ``modified_time``, type by type.
    """
    parts = []
    for spec in schemas.SUBTYPES:
        df = landed.get(spec.landing_table)
        if df is None:
            continue
        rows = staging_rows(df, spec, extra)
        if marks:
            mark = marks.get(spec.activity_type)
            rows = changed_since_by_group(rows, {spec.activity_type: mark}, "activity_type",
                                          "modified_time", lookback_seconds)
        parts.append(rows)
    if not parts:
        spark = next(iter(landed.values())).sparkSession if landed else None
        return spark.createDataFrame([], schemas.widened(schemas.STAGING, extra))
    return union_subtypes(*parts)


def dimension(staging: DataFrame) -> DataFrame:
    """One row per distinct slug present in staging (NULL is one row), labelled."""
    slugs = staging.select("content_slug").distinct()
    return slugs.select("content_slug",
                        content_name("content_slug").alias("content_name"),
                        content_description("content_slug").alias("description"))


def fact_rows(staging: DataFrame) -> DataFrame:
    """Staging rows without the type tag."""
    return staging.drop("activity_type")


def labeled(fact: DataFrame, dim: DataFrame | None = None) -> DataFrame:
    """The fact with each row's content labels.

    With a stored dimension, the fact is joined to it: the dimension has one row
    per distinct slug, normally a handful, so it is broadcast after its size is
    checked; a left join keeps every fact row, and a NULL slug (which no
    equality matches) takes the Unknown labels.

    Without one, the labels are computed in place.  A dimension row is a pure
    function of its slug and the dimension holds every slug of staging, hence
    of the fact, so the result is the same while the plan avoids rebuilding the
    dimension from staging.
    """
    if dim is None:
        return fact.select(*schemas.FACT.fieldNames(),
                           content_name(F.col("content_slug")).alias("content_name"),
                           content_description(F.col("content_slug")).alias("description"))
    d = (dim.where(F.col("content_slug").isNotNull()))
    joined = fact.join(d, "content_slug", "left")
    return joined.select(
        *schemas.FACT.fieldNames(),
        F.coalesce(F.col("content_name"), content_name(F.col("content_slug"))).alias("content_name"),
        F.coalesce(F.col("description"), content_description(F.col("content_slug"))).alias("description"),
    )
