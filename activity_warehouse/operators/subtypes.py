"""Polymorphic readings: joining parents to typed children and extracting changed readings.

An extract selects the parents of one type whose change cursor passed the
mark, joins them to that type's child table and keeps one child per reading
(the highest child id).  Both sides are shuffled on the reading id once; the
per-reading reduction runs on the join's partitioning, so there is no second
exchange, and the mark filter is pushed into the parent scan.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.expressions import as_instant
from ..schemas import Subtype
from .incremental import changed_since

PARENT_COLUMNS = ("content_slug", "created_time", "modified_time")


def join_subtype(parent: DataFrame, child: DataFrame) -> DataFrame:
    """Inner equi-join of children to their parent (``app_results.id = app_result_id``)."""
    p = parent.withColumnRenamed("id", "app_result_id")
    c = child.withColumnRenamed("id", "child_id")
    return c.join(p, "app_result_id", "inner")


def latest_child(child: DataFrame, value_columns: tuple[str, ...]) -> DataFrame:
    """One child per reading: the row with the highest child id."""
    picked = child.groupBy("app_result_id").agg(
        F.max_by(F.struct(F.col("id").alias("child_id"), *[F.col(c) for c in value_columns]),
                 F.col("id")).alias("_c"))
    return picked.select("app_result_id", "_c.*")


def extract_subtype(parent: DataFrame, child: DataFrame, spec: Subtype, mark: str | None = None,
                    lookback_seconds: float = 0.0, extra_parent_columns: tuple[str, ...] = ()
                    ) -> DataFrame:
    """Changed readings of one subtype, one row per reading, landing-typed.

    Parents must have exactly ``spec.polymorphic_type`` and a cursor strictly after
    ``mark``.  Childless parents, parents of other types and orphan children
    yield nothing.  Times become UTC instants and integers are widened.
    """
    parents = parent.where(F.col("polymorphic_type") == F.lit(spec.polymorphic_type))
    parents = changed_since(parents, mark, "modified_time", lookback_seconds)
    parents = parents.select(F.col("id").alias("app_result_id"), *PARENT_COLUMNS,
                             *extra_parent_columns)
    joined = child.select("id", "app_result_id", *spec.value_columns).join(
        parents, "app_result_id", "inner")
    keep = ("app_result_id",) + PARENT_COLUMNS + tuple(extra_parent_columns)
    picked = joined.groupBy(*keep).agg(
        F.max_by(F.struct(*[F.col(c) for c in spec.value_columns]), F.col("id")).alias("_v"))
    out = [F.col("app_result_id").cast("long").alias("app_result_id"),
           F.col("content_slug"),
           as_instant("created_time").alias("created_time"),
           as_instant("modified_time").alias("modified_time")]
    for c, t in zip(spec.value_columns, spec.landing_value_types):
        out.append(F.col("_v").getField(c).cast(t).alias(c))
    out += [F.col(c) for c in extra_parent_columns]
    return picked.select(*out)


def union_subtypes(*dfs: DataFrame) -> DataFrame:
    """UNION ALL of aligned projections (duplicates kept)."""
    return reduce(lambda a, b: a.unionByName(b), dfs)


def children_of_slug(parent: DataFrame, child: DataFrame, slug: str) -> DataFrame:
    """(child id, parent id) of the children whose parent has exactly this slug."""
    parents = parent.where(F.col("content_slug") == F.lit(slug)).select(F.col("id").alias("app_result_id"))
    return child.join(parents, "app_result_id", "left_semi").select("id", "app_result_id")
