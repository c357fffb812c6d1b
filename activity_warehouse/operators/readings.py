"""Readings with their values: parents joined to the highest-id child of their subtype."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def valued_readings(parents: DataFrame, child: DataFrame, value_columns: tuple[str, ...],
                    how: str = "inner") -> DataFrame:
    """Each parent row with the values of its highest-id child.

    ``how='left'`` keeps parents without a child (values NULL).  The join and the
    per-reading reduction share one shuffle on the reading id.
    """
    p = parents.withColumnRenamed("id", "app_result_id")
    c = child.select(F.col("id").alias("_child_id"), "app_result_id", *value_columns)
    joined = p.join(c, "app_result_id", how)
    rest = [x for x in p.columns if x != "app_result_id"]
    # Parent columns depend on the reading id alone, so they ride along in the
    # struct and the grouping key stays a single long.
    picked = joined.groupBy("app_result_id").agg(
        F.max_by(F.struct(*[F.col(x) for x in rest + list(value_columns)]),
                 F.coalesce(F.col("_child_id"), F.lit(-(2 ** 63)))).alias("_v"))
    return picked.select("app_result_id", *[F.col("_v").getField(x).alias(x)
                                            for x in rest + list(value_columns)])


def slug_readings(app_results: DataFrame, slug: str, require_patient: bool = True) -> DataFrame:
    """Parents with exactly this slug (and, by default, a patient)."""
    df = app_results.where(F.col("content_slug") == F.lit(slug))
    if require_patient:
        df = df.where(F.col("patient_id").isNotNull())
    return df
