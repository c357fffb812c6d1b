"""Change-feed operators: replay removal, current versions, as-of state and histories.

A reading's version order is (modified_time, change_id); every "latest" below is
a ``max_by`` over that pair, an aggregate that Spark combines map-side, so a
reading with many changes never needs its rows gathered in one place.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from ..functions.expressions import naive_literal

VERSION_ORDER = ("modified_time", "change_id")
FEED_COLUMNS = ("change_id", "app_result_id", "op", "polymorphic_type", "content_slug", "patient_id",
                "created_time", "modified_time", "arrived_time", "payload")


def dedupe(changes: DataFrame) -> DataFrame:
    """One row per change_id (replays are exact copies)."""
    return changes.dropDuplicates(["change_id"])


def latest_versions(changes: DataFrame, include_deletes: bool = True) -> DataFrame:
    """Per reading, the change with the greatest (modified_time, change_id).

    Replays do not affect the result, so no separate de-duplication pass is needed.
    """
    src = changes if include_deletes else changes.where(F.col("op") != "delete")
    rest = [c for c in changes.columns if c != "app_result_id"]
    picked = src.groupBy("app_result_id").agg(
        F.max_by(F.struct(*[F.col(c) for c in rest]),
                 F.struct(*[F.col(c) for c in VERSION_ORDER])).alias("_v"))
    return picked.select("app_result_id", *[F.col("_v").getField(c).alias(c) for c in rest])


def live_state(changes: DataFrame, as_of: str | None = None) -> DataFrame:
    """Readings as they stood at ``as_of`` (all changes when None); deleted ones dropped."""
    src = changes if as_of is None else changes.where(F.col("modified_time") <= naive_literal(as_of))
    return latest_versions(src).where(F.col("op") != "delete")


def visible_versions(changes: DataFrame, seen: str = "modified_time") -> DataFrame:
    """Every version with the time in which it was the newest one known of its reading.

    ``seen`` is when a version becomes known: its change time, or its arrival for a feed
    that delivers late.  ``seen_from`` is inclusive, ``seen_to`` exclusive and NULL for the
    version known last.  Replays, and versions that a newer one preceded, drop out.  With
    this table stored, the state at any instant is a filter (:func:`seen_at`).
    """
    newer = (Window.partitionBy("app_result_id").orderBy(*[F.col(c).desc() for c in VERSION_ORDER])
             .rowsBetween(Window.unboundedPreceding, -1))
    spans = changes.withColumns({"seen_from": F.col(seen), "seen_to": F.min(seen).over(newer)})
    return spans.where("seen_to IS NULL OR seen_from < seen_to")


def seen_at(instant: str | None) -> F.Column:
    """True for the versions known at an instant (None: after the last change)."""
    if instant is None:
        return F.col("seen_to").isNull()
    t = naive_literal(instant)
    return (F.col("seen_from") <= t) & (F.col("seen_to").isNull() | (F.col("seen_to") > t))


def version_history(changes: DataFrame) -> DataFrame:
    """Validity intervals: one row per non-delete version.

    ``valid_to`` is the next change time of the reading (any op).  The window is
    partitioned by reading, and a reading's distinct change times are few.
    """
    versions = (changes.where(F.col("op") != "delete")
                .groupBy("app_result_id", "modified_time")
                .agg(F.max_by(F.struct("content_slug", "payload"), F.col("change_id")).alias("_v")))
    times = changes.select("app_result_id", "modified_time").distinct()
    w = Window.partitionBy("app_result_id").orderBy("modified_time")
    nxt = times.withColumn("valid_to", F.lead("modified_time").over(w))
    j = versions.join(nxt, ["app_result_id", "modified_time"])
    p = F.col("_v.payload")
    return j.select("app_result_id", F.col("modified_time").alias("valid_from"), "valid_to",
                    F.col("valid_to").isNull().alias("is_current"),
                    F.col("_v.content_slug").alias("content_slug"),
                    p.getField("int_value").alias("int_value"), p.getField("ts_value").alias("ts_value"),
                    p.getField("from_value").alias("from_value"), p.getField("to_value").alias("to_value"),
                    p.getField("text_value").alias("text_value"))


def payload_has_value(polymorphic_type: str | F.Column, payload: str | F.Column) -> F.Column:
    """True when the payload field of the reading's own shape is set (a range needs a bound)."""
    t = F.col(polymorphic_type) if isinstance(polymorphic_type, str) else polymorphic_type
    p = F.col(payload) if isinstance(payload, str) else payload
    return F.coalesce(
        F.when(t == "IntegerAppResult", p.getField("int_value").isNotNull())
         .when(t == "DateTimeAppResult", p.getField("ts_value").isNotNull())
         .when(t == "RangeAppResult", p.getField("from_value").isNotNull() | p.getField("to_value").isNotNull()),
        F.lit(False))
