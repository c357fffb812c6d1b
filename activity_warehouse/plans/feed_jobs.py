"""Jobs over the change feed: point-in-time state, histories, load-loss analysis and reconciliation."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.expressions import (as_instant, render_integer, render_payload, render_range,
                                     render_timestamp)
from ..operators.evolution import coerce_with_side_column
from ..operators.feed import dedupe, latest_versions, live_state, version_history
from ..session import prepare_session, warehouse_root
from ..sources.tables import application_tables, read_source
from ..sources.warehouse import Warehouse

DEFAULT_AS_OF = "2025-03-01 00:00:00"


def activity_as_of(spark: SparkSession, source_dir: str, as_of: str = DEFAULT_AS_OF) -> DataFrame:
    """Every live reading with its values as it stood at ``as_of`` (a naive time)."""
    prepare_session(spark)
    state = live_state(read_source(spark, source_dir, "result_changes"), as_of)
    p = F.col("payload")
    return state.select("app_result_id", "polymorphic_type", "content_slug", "patient_id",
                        "created_time", "modified_time",
                        *[p.getField(f).alias(f) for f in
                          ("int_value", "ts_value", "from_value", "to_value", "text_value")])


def reading_version_history(spark: SparkSession, source_dir: str) -> DataFrame:
    """Validity-interval history of every reading, one row per version."""
    prepare_session(spark)
    return version_history(read_source(spark, source_dir, "result_changes"))


def late_change_losses(changes: DataFrame, lookback_seconds: float = 0.0) -> DataFrame:
    """Changes a daily strict high-water-mark load would never pick up.

    The mark of each (type, load day) is the running maximum of ``modified_time``
    over earlier arrival days; it is computed on a small per-(type, day) table
    and joined back, broadcast after a size check.
    """
    c = dedupe(changes.where(F.col("op").isin("insert", "update"))).withColumn(
        "_day", F.to_date("arrived_time"))
    per_day = c.groupBy("polymorphic_type", "_day").agg(F.max("modified_time").alias("_max"))
    w = (Window.partitionBy("polymorphic_type").orderBy("_day")
         .rowsBetween(Window.unboundedPreceding, -1))
    marks = (per_day.withColumn("_mark", F.max("_max").over(w)).drop("_max")
                       .where(F.col("_mark").isNotNull()))
    bound = F.col("_mark")
    if lookback_seconds:
        bound = bound - F.make_dt_interval(secs=F.lit(float(lookback_seconds)))
    return (c.join(marks, ["polymorphic_type", "_day"])
            .where(F.col("modified_time") <= bound)
            .select("change_id", "app_result_id", "polymorphic_type", "modified_time", "arrived_time"))


def late_change_loss_report(spark: SparkSession, source_dir: str, lookback_seconds: float = 0.0
                            ) -> DataFrame:
    """Feed changes that daily strict-mark loads would lose, optionally with a lookback."""
    prepare_session(spark)
    return late_change_losses(read_source(spark, source_dir, "result_changes"), lookback_seconds)


def snapshot_values(tables: dict[str, DataFrame]) -> DataFrame:
    """Each parent with the rendered value of its highest-id child in its own type's table."""
    kids = []
    for spec in schemas.SUBTYPES:
        child = tables[spec.child_table]
        if spec.activity_type == "integer":
            v = render_integer("value")
        elif spec.activity_type == "range":
            v = render_range("from_value", "to_value")
        else:
            v = render_timestamp("value")
        kids.append(child.select("app_result_id", "id", F.lit(spec.polymorphic_type).alias("_type"),
                                 v.alias("_value")))
    children = kids[0].unionByName(kids[1]).unionByName(kids[2])
    parents = tables["app_results"].select(F.col("id").alias("app_result_id"), "polymorphic_type",
                                           "content_slug", "created_time", "modified_time", "patient_id")
    j = parents.join(children, (parents["app_result_id"] == children["app_result_id"])
                     & (parents["polymorphic_type"] == children["_type"]), "left").drop(
        children["app_result_id"])
    rest = ["polymorphic_type", "content_slug", "created_time", "modified_time", "patient_id"]
    picked = j.groupBy("app_result_id").agg(
        F.max_by(F.struct(*rest, "_value"), F.coalesce(F.col("id"), F.lit(-(2 ** 63)))).alias("_s"))
    return picked.select("app_result_id", *[F.col("_s").getField(c).alias(c) for c in rest + ["_value"]])


def reconcile(changes: DataFrame, tables: dict[str, DataFrame]) -> DataFrame:
    """Readings on which the feed's implied state and the snapshot disagree, first issue only."""
    feed = live_state(changes).select(
        "app_result_id", *[F.col(c).alias(f"f_{c}") for c in
                           ("polymorphic_type", "content_slug", "created_time", "modified_time",
                            "patient_id")],
        render_payload("polymorphic_type", "payload").alias("f_value"), F.lit(True).alias("_in_feed"))
    snap = snapshot_values(tables).withColumn("_in_snap", F.lit(True))
    j = feed.join(snap, "app_result_id", "full")
    differs = None
    for c in ("polymorphic_type", "content_slug", "created_time", "modified_time", "patient_id"):
        d = ~F.col(f"f_{c}").eqNullSafe(F.col(c))
        differs = d if differs is None else (differs | d)
    issue = (F.when(F.col("_in_snap").isNull(), F.lit("missing_in_snapshot"))
             .when(F.col("_in_feed").isNull(), F.lit("missing_in_feed"))
             .when(differs, F.lit("parent_differs"))
             .when(~F.col("f_value").eqNullSafe(F.col("_value")), F.lit("value_differs")))
    return j.select("app_result_id", issue.alias("issue")).where(F.col("issue").isNotNull())


def reconcile_feed_with_snapshot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings on which the change feed and the application snapshot disagree."""
    prepare_session(spark)
    return reconcile(read_source(spark, source_dir, "result_changes"), application_tables(spark, source_dir))


def evolve_value_types(changes: DataFrame) -> DataFrame:
    """Integer readings from the feed, with text-only values converted or side-lined."""
    ints = changes.where(F.col("polymorphic_type") == "IntegerAppResult")
    cur = latest_versions(ints).where(F.col("op") != "delete")
    cur = cur.select("app_result_id", "content_slug",
                     as_instant("created_time").alias("created_time"),
                     as_instant("modified_time").alias("modified_time"),
                     F.col("payload.int_value").alias("_int"), F.col("payload.text_value").alias("_text"))
    return coerce_with_side_column(cur, "value", "_int", "_text").drop("_int", "_text")


def evolve_landing_value_types(spark: SparkSession, source_dir: str, root: str | None = None) -> DataFrame:
    """Land integer readings whose value sometimes arrives as text.

    Convertible text becomes the value; the rest goes to ``value__v_text``, a
    column added to the landing table only when some row needs it.
    """
    prepare_session(spark)
    wh = Warehouse(spark, root or warehouse_root(spark, "evolve_landing"))
    batch = evolve_value_types(read_source(spark, source_dir, "result_changes"))
    batch = wh.checkpoint_batch("stg_integer_app_results", batch)
    schema = batch.schema
    if batch.where(F.col("value__v_text").isNotNull()).limit(1).count() == 0:
        batch = batch.drop("value__v_text")
    wh.delete_insert("stg_integer_app_results", batch, ["app_result_id"], schema)
    wh.flush()
    return wh.read("stg_integer_app_results", schema)


def corrections_audit(changes: DataFrame, slug: str = "stress_level") -> DataFrame:
    """Per corrected reading: first recorded value, final corrected value, count and lag.

    A correction is an update of the slug carrying an integer value (replays
    once).  Everything is one aggregate per reading id, so no reading's history
    is gathered in one place.
    """
    c = dedupe(changes.where(F.col("content_slug") == slug))
    order = F.struct("modified_time", "change_id")
    is_fix = (F.col("op") == "update") & F.col("payload.int_value").isNotNull()
    per = c.groupBy("app_result_id").agg(
        F.min_by(F.when(F.col("op") == "insert", F.col("payload.int_value")),
                 F.when(F.col("op") == "insert", order)).alias("original_value"),
        F.min(F.when(F.col("op") == "insert", F.col("modified_time"))).alias("_recorded"),
        F.max_by(F.when(is_fix, F.col("payload.int_value")), F.when(is_fix, order)).alias("final_value"),
        F.count_if(is_fix).alias("corrections"),
        F.min(F.when(is_fix, F.col("modified_time"))).alias("_first_fix"))
    lag = (F.unix_micros(F.col("_first_fix").cast("timestamp"))
           - F.unix_micros(F.col("_recorded").cast("timestamp"))) / F.lit(3.6e9)
    return per.where(F.col("corrections") > 0).select(
        "app_result_id", "original_value", "final_value", "corrections",
        lag.alias("first_correction_lag_hours"),
        (~F.col("original_value").eqNullSafe(F.col("final_value"))).alias("value_changed"))


def correction_audit(spark: SparkSession, source_dir: str) -> DataFrame:
    """How each corrected stress reading changed: first value, final value, corrections, lag."""
    prepare_session(spark)
    return corrections_audit(read_source(spark, source_dir, "result_changes"))
