"""Analyst and partner exports: pseudonymous copies and grant-scoped row exports.

These shape what leaves the warehouse; they are not an access-control system.
Secrets are taken from the session configuration (or generated for the run).  They reach
the tasks as data, so neither a written table nor a query plan, and so no event log, holds them.
"""

from __future__ import annotations

import secrets
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas
from ..functions.expressions import (content_description, content_name, naive_literal,
                                     render_payload, render_timestamp)
from ..operators.feed import seen_at, visible_versions
from ..session import prepare_session, warehouse_root
from ..sources.tables import application_tables, read_source
from . import models

SECRET_CONF = "spark.activity_warehouse.pseudonym_secret"
DEFAULT_AT = "2025-03-01 00:00:00"
DEFAULT_PARTNER = 9001


def session_secret(spark: SparkSession) -> str:
    """The pseudonymisation secret from the session, or a random one for this run."""
    try:
        s = spark.conf.get(SECRET_CONF)
    except Exception:
        s = None
    return s or secrets.token_hex(32)


def pseudonymise(rows: DataFrame, keys: dict[str, str], secret: str) -> DataFrame:
    """Add a pseudonymous key for each column: ``keys`` maps new names to columns.

    The key is a nested keyed SHA-256, H(k || H(k || x)); NULL stays NULL.  Equal inputs
    give equal keys, and without the secret the key cannot be recomputed from the raw value.
    """
    one_row = rows.sparkSession.createDataFrame([(secret,)], "_k string")

    def key(c: str) -> F.Column:
        inner = F.sha2(F.concat("_k", F.lit("|"), F.col(c).cast("string")), 256)
        return F.when(F.col(c).isNotNull(), F.sha2(F.concat("_k", F.lit("#"), inner), 256))

    return rows.crossJoin(F.broadcast(one_row)).withColumns({k: key(c) for k, c in keys.items()}).drop("_k")


def labeled_with_patient(app: dict[str, DataFrame]) -> DataFrame:
    """Labelled activity rows with the patient of their reading.

    The patient rides along from the parent row through the extract, so no
    second join to the parent table is needed.
    """
    parts = []
    for spec in schemas.SUBTYPES:
        landed = models.landing_batch(app, spec, None, "full", extra_parent_columns=("patient_id",))
        rows = models.staging_rows(landed, spec, ("patient_id",))
        parts.append(_labels(rows))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out


def _labels(rows: DataFrame) -> DataFrame:
    return rows.select(*schemas.FACT.fieldNames(), "patient_id",
                       content_name(F.col("content_slug")).alias("content_name"),
                       content_description(F.col("content_slug")).alias("description"))


def deidentify(labeled: DataFrame, secret: str) -> DataFrame:
    """Pseudonymous keys, times coarsened to the hour, raw ids and times dropped."""
    v = F.col("value")
    ts = F.regexp_replace(v, r"\+00$", "").try_cast("timestamp_ntz")
    coarse = F.when((F.col("content_slug") == "activity_start") & ts.isNotNull(),
                    render_timestamp(F.date_trunc("hour", ts).cast("timestamp_ntz"))).otherwise(v)
    keyed = pseudonymise(labeled, {"row_key": "user_activity_key", "patient_key": "patient_id"}, secret)
    return keyed.select(
        "row_key", "patient_key", "content_slug", "content_name",
        F.date_trunc("hour", "created_time").alias("created_hour"),
        coarse.alias("value"))


def deidentify_activity(spark: SparkSession, source_dir: str, secret: str | None = None,
                        root: str | None = None) -> DataFrame:
    """Write and return the analyst copy of the labelled activity."""
    prepare_session(spark)
    root = root or warehouse_root(spark, "deidentified")
    out = deidentify(labeled_with_patient(application_tables(spark, source_dir)),
                     secret or session_secret(spark))
    path = f"{root}/deidentified_activity"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def applying_grants(grants: DataFrame, partners: DataFrame, at: str) -> DataFrame:
    """Grants in force at ``at`` whose partner exists and is active (replays removed)."""
    t = naive_literal(at)
    g = grants.dropDuplicates(["grant_id"]).where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from"))))
    active = partners.where(F.col("active")).select("partner_id")
    return g.join(active, "partner_id", "left_semi")


def covered_rows(rows: DataFrame, grants: DataFrame, partner_cols=()) -> DataFrame:
    """Rows whose patient holds a grant covering the row's slug, each row once per partner.

    Coverage is two equi-joins: patients granted every slug, and exploded
    (patient, slug) pairs for the others, so no row is matched twice.
    """
    keys = list(partner_cols) + ["patient_id"]
    all_slugs = grants.where(F.col("content_slugs").isNull()).select(*keys).distinct()
    pairs = (grants.where(F.col("content_slugs").isNotNull())
             .select(*keys, F.explode("content_slugs").alias("content_slug")).distinct()
             .join(all_slugs, keys, "left_anti"))
    if partner_cols:
        a = rows.join(all_slugs, "patient_id")
        b = rows.join(pairs, ["patient_id", "content_slug"])
    else:
        a = rows.join(all_slugs, "patient_id", "left_semi")
        b = rows.join(all_slugs, "patient_id", "left_anti").join(pairs, ["patient_id", "content_slug"],
                                                                 "left_semi")
    return a.unionByName(b)


def partner_export(labeled: DataFrame, grants: DataFrame, partners: DataFrame, partner_id: int,
                   at: str) -> DataFrame:
    g = applying_grants(grants.where(F.col("partner_id") == F.lit(partner_id)), partners, at)
    rows = labeled.where(F.col("patient_id").isNotNull())
    out = covered_rows(rows, g)
    return out.select("user_activity_key", "patient_id", "content_slug", "created_time", "modified_time",
                      "value", "content_name")


def partner_row_export(spark: SparkSession, source_dir: str, partner_id: int = DEFAULT_PARTNER,
                       at: str = DEFAULT_AT, root: str | None = None) -> DataFrame:
    """Write, into the partner's own folder, the rows its grants entitle it to at ``at``."""
    prepare_session(spark)
    root = root or warehouse_root(spark, "exports")
    app = application_tables(spark, source_dir)
    out = partner_export(labeled_with_patient(app), read_source(spark, source_dir, "access_grants"),
                         read_source(spark, source_dir, "partners"), partner_id, at)
    path = f"{root}/partner_id={int(partner_id)}/{uuid.uuid4().hex}"
    out.write.mode("overwrite").parquet(path)
    return spark.read.parquet(path)


def _applies(at: str) -> F.Column:
    t = naive_literal(at)
    return (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))


def held_by_partner(grants: DataFrame, partners: DataFrame, since: str, until: str) -> DataFrame:
    """Per active partner and patient: whether all slugs, and which single ones, are covered at two instants."""
    slugs = F.when(F.col("content_slugs").isNull(), F.array(F.lit(None).cast("string"))).otherwise(
        F.filter("content_slugs", lambda s: s.isNotNull()))
    g = grants.dropDuplicates(["grant_id"]).where(F.col("patient_id").isNotNull()).select(
        "partner_id", "patient_id", F.explode(slugs).alias("slug"), _applies(since).alias("old"), _applies(until).alias("new"))
    g = g.where("old OR new").join(partners.where("active").select("partner_id"), "partner_id", "left_semi")
    return g.groupBy("partner_id", "patient_id").agg(*[
        f for at in ("old", "new") for f in (
            F.bool_or(F.col(at) & F.col("slug").isNull()).alias(f"all_{at}"),
            F.collect_set(F.when(F.col(at), F.col("slug"))).alias(f"slugs_{at}"))])


def export_delta(changes: DataFrame, grants: DataFrame, partners: DataFrame, since: str, until: str) -> DataFrame:
    """What each partner's copy must add, change and remove to go from ``since`` to ``until``.

    A version known at both instants and covered at both needs nothing and goes no further
    than the join with the grants; what is left is small, whatever the size of the copies.
    """
    versions = visible_versions(changes.where(F.col("arrived_time") <= naive_literal(until)), "arrived_time")
    versions = versions.where(F.col("op") != "delete").select(
        "app_result_id", "patient_id", "content_slug", "created_time", "modified_time",
        render_payload("polymorphic_type", "payload").alias("value"),
        seen_at(since).alias("known_old"), seen_at(until).alias("known_new")).where("known_old OR known_new")
    covered = {at: F.col(f"known_{at}") & (F.col(f"all_{at}") | F.coalesce(
        F.array_contains(f"slugs_{at}", F.col("content_slug")), F.lit(False))) for at in ("old", "new")}
    held = versions.join(held_by_partner(grants, partners, since, until), "patient_id").select(
        "*", covered["old"].alias("old"), covered["new"].alias("new")).where("old <> new")
    row = F.struct("patient_id", "content_slug", "created_time", "modified_time", "value")
    merged = held.groupBy("partner_id", "app_result_id").agg(
        F.bool_or("old").alias("old"), F.bool_or("new").alias("new"), F.max(F.when(F.col("new"), row)).alias("row"))
    return merged.select("partner_id", "app_result_id", F.when(F.col("old") & F.col("new"), "change").when(
        F.col("new"), "add").otherwise("remove").alias("action"), "row.*")


def partner_export_delta(spark: SparkSession, source_dir: str, since: str = "2025-02-24 00:00:00",
                         until: str = "2025-02-25 00:00:00", root: str | None = None) -> DataFrame:
    """Write, into each partner's own folder, what brings its copy from one instant to another."""
    prepare_session(spark)
    path = f"{root or warehouse_root(spark, 'exports')}/delta-{uuid.uuid4().hex}"
    delta = export_delta(*[read_source(spark, source_dir, t) for t in ("result_changes", "access_grants", "partners")],
                         since, until)
    delta.hint("rebalance", "partner_id").write.partitionBy("partner_id").parquet(path)
    return spark.read.schema(delta.schema).parquet(path).select(*delta.columns)


def grant_coverage(app_results: DataFrame, grants: DataFrame, partners: DataFrame, at: str) -> DataFrame:
    t = naive_literal(at)
    g_all = grants.dropDuplicates(["grant_id"]).where(
        (F.col("valid_from") <= t) & (F.col("valid_to").isNull() | (t < F.col("valid_to")))
        & (F.col("valid_to").isNull() | (F.col("valid_to") >= F.col("valid_from"))))
    counts = g_all.groupBy("partner_id").agg(F.count_distinct("grant_id").alias("active_grants"),
                                             F.count_distinct("patient_id").alias("patients"))
    g_active = g_all.join(partners.where(F.col("active")).select("partner_id"), "partner_id", "left_semi")
    rows = app_results.select("id", "patient_id", "content_slug").where(F.col("patient_id").isNotNull())
    exposed = (covered_rows(rows, g_active, ("partner_id",))
               .groupBy("partner_id").agg(F.count_distinct("id").alias("exposed_readings")))
    return (partners.select("partner_id", "partner_name")
            .join(counts, "partner_id", "left").join(exposed, "partner_id", "left")
            .select("partner_id", "partner_name",
                    F.coalesce("active_grants", F.lit(0)).cast("long").alias("active_grants"),
                    F.coalesce("patients", F.lit(0)).cast("long").alias("patients"),
                    F.coalesce("exposed_readings", F.lit(0)).cast("long").alias("exposed_readings")))


def partner_grant_coverage(spark: SparkSession, source_dir: str, at: str = DEFAULT_AT) -> DataFrame:
    """Per partner: grants in force at ``at``, patients covered, readings exposed."""
    prepare_session(spark)
    return grant_coverage(read_source(spark, source_dir, "app_results"),
                          read_source(spark, source_dir, "access_grants"),
                          read_source(spark, source_dir, "partners"), at)
