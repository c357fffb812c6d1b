"""Usage and health reports over the application tables and the warehouse model.

Grouped reports rely on hash aggregation with map-side partial aggregates, so
the patient that owns a tenth of all readings is combined before the shuffle
and never lands whole on one task.  Per-patient time-ordered work (rolling
baselines, gaps) is partitioned by patient and day, never by patient alone.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from .. import schemas
from ..functions.expressions import content_name, is_known_slug
from ..operators.readings import slug_readings, valued_readings
from ..operators.subtypes import extract_subtype, union_subtypes
from ..operators.timeline import totals_before, trailing_window_stats
from ..session import prepare_session
from ..sources.tables import application_tables, read_source
from .warehouse_jobs import full_model

_MICROS_PER_HOUR = 3_600_000_000
_DAY_MICROS = 24 * _MICROS_PER_HOUR


def _micros(c) -> F.Column:
    """Epoch microseconds of a naive (or instant) time column, zone-independent."""
    col = F.col(c) if isinstance(c, str) else c
    return F.unix_micros(col.cast("timestamp"))


def extracted_readings(app: dict[str, DataFrame], extra=("patient_id",)) -> DataFrame:
    """Every reading the three extracts pick up (one per reading), with ``extra`` columns."""
    parts = [extract_subtype(app["app_results"], app[s.child_table], s, None, 0.0, extra)
             .select("app_result_id", "content_slug", "created_time", *extra) for s in schemas.SUBTYPES]
    return union_subtypes(*parts)


def daily_activity_counts(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings and distinct active patients per UTC day and content label."""
    prepare_session(spark)
    rows = extracted_readings(application_tables(spark, source_dir))
    return (rows.groupBy(F.to_date("created_time").alias("day"),
                         content_name("content_slug").alias("content_name"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("patient_id").alias("patients")))


def patient_daily_summary(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient and day: readings, heart-rate mean and extremes, steps, peak stress."""
    prepare_session(spark)
    app = application_tables(spark, source_dir)
    parents = app["app_results"].where(F.col("patient_id").isNotNull()).select(
        "id", "patient_id", "content_slug", "created_time")
    r = valued_readings(parents, app["integer_app_results"], ("value",), how="left")
    slug = F.col("content_slug")

    def of(s):
        return F.when(slug == F.lit(s), F.col("value"))

    return (r.groupBy("patient_id", F.to_date("created_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(of("heart_rate")).cast("double").alias("avg_heart_rate"),
                 F.min(of("heart_rate")).cast("int").alias("min_heart_rate"),
                 F.max(of("heart_rate")).cast("int").alias("max_heart_rate"),
                 F.sum(of("steps").cast("long")).alias("total_steps"),
                 F.max(of("stress_level")).cast("int").alias("max_stress")))


def sleep_quality_by_patient(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: reported sleep ranges, their means, exact and reversed shares."""
    prepare_session(spark)
    app = application_tables(spark, source_dir)
    parents = slug_readings(app["app_results"], "sleep_quality").select("id", "patient_id")
    r = valued_readings(parents, app["range_app_results"], ("from_value", "to_value"))
    r = r.where(F.col("from_value").isNotNull() & F.col("to_value").isNotNull())
    return (r.groupBy("patient_id")
            .agg(F.count(F.lit(1)).alias("nights"),
                 F.avg("from_value").alias("avg_from"),
                 F.avg("to_value").alias("avg_to"),
                 (F.count_if(F.col("from_value") == F.col("to_value")) / F.count(F.lit(1)))
                 .cast("double").alias("exact_share"),
                 F.count_if(F.col("from_value") > F.col("to_value")).alias("reversed")))


def stress_revision_stats(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per creation day: stress readings, how many were revised, mean lag, feed updates."""
    prepare_session(spark)
    app = read_source(spark, source_dir, "app_results")
    stress = app.where(F.col("content_slug") == "stress_level").select(
        F.col("id").alias("app_result_id"), "created_time", "modified_time")
    updates = (read_source(spark, source_dir, "result_changes").where(F.col("op") == "update")
               .select("change_id", "app_result_id").dropDuplicates(["change_id"])
               .groupBy("app_result_id").agg(F.count(F.lit(1)).alias("updates")))
    lag_us = _micros("modified_time") - _micros("created_time")
    revised = F.col("modified_time") > F.col("created_time")
    joined = stress.join(updates, "app_result_id", "left")
    return (joined.groupBy(F.to_date("created_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_if(revised).alias("revised"),
                 F.avg(F.when(revised, lag_us / F.lit(float(_MICROS_PER_HOUR)))).alias("avg_lag_hours"),
                 F.coalesce(F.sum("updates"), F.lit(0)).cast("long").alias("updates")))


def heart_rate_rolling_baseline(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each heart-rate reading with the patient's trailing 24-hour mean (ends inclusive).

    A window over each patient's history would put the patient who owns a
    tenth of all readings on one task.  The frame sums are computed as prefix
    sums over (patient, hour) buckets instead (see
    :func:`~activity_warehouse.operators.timeline.trailing_window_stats`), so
    every task holds at most one hour of one patient.
    """
    prepare_session(spark)
    app = application_tables(spark, source_dir)
    parents = slug_readings(app["app_results"], "heart_rate").select("id", "patient_id", "created_time")
    r = valued_readings(parents, app["integer_app_results"], ("value",)).where(F.col("value").isNotNull())
    r = r.select("app_result_id", "patient_id", "created_time", "value")
    stats = trailing_window_stats(r, "patient_id", "created_time", "value", _DAY_MICROS)
    return r.join(stats, "app_result_id").select(
        "app_result_id", "patient_id", "created_time", F.col("value").cast("int").alias("value"),
        F.col("window_rows").alias("window_readings"), F.col("window_mean").alias("baseline_bpm"))


def heart_rate_around_activity(spark: SparkSession, source_dir: str, span_hours: float = 3.0) -> DataFrame:
    """Per activity start: the patient's mean heart rate in the span before and after it, and the steps after.

    Spans include their start, not their end.  Both are differences of running totals (see
    :func:`~activity_warehouse.operators.timeline.totals_before`), so no activity is joined to the
    readings around it.
    """
    prepare_session(spark)
    app = application_tables(spark, source_dir)
    starts = valued_readings(slug_readings(app["app_results"], "activity_start").select("id", "patient_id"),
                             app["datetime_app_results"], ("value",)).where(F.col("value").isNotNull())
    span = F.make_dt_interval(secs=F.lit(span_hours * 3600))
    places = starts.select("app_result_id", "patient_id", F.col("value").alias("started"), F.posexplode(
        F.array(F.col("value") - span, "value", F.col("value") + span)).alias("place", "at"))
    parents = app["app_results"].where(F.col("content_slug").isin("heart_rate", "steps") & F.col("patient_id").isNotNull())
    r = valued_readings(parents.select("id", "patient_id", "created_time", "content_slug"), app["integer_app_results"],
                        ("value",)).where(F.col("value").isNotNull())
    is_rate, value = F.col("content_slug") == "heart_rate", F.col("value").cast("long")
    measures = r.select("patient_id", F.col("created_time").alias("at"), is_rate.cast("long").alias("rates"),
                        F.when(is_rate, value).otherwise(0).alias("rate_sum"), (~is_rate).cast("long").alias("walks"),
                        F.when(is_rate, 0).otherwise(value).alias("steps"))
    names = ["rates", "rate_sum", "walks", "steps"]
    totals = totals_before(places, measures, "patient_id", "at", names)
    each = totals.groupBy("app_result_id", "patient_id", "started").agg(*(
        F.max(F.when(F.col("place") == k, F.struct(*names))).alias(f"t{k}") for k in range(3)))

    def between(a: int, b: int, name: str) -> F.Column:
        return F.col(f"t{b}")[name] - F.col(f"t{a}")[name]

    def mean(a: int, b: int) -> F.Column:
        return F.when(between(a, b, "rates") > 0, between(a, b, "rate_sum") / between(a, b, "rates"))

    return each.select(
        "app_result_id", "patient_id", "started",
        between(0, 1, "rates").alias("before_readings"), mean(0, 1).alias("before_bpm"),
        between(1, 2, "rates").alias("after_readings"), mean(1, 2).alias("after_bpm"),
        F.when(between(1, 2, "walks") > 0, between(1, 2, "steps")).alias("steps_after"))


def top_patients_by_readings(spark: SparkSession, source_dir: str, k: int = 10) -> DataFrame:
    """The k patients with the most readings (ties by patient id), ranked 1..k."""
    prepare_session(spark)
    counts = (read_source(spark, source_dir, "app_results").where(F.col("patient_id").isNotNull())
              .groupBy("patient_id").agg(F.count(F.lit(1)).alias("readings")))
    top = counts.orderBy(F.col("readings").desc(), F.col("patient_id").asc()).limit(k)
    w = Window.orderBy(F.col("readings").desc(), F.col("patient_id").asc())
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "patient_id", "readings")


def patient_slug_pivot(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient, readings of each known slug (exact match) and of everything else."""
    prepare_session(spark)
    app = read_source(spark, source_dir, "app_results").where(F.col("patient_id").isNotNull())
    slug = F.col("content_slug")
    cols = [F.count_if(slug == F.lit(s)).alias(s)
            for s in ("heart_rate", "steps", "sleep_quality", "activity_start", "stress_level")]
    cols.append(F.count_if(~is_known_slug(slug)).alias("other_readings"))
    return app.groupBy("patient_id").agg(*cols)


def device_adoption_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per creation day: readings, readings with a device, distinct devices, share."""
    prepare_session(spark)
    app = read_source(spark, source_dir, "app_results")
    return (app.groupBy(F.to_date("created_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count("device_id").alias("with_device"),
                 F.count_distinct("device_id").alias("devices"))
            .withColumn("device_share", (F.col("with_device") / F.col("readings")).cast("double")))


def activity_start_delay(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per day: recorded activity starts, mean recording delay, future and epoch start times."""
    prepare_session(spark)
    app = application_tables(spark, source_dir)
    parents = slug_readings(app["app_results"], "activity_start", require_patient=False).select(
        "id", "created_time")
    r = valued_readings(parents, app["datetime_app_results"], ("value",)).where(F.col("value").isNotNull())
    delay_s = (_micros("created_time") - _micros("value")) / F.lit(1e6)
    return (r.groupBy(F.to_date("created_time").alias("day"))
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.avg(delay_s).alias("avg_delay_s"),
                 F.count_if(F.col("value") > F.col("created_time")).alias("future_values"),
                 F.count_if(F.col("value") == F.lit("1970-01-01 00:00:00").cast("timestamp_ntz"))
                 .alias("epoch_values")))


def decode_values(fact: DataFrame) -> DataFrame:
    """Typed columns from the fact's text values, by exact slug (never by trial)."""
    slug = F.col("content_slug")
    v = F.col("value")
    is_int = slug.isin("heart_rate", "steps", "stress_level")
    parts = F.split(v, " - ", 2)
    ts_text = F.regexp_replace(v, r"\+00$", "")
    return fact.select(
        "user_activity_key", "content_slug",
        F.when(is_int, v.try_cast("bigint")).alias("int_value"),
        F.when(slug == "sleep_quality", F.get(parts, F.lit(0)).try_cast("bigint")).alias("from_value"),
        F.when(slug == "sleep_quality", F.get(parts, F.lit(1)).try_cast("bigint")).alias("to_value"),
        F.when(slug == "activity_start", ts_text.try_cast("timestamp_ntz").cast("timestamp"))
        .alias("ts_value"),
    )


def decode_fact_values(spark: SparkSession, source_dir: str) -> DataFrame:
    """The fact's text values decoded back into numbers and times."""
    prepare_session(spark)
    m = full_model(application_tables(spark, source_dir))
    return decode_values(m[schemas.FACT_TABLE])


def heart_rate_gaps(spark: SparkSession, source_dir: str, gap_hours: float = 2.0) -> DataFrame:
    """Stretches longer than ``gap_hours`` with no heart-rate reading, per patient.

    Consecutive distinct times are paired inside (patient, hour) partitions; the
    pairs that cross an hour boundary come from a small per-(patient, hour) table
    of first and last times, ordered per patient.  No task sees a whole patient.
    """
    prepare_session(spark)
    app = read_source(spark, source_dir, "app_results")
    times = (slug_readings(app, "heart_rate").select("patient_id", "created_time").distinct()
             .withColumn("_hour", F.floor(_micros("created_time") / F.lit(_MICROS_PER_HOUR))))
    gap_us = int(gap_hours * _MICROS_PER_HOUR)
    w_in = Window.partitionBy("patient_id", "_hour").orderBy("created_time")
    inner = (times.withColumn("gap_start", F.lag("created_time").over(w_in))
             .select("patient_id", "gap_start", F.col("created_time").alias("gap_end"))
             .where(F.col("gap_start").isNotNull()))
    hours = times.groupBy("patient_id", "_hour").agg(F.min("created_time").alias("_first"),
                                                   F.max("created_time").alias("_last"))
    w_hour = Window.partitionBy("patient_id").orderBy("_hour")
    cross = (hours.withColumn("gap_start", F.lag("_last").over(w_hour))
             .select("patient_id", "gap_start", F.col("_first").alias("gap_end"))
             .where(F.col("gap_start").isNotNull()))
    pairs = inner.unionByName(cross)
    minutes = (_micros("gap_end") - _micros("gap_start")) / F.lit(60e6)
    return (pairs.where((_micros("gap_end") - _micros("gap_start")) > F.lit(gap_us))
            .select("patient_id", "gap_start", "gap_end", minutes.alias("gap_minutes")))


def unknown_slug_report(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings per stored slug text that the content dimension does not know."""
    prepare_session(spark)
    app = read_source(spark, source_dir, "app_results")
    return (app.where(~is_known_slug("content_slug")).groupBy("content_slug")
            .agg(F.count(F.lit(1)).alias("readings"),
                 F.count_distinct("patient_id").alias("patients"),
                 F.min("created_time").alias("first_created"),
                 F.max("created_time").alias("last_created")))


def clock_skew_rows(spark: SparkSession, source_dir: str) -> DataFrame:
    """Readings whose last-change time precedes their creation time."""
    prepare_session(spark)
    app = read_source(spark, source_dir, "app_results")
    return (app.where(F.col("modified_time") < F.col("created_time"))
            .select("id", "created_time", "modified_time",
                    (_micros("created_time") - _micros("modified_time")).alias("skew_us")))

