"""Features for stress models, as they were known when each reading was taken."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators.feed import dedupe, latest_versions, visible_versions
from ..operators.timeline import greatest_open, totals_before
from ..session import prepare_session, warehouse_root
from ..sources.tables import read_source
from .governance import pseudonymise, session_secret

DAY_MICROS = 86_400_000_000


def _micros(c: str) -> F.Column:
    return F.unix_micros(F.col(c).cast("timestamp"))


def features_as_known(changes: DataFrame) -> DataFrame:
    """One row per first report of a stress level: change_id, patient_id, created_time, the patient's
    mean heart rate, steps and last stress level of the 24 hours before, and the label.

    A version counts from its creation or arrival, whichever is later, until 24 hours after its
    creation or the arrival of a newer version.  So each adds its value at one time and takes
    it back at another, and the features are running totals of these at the reading's time.
    Changes that repeat count once; readings without a patient are left out.
    """
    asked = dedupe(changes.where("op = 'insert' AND content_slug = 'stress_level' AND patient_id IS NOT NULL")).select(
        "change_id", "patient_id", "created_time", "app_result_id")
    known = visible_versions(changes.select("app_result_id", "change_id", "op", "content_slug", "patient_id", "created_time",
                                            "modified_time", "arrived_time", "payload.int_value"), "arrived_time").where(
        "op <> 'delete' AND patient_id IS NOT NULL AND int_value IS NOT NULL").where(
        F.col("content_slug").isin("heart_rate", "steps", "stress_level"))
    spans = known.withColumns({
        "opens": F.greatest(_micros("created_time"), _micros("seen_from")),
        "closes": F.least(_micros("created_time") + DAY_MICROS, _micros("seen_to"))}).where("opens < closes")

    rate, value = F.col("content_slug") == "heart_rate", F.col("int_value").cast("long")
    measured = spans.where("content_slug <> 'stress_level'").select(
        "patient_id", F.explode(F.array(F.struct(F.col("opens").alias("at"), F.lit(1).alias("sign")),
                                        F.struct(F.col("closes").alias("at"), F.lit(-1).alias("sign")))).alias("e"),
        rate.cast("long").alias("rates"), F.when(rate, value).otherwise(0).alias("rate_sum"),
        (~rate).cast("long").alias("walks"), F.when(rate, 0).otherwise(value).alias("steps"))
    names = ["rates", "rate_sum", "walks", "steps"]
    events = measured.select("patient_id", F.timestamp_micros("e.at").cast("timestamp_ntz").alias("created_time"),
                             *((F.col("e.sign") * F.col(n)).alias(n) for n in names))
    totals = totals_before(asked, events, "patient_id", "created_time", names)

    stress = spans.where("content_slug = 'stress_level'").withColumn("last", F.struct(
        "created_time", "app_result_id", "int_value"))
    last = greatest_open(asked.select("change_id", "patient_id", "created_time"), stress, "patient_id", "created_time",
                         "opens", "closes", "last", DAY_MICROS).select("change_id", F.col("last.int_value").alias("last_stress"))
    label = latest_versions(changes).where("op <> 'delete'").select(
        "app_result_id", F.col("payload.int_value").alias("stress_level"))
    return totals.join(last, "change_id").join(label, "app_result_id", "left").select(
        "change_id", "patient_id", "created_time", F.when(F.col("rates") > 0, F.col("rate_sum") / F.col("rates")).alias(
            "avg_heart_rate"), F.when(F.col("walks") > 0, F.col("steps")).alias("total_steps"),
        F.col("last_stress").cast("int"), F.col("stress_level").cast("int"))


def stress_features_as_known(spark: SparkSession, source_dir: str, secret: str | None = None,
                             root: str | None = None) -> DataFrame:
    """Write and return the feature table with keyed hashes for ids and times cut to the hour."""
    prepare_session(spark)
    found = pseudonymise(features_as_known(read_source(spark, source_dir, "result_changes")),
                         {"row_key": "change_id", "patient_key": "patient_id"}, secret or session_secret(spark))
    path = f"{root or warehouse_root(spark, 'features')}/stress_features"
    found.select("row_key", "patient_key", F.date_trunc("hour", "created_time").cast("timestamp").alias("created_hour"),
                 "avg_heart_rate", "total_steps", "last_stress", "stress_level").write.parquet(path)
    return spark.read.parquet(path)


#: The features by joining each report with all that had arrived before it (DuckDB).
FEATURES_AS_KNOWN_SQL = """
WITH f AS (SELECT DISTINCT ON (change_id) * FROM result_changes ORDER BY change_id),
asked AS (SELECT * FROM f WHERE op = 'insert' AND content_slug = 'stress_level' AND patient_id IS NOT NULL),
known AS (
  SELECT a.change_id AS asked_id, v.* FROM asked a JOIN f v ON v.arrived_time < a.created_time
  QUALIFY row_number() OVER (PARTITION BY a.change_id, v.app_result_id ORDER BY v.modified_time DESC, v.change_id DESC) = 1
),
used AS (
  SELECT a.change_id AS asked_id, k.content_slug, k.payload.int_value AS v, k.created_time, k.app_result_id
    FROM asked a JOIN known k ON k.asked_id = a.change_id AND k.patient_id = a.patient_id AND k.op <> 'delete'
     AND k.created_time >= a.created_time - INTERVAL 24 HOUR AND k.created_time < a.created_time
   WHERE k.payload.int_value IS NOT NULL
),
label AS (
  SELECT app_result_id, CASE WHEN op <> 'delete' THEN payload.int_value END AS stress_level FROM f
  QUALIFY row_number() OVER (PARTITION BY app_result_id ORDER BY modified_time DESC, change_id DESC) = 1
)
SELECT a.change_id, a.patient_id, a.created_time,
       avg(u.v) FILTER (u.content_slug = 'heart_rate') AS avg_heart_rate,
       CAST(sum(u.v) FILTER (u.content_slug = 'steps') AS BIGINT) AS total_steps,
       arg_max(u.v, (u.created_time, u.app_result_id)) FILTER (u.content_slug = 'stress_level') AS last_stress,
       any_value(l.stress_level) AS stress_level
  FROM asked a LEFT JOIN used u ON u.asked_id = a.change_id LEFT JOIN label l ON l.app_result_id = a.app_result_id
 GROUP BY a.change_id, a.patient_id, a.created_time
"""
