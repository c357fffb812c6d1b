"""Sketch-based estimates and per-patient models of heart rate, activity and stress.

Sketches (HyperLogLog, quantile summaries) merge map-side, so a daily or
per-patient estimate costs one pass and a small shuffle of sketches, however
hot a patient is.  The models use Spark MLlib, which trains on the partitioned
feature tables without collecting them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..functions.expressions import naive_literal
from ..operators.readings import slug_readings, valued_readings
from ..session import prepare_session
from ..sources.tables import application_tables, read_source
from .governance import pseudonymise, session_secret

# HyperLogLog size: 2^14 buckets keep the relative error near 0.8% (well inside
# 5% at three sigma), and small days stay in the sketch's exact list/set modes.
HLL_LG_K = 14
PERCENTILE_ACCURACY = 10000
TRAINING_CUT = "2025-02-24 00:00:00"


def heart_rate_values(app: dict[str, DataFrame]) -> DataFrame:
    """Heart-rate readings with a patient, valued by their highest-id integer child."""
    parents = slug_readings(app["app_results"], "heart_rate").select("id", "patient_id", "created_time")
    return valued_readings(parents, app["integer_app_results"], ("value",)).where(F.col("value").isNotNull())


def approx_distinct_patients_by_day(spark: SparkSession, source_dir: str) -> DataFrame:
    """Estimated distinct active patients per creation day (HyperLogLog sketch)."""
    prepare_session(spark)
    app = read_source(spark, source_dir, "app_results")
    return (app.groupBy(F.to_date("created_time").alias("day"))
            .agg(F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", HLL_LG_K)).alias("est_patients")))


def approx_heart_rate_percentiles(spark: SparkSession, source_dir: str) -> DataFrame:
    """Per patient: exact count and approximate median, 90th and 99th percentile heart rate."""
    prepare_session(spark)
    v = heart_rate_values(application_tables(spark, source_dir))
    q = F.percentile_approx("value", [0.5, 0.9, 0.99], PERCENTILE_ACCURACY)
    return (v.groupBy("patient_id").agg(F.count(F.lit(1)).alias("n"), q.alias("_q"))
            .select("patient_id", "n", F.col("_q")[0].cast("int").alias("p50"),
                    F.col("_q")[1].cast("int").alias("p90"), F.col("_q")[2].cast("int").alias("p99")))


def approx_frequent_patients(spark: SparkSession, source_dir: str, share: float = 0.01) -> DataFrame:
    """Patients with more than ``share`` of the feed's rows (replays counted).

    Counts are exact: a hash aggregate combines each patient's rows map-side,
    so the hot patient costs one partial count per task.
    """
    prepare_session(spark)
    rows = read_source(spark, source_dir, "result_changes").where(F.col("patient_id").isNotNull())
    counts = rows.groupBy("patient_id").agg(F.count(F.lit(1)).alias("est_rows"))
    total = counts.agg(F.sum("est_rows")).first()[0] or 0
    return counts.where(F.col("est_rows") > F.lit(share * total))


def anomaly_scores(values: DataFrame, cut: str = TRAINING_CUT, min_training: int = 30,
                   threshold: float = 3.0) -> DataFrame:
    """Score readings after ``cut`` against each patient's earlier mean and deviation."""
    t = naive_literal(cut)
    model = (values.where(F.col("created_time") < t).groupBy("patient_id")
             .agg(F.count(F.lit(1)).alias("_n"), F.avg("value").alias("_mean"),
                  F.stddev_pop("value").alias("_sd"))
             .where((F.col("_n") >= min_training) & (F.col("_sd") > 0)))
    scored = values.where(F.col("created_time") >= t).join(model, "patient_id")
    z = (F.col("value") - F.col("_mean")) / F.col("_sd")
    return scored.select("app_result_id", "patient_id", F.col("value").cast("int").alias("value"),
                         z.alias("z_score"), (F.abs(z) > F.lit(threshold)).alias("is_anomaly"))


def heart_rate_anomaly_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Later heart-rate readings scored against each patient's early baseline."""
    prepare_session(spark)
    return anomaly_scores(heart_rate_values(application_tables(spark, source_dir)))


def daily_profiles(app: dict[str, DataFrame]) -> DataFrame:
    """Per (patient, day): mean heart rate, total steps, mean sleep bounds, peak stress."""
    parents = app["app_results"].where(F.col("patient_id").isNotNull()).select(
        "id", "patient_id", "content_slug", "created_time")
    ints = valued_readings(parents.where(F.col("content_slug").isin("heart_rate", "steps", "stress_level")),
                           app["integer_app_results"], ("value",))
    sleep = valued_readings(parents.where(F.col("content_slug") == "sleep_quality"),
                            app["range_app_results"], ("from_value", "to_value"))
    slug = F.col("content_slug")
    day_ints = ints.groupBy("patient_id", F.to_date("created_time").alias("day")).agg(
        F.avg(F.when(slug == "heart_rate", F.col("value"))).alias("heart_rate"),
        F.sum(F.when(slug == "steps", F.col("value"))).cast("double").alias("steps"),
        F.max(F.when(slug == "stress_level", F.col("value"))).cast("double").alias("stress"))
    day_sleep = sleep.groupBy("patient_id", F.to_date("created_time").alias("day")).agg(
        F.avg((F.col("from_value") + F.col("to_value")) / 2).alias("sleep"))
    return day_ints.join(day_sleep, ["patient_id", "day"], "full")


def fill_with_means(rows: DataFrame, columns: list[str]) -> DataFrame:
    """Give missing measures the mean of those that are there (0 where there are none at all)."""
    means = rows.agg(*[F.avg(c).alias(c) for c in columns]).first().asDict()
    return rows.fillna({c: m or 0.0 for c, m in means.items()})


FEATURES = ("heart_rate", "steps", "sleep", "stress")


def patient_activity_clusters(spark: SparkSession, source_dir: str, k: int = 4, seed: int = 7
                              ) -> DataFrame:
    """K-means clusters of patients' average daily profiles, keyed pseudonymously.

    Features are standardised so that steps do not dominate.  A measure that a patient
    never recorded counts as average and stays NULL in the result.  Patients have the keys
    of the de-identified activity copy, which differ on every run unless the session sets a secret.
    """
    from pyspark.ml.clustering import KMeans
    from pyspark.ml.feature import StandardScaler, VectorAssembler

    prepare_session(spark)
    prof = daily_profiles(application_tables(spark, source_dir))
    per_patient = prof.groupBy("patient_id").agg(
        *[F.avg(f).alias(f) for f in FEATURES], F.count(F.lit(1)).alias("days"))
    used = [f"_{f}" for f in FEATURES]
    vec = VectorAssembler(inputCols=used, outputCol="_raw").transform(fill_with_means(
        per_patient.withColumns({u: F.col(f) for u, f in zip(used, FEATURES)}), used))
    scaled = StandardScaler(inputCol="_raw", outputCol="features", withMean=True).fit(vec).transform(vec)
    model = KMeans(k=k, seed=seed, featuresCol="features", predictionCol="cluster").fit(scaled)
    out = pseudonymise(model.transform(scaled), {"patient_key": "patient_id"}, session_secret(spark))
    return out.select("patient_key", F.col("cluster").cast("int").alias("cluster"), "days", *FEATURES)


def stress_training_rows(app: dict[str, DataFrame]) -> DataFrame:
    """Per (patient, day): that day's profile, last stress so far, and the next reported stress."""
    prof = daily_profiles(app)
    w = Window.partitionBy("patient_id").orderBy("day")
    prev, later = w.rowsBetween(Window.unboundedPreceding, 0), w.rowsBetween(1, Window.unboundedFollowing)
    rows = prof.withColumns({
        "last_stress": F.last("stress", ignorenulls=True).over(prev),
        "label": F.first("stress", ignorenulls=True).over(later)})
    # The per-patient window runs over a table of one row per active day.
    measures = ["heart_rate", "steps", "sleep", "last_stress"]
    return fill_with_means(rows.select("patient_id", "day", *measures, "label"), measures)


def stress_level_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    """Each patient's predicted next stress level from their latest day.

    A linear model learns the next reported stress from the day's heart rate,
    steps, sleep and the last stress reported so far.
    """
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    prepare_session(spark)
    rows = stress_training_rows(application_tables(spark, source_dir))
    cols = ["heart_rate", "steps", "sleep", "last_stress"]
    vec = VectorAssembler(inputCols=cols, outputCol="features").transform(rows)
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1).fit(
        vec.where(F.col("label").isNotNull()))
    latest = Window.partitionBy("patient_id").orderBy(F.col("day").desc())
    last_day = vec.withColumn("_r", F.row_number().over(latest)).where("_r = 1")
    pred = model.transform(last_day)
    return pred.select("patient_id", F.col("day").alias("as_of_day"), "last_stress",
                       F.least(F.greatest(F.col("prediction"), F.lit(1.0)), F.lit(10.0))
                       .alias("predicted_stress"))
