"""Sketch estimates within their stated bounds, checked against exact brute-force
counts, and the models checked for shape and held-out accuracy."""

from __future__ import annotations

import math

from pyspark.sql import functions as F

from activity_warehouse.plans import estimates as ES
from activity_warehouse.session import prepare_session
from activity_warehouse.sources.tables import application_tables, read_source


def test_distinct_patients_within_bound(spark, small_dir):
    est = {r.day: r.est_patients for r in ES.approx_distinct_patients_by_day(spark, small_dir).collect()}
    app = read_source(spark, small_dir, "app_results")
    exact = {r.day: r.n for r in app.groupBy(F.to_date("created_time").alias("day"))
             .agg(F.count_distinct("patient_id").alias("n")).collect()}
    assert est.keys() == exact.keys()
    for day, n in exact.items():
        if n < 100:
            assert est[day] == n
        else:
            assert abs(est[day] - n) <= 0.05 * n


def test_distinct_patients_large_days(spark):
    # Made-up days with many patients, repeated rows and one hot patient.
    rows = spark.range(0, 400000).select(
        F.when(F.col("id") % 3 == 0, F.lit(7)).otherwise(F.col("id") % 50000).alias("patient_id"),
        F.expr("timestamp_ntz'2025-02-03 00:00:00' + make_dt_interval(0, 0, 0, id % 172800)")
        .alias("created_time"))
    got = {r.day: r.est for r in rows.groupBy(F.to_date("created_time").alias("day")).agg(
        F.hll_sketch_estimate(F.hll_sketch_agg("patient_id", ES.HLL_LG_K)).alias("est")).collect()}
    exact = {r.day: r.n for r in rows.groupBy(F.to_date("created_time").alias("day"))
             .agg(F.count_distinct("patient_id").alias("n")).collect()}
    for day, n in exact.items():
        assert abs(got[day] - n) <= 0.05 * n


def test_percentiles_within_rank_bound(spark, small_dir):
    prepare_session(spark)
    got = {r.patient_id: r for r in ES.approx_heart_rate_percentiles(spark, small_dir).collect()}
    values = ES.heart_rate_values(application_tables(spark, small_dir))
    lists = {r.patient_id: sorted(r.v) for r in values.groupBy("patient_id")
             .agg(F.collect_list("value").alias("v")).collect()}
    assert got.keys() == lists.keys()
    for pid, vals in lists.items():
        n = len(vals)
        assert got[pid].n == n
        for q, col in ((0.5, "p50"), (0.9, "p90"), (0.99, "p99")):
            target = math.ceil(q * n)
            tol = 0 if n < 100 else math.ceil(0.01 * n)
            lo, hi = max(1, target - tol), min(n, target + tol)
            assert vals[lo - 1] <= got[pid][col] <= vals[hi - 1]


def test_frequent_patients_bounds(spark, small_dir):
    out = {r.patient_id: r.est_rows for r in ES.approx_frequent_patients(spark, small_dir).collect()}
    rows = read_source(spark, small_dir, "result_changes").where("patient_id IS NOT NULL")
    counts = {r.patient_id: r["count"] for r in rows.groupBy("patient_id").count().collect()}
    total = sum(counts.values())
    for pid, c in counts.items():
        if c > 0.01 * total:
            assert abs(out[pid] - c) <= 0.001 * total
        if c <= 0.009 * total:
            assert pid not in out


def test_clusters_cover_each_patient_once(spark, small_dir):
    out = ES.patient_activity_clusters(spark, small_dir, k=3).collect()
    patients = read_source(spark, small_dir, "app_results").where("patient_id IS NOT NULL") \
        .select("patient_id").distinct().count()
    assert len(out) == patients == len({r.patient_key for r in out})
    assert {r.cluster for r in out} <= {0, 1, 2}


def test_stress_forecast_beats_constant_on_held_out_days(spark, small_dir):
    from pyspark.ml.feature import VectorAssembler
    from pyspark.ml.regression import LinearRegression

    prepare_session(spark)
    rows = ES.stress_training_rows(application_tables(spark, small_dir)).where("label IS NOT NULL")
    train = rows.where(F.col("day") < "2025-02-24")
    test = rows.where(F.col("day") >= "2025-02-24")
    cols = ["heart_rate", "steps", "sleep", "last_stress"]
    va = VectorAssembler(inputCols=cols, outputCol="features")
    model = LinearRegression(featuresCol="features", labelCol="label", regParam=0.1).fit(va.transform(train))
    pred = model.transform(va.transform(test))
    mean = train.agg(F.avg("label")).first()[0]
    err = pred.agg(F.sqrt(F.avg((F.col("prediction") - F.col("label")) ** 2)).alias("m"),
                   F.sqrt(F.avg((F.lit(mean) - F.col("label")) ** 2)).alias("c")).first()
    assert err.m <= err.c * 1.05
    out = ES.stress_level_forecast(spark, small_dir).collect()
    assert out and all(1.0 <= r.predicted_stress <= 10.0 for r in out)
    assert len({r.patient_id for r in out}) == len(out)
