"""Features of stress readings, against a join of each reading with all that was known before it."""

from __future__ import annotations

import random

import pytest

import reference as R
from activity_warehouse.operators.timeline import greatest_open
from activity_warehouse.plans.features import FEATURES_AS_KNOWN_SQL, features_as_known, stress_features_as_known
from activity_warehouse.session import prepare_session
from activity_warehouse.sources.tables import read_source


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_features_equal_reference_sql(spark, request, folder):
    folder = request.getfixturevalue(folder)
    prepare_session(spark)
    found = features_as_known(read_source(spark, folder, "result_changes"))
    n_spark, n_ref, only_spark, only_ref = R.compare(found, folder, FEATURES_AS_KNOWN_SQL)
    assert not only_spark and not only_ref, (only_spark[:3], only_ref[:3])
    assert n_spark == n_ref > 0


def test_feature_table_holds_no_raw_ids(spark, small_dir, scratch):
    rows = stress_features_as_known(spark, small_dir, "made up for this test", scratch)
    assert rows.columns == ["row_key", "patient_key", "created_hour", "avg_heart_rate", "total_steps", "last_stress",
                            "stress_level"]
    assert rows.where("length(row_key) <> 64 OR length(patient_key) <> 64").count() == 0
    assert rows.select("row_key").distinct().count() == rows.count() > 0


def test_greatest_open_equals_brute_force(spark):
    prepare_session(spark)
    rng = random.Random(5)
    spans = [(rng.randrange(2), a, a + rng.randrange(1, 60), v) for v in range(80) for a in [rng.randrange(-50, 200)]]
    points = [(i, i % 2, i // 2 - 60) for i in range(700)]
    found = greatest_open(
        spark.createDataFrame(points, "id long, who long, t long").selectExpr("id", "who", "timestamp_micros(t) AS at"),
        spark.createDataFrame(spans, "who long, opens long, closes long, v long"), "who", "at", "opens", "closes", "v", 60)
    assert {r.id: r.v for r in found.collect()} == {
        i: max((v for w, a, b, v in spans if w == who and a < t <= b), default=None) for i, who, t in points}
