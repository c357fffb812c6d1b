"""Keys, value rendering and labels on small hand-made rows, odd ones included."""

from __future__ import annotations

import datetime as dt


from activity_warehouse.functions import expressions as X
from activity_warehouse.plans import models
from activity_warehouse import schemas
from activity_warehouse.session import prepare_session


def test_golden_keys_and_values(spark):
    prepare_session(spark)
    rows = [(1, "heart_rate", 72), (4, "stress_level", 7), (5, "blood_oxygen", 98)]
    df = spark.createDataFrame(rows, "app_result_id long, content_slug string, value long")
    out = {r[0]: (r[1], r[2]) for r in df.select(
        "app_result_id", X.surrogate_key("app_result_id", "content_slug"), X.render_integer("value")).collect()}
    assert out[1] == ("a991cc16738f65306958a2d525e9ceb6", "72")
    assert out[4] == ("8b2361b2745d33dbbdabe930fc900ef8", "7")
    assert out[5] == ("c3e3d6076cc186c3d770280a952a9889", "98")


def test_range_rendering(spark):
    rows = [(2, "sleep_quality", 3, 5), (6, "sleep_quality", 4, 4), (7, "sleep_quality", -5, -2),
            (8, "sleep_quality", None, 3)]
    df = spark.createDataFrame(rows, "app_result_id long, content_slug string, from_value long, to_value long")
    out = {r[0]: (r[1], r[2]) for r in df.select(
        "app_result_id", X.surrogate_key("app_result_id", "content_slug"),
        X.render_range("from_value", "to_value")).collect()}
    assert out[2] == ("5ad5e58af889bbeb1d0eca53beb42e26", "3 - 5")
    assert out[6][1] == "4 - 4"
    assert out[7][1] == "-5 - -2"
    assert out[8][1] is None


def test_timestamp_rendering_trims_fraction(spark):
    prepare_session(spark)
    rows = [(3, "activity_start", dt.datetime(2024, 1, 1, 8, 0, 0, 500000)),
            (9, "activity_start", dt.datetime(2024, 1, 1, 8, 0, 0)),
            (10, "activity_start", dt.datetime(2024, 1, 1, 8, 0, 0, 123450))]
    df = spark.createDataFrame(rows, "app_result_id long, content_slug string, value timestamp_ntz")
    out = {r[0]: (r[1], r[2]) for r in df.select(
        "app_result_id", X.surrogate_key("app_result_id", "content_slug"),
        X.render_timestamp(X.as_instant("value"))).collect()}
    assert out[3] == ("9ca92068b798ebd75cc3dbe7453ec498", "2024-01-01 08:00:00.5+00")
    assert out[9][1] == "2024-01-01 08:00:00+00"
    assert out[10][1] == "2024-01-01 08:00:00.12345+00"


def test_null_slug_and_empty_slug_get_different_keys(spark):
    df = spark.createDataFrame([(1, None), (1, "")], "app_result_id long, content_slug string")
    keys = [r[0] for r in df.select(X.surrogate_key("app_result_id", "content_slug")).collect()]
    assert len(set(keys)) == 2 and all(k is not None for k in keys)


def test_labels_exact_match_only(spark):
    slugs = ["heart_rate", "Heart_Rate", " heart_rate", "", None, "blood_oxygen", "stress_level"]
    df = spark.createDataFrame([(s,) for s in slugs], "content_slug string")
    dim = {r[0]: (r[1], r[2]) for r in models.dimension(df).collect()}
    assert dim["heart_rate"] == ("Heart Rate", "User's heart rate")
    assert dim["stress_level"] == ("Stress Level", "User's reported stress")
    for s in ("Heart_Rate", " heart_rate", "", None, "blood_oxygen"):
        assert dim[s] == ("Unknown", "Unknown content type")
    assert len(dim) == len(slugs)


def test_staging_rows_and_contract(spark):
    prepare_session(spark)
    landed = spark.createDataFrame(
        [(1, "heart_rate", dt.datetime(2024, 1, 1), dt.datetime(2024, 1, 1), 2024)],
        "app_result_id long, content_slug string, created_time timestamp, modified_time timestamp, value long")
    st = models.staging_rows(landed, schemas.INTEGER)
    assert [f.name for f in st.schema.fields] == schemas.STAGING.fieldNames()
    # The steps value 2024 stays the text '2024', never a year.
    assert st.first()["value"] == "2024"
