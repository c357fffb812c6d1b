"""Data-quality checks and schema management on planted defects (made-up rows)."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from activity_warehouse import schemas
from activity_warehouse.operators import evolution as E
from activity_warehouse.operators import quality as Q
from activity_warehouse.session import prepare_session

D = dt.datetime(2025, 2, 3)


def test_not_null(spark):
    df = spark.createDataFrame([(1, "72"), (2, None), (3, "5")], "id long, value string")
    assert Q.check_not_null(df, "value").count() == 1


def test_unique_counts_repeated_non_null_values(spark):
    df = spark.createDataFrame([(1,), (1,), (1,), (None,), (None,), (2,)], "k long")
    rows = Q.check_unique(df, ["k"]).collect()
    assert [(r.k, r["count"]) for r in rows] == [(1, 3)]


def test_relationship_ignores_null_children(spark):
    fact = spark.createDataFrame([("steps",), ("ghost",), (None,)], "content_slug string")
    dim = spark.createDataFrame([("steps",)], "content_slug string")
    assert [r[0] for r in Q.check_relationship(fact, "content_slug", dim, "content_slug").collect()] == ["ghost"]


def _tables(spark, app_rows, int_rows=(), range_rows=(), dt_rows=()):
    return {"app_results": spark.createDataFrame(list(app_rows), schemas.APP_RESULTS),
            "integer_app_results": spark.createDataFrame(list(int_rows), schemas.INTEGER_APP_RESULTS),
            "range_app_results": spark.createDataFrame(list(range_rows), schemas.RANGE_APP_RESULTS),
            "datetime_app_results": spark.createDataFrame(list(dt_rows), schemas.DATETIME_APP_RESULTS)}


def test_schema_drift(spark):
    actual = T.StructType([T.StructField("ID", T.LongType()), T.StructField("value", T.StringType()),
                           T.StructField("extra", T.IntegerType())])
    rows = E.schema_drift("t", actual, schemas.DECLARED_APPLICATION["integer_app_results"])
    assert sorted(rows) == sorted([("t", "extra", "added", "int", None),
                                   ("t", "value", "retyped", "string", "int"),
                                   ("t", "app_result_id", "missing", None, "int")])


def test_contract_rejects_missing_extra_and_retyped(spark):
    prepare_session(spark)
    good = spark.createDataFrame([], schemas.STAGING)
    assert E.enforce_contract(good, schemas.STAGING).columns == schemas.STAGING.fieldNames()
    with pytest.raises(E.ContractViolation):
        E.enforce_contract(good.drop("value"), schemas.STAGING)
    with pytest.raises(E.ContractViolation):
        E.enforce_contract(good.withColumn("x", F.lit(1)), schemas.STAGING)
    with pytest.raises(E.ContractViolation):
        E.enforce_contract(good.withColumn("app_result_id", F.col("app_result_id").cast("string")), schemas.STAGING)


def test_append_new_columns(spark):
    old = spark.createDataFrame([(1, "a", 10)], "k long, v string, gone int")
    new = spark.createDataFrame([(2, "b", "dev")], "k long, v string, device_id string")
    rows = {r.k: r.asDict() for r in E.append_new_columns(old, new).collect()}
    assert rows[1]["device_id"] is None and rows[2]["gone"] is None and rows[2]["device_id"] == "dev"
    with pytest.raises(E.ContractViolation):
        E.append_new_columns(old, spark.createDataFrame([(3, 1)], "k long, v int"))


def test_side_column_for_unconvertible_text(spark):
    # Text values made up for the test, as a source might send them.
    df = spark.createDataFrame([(1, None, "72"), (2, None, "high"), (3, None, ""), (4, 80, None),
                                (5, None, "-3"), (6, None, " 7"), (7, None, None)],
                               "id long, i int, t string")
    out = {r.id: (r.value, r.value__v_text) for r in E.coerce_with_side_column(df, "value", "i", "t").collect()}
    assert out == {1: (72, None), 2: (None, "high"), 3: (None, ""), 4: (80, None), 5: (-3, None),
                   6: (None, " 7"), 7: (None, None)}
