"""Incremental loads across runs: cut points, re-runs, interrupted runs and operator semantics."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import functions as F

from activity_warehouse import schemas
from activity_warehouse.operators.feed import dedupe
from activity_warehouse.operators.incremental import (changed_since, delete_insert, high_water_mark,
                                                      latest_per_key, merge_upsert)
from activity_warehouse.plans import refresh as rf
from activity_warehouse.session import prepare_session
from activity_warehouse.sources.tables import read_source
from activity_warehouse.sources.warehouse import Warehouse

T1 = "2025-02-15 00:00:00"
T2 = "2025-03-08 00:00:00"


def _rows(df, cols):
    return sorted(tuple(r) for r in df.select(*cols).collect())


@pytest.fixture(scope="module")
def stable_feed(spark, small_dir):
    """The feed without readings that were deleted or changed slug, the two cases in
    which incremental loads knowingly keep stale rows."""
    prepare_session(spark)
    feed = dedupe(read_source(spark, small_dir, "result_changes"))
    unstable = (feed.groupBy("app_result_id")
                .agg(F.count_distinct(F.coalesce("content_slug", F.lit("\u0000"))).alias("s"),
                     F.count_if(F.col("op") == "delete").alias("d"))
                .where("s > 1 OR d > 0").select("app_result_id"))
    return feed.join(unstable, "app_result_id", "left_anti").cache()


def test_failing_landing_tests_stop_downstream(spark, small_dir, scratch):
    prepare_session(spark)
    wh = Warehouse(spark, scratch + "/gate")
    spec = schemas.INTEGER
    row = (1, "heart_rate", dt.datetime(2025, 2, 3), dt.datetime(2025, 2, 3), 70, "l", "r")
    dup = spark.createDataFrame([row, row], schemas.landing_schema(spec))
    wh.replace(spec.landing_table, dup)
    app = {n: read_source(spark, small_dir, n) for n in ("app_results",) + schemas.CHILD_TABLES}
    result = rf.refresh(spark, app, wh, gate=True)
    assert result.tables[spec.landing_table].status == "failed_tests"
    assert schemas.STAGING_TABLE not in result.tables
    assert wh.read(schemas.STAGING_TABLE, schemas.STAGING) is None
    assert wh.read(schemas.FACT_TABLE, schemas.FACT) is None


def test_operator_semantics(spark):
    prepare_session(spark)
    schema = "k long, v string, t timestamp_ntz, c long"
    target = spark.createDataFrame([(1, "old", dt.datetime(2024, 1, 1), 1), (2, "keep", dt.datetime(2024, 1, 2), 2)],
                                   schema)
    delta = spark.createDataFrame([(1, "new-a", dt.datetime(2024, 1, 3), 3), (1, "new-b", dt.datetime(2024, 1, 3), 4),
                                   (3, "ins", dt.datetime(2024, 1, 4), 5)], schema)
    # delete-insert keeps duplicates of the batch; the upsert keeps one row per key.
    assert sorted(r.v for r in delete_insert(target, delta, ["k"]).collect()) == ["ins", "keep", "new-a", "new-b"]
    assert sorted(r.v for r in merge_upsert(target, delta, ["k"], ["t", "c"]).collect()) == ["ins", "keep", "new-b"]
    assert [r.v for r in latest_per_key(delta, ["k"], ["t", "c"]).where("k = 1").collect()] == ["new-b"]
    mark = high_water_mark(target, "t")
    assert mark == "2024-01-02 00:00:00.000000"
    assert sorted(r.k for r in changed_since(delta, mark, "t").collect()) == [1, 1, 3]
    assert changed_since(target, mark, "t").count() == 0
    assert high_water_mark(target.where("k < 0"), "t") is None
    assert changed_since(target, mark, "t", lookback_seconds=86400).count() == 1


def test_delete_insert_handles_a_key_that_moves_day(spark, scratch):
    prepare_session(spark)
    schema = "k long, created_time timestamp, v string"
    wh = Warehouse(spark, scratch + "/moves")
    wh.delete_insert("t", spark.createDataFrame(
        [(1, dt.datetime(2025, 2, 3, 10), "a"), (2, dt.datetime(2025, 2, 4, 10), "b")], schema), ["k"],
        None)
    from pyspark.sql import types as T
    st = T.StructType([T.StructField("k", T.LongType()), T.StructField("created_time", T.TimestampType()),
                       T.StructField("v", T.StringType())])
    moved = spark.createDataFrame([(1, dt.datetime(2025, 2, 5, 10), "a2")], schema)
    assert wh.delete_insert("t", moved, ["k"], st, days_may_move=True) == 1
    assert sorted((r.k, r.v) for r in wh.read("t", st).collect()) == [(1, "a2"), (2, "b")]
    # Without the scan, a version on another day would survive: the default
    # relies on creation days never changing, which the source guarantees.
    same_day = spark.createDataFrame([(2, dt.datetime(2025, 2, 4, 11), "b2")], schema)
    wh.delete_insert("t", same_day, ["k"], st)
    assert sorted((r.k, r.v) for r in wh.read("t", st).collect()) == [(1, "a2"), (2, "b2")]
