"""The Parquet table store: partial rewrites touch only affected days, replays are
harmless, and a crash between staging and publishing is repaired by recovery."""

from __future__ import annotations

import datetime as dt
import os

import pytest
from pyspark.sql import types as T

from activity_warehouse import schemas
from activity_warehouse.plans import models, refresh
from activity_warehouse.session import prepare_session
from activity_warehouse.sources.tables import read_source
from activity_warehouse.sources.warehouse import InterruptedWrite, Warehouse

SCHEMA = T.StructType([T.StructField("k", T.LongType()), T.StructField("created_time", T.TimestampType()),
                       T.StructField("v", T.StringType())])


def _files(root: str, table: str) -> dict:
    out = {}
    base = os.path.join(root, table)
    for day in sorted(os.listdir(base)):
        if day.startswith("created_date="):
            d = os.path.join(base, day)
            out[day] = sorted((f, os.path.getmtime(os.path.join(d, f))) for f in os.listdir(d)
                              if f.endswith(".parquet"))
    return out


def _rows(wh):
    return sorted((r.k, r.v) for r in wh.read("t", SCHEMA).collect())


def test_upsert_rewrites_only_touched_days(spark, scratch):
    prepare_session(spark)
    wh = Warehouse(spark, scratch)
    days = [dt.datetime(2025, 2, 3 + i, 12) for i in range(5)]
    first = spark.createDataFrame([(i, days[i % 5], "a") for i in range(50)], SCHEMA)
    assert wh.delete_insert("t", first, ["k"], SCHEMA) == 50
    before = _files(scratch, "t")
    batch = spark.createDataFrame([(2, days[2], "b"), (7, days[2], "b"), (100, days[2], "new")], SCHEMA)
    assert wh.delete_insert("t", batch, ["k"], SCHEMA) == 3
    after = _files(scratch, "t")
    changed = {d for d in before if before[d] != after.get(d)}
    assert changed == {"created_date=2025-02-05"}
    rows = dict(_rows(wh))
    assert len(rows) == 51 and rows[2] == "b" and rows[7] == "b" and rows[100] == "new" and rows[12] == "a"


def test_crash_between_stage_and_publish_is_repaired(spark, scratch):
    prepare_session(spark)
    day = dt.datetime(2025, 2, 3, 12)
    first = Warehouse(spark, scratch)
    first.delete_insert("t", spark.createDataFrame([(1, day, "a"), (2, day, "a")], SCHEMA), ["k"], SCHEMA)
    first.flush()

    def crash(event, table):
        if event == "after_stage":
            raise InterruptedWrite(event)

    with pytest.raises(InterruptedWrite):
        Warehouse(spark, scratch, crash).delete_insert(
            "t", spark.createDataFrame([(2, day, "b")], SCHEMA), ["k"], SCHEMA)
    again = Warehouse(spark, scratch)
    assert again.recover() == ["t"]
    assert _rows(again) == [(1, "a"), (2, "b")]
    # Replaying the same publish once more changes nothing.
    for entry in [e for e in again._entries if e["state"] == "staged"][-1:]:
        again._publish(entry["table_name"], entry["load_id"], entry["staged_path"], True, entry["full_replace"])
    again.flush()
    assert _rows(again) == [(1, "a"), (2, "b")]
    assert Warehouse(spark, scratch).recover() == []


def test_first_load_shuffles_no_derived_columns(spark, scratch, monkeypatch):
    prepare_session(spark)
    wh, written = Warehouse(spark, scratch), []
    write = wh._write
    monkeypatch.setattr(wh, "_write", lambda name, df, **how: (written.append(df), write(name, df, **how)))
    app = {n: read_source(spark, os.path.join(os.environ["TEST_DATA_DIR"], "sf0.001"), n)
           for n in ("app_results", *schemas.CHILD_TABLES)}
    assert refresh.land(wh, app, schemas.INTEGER, "load") > 0
    plan = written[0]._jdf.queryExecution().optimizedPlan().toString()
    assert "md5(" in plan.split("RebalancePartitions")[0] and "md5(" not in plan.split("RebalancePartitions")[1]
    rows = wh.read(schemas.INTEGER.landing_table, schemas.landing_schema(schemas.INTEGER))
    want = models.landing_batch(app, schemas.INTEGER, None, "load").select(*rows.columns)
    assert rows.exceptAll(want).isEmpty() and want.exceptAll(rows).isEmpty()
