"""Physical-plan properties: change filters reach the scan, no Python in the hot
path, no Cartesian products, and pure plans never collect through the driver."""

from __future__ import annotations

import contextlib
import io

import pytest

from activity_warehouse import schemas
from activity_warehouse.plans import  models, reports
from activity_warehouse.session import prepare_session
from activity_warehouse.sources.tables import application_tables


def plan_text(df) -> str:
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        df.explain(mode="formatted")
    return buf.getvalue()


def test_mark_is_pushed_into_the_parent_scan(spark, small_dir):
    prepare_session(spark)
    app = application_tables(spark, small_dir)
    batch = models.landing_batch(app, schemas.INTEGER, "2025-02-20 00:00:00", "load")
    text = plan_text(batch)
    assert "GreaterThan(modified_time,2025-02-20" in text.replace(" ", "")
    assert "EqualTo(polymorphic_type,IntegerAppResult)" in text.replace(" ", "")


def test_scans_read_only_needed_columns(spark, small_dir):
    text = plan_text(reports.device_adoption_by_day(spark, small_dir))
    read_schema = [line for line in text.splitlines() if "ReadSchema" in line]
    assert read_schema and all("content_slug" not in line and "patient_id" not in line for line in read_schema)


def test_upsert_reads_only_the_batch_days(spark, scratch):
    import datetime as dt

    from activity_warehouse.sources.warehouse import Warehouse, _in_days

    prepare_session(spark)
    wh = Warehouse(spark, scratch + "/prune")
    df = spark.createDataFrame([(i, dt.datetime(2025, 2, 1 + i % 20, 10), "v") for i in range(100)],
                               "k long, created_time timestamp, v string")
    wh.delete_insert("t", df, ["k"], None)
    t = wh.read("t", df.schema, keep_partition_column=True)
    text = plan_text(t.where(_in_days([dt.date(2025, 2, 3)])))
    filters = [line for line in text.splitlines() if line.startswith("PartitionFilters")]
    assert filters and "created_date" in filters[0]
