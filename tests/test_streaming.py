"""Streamed results do not depend on how the feed is cut into micro-batches or on
arrival order, and a restart from the checkpoint changes nothing."""

from __future__ import annotations

import datetime as dt
import glob
import os
import shutil

import pytest
from pyspark.sql import functions as F

import reference as R
from activity_warehouse import schemas
from activity_warehouse.session import prepare_session
from activity_warehouse.sources.tables import read_source
from activity_warehouse.sources.warehouse import Warehouse
from activity_warehouse.streaming import feed_streams as FS


@pytest.fixture(scope="module")
def split_feed(spark, small_dir, tmp_path_factory):
    """The feed as four files of mixed times (newest first inside each), so that
    micro-batches deliver old changes and replays after newer ones."""
    work = tmp_path_factory.mktemp("feed")
    folder = str(work / "files")
    os.makedirs(folder)
    feed = read_source(spark, small_dir, "result_changes")
    bucket = F.abs(F.hash("change_id")) % 4
    for i in range(4):
        out = str(work / f"part{i}")
        feed.where(bucket == i).orderBy(F.col("modified_time").desc()).coalesce(1).write.parquet(out)
        (src,) = glob.glob(f"{out}/part-*.parquet")
        shutil.copy(src, f"{folder}/changes-{i:02d}.parquet")
    return folder


STREAM_JOBS = ["stream_activity_upsert", "stream_activity_upsert_with_deletes", "stream_dedupe_changes", "stream_latest_reading_state",
               "stream_patient_sessions", "stream_heart_rate_windows", "stream_quarantine_bad_changes",
               "stream_hourly_reading_counts", "stream_change_lateness"]


@pytest.mark.parametrize("name", STREAM_JOBS)
def test_stream_equals_batch_reference(spark, small_dir, split_feed, tmp_path, name):
    job = getattr(FS, name)
    root = str(tmp_path / "wh")
    df = job(spark, split_feed, root=root, file_pattern="changes-*.parquet", max_files_per_trigger=1)
    _, _, only_spark, only_ref = R.compare(df, small_dir, R.reference_sql(name))
    assert not only_spark and not only_ref, (only_spark[:3], only_ref[:3])

    # Restarting from the checkpoint finds nothing new and leaves the result as it was.
    again = job(spark, split_feed, root=root, file_pattern="changes-*.parquet", max_files_per_trigger=1)
    assert R.normalise(R.spark_rows(again)) == R.normalise(R.spark_rows(df))


def test_replayed_micro_batch_changes_nothing(spark, small_dir, tmp_path):
    prepare_session(spark)
    wh = Warehouse(spark, str(tmp_path / "wh"))
    batch = FS.activity_changes(read_source(spark, small_dir, "result_changes"))
    keys, order = ["user_activity_key"], ["modified_time", "_change_id"]
    FS.upsert_latest(wh, "fact", batch, keys, order, FS.STREAM_FACT)
    first = R.normalise(R.spark_rows(wh.read("fact", FS.STREAM_FACT)))
    FS.upsert_latest(wh, "fact", batch, keys, order, FS.STREAM_FACT)
    assert R.normalise(R.spark_rows(wh.read("fact", FS.STREAM_FACT))) == first


def test_changes_around_a_delete_in_any_order(spark, tmp_path):
    """Made-up changes of four readings, one micro-batch for each, in several orders of arrival."""
    prepare_session(spark)
    t = [dt.datetime(2025, 2, 3, 8, m) for m in range(9)]
    value, none = (70, None, None, None, None), None
    rows = [(1, 1, "insert", "steps", t[1], value), (2, 1, "delete", "steps", t[2], none),  # stays deleted
            (3, 2, "insert", "steps", t[1], value), (4, 2, "delete", "steps", t[2], none),
            (5, 2, "update", "heart_rate", t[3], value),  # changed again after its delete: the later slug only
            (6, 3, "delete", "steps", t[4], none), (7, 3, "update", "steps", t[4], value),  # a tie: the greater id is later
            (8, 4, "update", "steps", t[5], value), (9, 4, "update", "heart_rate", t[6], value)]  # lives on under both
    feed = spark.createDataFrame([(c, r, op, "IntegerAppResult", slug, 1, t[0], m, m, p) for c, r, op, slug, m, p in rows],
                                 schemas.RESULT_CHANGES).cache()
    for i, order in enumerate(([1, 2, 3, 4, 5, 6, 7, 8, 9], [9, 7, 5, 2, 4, 6, 8, 3, 1])):
        wh = Warehouse(spark, f"{tmp_path}/{i}")
        for change in order[:5] + order[3:6]:  # some again
            FS.upsert_live(wh, feed.where(F.col("change_id") == change))
        FS.upsert_live(wh, feed.where(F.col("change_id").isin(order[5:])))
        live = wh.read(schemas.FACT_TABLE, FS.STREAM_FACT)
        assert sorted((r.app_result_id, r.content_slug) for r in live.collect()) == [
            (2, "heart_rate"), (3, "steps"), (4, "heart_rate"), (4, "steps")]
