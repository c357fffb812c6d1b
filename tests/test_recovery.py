"""What a later write does to a load that an interruption left unfinished."""

from __future__ import annotations

import datetime as dt
from pathlib import Path

import pytest

from activity_warehouse.session import prepare_session
from activity_warehouse.sources.warehouse import PARTITION_COLUMN, InterruptedWrite, Warehouse, with_partition_column
from test_warehouse_store import SCHEMA, _rows

DAYS = [dt.datetime(2025, 2, 3 + i, 12) for i in range(3)]


def _interrupted(spark, root):
    """A table whose second load stopped before it was published."""
    prepare_session(spark)
    Warehouse(spark, root).delete_insert("t", spark.createDataFrame(
        [(i, DAYS[i], "old") for i in range(3)], SCHEMA), ["k"], SCHEMA)

    def crash(event, table):
        if event == "after_stage":
            raise InterruptedWrite(event)

    with pytest.raises(InterruptedWrite):
        Warehouse(spark, root, crash).delete_insert(
            "t", spark.createDataFrame([(1, DAYS[1], "late")], SCHEMA), ["k"], SCHEMA)
    return Warehouse(spark, root)


def test_recovery_leaves_a_replaced_table_alone(spark, scratch):
    wh = _interrupted(spark, scratch)
    wh.replace("t", spark.createDataFrame([(1, DAYS[1], "new"), (9, DAYS[0], "new")], SCHEMA))
    wh.flush()
    again = Warehouse(spark, scratch)
    assert again.recover() == [] and _rows(again) == [(1, "new"), (9, "new")]


def test_next_load_finishes_the_last_one_first(spark, scratch):
    wh = _interrupted(spark, scratch)
    assert wh.delete_insert("t", spark.createDataFrame([(5, DAYS[1], "b"), (2, DAYS[2], "b")], SCHEMA), ["k"], SCHEMA) == 2
    assert wh.replaced_rows["t"] == 1
    assert _rows(wh) == [(0, "old"), (1, "late"), (2, "b"), (5, "b")]


def test_deleting_all_rows_of_a_day_keeps_the_others(spark, scratch):
    prepare_session(spark)
    wh = Warehouse(spark, scratch)
    wh.delete_insert("t", spark.createDataFrame([(i, DAYS[i], "a") for i in range(3)] + [(7, None, "a")], SCHEMA), ["k"], SCHEMA)
    assert wh.delete_keys("t", spark.createDataFrame([(1,), (7,), (50,)], "k long"), ["k"], SCHEMA) == 2
    assert _rows(wh) == [(0, "a"), (2, "a")]
    assert wh.delete_insert("t", spark.createDataFrame([(1, DAYS[1], "b")], SCHEMA), ["k"], SCHEMA) == 1
    assert _rows(wh) == [(0, "a"), (1, "b"), (2, "a")]


def test_copies_go_once_their_load_is_published(spark, scratch):
    prepare_session(spark)
    wh = Warehouse(spark, scratch)
    for value in ("a", "b", "c"):
        wh.delete_insert("t", spark.createDataFrame([(i, DAYS[i], value) for i in range(3)], SCHEMA), ["k"], SCHEMA)
    wh.replace("t", spark.createDataFrame([(1, DAYS[1], "d")], SCHEMA))
    wh.flush()
    assert not list(Path(scratch, "_pending").rglob("*.parquet"))
    assert _rows(Warehouse(spark, scratch)) == [(1, "d")]


@pytest.mark.parametrize("stop_at", ["after_stage", "during_publish", "after_publish"])
def test_interrupted_first_load_is_published_or_written_again(spark, scratch, stop_at):
    prepare_session(spark)

    def crash(event, table):
        if event == stop_at:
            raise InterruptedWrite(event)

    with pytest.raises(InterruptedWrite):
        Warehouse(spark, scratch, crash).delete_insert(
            "t", spark.createDataFrame([(i, DAYS[i], "a") for i in range(3)], SCHEMA), ["k"], SCHEMA)
    wh = Warehouse(spark, scratch)
    assert not wh.exists("t") and wh.recover() == ["t"]
    assert _rows(wh) == [(0, "a"), (1, "a"), (2, "a")] and Warehouse(spark, scratch).recover() == []


def test_half_written_first_load_counts_for_nothing(spark, scratch):
    prepare_session(spark)
    rows = spark.createDataFrame([(i, DAYS[i], "half") for i in range(3)], SCHEMA)
    with_partition_column(rows).write.partitionBy(PARTITION_COLUMN).parquet(f"{scratch}/t")
    wh = Warehouse(spark, scratch)
    assert wh.read("t", SCHEMA) is None
    wh.delete_insert("t", spark.createDataFrame([(1, DAYS[1], "whole")], SCHEMA), ["k"], SCHEMA)
    assert _rows(wh) == [(1, "whole")]


def test_an_upsert_stages_each_row_once(spark, scratch):
    _interrupted(spark, scratch)
    staged = spark.read.option("recursiveFileLookup", "true").parquet(f"{scratch}/_pending")
    assert [(r.k, r.v) for r in staged.collect()] == [(1, "late")]
