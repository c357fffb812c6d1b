"""Rows at the edge of what jobs accept: odd values, and the two layouts of the change feed."""

from __future__ import annotations

from pyspark.sql import functions as F

from activity_warehouse.functions.expressions import digits_only
from activity_warehouse.plans.reports import decode_values
from activity_warehouse.sources.tables import read_source
from activity_warehouse.streaming.feed_streams import stream_dedupe_changes


def test_digits_only_rejects_a_trailing_line_break(spark):
    df = spark.createDataFrame([("72",), ("-3",), ("72\n",), ("",), (None,)], "v string")
    assert [r[0] for r in df.select(digits_only("v")).collect()] == [True, True, False, False, False]


def test_decoding_a_range_without_a_separator(spark):
    fact = spark.createDataFrame([("k", "sleep_quality", "72"), ("l", "sleep_quality", "1 - 5")],
                                 "user_activity_key string, content_slug string, value string")
    rows = decode_values(fact).orderBy("user_activity_key").select("from_value", "to_value").collect()
    assert [tuple(r) for r in rows] == [(72, None), (1, 5)]


def test_feed_stream_reads_a_folder_like_a_file(spark, small_dir, scratch):
    feed = read_source(spark, small_dir, "result_changes")
    feed.repartition(3).write.parquet(scratch + "/result_changes.parquet")
    want = stream_dedupe_changes(spark, small_dir).select("change_id").distinct()
    got = stream_dedupe_changes(spark, scratch).select("change_id").distinct()
    assert got.count() == want.count() == feed.select(F.count_distinct("change_id")).first()[0]
