"""What jobs report beside the tables they write."""

from __future__ import annotations
from activity_warehouse.plans import warehouse_jobs


def test_landing_reports_its_batches(spark, small_dir, scratch):
    landed = warehouse_jobs.land_range_results(spark, small_dir, scratch).count()
    warehouse_jobs.land_range_results(spark, small_dir, scratch)
    rows = spark.read.parquet(f"{scratch}/load_report").collect()
    assert sorted((r.table_name, r.batch_rows) for r in rows) == [("stg_range_app_results", n) for n in (0, landed)]


def test_staging_is_tested(spark, odd_dir, scratch):
    staging = warehouse_jobs.build_user_activity_staging(spark, odd_dir, scratch)
    rows = {(r.test_name, r.column_name): r.failures for r in spark.read.parquet(f"{scratch}/test_report").collect()}
    assert len(rows) == 8 and rows["unique", "user_activity_key"] == 0
    assert rows["not_null", "content_slug"] == staging.where("content_slug IS NULL").count() > 0
