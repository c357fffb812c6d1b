"""The refresh report: statuses, batch sizes and totals over two runs."""

from __future__ import annotations

from activity_warehouse import schemas
from activity_warehouse.plans import refresh as rf
from activity_warehouse.session import prepare_session
from activity_warehouse.sources.tables import application_tables
from activity_warehouse.sources.warehouse import Warehouse


def test_first_and_second_run_reports(spark, small_dir, scratch):
    prepare_session(spark)
    app = application_tables(spark, small_dir)
    wh = Warehouse(spark, scratch + "/wh")
    first = {r.table_name: r for r in rf.refresh(spark, app, wh, gate=True).report(spark).collect()}
    assert list(first) == list(schemas.LANDING_TABLES) + [schemas.STAGING_TABLE, schemas.DIMENSION_TABLE,
                                                          schemas.FACT_TABLE]
    for name, r in first.items():
        assert r.status == "built" and r.failed_tests == 0, r
        assert r.batch_rows == r.total_rows > 0
    assert first[schemas.FACT_TABLE].total_rows == first[schemas.STAGING_TABLE].total_rows == sum(
        first[t].total_rows for t in schemas.LANDING_TABLES)

    second = {r.table_name: r for r in rf.refresh(spark, app, wh, gate=True).report(spark).collect()}
    for name in list(schemas.LANDING_TABLES) + [schemas.FACT_TABLE]:
        assert second[name].batch_rows == 0 and second[name].total_rows == first[name].total_rows
    assert second[schemas.DIMENSION_TABLE].total_rows == first[schemas.DIMENSION_TABLE].total_rows
