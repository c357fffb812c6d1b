"""Landing extracts: batch counts for a mark, and exact slug matching for candidates."""

from __future__ import annotations

import datetime as dt

import pandas as pd

from activity_warehouse import schemas
from activity_warehouse.operators.subtypes import children_of_slug
from activity_warehouse.plans import warehouse_jobs as WJ
from activity_warehouse.session import prepare_session

MARK = "2025-02-20 00:00:00"
FILES = {"IntegerAppResult": "integer_app_results", "RangeAppResult": "range_app_results",
         "DateTimeAppResult": "datetime_app_results"}
NAMES = {"IntegerAppResult": "stg_integer_app_results", "RangeAppResult": "stg_range_app_results",
         "DateTimeAppResult": "stg_date_time_app_results"}


def test_batch_counts_for_a_mark(spark, small_dir):
    got = {r.table_name: r.batch_rows for r in WJ.landing_row_counts(spark, small_dir, MARK).collect()}
    app = pd.read_parquet(f"{small_dir}/app_results.parquet")
    for ptype, child in FILES.items():
        kids = pd.read_parquet(f"{small_dir}/{child}.parquet")
        parents = app[(app.polymorphic_type == ptype) & (app.modified_time > pd.Timestamp(MARK))]
        assert got[NAMES[ptype]] == kids[kids.app_result_id.isin(parents.id)].app_result_id.nunique()


def test_candidates_match_slug_exactly(spark):
    prepare_session(spark)
    d = dt.datetime(2025, 2, 3)
    # Made-up readings with slug variants.
    parents = spark.createDataFrame(
        [(1, "IntegerAppResult", d, d, "stress_level", 1, None), (2, "IntegerAppResult", d, d, "Stress_Level", 1, None),
         (3, "IntegerAppResult", d, d, " stress_level", 1, None), (4, "RangeAppResult", d, d, "stress_level", 1, None),
         (5, "IntegerAppResult", d, d, None, 1, None)], schemas.APP_RESULTS)
    kids = spark.createDataFrame([(10, 1, 5), (11, 1, 6), (12, 2, 7), (13, 3, 8), (14, 4, 9), (15, 5, 1),
                                  (16, 99, 2)], schemas.INTEGER_APP_RESULTS)
    got = sorted((r.id, r.app_result_id) for r in children_of_slug(parents, kids, "stress_level").collect())
    assert got == [(10, 1), (11, 1), (14, 4)]
