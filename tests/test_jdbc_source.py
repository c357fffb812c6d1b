"""The relational source: a partitioned JDBC read with the change filter pushed
into the remote query.  Uses an in-memory Derby database inside the test's own
JVM (no server, no port)."""

from __future__ import annotations

import contextlib
import datetime as dt
import io
import uuid

from pyspark.sql import functions as F

from activity_warehouse.sources.tables import jdbc_scan


def test_partitioned_read_with_pushdown(spark):
    url = f"jdbc:derby:memory:src{uuid.uuid4().hex[:8]};create=true"
    props = {"driver": "org.apache.derby.iapi.jdbc.AutoloadedDriver"}
    rows = [(i, "IntegerAppResult", dt.datetime(2025, 2, 3) + dt.timedelta(hours=i)) for i in range(1, 201)]
    (spark.createDataFrame(rows, "id long, polymorphic_type string, modified_time timestamp")
     .write.jdbc(url, "app_results", properties=props))
    df = jdbc_scan(spark, url, "app_results", split_on="id", lower=1, upper=200, partitions=4,
                   properties=props)
    assert df.rdd.getNumPartitions() == 4
    changed = df.where(F.col("modified_time") > F.lit("2025-02-10 00:00:00").cast("timestamp"))
    assert changed.count() == 32
    buf = io.StringIO()
    with contextlib.redirect_stdout(buf):
        changed.explain(mode="formatted")
    assert "GreaterThan(modified_time" in buf.getvalue()
