"""Session settings that jobs rely on."""

from __future__ import annotations

from activity_warehouse.session import prepare_session


def test_tasks_take_small_shares_unless_told_otherwise(spark):
    session = spark.newSession()
    session.conf.set("spark.sql.files.maxPartitionBytes", "32m")
    prepare_session(session)
    assert session.conf.get("spark.sql.files.maxPartitionBytes") == "32m"
    assert session.conf.get("spark.sql.adaptive.advisoryPartitionSizeInBytes") == "8m"
    assert session.conf.get("spark.sql.adaptive.coalescePartitions.initialPartitionNum") == "1000"
