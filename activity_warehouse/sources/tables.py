"""Reading the application tables, the change feed and the access tables.

Every source is read with its declared schema (no inference), so a drifted
source fails loudly or is widened predictably instead of silently changing types.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .. import schemas


def table_path(source_dir: str, name: str) -> str:
    return f"{source_dir.rstrip('/')}/{name}.parquet"


def read_source(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """One application or feed table by name, with its declared schema."""
    return spark.read.schema(schemas.SOURCE_SCHEMAS[name]).parquet(table_path(source_dir, name))


def read_raw(spark: SparkSession, source_dir: str, name: str) -> DataFrame:
    """A table with the schema its files carry (for drift detection)."""
    return spark.read.parquet(table_path(source_dir, name))


def application_tables(spark: SparkSession, source_dir: str) -> dict[str, DataFrame]:
    return {name: read_source(spark, source_dir, name)
            for name in ("app_results",) + schemas.CHILD_TABLES}


def distinct_changes(changes: DataFrame) -> DataFrame:
    """The change feed with replays removed: one row per ``change_id``.

    Replays are exact copies, so any copy may survive; ``dropDuplicates`` on the
    key aggregates map-side before the shuffle, which keeps a hot patient from
    concentrating work.
    """
    return changes.dropDuplicates(["change_id"])


def jdbc_scan(spark: SparkSession, url: str, table_or_query: str, split_on: str | None = None,
              lower: int | None = None, upper: int | None = None, partitions: int = 64,
              fetch_size: int = 10000, properties: dict | None = None) -> DataFrame:
    """Read a table or a parenthesised query from a relational database.

    With ``split_on`` and bounds, the read is split into ``partitions`` range
    queries on that column so that executors pull in parallel; filters applied
    to the result are pushed into the remote query by Spark.
    """
    reader = spark.read.format("jdbc").option("url", url).option("dbtable", table_or_query)
    reader = reader.option("fetchsize", str(fetch_size))
    for k, v in (properties or {}).items():
        reader = reader.option(k, v)
    if split_on is not None and lower is not None and upper is not None:
        reader = (reader.option("partitionColumn", split_on).option("lowerBound", str(lower))
                  .option("upperBound", str(upper)).option("numPartitions", str(partitions)))
    return reader.load()


def feed_payload_columns(df: DataFrame) -> DataFrame:
    """Flatten the feed payload into its five value columns."""
    return df.select("*", *[F.col("payload").getField(f).alias(f)
                            for f in ("int_value", "ts_value", "from_value", "to_value", "text_value")])
