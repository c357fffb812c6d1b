"""Exact duplicates by radix partitioning from the first byte on.

Texts are split into groups by their first bytes, each group by the bytes that follow, and
so on, until a group holds one text or all its texts have ended.  Texts that end in the
same group are equal, byte for byte, so no digest decides anything.  Each step reads many
bytes at once and the next one ``GROWTH`` times as many: a text of any length takes few
steps.

Most texts begin like no other.  A bitmap of the beginnings that occur twice finds them
before anything is moved; it may let some through, which the first step then sorts out.

Every step is a table in the shared folder: what a lost executor held is read again.
"""

from __future__ import annotations

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import warehouse_root
from .cluster import read_table, ship_package
from .filters import bitmap, likely

HEAD_BYTES = 1024
GROWTH = 64
BITMAP_BITS = 28
_TO_END = 2**31 - 1


def one_space(text: str) -> Column:
    """The text (null: empty) with each run of ASCII white space as one space."""
    return F.regexp_replace(F.coalesce(F.col(text), F.lit("")), r"[\x20\x09-\x0D]+", " ")


def group_equal_texts(documents: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """For every row, which document of the same text stays; steps are kept under ``path``, a new folder.

    Texts are compared after ``one_space``; null counts as empty.  Returns the id column,
    keep_id (the smallest id of the group), group_size, kept (true for one row of each group,
    also where rows repeat an id) and text_sha256.  Null ids come last.  Other columns are
    ignored; an empty table gives no rows.
    """
    spark = documents.sparkSession
    ship_package(spark)
    rows = documents.select(F.col(id_col).alias("id"), one_space(text_col).cast("binary").alias("rest"))
    head = F.xxhash64(F.substring("rest", 1, HEAD_BYTES))
    again = rows.groupBy(head.alias("gram")).count().where("count > 1")
    shared = spark.sparkContext.broadcast(bitmap(again, BITMAP_BITS))

    @F.pandas_udf("boolean")
    def begins_like_another(heads: pd.Series) -> pd.Series:
        out = np.zeros(len(heads), bool)
        out[likely(heads.to_numpy().view(np.uint64), shared.value)] = True
        return pd.Series(out)

    rows.select("id", F.sha2("rest", 256).alias("text_sha256"), F.monotonically_increasing_id().alias("row"),
                F.lit(0).cast("long").alias("part"), F.lit(1).cast("long").alias("group_size"),
                F.col("id").alias("keep_id"), F.lit(True).alias("kept"),
                F.when(begins_like_another(head), F.col("rest")).alias("rest")).write.parquet(f"{path}/step-0")

    step, width = 0, HEAD_BYTES
    while not (rest := spark.read.parquet(f"{path}/step-{step}").where("rest IS NOT NULL")).isEmpty():
        step, width = step + 1, width * (GROWTH if step else 2)
        rows = rest.withColumn("digit", F.substring("rest", 1, width))
        groups = _repeated(rows, ["part", "digit"], f"{path}/groups-{step}",
                           F.min(F.struct(F.col("id").isNull(), "id", "row")).alias("least"))
        more = F.col("size").isNotNull() & (F.octet_length("digit") == width)
        rows.join(groups, ["part", "digit"], "left").select(
            "id", "text_sha256", "row", F.coalesce("least.row", "row").alias("part"),
            F.coalesce("size", F.lit(1)).alias("group_size"),
            F.when(F.col("size").isNull(), F.col("id")).otherwise(F.col("least.id")).alias("keep_id"),
            F.coalesce(F.col("row") == F.col("least.row"), F.lit(True)).alias("kept"),
            F.when(more, F.substring("rest", width + 1, _TO_END)).alias("rest")).write.parquet(f"{path}/step-{step}")
    steps = spark.read.parquet(*[f"{path}/step-{k}" for k in range(step + 1)]).where("rest IS NULL")
    return steps.select(F.col("id").alias(id_col), "keep_id", "group_size", "kept", "text_sha256")


def _repeated(rows: DataFrame, keys: list[str], path: str, *more: Column) -> DataFrame:
    """Groups of two rows or more, as a table: a join with it can split a group that holds very many."""
    rows.groupBy(*keys).agg(F.count("*").alias("size"), *more).where("size > 1").write.parquet(path)
    return rows.sparkSession.read.parquet(path)


def grouped_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document with the one of equal text that stays."""
    return group_equal_texts(read_table(spark, source_dir, "documents"), warehouse_root(spark, "equal_texts"))
