"""From raw documents to piece ids: the training-data operators in a row.

Each stage takes what the one before it kept, written as Parquet and read again.  Empty and
null texts pass all stages but that for near duplicates, which leaves them alone too; rows
that repeat an id share its fate; empty tables stay empty; further columns are kept.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from activity_warehouse.llm import decontamination, jaccard_join, piece_codec, secret_scan, toxicity
from activity_warehouse.llm.cluster import read_table
from activity_warehouse.session import warehouse_root


def drop_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents below the toxicity threshold; the labels of the source folder teach the lexicon."""
    return docs.where(toxicity.score_column(F.col("text"), toxicity.lexicon_for(spark, sf_dir)) < toxicity.THRESHOLD)


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The document with the smallest id of each group of near duplicates."""
    return _without(docs, jaccard_join.group_documents(docs).where("component_id <> doc_id"))


def drop_leaks(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that hold no benchmark item."""
    return _without(docs, decontamination.find_leaks(docs, read_table(spark, sf_dir, "benchmark")))


def mask_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, their secrets masked and their lengths brought up to date."""
    found = secret_scan.scan(docs.select("text", F.struct("*").alias("row")), secret_scan.clearing_limits(docs))
    # One evaluation gives both the masked text and its length.
    both = F.transform(F.array(secret_scan.mask(F.col("text"), F.col("secrets"))),
                       lambda t: F.struct(t.alias("text"), F.length(t).cast("long").alias("n_chars")))[0]
    found = found.withColumn("masked", F.when(F.size("secrets") > 0, both))
    changed = {c: F.coalesce(F.col("masked")[c], F.col("row")[c]) for c in ("text", "n_chars")}
    return found.select(*[changed.get(c, F.col("row")[c]).alias(c) for c in docs.columns])


def encode_pieces(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """doc_id, n_tokens and ids of every document."""
    encoded = piece_codec.encode_documents(docs, piece_codec.default_model())
    return encoded.select("doc_id", "n_tokens", F.transform(F.split("ids", " "), lambda i: i.cast("int")).alias("ids"))


def _without(docs: DataFrame, rejected: DataFrame) -> DataFrame:
    """Rows whose doc_id isn't among the rejected ones; rows without an id stay."""
    return docs.join(rejected.select("doc_id").distinct(), "doc_id", "left_anti").select(docs.columns)


STAGES = [("toxicity", drop_toxic), ("near duplicates", keep_one_of_each_group), ("benchmark leaks", drop_leaks),
          ("secrets", mask_secrets), ("piece ids", encode_pieces)]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents of a folder."""
    docs, path = read_table(spark, sf_dir, "documents"), warehouse_root(spark, "corpus")
    for k, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{path}/{k}")
        docs = spark.read.parquet(f"{path}/{k}")
    return docs
