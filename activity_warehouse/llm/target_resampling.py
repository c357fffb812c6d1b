"""Documents drawn so that their words resemble a target collection.

A text's features are its runs of one to three words, hashed into buckets.  A bucket that
the target uses more than the documents do adds to a document's weight, others take away
from it.  The documents with the highest weight plus random (Gumbel) noise are a sample
without replacement, drawn by importance.

Texts stay bytes throughout: a table of 256 bytes lower-cases A-Z and blanks separators,
``split`` gives the words, and the checksum of a run continues that of the run one word
shorter.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator
from zlib import crc32

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import warehouse_root
from .cluster import read_table, ship_package
from .words import slices

BUCKETS = 10_000
LONGEST = 3
LEAST_WORDS = 20
PERCENT = 5
SEED = 42
#: Lower case for A-Z, itself for other letters, digits and every byte outside ASCII, a space for the rest.
_TABLE = bytes(b if b > 127 or chr(b).isalnum() else 32 for b in bytes(range(256)).lower())
BLOCK_BYTES = 1 << 20


def run_checksums(text: str | None) -> Iterator[tuple[int, list[int]]]:
    """The words in a run and the checksums of such runs, a stretch of text at a time."""
    data, at, before = (text or "").encode().translate(_TABLE), 0, []
    while at < len(data):
        end = data.find(b" ", at + BLOCK_BYTES)
        end = len(data) if end < 0 else end
        words = before + data[at:end].split()
        sums, spaced = list(map(crc32, words)), [b" " + w for w in words]
        yield 1, sums[len(before):]
        for n in range(1, LONGEST):
            sums = list(map(crc32, spaced[n:], sums))
            yield n + 1, sums[max(0, len(before) - n):]
        at, before = end, words[1 - LONGEST:]


def bucket_counts(texts: DataFrame, text_col: str = "text", buckets: int = BUCKETS) -> np.ndarray:
    """How often all texts together use each bucket; what reaches the driver has ``buckets`` rows at most."""
    ship_package(texts.sparkSession)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        counts = Counter()
        for batch in slices(batches):
            for text in batch.column("text").to_pylist():
                for _, sums in run_checksums(text):
                    counts.update([s % buckets for s in sums])
        yield pa.record_batch([pa.array(list(counts), pa.int64()), pa.array(list(counts.values()), pa.int64())],
                              names=["bucket", "uses"])

    used = texts.select(F.col(text_col).alias("text")).mapInArrow(count, "bucket long, uses long")
    out = np.zeros(buckets, np.int64)
    for row in used.groupBy("bucket").agg(F.sum("uses").alias("uses")).collect():
        out[row["bucket"]] = row["uses"]
    return out


def bucket_gains(documents: np.ndarray, target: np.ndarray) -> np.ndarray:
    """Thousandths of the logarithm of how much likelier the target uses each bucket, rounded down."""
    s_all, t_all, n = float(documents.sum()), float(target.sum()), len(documents)
    return np.array([math.floor(1000 * math.log((t + 1.0) * (s_all + n) / ((s + 1.0) * (t_all + n))))
                     for s, t in zip(documents.tolist(), target.tolist())], np.int64)


def weigh(documents: DataFrame, gains: np.ndarray, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """id, n_words, n_features and weight (the sum of gains over the features) of every row."""
    ship_package(documents.sparkSession)
    table = gains.tolist()

    def add_up(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = []
            for text in batch.column("text").to_pylist():
                n_words = n_features = weight = 0
                for n, sums in run_checksums(text):
                    n_words += len(sums) if n == 1 else 0
                    n_features += len(sums)
                    weight += sum([table[s % len(table)] for s in sums])
                found.append((n_words, n_features, weight))
            yield pa.record_batch([batch.column("id"), *[pa.array(c, pa.int64()) for c in zip(*found)]],
                                  names=["id", "n_words", "n_features", "weight"])

    return documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        add_up, "id long, n_words long, n_features long, weight long")


def resample(documents: DataFrame, target: DataFrame, path: str, id_col: str = "doc_id", text_col: str = "text",
             percent: int = PERCENT, least_words: int = LEAST_WORDS, seed: int = SEED) -> DataFrame:
    """Draw ``percent`` of the documents of ``least_words`` words or more, those most like the target first.

    Returns every row's id, n_features, weight, score and rank (null: not drawn).  Equal
    scores go by the smaller id.  Null texts have no features and weight 0; a null id draws its
    noise as an empty one and comes last among equals; rows that repeat an id are drawn one by
    one.  Other columns are ignored.  Empty tables give no rows, an empty target weighs as one
    that uses all buckets alike.  ``path`` is a new folder for the scores.
    """
    spark = documents.sparkSession
    gains = bucket_gains(bucket_counts(documents, text_col), bucket_counts(target, text_col))
    noise = F.conv(F.substring(F.sha2(F.concat(F.lit(f"{seed}:"), F.coalesce(F.col("id").cast("string"), F.lit(""))),
                                      256), 1, 8), 16, 10).cast("double")
    scored = weigh(documents, gains, id_col, text_col).withColumn(
        "score", F.col("weight") + F.floor(-1000 * F.log(-F.log((noise + 0.5) / 4294967296.0))))
    order = [(F.col("n_words") >= least_words).desc(), F.col("score").desc(), F.col("id").asc_nulls_last()]
    scored.write.parquet(f"{path}/scores")  # sorting by ranges reads its input twice
    # The id of a row in sorted order is its partition (upper bits) and its place there.
    (spark.read.parquet(f"{path}/scores").repartitionByRange(*order).sortWithinPartitions(*order)
     .withColumn("place", F.monotonically_increasing_id()).write.parquet(f"{path}/sorted"))
    ranked = spark.read.parquet(f"{path}/sorted").withColumn("part", F.shiftright("place", 33))
    sizes = ranked.groupBy("part").agg(F.count("*").alias("rows"), F.count_if(F.col("n_words") >= least_words).alias("fit"))
    before = sizes.select("part", (F.sum("rows").over(Window.orderBy("part")) - F.col("rows")).alias("before"))
    drawn = (sizes.agg(F.sum("fit")).first()[0] or 0) * percent // 100
    rank = F.col("before") + F.col("place").bitwiseAND((1 << 33) - 1) + 1
    return ranked.join(F.broadcast(before), "part").select(
        F.col("id").alias(id_col), "n_features", "weight", "score", F.when(rank <= drawn, rank).alias("rank"))


def documents_like_benchmark(spark: SparkSession, source_dir: str) -> DataFrame:
    """The documents, and which of them a sample that resembles the benchmark draws."""
    return resample(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"),
                    warehouse_root(spark, "target_resampling"))
