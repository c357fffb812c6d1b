"""Document grades by ordinal regression on hashed text.

One set of weights over hashed words and word shapes scores a text; ordered thresholds cut
that score into grades (a cumulative-link model).  It gives the probability of reaching
each grade, and so an expected grade to rank by and tail probabilities to select by.

The model is fitted on about ``TRAINING_ROWS`` rated documents, chosen by a hash of their id.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .cluster import read_table, ship_package
from .words import mix, slices, utf8_bytes, words

TRAINING_ROWS = 20_000
FEATURE_BITS = 16
STEPS, RATE, PENALTY = 200, 0.3, 1e-5
#: Documents likelier than this to be above the lowest grade are kept.
LEAST_PROBABILITY = 0.5
_CLASS = np.zeros((4, 256), bool)
_CLASS[0, 65:91] = True
_CLASS[1, 48:58] = True
_CLASS[2, [*range(33, 44), 45, 47, *range(58, 65), *range(91, 97), *range(123, 127)]] = True
_CLASS[3, [44, 46]] = True


class OrdinalModel(NamedTuple):
    weights: np.ndarray
    thresholds: np.ndarray


def features(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Text, feature and value of all features: words, their shapes (capitals, digits, signs, length)
    and whether they repeat the word before.  The squares of each kind add up to 1 in a text."""
    data, at = utf8_bytes(texts)
    found = words(texts)
    start, end = at[found.rows] + found.starts, at[found.rows] + found.ends
    shape = np.minimum(found.ends - found.starts, 15).astype(np.uint64)
    for k, members in enumerate(_CLASS):
        total = np.concatenate([[0], np.cumsum(members[data])])
        shape |= np.minimum(total[end] - total[start], 3).astype(np.uint64) << np.uint64(4 + 2 * k)
    again = np.zeros(len(shape), np.uint64)
    again[1:] = (found.hashes[1:] == found.hashes[:-1]) & (found.rows[1:] == found.rows[:-1])
    slots = np.concatenate([found.hashes, mix(shape | again << np.uint64(20))]) >> np.uint64(64 - FEATURE_BITS + 1)
    slots[len(shape):] += np.uint64(1 << FEATURE_BITS - 1)
    rows = np.concatenate([found.rows, found.rows])
    keys, uses = np.unique(rows << FEATURE_BITS | slots.astype(np.int64), return_counts=True)
    rows = keys >> FEATURE_BITS
    return rows, keys & (1 << FEATURE_BITS) - 1, np.sqrt(uses / np.bincount(found.rows, minlength=len(texts))[rows])


def _reach(scores: np.ndarray, thresholds: np.ndarray) -> np.ndarray:
    """Probability of each grade above the lowest, or more."""
    return 1 / (1 + np.exp(-np.clip(scores[:, None] - thresholds, -30, 30)))


def fit(rows: np.ndarray, slots: np.ndarray, values: np.ndarray, grades: np.ndarray) -> OrdinalModel:
    """Fit weights and thresholds by gradient steps on the cumulative links of all grades."""
    levels = np.arange(1, max(int(grades.max(initial=0)), 1) + 1)
    above = grades[:, None] >= levels
    share = np.clip(above.mean(axis=0) if len(grades) else np.full(len(levels), 0.5), 0.01, 0.99)
    thresholds = np.maximum.accumulate(-np.log(share / (1 - share)))
    weights, seen = np.zeros(1 << FEATURE_BITS), np.full(1 << FEATURE_BITS, 1e-8)
    for _ in range(STEPS if len(grades) else 0):
        scores = np.bincount(rows, weights[slots] * values, len(grades))
        error = _reach(scores, thresholds) - above
        slope = np.bincount(slots, error.sum(axis=1)[rows] * values, len(weights)) / len(grades) + PENALTY * weights
        seen += slope * slope
        weights -= RATE * slope / np.sqrt(seen)
        thresholds = np.maximum.accumulate(thresholds + error.mean(axis=0))
    return OrdinalModel(weights, thresholds)


def train(rated: DataFrame) -> OrdinalModel:
    """Fit on columns text and grade (0, 1, ...); null grades are left out.

    The rows come to the driver as hashed features, so pass a sample of bounded size.
    """
    ship_package(rated.sparkSession)

    def extract(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows, slots, values = features(batch.column("text"))
            offsets = pa.array(np.searchsorted(rows, np.arange(len(batch) + 1)).astype(np.int32))
            yield pa.record_batch([batch.column("grade"), pa.ListArray.from_arrays(offsets, pa.array(slots.astype(np.int32))),
                                   pa.ListArray.from_arrays(offsets, pa.array(values.astype(np.float32)))],
                                  names=["grade", "slots", "values"])

    table = rated.where("grade is not null").select("text", F.col("grade").cast("int").alias("grade")).mapInArrow(
        extract, "grade int, slots array<int>, values array<float>").toArrow().combine_chunks()
    slots, values = (table[c].combine_chunks() for c in ("slots", "values"))
    rows = np.repeat(np.arange(len(table)), slots.value_lengths().to_numpy())
    return fit(rows, slots.flatten().to_numpy(), values.flatten().to_numpy(), table["grade"].to_numpy())


def grade_documents(documents: DataFrame, model: OrdinalModel, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id, expected_grade, at_least (probability of each grade from 1 up, or more) and kept.

    Null and empty texts have no features, so only the thresholds grade them.  Repeated rows
    and null ids stay; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(tuple(model))

    def grade(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, thresholds = shared.value
        for batch in slices(batches):
            rows, slots, values = features(batch.column("text"))
            reach = _reach(np.bincount(rows, weights[slots] * values, len(batch)), thresholds)
            yield pa.record_batch([batch.column("doc_id"), pa.array(reach.sum(axis=1)), pa.array(list(reach)),
                                   pa.array(reach[:, 0] >= LEAST_PROBABILITY)],
                                  names=["doc_id", "expected_grade", "at_least", "kept"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        grade, "doc_id long, expected_grade double, at_least array<double>, kept boolean")


def rating(quality: Column, toxic: Column) -> Column:
    """Grade of a labelled document: 0 poor, 1 well written but toxic, 2 good."""
    return F.when(quality == 0, 0).when(toxic == 1, 1).when(quality == 1, 2)


def rated_sample(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` labelled documents with their grades, chosen by a hash of their id."""
    grades = labels.groupBy("doc_id").agg(F.min(rating(F.col("quality"), F.col("toxic"))).alias("grade")).where(
        "doc_id is not null and grade is not null")
    share = min(1.0, rows / max(1, grades.count()))
    chosen = grades.where(F.abs(F.xxhash64("doc_id") % 1_000_000) < int(share * 1_000_000))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id")


def graded_documents(spark: SparkSession, source_dir: str) -> DataFrame:
    """Grade every document with a model of the folder's labels."""
    documents = read_table(spark, source_dir, "documents")
    return grade_documents(documents, train(rated_sample(documents, read_table(spark, source_dir, "labels"))))
