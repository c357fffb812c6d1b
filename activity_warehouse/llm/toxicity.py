"""Toxicity scores from a weighted lexicon.

Texts are folded first, so that look-alike letters and digits can't hide a word.  An
Aho-Corasick automaton then finds lexicon entries (whole words and word beginnings);
hits inside exception phrases don't count.  The weights found, set against the length
of the text, give a probability.

Lexicon, exception phrases and the final curve are learned from labelled documents, of
which about ``TRAINING_ROWS`` are used, chosen by a hash of their id.
"""

from __future__ import annotations

from collections import Counter
from collections.abc import Iterator
from functools import cache
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from .cluster import read_table, ship_package
from .words import slices

TRAINING_ROWS = 20_000
#: Lengths of the word beginnings that may become entries.
BEGINNINGS = range(4, 9)
#: An entry occurs in so many toxic documents at least, and is so many times likelier there.
LEAST_DOCUMENTS, LEAST_RATIO = 3, 20.0
#: A phrase excepts its hit if so many clean documents hold it and no more than a tenth as many toxic ones.
LEAST_CLEAN = 3
THRESHOLD = 0.7

#: Cyrillic and Greek letters that look like Latin ones.
HOMOGLYPHS = dict(zip("авеікмнорсԁтухѕјһαβεικνορτυχ", "abeikmhopcdtyxsjhabeikvoptux"))
#: Digits and signs that stand for letters; l, i and 1 become one letter.
SUBSTITUTES = dict(zip("013457@$|l", "oieastasii"))
_SEPARATORS = dict.fromkeys("\t\n\v\f\r.,;:!?\"'()[]{}<>-_/\\*#%&+=~^`", " ")
_FOLD = str.maketrans({**_SEPARATORS, **HOMOGLYPHS, **SUBSTITUTES})


class Lexicon(NamedTuple):
    """Entries (space before a word, and after it if whole) with weights, exception phrases
    of two words, and the coefficients of the final curve."""

    weights: tuple[tuple[str, float], ...]
    exceptions: frozenset[str] = frozenset()
    curve: tuple[float, ...] = ()


def fold(text: str | None) -> str:
    """Lower case without look-alikes and signs, words between single spaces."""
    return f" {' '.join((text or '').lower().translate(_FOLD).split())} "


@cache
def _automaton(weights: tuple[tuple[str, float], ...]):
    import ahocorasick

    automaton = ahocorasick.Automaton()
    for entry, weight in weights:
        automaton.add_word(entry, (len(entry), weight))
    automaton.make_automaton()
    return automaton


def hits(folded: str, lexicon: Lexicon) -> Iterator[tuple[float, str, str]]:
    """Each word hit, with its weight and the phrases it forms with the words on its sides."""
    if not lexicon.weights:
        return
    found: dict[int, float] = {}
    for end, (length, weight) in _automaton(lexicon.weights).iter(folded):
        start = end - length + 1
        found[start] = max(weight, found.get(start, weight))
    for start, weight in found.items():
        end = folded.index(" ", start + 1)
        before, after = folded.rfind(" ", 0, start), folded.find(" ", end + 1)
        yield (weight, folded[before + 1:end] if start else "", folded[start + 1:after] if after > 0 else "")


def measures(text: str | None, lexicon: Lexicon) -> tuple[float, float, float]:
    """Sum of the weights that count, their share of the length, and the length, as logarithms."""
    folded = fold(text)
    total = sum(w for w, *phrases in hits(folded, lexicon) if lexicon.exceptions.isdisjoint(phrases))
    length = folded.count(" ") - 1
    return np.log1p(total), np.log1p(100 * total / (length + 1)), np.log1p(max(length, 0))


def probability(x: np.ndarray, curve: tuple[float, ...]) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x @ np.array(curve[1:]) + curve[0], -30, 30)))


def _fit_curve(x: np.ndarray, y: np.ndarray) -> tuple[float, ...]:
    """Logistic regression by Newton steps with a small penalty."""
    x = np.column_stack([np.ones(len(x)), x])
    beta = np.zeros(x.shape[1])
    for _ in range(30 if len(x) else 0):
        p = 1 / (1 + np.exp(-np.clip(x @ beta, -30, 30)))
        hessian = (x * (p * (1 - p))[:, None]).T @ x + 0.1 * np.eye(len(beta))
        beta += np.linalg.solve(hessian, x.T @ (y - p) - 0.1 * beta)
    return tuple(beta.tolist())


def _choose(counts: list[tuple[str, float]]) -> tuple[tuple[str, float], ...]:
    """Drop entries that a shorter one with about the same weight already covers."""
    kept: dict[str, float] = {}
    for entry, weight in sorted(counts, key=lambda c: (len(c[0]), c[0])):
        if not any(kept.get(entry[:n], 0) > weight - 1 for n in range(2, len(entry))):
            kept[entry] = weight
    return tuple(kept.items())


def learn_lexicon(labelled: DataFrame) -> Lexicon:
    """Learn from columns text and toxic (0 or 1); rows without a label are left out.
    Without toxic rows the lexicon is empty and every score is near 0."""
    ship_package(labelled.sparkSession)
    labelled = labelled.where("toxic in (0, 1)").select("text", F.col("toxic").cast("int").alias("toxic")).cache()
    total = {r.toxic: r["count"] for r in labelled.groupBy("toxic").count().collect()}
    sizes = total.get(0, 0) + 1, total.get(1, 0) + 1

    def tally(lines: Iterator[tuple[set[str], int]]) -> pa.RecordBatch:
        counts: tuple[Counter, Counter] = (Counter(), Counter())
        for entries, toxic in lines:
            counts[toxic].update(entries)
        names = sorted(counts[0].keys() | counts[1].keys())
        return pa.record_batch([pa.array(names, pa.string()), *(
            pa.array([c[n] for n in names], pa.int64()) for c in counts)], names=["entry", "clean", "toxic"])

    def entries(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield tally(({e for w in set(fold(text).split()) for e in (f" {w} ", *(
                f" {w[:n]}" for n in BEGINNINGS if len(w) >= n))}, toxic) for text, toxic in zip(*map(
                    pa.Array.to_pylist, batch.columns)))

    def counted(function) -> DataFrame:
        return labelled.mapInArrow(function, "entry string, clean long, toxic long").groupBy("entry").agg(
            F.sum("clean").alias("clean"), F.sum("toxic").alias("toxic"))

    ratio = (F.col("toxic") + 0.5) / sizes[1] / ((F.col("clean") + 0.5) / sizes[0])
    found = counted(entries).where((F.col("toxic") >= LEAST_DOCUMENTS) & (ratio >= LEAST_RATIO)).select(
        "entry", F.log(ratio).alias("weight")).collect()
    lexicon = Lexicon(_choose([tuple(r) for r in found]))

    def phrases(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            yield tally(({p for _, *both in hits(fold(text), lexicon) for p in both if p}, toxic)
                        for text, toxic in zip(*map(pa.Array.to_pylist, batch.columns)))

    excepted = counted(phrases).where((F.col("clean") >= LEAST_CLEAN) & (F.col("toxic") * 10 <= F.col("clean")))
    lexicon = lexicon._replace(exceptions=frozenset(r.entry for r in excepted.select("entry").collect()))

    def measured(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            rows = [measures(t, lexicon) for t in batch.column("text").to_pylist()]
            yield pa.record_batch([pa.array(np.array(rows).reshape(-1, 3)[:, k]) for k in range(3)]
                                  + [batch.column("toxic")], names=["a", "b", "c", "toxic"])

    rows = np.array(labelled.mapInArrow(measured, "a double, b double, c double, toxic int").collect()).reshape(-1, 4)
    labelled.unpersist()
    return lexicon._replace(curve=_fit_curve(rows[:, :3], rows[:, 3]))


def score_documents(documents: DataFrame, lexicon: Lexicon, id_col: str = "doc_id",
                    text_col: str = "text") -> DataFrame:
    """doc_id and score of every row.  Null and empty texts score as texts of no words;
    repeated rows and null ids stay; other columns are ignored."""
    ship_package(documents.sparkSession)
    shared = documents.sparkSession.sparkContext.broadcast(tuple(lexicon))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        known = Lexicon(*shared.value)
        for batch in slices(batches):
            rows = np.array([measures(t, known) for t in batch.column("text").to_pylist()])
            yield pa.record_batch([batch.column("doc_id"), pa.array(probability(rows, known.curve))],
                                  names=["doc_id", "score"])

    return documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text")).mapInArrow(
        score, "doc_id long, score double")


def score_column(text: Column, lexicon: Lexicon) -> Column:
    """The score as a column, to filter rows in the pass that reads them.  Null and empty
    texts score as texts of no words."""
    spark = SparkSession.active()
    ship_package(spark)
    shared = spark.sparkContext.broadcast(tuple(lexicon))

    @F.arrow_udf("double")
    def score(texts: pa.Array) -> pa.Array:
        known = Lexicon(*shared.value)
        rows = np.array([measures(t.as_py(), known) for t in texts]).reshape(-1, 3)
        return pa.array(probability(rows, known.curve), pa.float64())

    return score(text)


def held_out(doc_id: Column) -> Column:
    """Whether a document's label is kept for measuring and never learned from."""
    return F.crc32(doc_id.cast("string")) % 3 == 1


def training_rows(documents: DataFrame, labels: DataFrame, rows: int = TRAINING_ROWS) -> DataFrame:
    """About ``rows`` labelled documents that aren't held out, chosen by a hash of their id."""
    usable = labels.where(~held_out(F.col("doc_id")) & F.col("toxic").isNotNull()).groupBy("doc_id").agg(
        F.max("toxic").alias("toxic"))
    share = min(1.0, rows / max(1, usable.count()))
    chosen = usable.where(F.abs(F.xxhash64("doc_id") % 1_000_000) < int(share * 1_000_000))
    return documents.select("doc_id", "text").join(F.broadcast(chosen), "doc_id").select("text", "toxic")


def lexicon_for(spark: SparkSession, source_dir: str) -> Lexicon:
    """The lexicon that the labelled documents of a folder teach."""
    return learn_lexicon(training_rows(read_table(spark, source_dir, "documents"),
                                       read_table(spark, source_dir, "labels")))


def toxicity_scores(spark: SparkSession, source_dir: str) -> DataFrame:
    """Score every document, and mark those at ``THRESHOLD`` or above."""
    scores = score_documents(read_table(spark, source_dir, "documents"), lexicon_for(spark, source_dir))
    return scores.select("doc_id", held_out(F.col("doc_id")).alias("held_out"), "score",
                         (F.col("score") >= THRESHOLD).cast("int").alias("predicted"))
