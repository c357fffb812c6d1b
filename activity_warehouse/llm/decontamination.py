"""Benchmark items that have leaked into training documents, exact or edited.

Each item is cut into parts of about equal length, ``PART`` words at most.  Every n-gram of a
part is a seed, so an edited copy is found by whatever it left unchanged.  Passages around a
seed are aligned with the part word by word (Smith-Waterman), so copies with words changed,
dropped or added still score; the score is the share of the part's words that align, less
penalties.

Documents are read once: a bitmap of fixed size picks likely n-grams, and a join then settles
which are real.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from .cluster import read_table, ship_package
from .filters import bitmap, likely
from .words import ngrams, slices, words

#: With a third of its words changed, a copy scores ``LEAST_SCORE``; with fewer, three in a row are left.
NGRAM, PART = 3, 128
#: Shorter items never match.
LEAST_WORDS = 4
#: Words kept on each side of a seed.
REACH = PART + PART // 4
#: Of equal seeds within so many words, the first one's passage does for all.
NEAR = PART // 4
BATCH = 1 << 15
MISMATCH, GAP = 0.5, 0.5
LEAST_SCORE = 0.5


def item_parts(items: DataFrame, id_col: str = "item_id", text_col: str = "text") -> DataFrame:
    """Parts of items: item_id, part, words (32-bit hashes), and grams (hash and place of each n-gram)."""
    def cut(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found, rows = words(batch.column("text")), []
            for i, item in enumerate(batch.column("item_id").to_pylist()):
                start, end = np.searchsorted(found.rows, [i, i + 1])
                if end - start < LEAST_WORDS:
                    continue
                cuts = np.linspace(start, end, -(-(end - start) // PART) + 1).astype(int).tolist()
                for part, (low, high) in enumerate(zip(cuts, cuts[1:])):
                    own = type(found)(*(x[low:high] for x in found))
                    hashes, places = ngrams(own, NGRAM)
                    rows.append({"item_id": item, "part": part, "words": own.hashes.astype(np.uint32).tobytes(),
                                 "grams": [{"gram": g, "place": p} for g, p in zip(
                                     hashes.view(np.int64).tolist(), places.tolist())]})
            yield pa.RecordBatch.from_pylist(rows, pa.schema([
                ("item_id", pa.int64()), ("part", pa.int32()), ("words", pa.binary()),
                ("grams", pa.list_(pa.struct([("gram", pa.int64()), ("place", pa.int32())])))]))

    ship_package(items.sparkSession)
    return items.select(F.col(id_col).cast("long").alias("item_id"), F.col(text_col).alias("text")).mapInArrow(
        cut, "item_id long, part int, words binary, grams array<struct<gram:long,place:int>>")


def align(part: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
    """Best local alignment: its score as a share of the part's length, and where it starts and
    ends in the passage.  A match counts 1; changed, missing and added words count against it."""
    steps = GAP * np.arange(len(passage) + 1)
    score, begin = np.zeros(len(passage) + 1), np.arange(len(passage) + 1)
    best, start, end = 0.0, 0, 0
    for word in part:
        slant = score[:-1] + np.where(passage == word, 1.0, -MISMATCH)
        drop = score[1:] - GAP
        new = np.concatenate([[0.0], np.maximum(np.maximum(slant, drop), 0)])
        origin = np.concatenate([[0], np.where(slant >= drop, begin[:-1], begin[1:])])
        origin = np.where(new > 0, origin, np.arange(len(new)))
        reached = np.maximum.accumulate(new + steps)
        source = np.maximum.accumulate(np.where(new + steps >= reached, np.arange(len(new)), 0))
        score, begin = reached - steps, origin[source]
        top = int(score.argmax())
        if score[top] > best:
            best, start, end = float(score[top]), int(begin[top]), top
    return best / len(part), start, end


def find_leaks(documents: DataFrame, items: DataFrame, least: float = LEAST_SCORE,
               id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """Documents that hold an item: doc_id, item_id, score (of the best part) and first_word, the
    place of that copy.  One row for each such pair.

    Words are compared without the case of A-Z.  Items of fewer than ``LEAST_WORDS`` words, null
    texts and null ids never match; repeated rows count once; other columns are ignored.
    """
    ship_package(documents.sparkSession)
    texts = documents.select(F.col(id_col).cast("long").alias("doc_id"), F.col(text_col).alias("text"))
    parts = item_parts(items.where("item_id is not null"))
    seeds = parts.select("item_id", "part", F.explode("grams").alias("g")).select("item_id", "part", "g.*")
    shared = documents.sparkSession.sparkContext.broadcast(bitmap(seeds))

    def passages(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text"))
            hashes, first = ngrams(found, NGRAM)
            hit = likely(hashes, shared.value)
            at, short = first[hit], found.hashes.astype(np.uint32)
            rows = found.rows[at]
            begin = np.searchsorted(found.rows, rows)
            _, once = np.unique(np.stack([rows, (at - begin) // NEAR, hashes[hit].view(np.int64)]), axis=1, return_index=True)
            for k in range(0, len(once), BATCH):
                use = once[k:k + BATCH]
                here, start = at[use], begin[use]
                low = np.maximum(here - REACH, start)
                high = np.minimum(here + REACH + NEAR, np.searchsorted(found.rows, rows[use], side="right"))
                yield pa.record_batch([
                    batch.column("doc_id").take(pa.array(rows[use])), pa.array(hashes[hit[use]].view(np.int64)),
                    pa.array(here - start), pa.array(low - start),
                    pa.array([short[a:b].tobytes() for a, b in zip(low.tolist(), high.tolist())], pa.binary())],
                    names=["doc_id", "gram", "at", "low", "passage"])

    near = texts.where("doc_id is not null").mapInArrow(
        passages, "doc_id long, gram long, at long, low long, passage binary")
    # Seeds of one copy point to about the same start; one passage of each will do.
    start = F.floor((F.col("at") - F.col("place")) / NEAR)
    pairs = near.join(seeds, "gram").groupBy("doc_id", "item_id", "part", start.alias("start")).agg(
        F.min(F.struct("at", "low", "passage")).alias("p")).select("doc_id", "item_id", "part", "p.low", "p.passage")

    def align_likely(part: np.ndarray, passage: np.ndarray) -> tuple[float, int, int]:
        # No alignment scores more than the share of words that the passage holds at all.
        return align(part, passage) if np.isin(part, passage).mean() >= least else (0.0, 0, 0)

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            scored = [align_likely(np.frombuffer(w, np.uint32), np.frombuffer(p, np.uint32)) for w, p in zip(
                batch.column("words").to_pylist(), batch.column("passage").to_pylist())]
            places = [low + s for low, (_, s, _) in zip(batch.column("low").to_pylist(), scored)]
            yield pa.record_batch([batch.column("doc_id"), batch.column("item_id"),
                                   pa.array([s for s, _, _ in scored], pa.float64()), pa.array(places, pa.int64())],
                                  names=["doc_id", "item_id", "score", "first_word"])

    aligned = pairs.join(parts.select("item_id", "part", "words"), ["item_id", "part"]).select(
        "doc_id", "item_id", "low", "passage", "words").mapInArrow(
        score, "doc_id long, item_id long, score double, first_word long")
    return aligned.where((F.col("score") >= least) & (F.col("score") > 0)).groupBy("doc_id", "item_id").agg(
        F.max(F.struct("score", (-F.col("first_word")).alias("at"))).alias("best")).select(
        "doc_id", "item_id", "best.score", (-F.col("best.at")).alias("first_word"))


def benchmark_leaks(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every document that holds a benchmark item, with the item and how well it aligns."""
    return find_leaks(read_table(spark, source_dir, "documents"), read_table(spark, source_dir, "benchmark"))
