"""Runs of words that repeat with a fixed period, and texts with each run cut to its first period.

An alignment of a text with itself has one diagonal for each lag.  Going through the words,
an earlier occurrence of the current word adds one to the match length of its lag's
diagonal; a diagonal that ends long enough gives a run.

Taking all earlier occurrences would square the work on the very texts that matter.  So an
occurrence counts only together with the words before it: a lag of up to 8 needs 8 equal
words, one of up to 16 needs 16, and so on.  Then the nearest occurrence is enough.  In a
run of smallest period q, a stretch of q words or more recurs after exactly q words, never
sooner, and a run of three periods holds such a stretch.  A word has one lag at most for each
of these lengths, and a word in text that does not repeat has none.
"""

from __future__ import annotations

from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .cluster import ship_package
from .words import mix, slices, words

LEAST_PERIODS = 3
LEAST_WORDS = 24
_CONTEXT = 8
_ODD = 0x9E3779B97F4A7C15
RUNS = "array<struct<start: long, length: long, period: long>>"


class Run(NamedTuple):
    start: int
    length: int
    period: int


def recurrences(hashes: np.ndarray, rows: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """For each context length: the words whose context recurs at a lag of that scale, and the lags.

    ``hashes`` are the words of several texts, ``rows`` (ascending) the text of each.
    """
    place = np.arange(len(rows)) - np.searchsorted(rows, rows)
    window, power, at = hashes + mix(rows.astype(np.uint64) + np.uint64(1)), _ODD, np.arange(len(rows))
    length, least = 1, 0
    while len(at):
        # Double the context: the hash of the words before, then that of the last ones.
        at = at[place[at] >= 2 * length - 1]
        longer = np.zeros_like(window)
        longer[at] = window[at - length] * np.uint64(power) + window[at]
        window, power, length = longer, power * power % 2**64, 2 * length
        if length < _CONTEXT:
            continue
        order = at[np.argsort(window[at], kind="stable")]
        same = window[order[1:]] == window[order[:-1]]
        lag = np.zeros(len(rows), np.int64)
        lag[order[1:][same]] = (order[1:] - order[:-1])[same]
        found = np.flatnonzero((lag > least) & (lag <= length))
        yield length, found, lag[found]
        # A longer context can only recur where this one does.
        recurs = np.zeros(len(rows), bool)
        recurs[order[1:][same]] = recurs[order[:-1][same]] = True
        at, least = np.flatnonzero(recurs), length


def find_runs(hashes: np.ndarray, rows: np.ndarray) -> dict[int, list[Run]]:
    """The runs of each text that has any, by start, then period."""
    first = np.searchsorted(rows, rows)
    out: dict[int, list[Run]] = {}
    for context, at, lags in recurrences(hashes, rows):
        diagonals: dict[tuple[int, int], int] = {}  # (last word so far, lag): first word
        for i, lag in zip(at.tolist(), lags.tolist()):
            diagonals[i, lag] = diagonals.pop((i - 1, lag), i)
        for (last, lag), begun in diagonals.items():
            start = begun - context + 1 - lag
            if last + 1 - start >= max(LEAST_WORDS, LEAST_PERIODS * lag):
                out.setdefault(int(rows[last]), []).append(Run(start - int(first[last]), last + 1 - start, lag))
    return {row: sorted(runs) for row, runs in out.items()}


def without_repeats(text: str | None, runs: list[Run]) -> str:
    """The words of a text joined by one space, without those after the first period of a run."""
    kept = (text or "").encode().split()
    if runs:
        drop = np.zeros(len(kept) + 1, np.int64)
        for run in runs:
            drop[run.start + run.period] += 1
            drop[run.start + run.length] -= 1
        kept = [kept[i] for i in np.flatnonzero(np.cumsum(drop[:-1]) == 0).tolist()]
    return b" ".join(kept).decode()


def collapse_runs(documents: DataFrame, id_col: str = "doc_id", text_col: str = "text") -> DataFrame:
    """The id column, runs (first word, number of words and period of each) and collapsed text of every row.

    A run is a stretch of ``LEAST_WORDS`` words and ``LEAST_PERIODS`` of its smallest period
    or more that can't be extended.  Words are what ASCII white space separates; case counts.
    Null and empty texts have no runs and an empty collapsed text.  Ids may be null or repeat;
    other columns are ignored; an empty table gives no rows.
    """
    ship_package(documents.sparkSession)

    def collapse(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in slices(batches):
            found = words(batch.column("text"), any_case=False)
            runs = find_runs(found.hashes, found.rows)
            texts = [without_repeats(t, runs.get(row, [])) for row, t in enumerate(batch.column("text").to_pylist())]
            listed = pa.array([[r._asdict() for r in runs.get(row, [])] for row in range(len(batch))],
                              pa.list_(pa.struct([(f, pa.int64()) for f in Run._fields])))
            yield pa.record_batch([batch.column("id"), listed, pa.array(texts, pa.string())],
                                  names=["id", "runs", "collapsed"])

    found = documents.select(F.col(id_col).cast("long").alias("id"), F.col(text_col).alias("text")).mapInArrow(
        collapse, f"id long, runs {RUNS}, collapsed string")
    return found.withColumnRenamed("id", id_col)


def strongest(runs: str) -> Column:
    """The run with most periods, by exact comparison; among equals the first."""
    return F.expr(f"""aggregate({runs}, get({runs}, 0),
        (best, r) -> if(r.length * best.period > best.length * r.period, r, best))""")


def run_digests(collapsed: DataFrame, id_col: str = "doc_id") -> DataFrame:
    """One row per text of ``collapse_runs``: its number of runs, its strongest run, and checksums
    of the list of runs and of the collapsed text."""
    lines = F.expr("transform(runs, r -> concat(r.start, ',', r.length, ',', r.period, '\\n'))")
    best = F.col("best")
    return collapsed.withColumn("best", strongest("runs")).select(
        id_col, F.size("runs").cast("long").alias("n_runs"), best["start"].alias("start"),
        best["length"].alias("length"), best["period"].alias("period"),
        F.expr("best.length * 1000 div best.period").alias("exponent_milli"),
        F.sha2(F.array_join(lines, "").cast("binary"), 256).alias("runs_sha256"),
        F.sha2(F.col("collapsed").cast("binary"), 256).alias("collapsed_sha256"))
