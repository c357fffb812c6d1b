"""Runs against a search over every lag."""

import numpy as np
import pyarrow as pa
import pytest

from activity_warehouse.llm import periodic_runs as pr
from activity_warehouse.llm.words import words


def every_run(text):
    ws, out = text.split(), set()
    for lag in range(len(ws) // 3, 0, -1):
        i = lag
        while i < len(ws):
            end = i
            while end < len(ws) and ws[end] == ws[end - lag]:
                end += 1
            if end - i + lag >= max(24, 3 * lag):
                # The same stretch under a multiple of its period is dropped for the smaller one.
                out = {r for r in out if r[:2] != (i - lag, end - i + lag)} | {(i - lag, end - i + lag, lag)}
            i = max(end, i + 1)
    return sorted(out)


@pytest.mark.parametrize("letters", ["a", "ab", "abc", "abcdefgh"])
def test_all_runs_are_found(letters):
    rng, texts = np.random.default_rng(len(letters)), []
    for _ in range(150):  # invented texts of few words, repeated with a word changed now and then
        part = rng.choice(list(letters), rng.integers(1, 60)).tolist()
        text = (part * int(rng.integers(1, 9)))[:400] + rng.choice(list(letters), 9).tolist() + part * 4
        for at in rng.integers(0, len(text), rng.integers(0, 3)):
            text[at] = "z"
        texts.append(" ".join(text))
    found = words(pa.array(texts), any_case=False)
    runs = pr.find_runs(found.hashes, found.rows)
    assert [[tuple(r) for r in runs.get(i, [])] for i in range(len(texts))] == list(map(every_run, texts))


def test_collapsed_texts_and_odd_rows(spark):
    line = "one two\tthree four "
    texts = [None, "", "  ", line * 7 + "five", "Start " + line * 2, line * 200_000, "A a " * 11, "A a " * 12]
    docs = spark.createDataFrame([(i, t, 1) for i, t in enumerate(texts)] + [(None, "x " * 30, 1), (3, "y", 1)],
                                 "doc_id long, text string, runs int").repartition(3)
    rows = pr.collapse_runs(docs)
    got = sorted(((-1 if r.doc_id is None else r.doc_id), r.collapsed, [tuple(x) for x in r.runs]) for r in rows.collect())
    assert got == [(-1, "x", [(0, 30, 1)]), (0, "", []), (1, "", []), (2, "", []),
                   (3, "one two three four five", [(0, 28, 4)]), (3, "y", []),
                   (4, "Start one two three four one two three four", []), (5, "one two three four", [(0, 800_000, 4)]),
                   (6, " ".join(["A a"] * 11), []), (7, "A a", [(0, 24, 2)])]
    digests = {r.doc_id: r for r in pr.run_digests(rows).collect()}
    assert digests[7][1:6] == (1, 0, 24, 2, 12_000) and digests[1][1:6] == (0, None, None, None, None)
    assert pr.collapse_runs(docs.limit(0)).count() == 0


def test_strongest_run_by_exact_ratio(spark):
    runs = spark.sql("""SELECT array(named_struct('start', 0L, 'length', 40L, 'period', 10L),
        named_struct('start', 50L, 'length', 90L, 'period', 21L), named_struct('start', 200L, 'length', 30L, 'period', 7L)) r""")
    assert runs.select(pr.strongest("r")).first()[0].start == 50  # 90/21 and 30/7 are equal
