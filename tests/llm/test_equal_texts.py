"""Exact duplicates against a dictionary of whole texts."""

import hashlib
import re

from activity_warehouse.llm.equal_texts import GROWTH, HEAD_BYTES, group_equal_texts

FIRST = 2 * HEAD_BYTES  # bytes that the first step reads
LONG = "shared beginning " * 800

# Invented texts: equal up to white space, empty, cut at the borders of a step, and long ones that differ at the end.
TEXTS = [None, "", " ", "a b", "a \t\n b", "a  b", "A b", "é\x0b😀", "é 😀", "x" * FIRST, "x" * FIRST, "x" * (FIRST + 1),
         "y" * FIRST * GROWTH, "y" * FIRST * GROWTH, "y" * (FIRST * GROWTH + 1), "y" * (FIRST * GROWTH + FIRST),
         LONG + "end", LONG + "end", LONG + "END", LONG, "alone", "a b"]


def test_groups_match_whole_texts(spark, scratch):
    texts = list(enumerate(TEXTS)) + [(100 + i, LONG + str(i % 3)) for i in range(60)]
    rows = [(i, t, "extra", i, "extra") for i, t in reversed(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, rest string, size long, part string").repartition(5)
    groups = {}
    for i, t in texts:
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", t or ""), []).append(i)
    want = {(i, min(ids), len(ids), i == min(ids), hashlib.sha256(t.encode()).hexdigest())
            for t, ids in groups.items() for i in ids}
    got = [tuple(r) for r in group_equal_texts(docs, scratch + "/steps").collect()]
    assert len(got) == len(rows) and set(got) == want


def test_repeated_and_missing_ids_keep_one_row(spark, scratch):
    docs = spark.createDataFrame([(2, "same"), (2, "same"), (None, "same"), (None, "other"), (None, "other"), (2, "else")],
                                 "doc_id long, text string")
    got = group_equal_texts(docs, scratch + "/steps").collect()
    assert sorted((r.keep_id or 0, r.group_size, r.kept) for r in got) == [
        (0, 2, False), (0, 2, True), (2, 1, True), (2, 3, False), (2, 3, False), (2, 3, True)]
    assert all(r.doc_id == 2 for r in got if r.kept and r.keep_id)


def test_empty_table(spark, scratch):
    assert group_equal_texts(spark.createDataFrame([], "doc_id long, text string"), scratch + "/steps").count() == 0
