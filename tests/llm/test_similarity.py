"""Near duplicates, shared passages and benchmark leaks against brute force on small made-up rows."""

import random

import numpy as np
import pytest

from activity_warehouse.llm import decontamination, jaccard_join

SCHEMA = "doc_id long, text string, size string, node long"


def _text(rng, n):
    return " ".join(f"w{rng.randrange(5000)}" for _ in range(n))


def _edited(rng, text, share):
    return " ".join(_text(rng, 1) if rng.random() < share else w for w in text.split(" "))


@pytest.fixture(scope="module")
def rows():
    rng = random.Random(5)
    base, passage = _text(rng, 200), _text(rng, 70)
    texts = [None, "", " \n", "one two", "ONE two", "one two three", base, base.upper(), base]
    texts += [_edited(rng, base, 0.02) for _ in range(25)]
    texts += [f"{_text(rng, 90)} {passage} {_text(rng, 60)}" for _ in range(6)]
    texts += [_text(rng, 120) for _ in range(10)] + [_text(rng, 9000)]
    return [(i, t, "extra", -i) for i, t in enumerate(texts)], passage


def _sets(rows):
    out = {}
    for i, text, *_ in rows:
        w = (text or "").lower().split()
        out[i] = {tuple(w[k:k + 5]) for k in range(len(w) - 4)} or ({tuple(w)} if w else set())
    return out


def test_groups_match_brute_force(spark, rows):
    sets = _sets(rows[0])
    group = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    group[a] = group[b] = min(group[a], group[b])
    df = spark.createDataFrame(rows[0] + [(None, "no id", None, None)], SCHEMA).repartition(4)
    got = {tuple(r) for r in jaccard_join.group_documents(df).collect()}
    assert got == {(i, len(sets[i]), group[i]) for i in sets}


def test_leaks_exact_and_edited(spark):
    rng = random.Random(7)
    item, long_item = _text(rng, 40), _text(rng, 300)
    # Made up: one item copied, edited in places, cut short, and unrelated text.
    texts = [f"{_text(rng, 50)} {item} {_text(rng, 50)}", f"{_text(rng, 20)} {_edited(rng, item, 0.1)}",
             " ".join(item.split()[:6]) + " " + _text(rng, 80), _text(rng, 100), None, "", long_item, item.upper()]
    docs = spark.createDataFrame([(i, t, "x", i) for i, t in enumerate(texts)] + [(None, item, "x", 0)], SCHEMA)
    items = spark.createDataFrame([(1, item), (2, long_item), (3, "too short"), (4, None), (None, item)],
                                  "item_id long, text string")
    found = {(r.doc_id, r.item_id): r for r in decontamination.find_leaks(docs, items).collect()}
    assert set(found) == {(0, 1), (1, 1), (7, 1), (6, 2)}
    assert found[0, 1].score == 1.0 and found[0, 1].first_word == 50


def test_leaks_with_a_word_changed_in_every_stretch(spark):
    rng = random.Random(8)
    item = _text(rng, 59)
    # Made up: every fourth word of the copy is changed, beside an exact copy elsewhere.
    copy = " ".join("other" if k % 4 == 3 else w for k, w in enumerate(item.split()))
    docs = spark.createDataFrame([(i, f"{_text(rng, 50)} {t} {_text(rng, 50)}") for i, t in enumerate([copy, item])],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(docs, items).collect()} == {0, 1}


def test_last_words_of_a_long_item_are_no_leak(spark):
    rng = random.Random(9)
    item = _text(rng, 132)
    docs = spark.createDataFrame([(0, f"{_text(rng, 50)} {' '.join(item.split()[-4:])} {_text(rng, 50)}"), (1, item)],
                                 "doc_id long, text string")
    items = spark.createDataFrame([(1, item)], "item_id long, text string")
    assert {r.doc_id for r in decontamination.find_leaks(docs, items).collect()} == {1}


def test_leaks_in_a_long_text_of_one_word(spark):
    docs = spark.createDataFrame([(0, "a " * 2_000_000), (1, "b " * 50)], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a a a a a a")], "item_id long, text string")
    assert [tuple(r) for r in decontamination.find_leaks(docs, items).collect()] == [(0, 1, 1.0, 0)]
