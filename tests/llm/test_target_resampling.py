"""Resampling against a plain computation over all texts."""

import hashlib
import math
import re
import zlib
from collections import Counter

import pytest

from activity_warehouse.llm import target_resampling as tr

# Invented texts: some like the target, some not, some too short, odd letters and separators.
LIKE = "the patient's heart rate rose to 90 beats a minute after the walk and fell again within the hour "
OTHER = "shares of the bank lost four per cent in early trading while bonds and gold went up once more today "
TEXTS = [None, "", "...", "Ein Überfall_auf\x7fdie Bank", LIKE.upper()] + [
    (LIKE if i % 4 == 0 else OTHER) * 2 + f"number {i}" for i in range(80)]


def features(text):
    words = re.findall(rb"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub(rb"[A-Z]", lambda m: m[0].lower(), (text or "").encode()))
    return len(words), [zlib.crc32(b" ".join(words[i:i + n])) % tr.BUCKETS for n in (1, 2, 3) for i in range(len(words) - n + 1)]


def test_draw_matches_plain_computation(spark, scratch):
    docs = spark.createDataFrame([(i, t, 0, "x") for i, t in enumerate(TEXTS)],
                                 "doc_id long, text string, rank int, score string").repartition(4)
    target = spark.createDataFrame([(LIKE,), (None,)], "text string")
    found = [features(t) for t in TEXTS]
    s, t = Counter(b for _, f in found for b in f), Counter(features(LIKE)[1])
    odds = (s.total() + tr.BUCKETS) / (t.total() + tr.BUCKETS)
    rows = []
    for i, (n, f) in enumerate(found):
        weight = sum(math.floor(1000 * math.log((t[b] + 1) / (s[b] + 1) * odds)) for b in f)
        h = int(hashlib.sha256(f"42:{i}".encode()).hexdigest()[:8], 16)
        rows.append([i, len(f), weight, weight + math.floor(-1000 * math.log(-math.log((h + 0.5) / 2**32))), n])
    fit = sorted((r for r in rows if r[4] >= 20), key=lambda r: (-r[3], r[0]))
    ranks = {r[0]: k + 1 for k, r in enumerate(fit[:25 * len(fit) // 100])}
    got = sorted(tuple(r) for r in tr.resample(docs, target, scratch + "/scores", percent=25).collect())
    assert got == [(*r[:4], ranks.get(r[0])) for r in rows]
    assert all(i % 4 == 1 or i == 4 for i in ranks)  # what is drawn resembles the target


def test_long_texts_go_in_stretches(monkeypatch):
    whole = [s for _, sums in tr.run_checksums(LIKE * 9) for s in sums]
    monkeypatch.setattr(tr, "BLOCK_BYTES", 10)
    assert sorted(s for _, sums in tr.run_checksums(LIKE * 9) for s in sums) == sorted(whole)


@pytest.mark.parametrize("rows", [[], [(None, LIKE * 2), (None, LIKE * 2), (1, LIKE * 2), (1, LIKE * 2)]])
def test_empty_tables_and_repeated_rows(spark, scratch, rows):
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    none = spark.createDataFrame([], "text string")
    got = tr.resample(docs, none, scratch + "/scores", percent=50).collect()
    assert len(got) == len(rows) and sum(r["rank"] is not None for r in got) == len(rows) // 2
