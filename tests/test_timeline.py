"""Timeline operators against brute-force Python on made-up rows: ties, exact
frame boundaries, gaps across midnight and a hot entity."""

from __future__ import annotations

import datetime as dt
import math
import random

from activity_warehouse.operators.timeline import (exact_quantile_by_group, sessionize,
                                                   totals_before, trailing_window_stats)
from activity_warehouse.session import prepare_session

T0 = dt.datetime(2025, 2, 3, 22, 0)


def _events(seed=3):
    rnd = random.Random(seed)
    rows, rid = [], 0
    for entity, n in ((1, 600), (2, 40), (3, 5)):
        t = T0
        for _ in range(n):
            t = t + dt.timedelta(minutes=rnd.choice([0, 0, 5, 17, 29, 30, 31, 90, 60 * 24]))
            rid += 1
            rows.append((rid, entity, t, rnd.randint(40, 180)))
    # Exactly 24 hours after an earlier reading: that reading is inside the frame.
    rows.append((rid + 1, 3, rows[-1][2] + dt.timedelta(hours=24), 99))
    return rows


def test_trailing_window_matches_brute_force(spark):
    prepare_session(spark)
    rows = _events()
    df = spark.createDataFrame(rows, "rid long, entity long, t timestamp_ntz, v int")
    got = {r.rid: (r.window_rows, r.window_mean) for r in
           trailing_window_stats(df, "entity", "t", "v", 24 * 3_600_000_000).collect()}
    for rid, e, t, _ in rows:
        frame = [v for _, e2, t2, v in rows if e2 == e and t - dt.timedelta(hours=24) <= t2 <= t]
        assert got[rid][0] == len(frame)
        assert math.isclose(got[rid][1], sum(frame) / len(frame))


def test_sessions_match_brute_force(spark):
    prepare_session(spark)
    rows = _events()
    df = spark.createDataFrame(rows, "rid long, entity long, t timestamp_ntz, v int")
    got = sorted((r.entity, r.session_start, r.session_end, r.readings)
                 for r in sessionize(df, "entity", "t", 30 * 60, "rid").collect())
    expect = []
    for e in sorted({r[1] for r in rows}):
        ev = sorted((t, rid) for rid, e2, t, _ in rows if e2 == e)
        start, last, ids = ev[0][0], ev[0][0], {ev[0][1]}
        for t, rid in ev[1:]:
            if t - last >= dt.timedelta(minutes=30):
                expect.append((e, start, last, len(ids)))
                start, ids = t, set()
            last = t
            ids.add(rid)
        expect.append((e, start, last, len(ids)))
    assert got == sorted(expect)


def test_exact_quantile_matches_brute_force(spark):
    rnd = random.Random(5)
    rows = [(g, rnd.randint(0, 10_000)) for g in range(4) for _ in range(rnd.choice([1, 7, 150, 3000]))]
    df = spark.createDataFrame(rows, "g long, x long")
    got = {r.g: r.quantile for r in exact_quantile_by_group(df, ["g"], "x", 0.99).collect()}
    for g in {r[0] for r in rows}:
        vals = sorted(x for g2, x in rows if g2 == g)
        assert got[g] == vals[math.ceil(0.99 * len(vals)) - 1]


def test_totals_before_match_brute_force(spark):
    prepare_session(spark)
    rows = _events()
    events = spark.createDataFrame([*rows, (0, 1, None, 50)], "id long, entity long, at timestamp_ntz, value long")
    # Points at event times (ties), between them, before all, after all, and of an entity without events.
    points = [(k, e, t + dt.timedelta(minutes=m)) for k, (_, e, t, _) in enumerate(rows[::7]) for m in (0, 13)]
    points += [(-1, 1, T0 - dt.timedelta(days=9)), (-2, 2, T0 + dt.timedelta(days=999)), (-3, 77, T0)]
    got = totals_before(spark.createDataFrame(points, "key long, entity long, at timestamp_ntz"), events, "entity", "at",
                        ["value"]).collect()
    want = sorted((k, e, t, sum(v for _, e2, t2, v in rows if e2 == e and t2 < t)) for k, e, t in points)
    assert sorted((r.key, r.entity, r.at, r.value) for r in got) == want
