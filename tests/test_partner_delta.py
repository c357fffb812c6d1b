"""Partner copies kept current by deltas."""

from __future__ import annotations

from activity_warehouse.plans.governance import partner_export_delta

DAYS = [f"2025-02-{d} 00:00:00" for d in (20, 24, 27)]


def _apply(copy: dict, delta) -> dict:
    out = dict(copy)
    for r in delta.collect():
        key = r.partner_id, r.app_result_id
        assert (key in copy) == (r.action != "add")  # nothing is added twice, changed or removed in vain
        if r.action == "remove":
            assert r[3:] == (None,) * 5
            del out[key]
        else:
            out[key] = r[3:]
    return out


def test_successive_deltas_equal_one_over_both(spark, small_dir, scratch):
    def delta(since, until):
        return partner_export_delta(spark, small_dir, since, until, scratch)

    start = _apply({}, delta("1970-01-01 00:00:00", DAYS[0]))
    assert start
    steps = _apply(_apply(start, delta(DAYS[0], DAYS[1])), delta(DAYS[1], DAYS[2]))
    assert steps == _apply(start, delta(DAYS[0], DAYS[2])) != start
    assert steps == _apply({}, delta("1970-01-01 00:00:00", DAYS[2]))
