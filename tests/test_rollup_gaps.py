"""Gap runs in the minute rollup against a brute-force walk over every minute."""

from __future__ import annotations

import datetime as dt

from gridpulse.operators import telemetry as tm

UTC = dt.timezone.utc
T0 = dt.datetime(2024, 6, 12, 23, 50, tzinfo=UTC)


def _brute_force(rows):
    by_building: dict[str, set] = {}
    for b, ts in rows:
        by_building.setdefault(b, set()).add(ts.replace(second=0, microsecond=0))
    out = set()
    for b, present in by_building.items():
        m, last = min(present), max(present)
        start = None
        while m <= last:
            if m not in present and start is None:
                start = m
            if m in present and start is not None:
                out.add((b, start, m - dt.timedelta(minutes=1), int((m - start).total_seconds() // 60)))
                start = None
            m += dt.timedelta(minutes=1)
    return out


def minutes(*ms: int) -> list[dt.datetime]:
    return [T0 + dt.timedelta(minutes=m, seconds=7) for m in ms]


def test_gaps_inside_and_across_days(spark):
    # Made-up readings: a gap inside a day, one across midnight, a whole silent day,
    # repeated rows in one minute, and a building with a single reading.
    rows = ([("A", t) for t in minutes(0, 1, 1, 4, 5, 12, 13)]
            + [("B", t) for t in minutes(0, 2, 60 * 24 * 2 + 3)]
            + [("C", t) for t in minutes(30)])
    df = spark.createDataFrame(rows, "building string, event_ts timestamp")
    got = {(r["building"], r["gap_start"].replace(tzinfo=UTC), r["gap_end"].replace(tzinfo=UTC),
            r["missing_minutes"]) for r in tm.rollup_gaps(df).collect()}
    assert got == _brute_force(rows)
    assert ("B", T0.replace(second=0) + dt.timedelta(minutes=3),
            T0.replace(second=0) + dt.timedelta(minutes=60 * 24 * 2 + 2), 60 * 24 * 2) in got
