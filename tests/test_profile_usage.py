"""Daily profile usage: counter maxima, last snapshot of the local day, full join."""

from __future__ import annotations

import datetime as dt

from kestrel.plans import users


def test_profile_usage_daily(spark):
    d1, d2 = dt.date(2026, 1, 5), dt.date(2026, 1, 6)
    counters = spark.createDataFrame(
        [(d1, 100, 250, 40, 60), (d1, 98, 260, 41, 57)],
        "run_date date, scanned_accounts long, total_profiles long, single_profile_accounts long, multi_profile_accounts long",
    )
    snaps = spark.createDataFrame(
        [(dt.datetime(2026, 1, 5, 8), 150, 20), (dt.datetime(2026, 1, 5, 19), 151, 25),
         (dt.datetime(2026, 1, 5, 22), 152, 30),  # 01:00 local on the 6th
         ],
        "snapshot_ts timestamp, active_total long, kids_total long",
    )
    rows = {r.date: r for r in users.profile_usage_daily(counters, snaps, "2026-01-01", "2026-01-31").collect()}
    assert set(rows) == {d1, d2}
    r = rows[d1]
    assert (r.scanned_accounts, r.total_profiles, r.multi_profile_accounts) == (100, 260, 60)
    assert r.kids_total == 25 and r.kids_profile_pct == 25.0
    assert rows[d2].scanned_accounts is None and rows[d2].kids_total == 30 and rows[d2].kids_profile_rate is None
