"""Grace and hold recovery against a brute-force scan of each user's payments."""

from __future__ import annotations

import datetime as dt

from kestrel.plans import health
from kestrel.sources.tables import Tables


def brute_force(subs_rows, start, end):
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    pays = {}
    for r in subs_rows:
        if r.user_id and r.status == "ACTIVE" and r.amount is not None and r.amount > 0:
            pays.setdefault(r.user_id, []).append(r.created_at)
    seen, out = set(), {}
    for r in subs_rows:
        if not (r.user_id and r.status in ("IN_GRACE", "ON_HOLD") and s <= r.created_at.date() <= e):
            continue
        key = (r.user_id, r.status, r.created_at)
        if key in seen:
            continue
        seen.add(key)
        if r.status == "ON_HOLD":
            deadline = r.hold_until or r.grace_until or r.valid_until
        else:
            deadline = r.grace_until or r.hold_until or r.valid_until
        later = [p for p in pays.get(r.user_id, []) if p > r.created_at]
        first = min(later) if later else None
        ok = first is not None and deadline is not None and first <= deadline
        opt = (r.payment_option or "").strip().upper() or "UNKNOWN"
        cell = out.setdefault((opt, r.status), [0, 0])
        cell[0] += 1
        cell[1] += int(ok)
    return out


def test_recovery_matches_brute_force(spark, sf001, odd):
    for tables in (sf001, odd):
        subs = Tables(spark, tables).sub_log
        got = {(r.payment_option, r.status): [r.episodes, r.recovered]
               for r in health.payment_retry_outcomes(subs, "2024-10-01", "2026-01-31").collect()}
        assert got == brute_force(subs.collect(), "2024-10-01", "2026-01-31")
        assert sum(v[0] for v in got.values()) > 0
