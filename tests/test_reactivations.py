"""Paid returns after expiry against a brute-force scan of each user's rows."""

from __future__ import annotations

import datetime as dt

from kestrel.plans import health
from kestrel.sources.tables import Tables


def _bucket(weeks):
    for lo, hi, label in health.WEEKS_AWAY_BUCKETS:
        if lo <= weeks <= hi:
            return label
    return "13+"


def brute_force(rows, start, end):
    s, e = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    pays = {}
    for r in rows:
        if r.user_id and r.status == "ACTIVE" and r.amount is not None and r.amount > 0:
            opt = (r.payment_option or "").strip().upper() or "UNKNOWN"
            pays.setdefault(r.user_id, []).append((r.created_at, opt))
    exps = set()
    for r in rows:
        ends = [x for x in (r.valid_until, r.grace_until, r.hold_until) if x is not None]
        if r.user_id and r.status == "EXPIRED" and ends and s <= max(ends).date() <= e:
            exps.add((r.user_id, max(ends)))
    out = {}
    for user, began in exps:
        later = sorted(p for p in pays.get(user, []) if p[0] > began)
        if later:
            paid_at, opt = later[0]
            key = (opt, _bucket((paid_at - began) // dt.timedelta(days=7)))
        else:
            key = ("NONE", "not_reactivated")
        cell = out.setdefault(key, [0, set()])
        cell[0] += 1
        cell[1].add(user)
    return {k: (v[0], len(v[1])) for k, v in out.items()}


def test_reactivations_match_brute_force(spark, sf001, odd):
    for tables in (sf001, odd):
        subs = Tables(spark, tables).sub_log
        got = {(r.payment_option, r.weeks_away): (r.expiries, r.users)
               for r in health.subscriber_reactivations(subs, "2024-10-01", "2026-01-31").collect()}
        want = brute_force(subs.collect(), "2024-10-01", "2026-01-31")
        assert got == want and sum(v[0] for v in got.values()) > 0
