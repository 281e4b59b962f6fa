"""Campaign grids against a brute-force member x day computation."""

from __future__ import annotations

import datetime as dt

import pandas as pd
import pytest

from kestrel.plans import campaigns
from kestrel.sources.tables import Tables

START, END = "2025-11-01", "2026-01-31"


@pytest.fixture(scope="module")
def parts(spark, sf001):
    t = Tables(spark, sf001)
    members = campaigns.campaign_membership(t.sub_log, t.user_docs, campaigns.campaign_map(t.promo_defs), END)
    conv = campaigns.campaign_conversions(members, t.sub_log)
    grid = campaigns.campaign_daily(members, conv, t.watch_log, START, END)
    return t, members.toPandas(), conv.toPandas(), t.watch_log.toPandas(), grid.toPandas()


def _platform(cat, plat):
    if isinstance(cat, str) and cat.strip().lower() == "smart tv":
        return "TV"
    p = plat.strip().upper() if isinstance(plat, str) else ""
    return {"IOS": "iOS", "ANDROID": "Android", "WEB": "Web"}.get(p, "Unknown")


def test_membership_is_one_row_per_member(parts):
    _, members, _, _, _ = parts
    assert len(members) > 0
    assert not members.duplicated(["user_id", "campaign", "campaign_detail"]).any()


def test_conversions_follow_validity_without_own_promotion(parts, spark, sf001):
    t, members, conv, _, _ = parts
    subs = t.sub_log.toPandas()
    m = members.set_index(["user_id", "campaign", "campaign_detail"])
    for r in conv.itertuples():
        mem = m.loc[(r.user_id, r.campaign, r.campaign_detail)]
        assert r.conversion_created_at > mem.valid_until
    # Brute force: first qualifying payment per member.
    want = {}
    for mem in members.itertuples():
        rows = subs[subs.user_id == mem.user_id]
        best = None
        for s in rows.itertuples():
            opt = s.payment_option.strip().upper() if isinstance(s.payment_option, str) else None
            if not (s.amount is not None and s.amount > 0 and opt and opt != "PREPAID"):
                continue
            if pd.isna(s.amount_before_promotions) or s.amount != s.amount_before_promotions:
                continue
            if mem.valid_until is None or pd.isna(mem.valid_until) or not s.created_at > mem.valid_until:
                continue
            promos = s.applied_promotions if s.applied_promotions is not None else []
            if any(p is not None and p["promotionId"] == mem.promotionId for p in promos):
                continue
            if best is None or s.created_at < best:
                best = s.created_at
        if best is not None:
            want[(mem.user_id, mem.campaign, mem.campaign_detail)] = best
    got = {(r.user_id, r.campaign, r.campaign_detail): r.conversion_created_at for r in conv.itertuples()}
    assert got == want


def test_campaign_daily_matches_brute_force(parts):
    _, members, conv, watch, grid = parts
    d0, d1 = dt.date.fromisoformat(START), dt.date.fromisoformat(END)
    w = watch[watch.user_id.notna() & (watch.event_date >= d0) & (watch.event_date <= d1)].copy()
    w["platform"] = [_platform(c, p) for c, p in zip(w.device_category, w.device_platform)]
    w["sec"] = w.watch_time_second.fillna(0.0)
    conv_day = {(r.user_id, r.campaign, r.campaign_detail): r.conversion_created_at.date() for r in conv.itertuples()}
    expected = {}

    def add(key, field, n=1):
        expected.setdefault(key, {}).setdefault(field, 0)
        expected[key][field] += n

    by_user = {u: g for u, g in w.groupby("user_id")}
    for m in members.itertuples():
        s = m.campaign_start_date
        if s is None or s > d1:
            continue
        v = m.valid_until.date() if m.valid_until is not None and not pd.isna(m.valid_until) else None
        uw = by_user.get(m.user_id)
        plat_by_day = {}
        if uw is not None:
            uw = uw[uw.event_date >= s]
            for day, g in uw.groupby("event_date"):
                per = g.groupby("platform").agg(sec=("sec", "sum"), ev=("sec", "size")).reset_index()
                per["key"] = [(sec <= 0, -sec, -ev, p) for sec, ev, p in zip(per.sec, per.ev, per.platform)]
                plat_by_day[day] = min(per.key)[3]
                base = (day, m.campaign, m.campaign_detail, plat_by_day[day])
                add(base, "unique_watchers")
                add(base, "daily_watches", len(g))
        day = d0
        while day <= d1:
            p = plat_by_day.get(day, "Unknown")
            key = (day, m.campaign, m.campaign_detail, p)
            if s <= day:
                add(key, "total_used_users")
            if s == day:
                add(key, "new_subscribers")
            if m.status in campaigns.LIFECYCLE_STATUSES and v is not None and s <= day <= v:
                add(key, "active_subscribers")
            if m.status in campaigns.CHURNED_STATUSES and v is not None and s <= day and v <= day:
                add(key, "churn_users")
            if conv_day.get((m.user_id, m.campaign, m.campaign_detail)) == day:
                add(key, "conversions")
            day += dt.timedelta(days=1)
    fields = ["total_used_users", "new_subscribers", "active_subscribers", "churn_users", "conversions",
              "unique_watchers", "daily_watches"]
    got = {}
    for r in grid.itertuples():
        vals = {f: getattr(r, f) for f in fields if getattr(r, f)}
        if vals:
            got[(r.day, r.campaign, r.campaign_detail, r.platform)] = vals
    want = {k: {f: n for f, n in v.items() if n} for k, v in expected.items()}
    want = {k: v for k, v in want.items() if v}
    assert got == want
    # The grid is dense: every day, campaign and platform.
    n_days = (d1 - d0).days + 1
    n_camps = members[["campaign", "campaign_detail"]].drop_duplicates().shape[0]
    assert len(grid) == n_days * n_camps * len(campaigns.PLATFORMS)


def test_retention_curves_match_members(parts):
    _, members, _, _, _ = parts
    from pyspark.sql import SparkSession

    spark = SparkSession.getActiveSession()
    got = {
        (r.campaign, r.campaign_detail, r.start_month): (r.members, r.due_30d, r.retained_30d, r.due_90d, r.retained_90d)
        for r in campaigns.campaign_retention_curves(spark.createDataFrame(members), END).collect()
    }
    end = dt.date.fromisoformat(END)
    want = {}
    for m in members.itertuples():
        if m.campaign_start_date is None:
            continue
        key = (m.campaign, m.campaign_detail, m.campaign_start_date.replace(day=1))
        v = m.valid_until.date() if m.valid_until is not None and not pd.isna(m.valid_until) else None
        row = want.setdefault(key, [0, 0, 0, 0, 0])
        row[0] += 1
        for k, (di, ri) in ((30, (1, 2)), (90, (3, 4))):
            d = m.campaign_start_date + dt.timedelta(days=k)
            if d <= end:
                row[di] += 1
                row[ri] += int(v is not None and v >= d)
    assert got == {k: tuple(v) for k, v in want.items()}
