"""Session length distribution against a pandas computation."""

from __future__ import annotations

import math

from kestrel.plans import content
from kestrel.sources.tables import Tables


def _platform(cat, plat):
    if isinstance(cat, str) and cat.replace(" ", "").lower() == "smarttv":
        return "TV"
    p = plat.upper() if isinstance(plat, str) else None
    return p if p in ("IOS", "ANDROID", "WEB") else "Unknown"


def test_session_lengths(spark, sf001):
    t = Tables(spark, sf001)
    got = {(r.platform, r.content_type): r for r in content.watch_session_lengths(t.watch_log, t.catalog_videos).collect()}
    w = t.watch_log.toPandas()
    types = {r.video_id: r.contenttype_id for r in t.catalog_videos.collect()}
    label = {1: "Episode", 2: "Movie", 3: "Trailer"}
    w = w[w.ga_session_id.notna()].copy()
    w["sec"] = w.watch_time_second.fillna(0.0)
    w["platform"] = [_platform(c, p) for c, p in zip(w.device_category, w.device_platform)]
    w["content_type"] = [label.get(types.get(v), "Other") if v in types else "Unknown" for v in w.video_id]
    key = ["user_pseudo_id", "ga_session_id"]
    plat = w.groupby(key + ["platform"]).sec.sum().reset_index()
    plat = plat.sort_values(["sec", "platform"], ascending=[False, True]).drop_duplicates(key)
    per = w.groupby(key + ["content_type"]).sec.sum().reset_index().merge(plat[key + ["platform"]], on=key)
    per["minutes"] = per.sec / 60.0
    want = per.groupby(["platform", "content_type"]).minutes.agg(["count", "sum"])
    assert set(got) == set(want.index)
    for k, row in want.iterrows():
        assert got[k].sessions == row["count"]
        assert math.isclose(got[k].total_minutes, row["sum"], rel_tol=1e-9)
        sub = per[(per.platform == k[0]) & (per.content_type == k[1])]
        assert got[k].sessions_0_1m == int((sub.minutes < 1).sum())
        assert got[k].sessions_120m_plus == int((sub.minutes >= 120).sum())
