"""Audience reports over small invented watch rows with known answers."""

from __future__ import annotations

import datetime as dt
import json

from kestrel.plans import audience

WATCH = "user_id string, video_id string, ga_session_id bigint, datetime_ist timestamp_ntz, watch_millis bigint"


def at(text: str) -> dt.datetime:
    return dt.datetime.fromisoformat(text)


def test_completion_counts_repeats_once_and_stops_at_the_whole_video(spark):
    def video(vid, millis):
        return {"videoContentId": vid, "name": {"tr-tr": vid}, "countryInfo": [{"country": "TR", "media": {"duration": millis}}]}

    titles = spark.createDataFrame(
        [("t1", " Title ", None, json.dumps([video("a", 100_000), video("b", 0)]))],
        "titleid string, displayname string, season_info string, videocontents string",
    )
    start = at("2026-01-01 10:00")
    watch = spark.createDataFrame(
        [
            ("u1", "a", 1, start, 50_000), ("u1", "a", 1, start, 50_000),  # the same row twice: half the video
            ("u2", "a", 1, start, 90_000), ("u2", "a", 1, at("2026-01-01 10:05"), 90_000),  # more than the whole
            ("u2", "a", 2, start, 0),
            ("u3", "b", 1, start, 9_000), ("u3", "unknown", 1, start, 9_000), (None, "a", 1, start, 9_000), ("u3", "a", None, start, 9_000),
        ],
        WATCH,
    )
    [row] = audience.content_completion_rates(watch, titles).collect()
    assert (row.titleid, row.season_info, row.displayname) == ("t1", None, "Title")
    assert (row.videos, row.viewers, row.viewings, row.completion_rate) == (1, 2, 3, 0.5)


def test_stream_peaks_match_counting_at_every_start(spark):
    rows = [
        ("u1", "a", 1, at("2026-01-01 10:00:00"), 60_000),
        ("u2", "a", 1, at("2026-01-01 10:01:00"), 60_000),  # starts as the first one ends
        ("u3", "a", 1, at("2026-01-01 10:01:30.5"), 1_000),
        ("u3", "a", 1, at("2026-01-01 10:01:30.5"), 1_000),  # repeated row
        (None, None, None, at("2026-01-01 23:59:59"), 24 * 3_600_000 + 2_000),  # over two midnights
        ("u4", "a", 1, at("2026-01-01 23:00:00"), 3_600_000),  # ends at midnight, so not on the next day
        ("u5", "a", 1, at("2026-01-05 12:00:00"), 0),
    ]
    rows += [(f"v{i}", "b", i, at("2026-01-07 00:00:00") + dt.timedelta(seconds=37 * i), 1000 * (i * i % 400 + 1)) for i in range(300)]
    got = {r.day: (r.peak_streams, r.peak_at, r.streams) for r in audience.concurrent_stream_peaks(spark.createDataFrame(rows, WATCH)).collect()}

    spans = [(s, s + dt.timedelta(milliseconds=m)) for *_, s, m in set(rows) if m > 0]
    want = {}
    for day in {d.date() for s, e in spans for d in (s, e)}:
        midnight = dt.datetime.combine(day, dt.time())
        here = [(max(s, midnight), e) for s, e in spans if s < midnight + dt.timedelta(days=1) and e > midnight]
        if here:
            best = min((-sum(s <= t < e for s, e in here), t) for t, _ in here)
            want[day] = (-best[0], best[1], len(here))
    assert got == want
    assert got[dt.date(2026, 1, 2)] == (1, at("2026-01-02 00:00"), 1)


def test_also_watched_ranks_by_common_audience(spark):
    videos = spark.createDataFrame([("a1", "A"), ("a2", "A"), ("b", "B"), ("c", "C"), ("d", "D")], "video_id string, displayname string")
    start = at("2026-01-01 10:00")
    seen = {"u1": ["a1", "a2", "b", "c"], "u2": ["a1", "b"], "u3": ["b"], "u4": ["d"]}
    watch = spark.createDataFrame([(u, v, 1, start, 5) for u, vs in seen.items() for v in vs] + [("u4", "a1", 1, start, 0)], WATCH)
    got = [tuple(r) for r in audience.also_watched_titles(watch, videos).orderBy("title", "rank").collect()]
    assert got == [
        ("A", 1, "B", 2, 3, 2, 4 / 6), ("A", 2, "C", 2, 1, 1, 0.5),
        ("B", 1, "A", 3, 2, 2, 4 / 6), ("B", 2, "C", 3, 1, 1, 1 / 3),
        ("C", 1, "A", 1, 2, 1, 0.5), ("C", 2, "B", 1, 3, 1, 1 / 3),
    ]
    assert [r.other_title for r in audience.also_watched_titles(watch, videos, k=1).orderBy("title").collect()] == ["B", "A", "A"]
