"""Never-watched history transitions on small hand-made rows."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import functions as F

from kestrel.plans import segments


def _snap(spark, users):
    return spark.createDataFrame(
        [(u, f"{u}@example.test", True) for u in users], "user_id string, email_address string, is_email_permitted boolean"
    )


def _watch(spark, rows):
    return spark.createDataFrame(rows, "user_id string, event_date date")


def _premium(spark, users):
    return spark.createDataFrame([(u,) for u in users], "user_id string")


def test_history_opens_moves_and_keeps(spark):
    h0 = segments.empty_history(spark)
    w_empty = _watch(spark, [])
    h1 = segments.never_watched_history_step(h0, _snap(spark, ["a", "b", "c"]), w_empty, _premium(spark, ["a", "b", "c"]),
                                             "2026-01-05 23:00:00")
    rows1 = {r.user_id: r for r in h1.collect()}
    assert set(rows1) == {"a", "b", "c"}
    assert all(r.status == "never_watched" and r.is_current for r in rows1.values())
    assert rows1["a"].last_snapshot_week == "2026-W02"
    # b leaves the snapshot and watched recently and is premium: moves to watched.
    # c leaves the snapshot but did not watch: stays never_watched. a stays.
    # d joins (a null user id in the watch feed is ignored).
    watch = _watch(spark, [("b", dt.date(2026, 1, 10)), (None, dt.date(2026, 1, 10))])
    h2 = segments.never_watched_history_step(h1, _snap(spark, ["a", "d"]), watch, _premium(spark, ["a", "b", "c", "d"]),
                                             "2026-01-12 23:00:00")
    rows = sorted((r.user_id, r.status, r.is_current) for r in h2.collect())
    assert rows == [
        ("a", "never_watched", True),
        ("b", "never_watched", False),
        ("b", "watched", True),
        ("c", "never_watched", True),
        ("d", "never_watched", True),
    ]
    closed = [r for r in h2.collect() if r.user_id == "b" and not r.is_current][0]
    assert closed.effective_end_ts == dt.datetime(2026, 1, 12, 23, 0)
    # b returns to the snapshot: the watched row closes and a new never row opens.
    h3 = segments.never_watched_history_step(h2, _snap(spark, ["a", "b", "d"]), _watch(spark, []),
                                             _premium(spark, ["a", "b", "d"]), "2026-01-19 23:00:00")
    b_rows = sorted((r.status, r.is_current) for r in h3.collect() if r.user_id == "b")
    assert b_rows == [("never_watched", False), ("never_watched", True), ("watched", False)]
    # Re-running the same week changes nothing for members already current.
    h4 = segments.never_watched_history_step(h3, _snap(spark, ["a", "b", "d"]), _watch(spark, []),
                                             _premium(spark, ["a", "b", "d"]), "2026-01-19 23:00:00")
    assert sorted(map(tuple, h4.collect())) == sorted(map(tuple, h3.collect()))


def test_each_run_computes_its_snapshot_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def payer(user):
        seen.add(1)
        return user

    users = spark.range(10).select(F.concat(F.lit("u"), F.col("id")).alias("user_id"))
    snap = users.select(F.udf(payer)("user_id").alias("user_id"), F.lit("a@example.test").alias("email_address"), F.lit(True).alias("is_email_permitted"))
    watch = spark.createDataFrame([], "user_id string, event_date date")
    monkeypatch.setattr(segments, "never_watched_snapshot", lambda *_: (snap, users, watch))
    history = segments.never_watched_weekly_segments(users, None, watch, None, ["2026-01-05", "2026-01-12"])
    assert sorted((r.user_id, r.status, r.last_snapshot_week) for r in history.collect()) == [(f"u{i}", "never_watched", "2026-W02") for i in range(10)]
    assert seen.value == 20


def test_each_run_finds_premium_users_once(spark, monkeypatch):
    seen = spark.sparkContext.accumulator(0)

    def member(user):
        seen.add(1)
        return user

    # One payer who never watched, with the columns that the snapshot reads.
    at = dt.datetime(2025, 12, 1)
    promotions = "applied_promotions array<struct<promotionId string>>"
    subs = spark.createDataFrame([("u", "ACTIVE", 14900, at, at, at, None)], f"user_id string, status string, amount long, created_at timestamp, inserted_date timestamp, valid_until timestamp, {promotions}")
    docs = spark.createDataFrame([("u", " u@example.test", "2025-12-01", at, (True,))], "userId string, email string, updatedAt string, etl_date timestamp, communicationConsent struct<isEmailPermitted boolean>")
    watch = spark.createDataFrame([], "user_id string, event_date date")
    monkeypatch.setattr(segments, "premium_users", lambda s, day: s.select(F.udf(member)("user_id").alias("user_id")))
    monkeypatch.setattr(segments, "payment_events", lambda s, fx, day: s.select("user_id", F.to_date("created_at").alias("paid_date")))
    history = segments.never_watched_weekly_segments(subs, None, watch, docs, ["2026-01-05", "2026-01-12"])
    assert [(r.user_id, r.email_address, r.status) for r in history.collect()] == [("u", "u@example.test", "never_watched")]
    assert seen.value == 2
