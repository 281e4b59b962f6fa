"""Small hand-built cases for the building blocks, with odd rows included.

All rows here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
import json
import random

import pytest
from pyspark.sql import functions as F

from kestrel.operators.core import fx_convert, global_row_number, latest_per_key, merge_upsert, ntile_of_rank
from kestrel.plans import card_gateway, quality, users
from kestrel.plans.content import last_watch_before_expiry
from kestrel.plans.payments import payment_events
from kestrel.session import prepare

UTC = dt.timezone.utc


def ts(s: str) -> dt.datetime:
    return dt.datetime.fromisoformat(s).replace(tzinfo=UTC)


def fx_table(spark):
    rows = [
        (dt.date(2025, 1, 6), "USD", 1, 35.0, 35.5),
        (dt.date(2025, 1, 6), "USD", 1, 35.0, 35.5),  # a repeated bulletin row
        (dt.date(2025, 1, 8), "USD", 1, 36.0, 36.5),
        (dt.date(2025, 1, 6), "JPY", 100, 22.0, 22.5),
    ]
    return spark.createDataFrame(rows, "rate_date date, currency_code string, unit bigint, forex_buying double, forex_selling double")


def test_fx_convert_is_backward_as_of_with_one_row_per_input(spark):
    prepare(spark)
    pays = spark.createDataFrame(
        [
            (1, "USD", dt.date(2025, 1, 5)),  # before the first bulletin
            (2, " usd ", dt.date(2025, 1, 7)),  # padded, lower case; uses the 6th
            (3, "USD", dt.date(2025, 3, 1)),  # long after the last bulletin
            (4, "TRY", dt.date(2025, 1, 1)),
            (5, None, dt.date(2025, 1, 7)),
            (6, "JPY", dt.date(2025, 1, 9)),
            (7, "GBP", dt.date(2025, 1, 9)),
        ],
        "id int, currency string, d date",
    )
    got = {r.id: (r.rate, r.rate_date) for r in fx_convert(pays, fx_table(spark), "currency", "d").collect()}
    assert len(got) == 7
    assert got[1] == (None, None)
    assert got[2] == (35.0, dt.date(2025, 1, 6))
    assert got[3] == (36.0, dt.date(2025, 1, 8))
    assert got[4] == (1.0, None)
    assert got[5] == (None, None)
    assert got[6] == (0.22, dt.date(2025, 1, 6))
    assert got[7] == (None, None)


SUB_COLS = (
    "user_id string, status string, payment_option string, currency string, amount bigint, "
    "amount_before_promotions bigint, created_at timestamp, valid_until timestamp, inserted_date timestamp, "
    "apple_original_transaction_id string, google_original_transaction_id string"
)


def test_payment_events_keeps_latest_redelivery_and_filters_real_payments(spark):
    prepare(spark)
    c, v = ts("2025-01-07 10:00:00"), ts("2025-02-07 10:00:00")
    rows = [
        ("u1", "ACTIVE", " iyzico ", "TRY", 14900, None, c, v, ts("2025-01-07 11:00:00"), None, None),
        ("u1", "CANCELED", "Iyzico", "TRY", 14900, None, c, v, ts("2025-01-09 11:00:00"), None, None),
        ("u2", "ACTIVE", "PREPAID", "TRY", 14900, None, c, v, c, None, None),
        ("u3", "ACTIVE", "APP_STORE", "TRY", 101, None, c, v, c, None, None),
        ("u4", "ACTIVE", "APP_STORE", "USD", None, 500, c, v, c, "A1 ", None),
        ("u4", "ACTIVE", "APP_STORE", "USD", None, 500, c, v, c, "A2", None),
        ("u5", "ACTIVE", "PLAY_STORE", "USD", 500, None, ts("2025-01-01 10:00:00"), v, c, None, None),
        (None, "ACTIVE", "IYZICO", "TRY", 14900, None, c, v, c, None, None),
    ]
    subs = spark.createDataFrame(rows, SUB_COLS)
    got = payment_events(subs, fx_table(spark), "2025-09-30").collect()
    by_user = {}
    for r in got:
        by_user.setdefault(r.user_id, []).append(r)
    assert set(by_user) == {"u1", "u4"}
    (u1,) = by_user["u1"]
    assert u1.payment_option == "IYZICO" and u1.status == "CANCELED"
    assert u1.gross_try == pytest.approx(149.0) and u1.net_try == pytest.approx(149.0 * 0.97)
    assert sorted(r.apple_id for r in by_user["u4"]) == ["A1", "A2"]
    assert all(r.gross_try == pytest.approx(5.0 * 35.0) for r in by_user["u4"])


@pytest.mark.parametrize("n", [1, 9, 10, 23, 101])
def test_global_row_number_and_ntile_match_brute_force(spark, n):
    rnd = random.Random(n)
    rows = [(f"u{i:04d}", float(rnd.choice([1, 2, 2, 3, 5, 8]))) for i in range(n)]
    df = spark.createDataFrame(rows, "user_id string, minutes double").repartition(7)
    ranked = global_row_number(df, [F.col("minutes").asc(), F.col("user_id").asc()])
    out = ranked.withColumn("tile", ntile_of_rank(F.col("rank"), F.lit(n), 10)).collect()
    expect_order = sorted(rows, key=lambda r: (r[1], r[0]))
    rank_of = {u: i + 1 for i, (u, _) in enumerate(expect_order)}
    q, r = divmod(n, 10)
    sizes = [q + 1 if t < r else q for t in range(10)]
    tile_of, pos = {}, 0
    for t, size in enumerate(sizes):
        for u, _ in expect_order[pos : pos + size]:
            tile_of[u] = t + 1
        pos += size
    assert {x.user_id: x.rank for x in out} == rank_of
    assert {x.user_id: x.tile for x in out} == tile_of


def test_merge_upsert_treats_null_key_as_empty(spark):
    t = spark.createDataFrame([("a", None, 1.0), ("b", "x", 2.0), ("c", "y", 3.0)], "k1 string, k2 string, v double")
    s = spark.createDataFrame([("a", "", 10.0), ("b", "x", 20.0), ("d", None, 40.0)], "k1 string, k2 string, v double")
    got = sorted((tuple(r) for r in merge_upsert(t, s, ["k1", "k2"], empty_equals_null=True).collect()), key=repr)
    assert got == sorted([("a", "", 10.0), ("b", "x", 20.0), ("c", "y", 3.0), ("d", None, 40.0)], key=repr)
    again = merge_upsert(merge_upsert(t, s, ["k1", "k2"], True), s, ["k1", "k2"], True)
    assert sorted((tuple(r) for r in again.collect()), key=repr) == got


def _docs(spark, rows):
    return spark.createDataFrame(rows, "userId string, email string, updatedAt string, etl_date timestamp")


def test_history_one_pass_equals_daily_steps(spark):
    prepare(spark)
    d1, d2, d3 = ts("2025-01-01 04:00:00"), ts("2025-01-02 04:00:00"), ts("2025-01-03 04:00:00")
    rows = [
        ("u1", "a@x", "2025-01-01T00:00:00Z", d1),
        ("u1", "a@x", "2025-01-01T00:00:00Z", d2),  # unchanged re-extract
        ("u1", None, "2025-01-02T00:00:00Z", d3),  # change to null
        ("u2", "b@x", "2025-01-01T00:00:00Z", d1),
        ("u2", "b@x", "2025-01-01T00:00:00Z", d1),  # exact repeat
        ("u2", "B@x", "2025-01-02T00:00:00Z", d2),
        ("u2", "c@x", "2025-01-02T01:00:00Z", d2),  # later update the same day wins
        ("u3", "d@x", "2025-01-03T00:00:00Z", d3),
    ]
    docs = _docs(spark, rows)
    one_pass = users.user_dimension_history(docs)
    dim = None
    for day in (d1, d2, d3):
        batch = latest_per_key(
            docs.filter(F.col("etl_date") == F.lit(day)), ["userId"], [F.col("updatedAt").desc(), F.col("email").desc()]
        )
        if dim is None:
            dim = users.scd2_apply(one_pass.limit(0), batch, "userId")
        dim = users.scd2_apply(dim, batch, "userId")
        rerun = users.scd2_apply(dim, batch, "userId")
        assert sorted(map(tuple, rerun.collect()), key=repr) == sorted(map(tuple, dim.collect()), key=repr)
    cols = ["userId", "email", "effective_start", "effective_end", "is_current"]
    a = sorted((tuple(r) for r in one_pass.select(*cols).collect()), key=repr)
    b = sorted((tuple(r) for r in dim.select(*cols).collect()), key=repr)
    assert a == b
    assert len([r for r in a if r[0] == "u1"]) == 2
    assert [r[1] for r in a if r[0] == "u2"] == ["b@x", "c@x"]
    assert sum(1 for r in a if r[4]) == 3


def test_crm_batches_hold_each_user_once_and_write_nulls(spark):
    rows = [(f"u{i}", None if i % 3 == 0 else f"e{i}", "ACTIVE", None, None, None) for i in range(23)]
    attrs = spark.createDataFrame(
        rows, "uuid string, email string, subscription_status string, payment_option string, valid_until string, email_permitted boolean"
    )
    out = users.crm_payload_batches(attrs, batch_size=4, bucket_rows=6).collect()
    seen = []
    for b in out:
        items = json.loads(b.payload)
        assert len(items) == b.users <= 4
        for it in items:
            assert "payment_option" in it["attributes"]["custom"] and it["attributes"]["custom"]["payment_option"] is None
            seen.append(it["identifiers"]["uuid"])
    assert sorted(seen) == sorted(f"u{i}" for i in range(23))


def test_last_watch_before_expiry_matches_brute_force(spark):
    prepare(spark)
    subs = spark.createDataFrame(
        [
            ("u1", "EXPIRED", ts("2025-03-10 12:00:00")),
            ("u1", "EXPIRED", ts("2025-03-12 00:30:00")),
            ("u2", "EXPIRED", ts("2025-03-10 12:00:00")),
            ("u3", "ACTIVE", ts("2025-03-10 12:00:00")),
        ],
        "user_id string, status string, valid_until timestamp",
    )
    watch_rows = [
        ("u1", "v1", dt.datetime.fromisoformat("2025-03-10 14:59:00")),  # 11:59 UTC, same day, before
        ("u1", "v2", dt.datetime.fromisoformat("2025-03-10 15:01:00")),  # 12:01 UTC, after the first expiry
        ("u1", "v0", dt.datetime.fromisoformat("2025-03-10 14:59:00")),  # tie: the higher id wins
        ("u1", "v3", dt.datetime.fromisoformat("2025-03-11 23:00:00")),  # 20:00 UTC on the 11th
        ("u2", "v9", dt.datetime.fromisoformat("2025-03-11 10:00:00")),  # only after the expiry
        ("u2", None, dt.datetime.fromisoformat("2025-03-01 10:00:00")),  # no video: ignored
    ]
    watch = spark.createDataFrame(watch_rows, "user_id string, video_id string, datetime_ist timestamp_ntz")
    videos = spark.createDataFrame([("v1", "One"), ("v3", "Three")], "video_id string, displayname string")
    got = {(r.user_id, r.expiry): (r.video_id, r.displayname) for r in last_watch_before_expiry(subs, watch, videos, "2025-03-01", "2025-03-31").collect()}
    assert got == {
        ("u1", ts("2025-03-10 12:00:00").replace(tzinfo=None)): ("v1", "One"),
        ("u1", ts("2025-03-12 00:30:00").replace(tzinfo=None)): ("v3", "Three"),
        ("u2", ts("2025-03-10 12:00:00").replace(tzinfo=None)): (None, None),
    }


def test_hourly_volume_zero_fills_silent_hours(spark):
    prepare(spark)
    base = dt.datetime(2025, 1, 1, 7, 30, tzinfo=UTC)  # 10:30 local
    rows = []
    for day in range(20):
        n = 10 if day != 18 else 0
        n = 40 if day == 19 else n
        for i in range(n):
            rows.append((int((base + dt.timedelta(days=day, seconds=i)).timestamp() * 1_000_000),))
    ev = spark.createDataFrame(rows, "event_timestamp long")
    got = {r.hour_local: r for r in quality.hourly_event_volume_check(ev).collect()}
    low = got[dt.datetime(2025, 1, 19, 10, 0)]
    assert (low.event_count, low.status, low.sample_days) == (0, "LOW", 14)
    high = got[dt.datetime(2025, 1, 20, 10, 0)]
    assert (high.status, high.low_band, high.high_band) == ("HIGH", 8, 13)
    assert got[dt.datetime(2025, 1, 2, 10, 0)].status == "NO_BASELINE"
    assert dt.datetime(2025, 1, 2, 11, 0) in got  # an empty hour without baseline


def test_user_date_rules_fire_in_order(spark):
    prepare(spark)
    cols = "userId string, freeTrialStartDate string, freeTrialEndDate string, createdAt string, updatedAt string, etl_date timestamp"
    e = ts("2026-01-15 04:00:00")
    rows = [
        ("a", "2025-01-01T00:00:00Z", "null", "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z", e),
        ("b", "garbage", "2025-01-08T00:00:00Z", "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z", e),
        ("c", "2025-01-08T00:00:00Z", "2025-01-01T00:00:00Z", "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z", e),
        ("d", "2025-01-01T00:00:00Z", "2025-01-09T00:00:00Z", "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z", e),
        ("e", None, None, "2025-01-03T00:00:00Z", "2025-01-02T00:00:00Z", e),
        ("f", "2025-01-01T00:00:00Z", "2025-01-08T00:00:00Z", "2025-01-01T00:00:00Z", "2025-01-02T00:00:00Z", e),
        ("g", None, None, "2025-01-03T00:00:00Z", "2025-01-02T00:00:00Z", ts("2026-01-16 04:00:00")),
    ]
    got = {r.userId: r.error_reason for r in quality.user_date_check(spark.createDataFrame(rows, cols)).collect()}
    assert got == {
        "a": "trial end missing",
        "b": "trial date unparseable",
        "c": "trial end before start",
        "d": "trial longer than 7 days",
        "e": "created after updated",
    }


def test_latest_partition_fallback(spark):
    t = spark.createDataFrame(
        [("t1", "p1", dt.date(2026, 1, 10), "PAYMENT", 1.0, ts("2026-01-11 00:00:00"))],
        "transaction_id string, payment_id string, report_date date, transaction_type string, amount double, etl_loaded_at timestamp",
    )
    assert card_gateway.latest_partition_fallback(t, "2026-01-12").first().served_date == dt.date(2026, 1, 10)
    with pytest.raises(card_gateway.NoPartitionError, match="2026-01-12"):
        card_gateway.latest_partition_fallback(t, "2026-01-12", fallback=False)
    with pytest.raises(card_gateway.NoPartitionError):
        card_gateway.latest_partition_fallback(t, "2026-01-30")
