import datetime as dt
import random

from kestrel.operators.sweep import count_covering, latest_state
from kestrel.plans.campaigns import campaign_conversions, campaign_daily_cumulative
from kestrel.plans.health import monthly_growth_engagement

DAY = dt.date(2025, 1, 1)


def on(n):
    return None if n is None else DAY + dt.timedelta(n)


def test_counts_equal_a_comparison_with_every_interval(spark):
    rng = random.Random(4)
    user = lambda: rng.choice(["busy", "busy", "a", "b", None])
    points = [(user(), on(rng.randrange(40)), i) for i in range(300)] + [("a", None, -1)]
    spans = [(user(), rng.choice(["trial", "paid", "other"]), on(rng.randrange(40)), on(rng.choice([None, *range(45)]))) for _ in range(200)]
    found = count_covering(
        spark.createDataFrame(points, "who string, d date, n int"), spark.createDataFrame(spans, "who string, kind string, lo date, hi date"), "who", "d", ["trial", "paid"]
    ).collect()
    assert len(found) == len(points)
    for r in found:
        for kind in ("trial", "paid"):
            # Users without an id are one key, as in any grouping.
            held = sum(w == r["who"] and k == kind and b is not None and r["d"] is not None and a <= r["d"] <= b for w, k, a, b in spans)
            assert r[kind] == held


def test_latest_state(spark):
    states = spark.createDataFrame([("a", on(3), "x"), ("a", on(7), "y"), ("b", on(1), "z")], "who string, d date, platform string")
    points = spark.createDataFrame([("a", on(k), k) for k in range(9)] + [("c", on(5), 5)], "who string, d date, n int")
    found = {(r["who"], r["n"]): r["platform"] for r in latest_state(points, states, "who", "d", "platform").collect()}
    assert found == {("a", k): None if k < 3 else "x" if k < 7 else "y" for k in range(9)} | {("c", 5): None}


def at(day, hour=0):
    return dt.datetime(2025, 1, 1, hour, tzinfo=dt.timezone.utc) + dt.timedelta(day)


def test_first_conversion_skips_own_promotion_and_earlier_hours(spark):
    members = spark.createDataFrame(
        [("u", "DISCOUNT", "one", "p1", at(5, 12)), ("u", "DISCOUNT", "two", "p2", at(5, 12)), ("u", "DISCOUNT", "three", None, at(20)), ("v", "DISCOUNT", "one", "p1", at(5))],
        "user_id string, campaign string, campaign_detail string, promotionId string, valid_until timestamp",
    )
    pay = lambda day, hour, amount, *promos: ("u", at(day, hour), at(day + 30), amount, amount, "IYZICO", [(p,) for p in promos])
    subs = spark.createDataFrame(
        [pay(5, 11, 1), pay(5, 13, 2, "p1", None), pay(6, 1, 3, "p1"), pay(6, 2, 4, "p3"), pay(9, 1, 5), pay(21, 1, 6, "p1")],
        "user_id string, created_at timestamp, valid_until timestamp, amount long, amount_before_promotions long, payment_option string, applied_promotions array<struct<promotionId:string>>",
    )
    found = {(r["user_id"], r["campaign_detail"]): r["conversion_amount"] for r in campaign_conversions(members, subs).collect()}
    assert found == {("u", "one"): 4, ("u", "two"): 2, ("u", "three"): 6}


def test_viewer_days_count_as_trial_first(spark):
    subs = spark.createDataFrame(
        [("u", 500, at(0, 1), at(20), at(0), at(4)), ("u", 500, at(0, 1), at(20), at(0), at(4)), ("v", 500, at(40), at(70), None, None), ("w", 0, at(0), at(30), None, None)],
        "user_id string, amount long, created_at timestamp, valid_until timestamp, free_trial_start_date timestamp, free_trial_end_date timestamp",
    )
    watch = spark.createDataFrame(
        [("u", on(2), "a", 1, 200.0), ("u", on(2), "b", 1, 100.0), ("u", on(3), "a", 2, 299.0), ("u", on(10), "a", 3, 400.0), ("u", on(11), "a", 3, 400.0), ("v", on(35), "a", 4, 900.0), ("v", on(45), "a", 4, 900.0), ("w", on(5), "a", 5, 900.0)],
        "user_id string, event_date date, video_id string, ga_session_id long, watch_time_second double",
    )
    # Registrations of an earlier year count in the running total only.
    docs = spark.createDataFrame(
        [("u", "2024-06-01T00:00:00Z", "2025-01-01T00:00:00Z", at(0)), ("v", "2025-01-05T00:00:00Z", "2025-01-05T00:00:00Z", at(5))],
        "userId string, createdAt string, updatedAt string, etl_date timestamp",
    )
    jan, feb = monthly_growth_engagement(subs, watch, docs, "2025-01-01", "2025-02-28").orderBy("month").collect()
    assert (jan["trial_viewer_days"], jan["paid_viewer_days"], jan["trial_viewers"], jan["paid_viewers"], jan["views"]) == (1, 2, 1, 1, 5)
    assert (feb["trial_viewer_days"], feb["paid_viewer_days"], feb["paid_viewers"], feb["watch_minutes"]) == (0, 1, 1, 30.0)
    assert (jan["registrations"], jan["cumulative_registrations"], feb["cumulative_registrations"]) == (1, 2, 2)


def test_cumulative_platform_moves_members_between_rows(spark):
    promo = [("p1", "intro", at(1))]
    row = lambda user, status, created, valid, amount: (user, "e", status, at(created), at(valid), amount, amount, "IYZICO", at(created), promo)
    subs = spark.createDataFrame(
        [row("u", "ACTIVE", 1, 10, 5), row("v", "ACTIVE", 1, 3, 5), ("v", "e", "EXPIRED", at(4), at(3), 0, 5, "IYZICO", at(4), None), ("v", "e", "ACTIVE", at(6), at(36), 5, 5, "IYZICO", at(6), None)],
        "user_id string, email string, status string, created_at timestamp, valid_until timestamp, amount long, amount_before_promotions long, payment_option string, inserted_date timestamp, "
        "applied_promotions array<struct<promotionId:string,name:string,applyDate:timestamp>>",
    )
    promos = spark.createDataFrame([("p1", "intro", "DISCOUNT")], "promotionId string, name string, type string")
    # One short web day, then more hours on iOS: the member moves from Unknown to Web to iOS.
    watch = spark.createDataFrame(
        [("u", on(0), "mobile", "ANDROID", 999.0), ("u", on(3), "desktop", "WEB", 60.0), ("u", on(5), "mobile", "IOS", 90.0), ("v", on(5), "smart tv", "X", 10.0)],
        "user_id string, event_date date, device_category string, device_platform string, watch_time_second double",
    )
    grid = campaign_daily_cumulative(subs, promos, watch, "2025-01-01", "2025-01-12").collect()
    cell = {(r["day"].day - 1, r["platform"]): r for r in grid}
    assert len(grid) == 12 * 5
    used = {d: {p: cell[d, p]["total_used_users"] for p in ("Unknown", "Web", "iOS", "TV") if cell[d, p]["total_used_users"]} for d in range(12)}
    assert used == {0: {}, 1: {"Unknown": 2}, 2: {"Unknown": 2}, 3: {"Unknown": 1, "Web": 1}, 4: {"Unknown": 1, "Web": 1}} | {d: {"iOS": 1, "TV": 1} for d in range(5, 12)}
    assert cell[1, "Unknown"]["new_subscribers"] == 2 and sum(r["new_subscribers"] for r in grid) == 2
    assert cell[4, "Unknown"]["churn_events"] == 1 and sum(r["churn_events"] for r in grid) == 1
    assert cell[6, "TV"]["conversions"] == 1 and sum(r["conversions"] for r in grid) == 1
    assert [cell[10, "iOS"]["active_subscribers"], cell[11, "iOS"]["active_subscribers"], cell[3, "Unknown"]["active_subscribers"], cell[4, "Unknown"]["active_subscribers"]] == [1, 0, 1, 0]
