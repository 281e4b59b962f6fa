"""Old-platform paid users and the merged metric series on hand-made rows."""

from __future__ import annotations

import datetime as dt

from kestrel.plans import legacy

T0 = dt.datetime(2025, 1, 1)
T1 = dt.datetime(2025, 3, 1)


def test_legacy_paid_users_rules(spark):
    tx = spark.createDataFrame(
        [("a", T0, T1, "Monthly"), ("b", T0, T1, "Yearly"), ("c", T0, T1, None), ("d", T0, T1, "Monthly"),
         ("e", T0, dt.datetime(2025, 1, 20), "Monthly")],
        "userUUID string, CreatedAt timestamp, ExpiresAt timestamp, subscriptionType string",
    )
    acc = spark.createDataFrame([("f", T0, T1), ("a", T0, T1)], "uuid string, CreatedAt timestamp, ExpiresAt timestamp")
    promos = spark.createDataFrame(
        [("c", 1.0, "FREE"), ("d", 1.0, "X_1D"), ("a", 0.5, "HALF")], "userUUID string, discountRatio double, code string"
    )
    got = sorted(r.user_id for r in legacy.legacy_paid_users(tx, acc, promos, "2025-01-31").collect())
    # b is yearly, c holds a free promotion, e expired; d's code matches the exempt pattern.
    assert got == ["a", "d", "f"]


def test_merge_adds_missing_as_zero_and_counts_paid_distinct(spark):
    d = dt.date(2025, 2, 15)
    a = spark.createDataFrame([(d, "paid_users", 1, 10), (d, "renewals", 6, 3)], "date date, metric string, rownum long, value long")
    b = spark.createDataFrame([(d, "paid_users", 1, 7), (d, "refunds", 9, 2)], "date date, metric string, rownum long, value long")
    ua = spark.createDataFrame([(d, "u1"), (d, "u2")], "date date, user_id string")
    ub = spark.createDataFrame([(d, "u2"), (d, "u3")], "date date, user_id string")
    got = {r.metric: (r.rownum, r.value) for r in legacy.merge_metric_sources(a, b, ua, ub).collect()}
    assert got == {"paid_users": (1, 3), "renewals": (6, 3), "refunds": (9, 2)}


def test_reference_dates():
    assert legacy.reference_dates("2024-03-31") == [
        ("yesterday", "2024-03-30"), ("day_before", "2024-03-29"), ("week_before", "2024-03-23"),
        ("month_before", "2024-02-29"), ("year_before", "2023-03-30"),
    ]
