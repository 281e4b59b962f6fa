"""Provider ledger sign, deduplication and commission rules on hand-made rows."""

from __future__ import annotations

import datetime as dt

import pytest

from kestrel.plans import providers

D = dt.date(2025, 9, 10)
T = dt.datetime(2025, 9, 10, 12, 0)


@pytest.fixture
def fx(spark):
    return spark.createDataFrame(
        [(dt.date(2025, 9, 1), "USD", 1, 40.0, 41.0)],
        "rate_date date, currency_code string, unit long, forex_buying double, forex_selling double",
    )


def test_play_dedup_sign_and_share(spark, fx):
    play = spark.createDataFrame(
        [
            ("o1", T, "p", 10.0, "USD", "Charged", T),
            ("o1", T, "p", 10.0, "USD", "Charged", T + dt.timedelta(hours=1)),  # redelivered
            ("o1", T, "p", 10.0, "USD", "Refund", T),
            ("o2", T, "p", 5.0, "EUR", "Charged", T),  # no EUR rate: dropped
        ],
        "order_id string, charged_at timestamp, product_id string, charged_amount double, currency string, "
        "financial_status string, loaded_at timestamp",
    )
    rows = sorted((r.kind, r.gross_try, round(r.net_try, 6)) for r in providers.play_ledger(play, fx).collect())
    assert rows == [("payment", 400.0, 340.0), ("refund", -400.0, -340.0)]


def test_store_units_and_proceeds(spark, fx):
    store = spark.createDataFrame(
        [("t1", D, 2, 5.0, 3.5, "USD", "USD", T), ("t2", D, -1, 5.0, 3.5, "USD", "USD", T)],
        "transaction_id string, report_date date, units long, customer_price double, proceeds double, "
        "customer_currency string, proceeds_currency string, loaded_at timestamp",
    )
    rows = sorted((r.transaction_id, r.gross_try, r.net_try) for r in providers.store_ledger(store, fx).collect())
    assert rows == [("t1", 400.0, 280.0), ("t2", -200.0, -140.0)]


def test_carrier_filters_status_currency_and_small_amounts(spark):
    carrier = spark.createDataFrame(
        [("c1", 3, 100.0, None, D, T), ("c2", 2, 100.0, "TRY", D, T), ("c3", 3, 1.0, "TRY", D, T), ("c4", 3, 50.0, "USD", D, T)],
        "transaction_id string, status int, amount double, currency string, source_date date, loaded_at timestamp",
    )
    rows = [(r.transaction_id, r.gross_try, r.net_try) for r in providers.carrier_ledger(carrier).collect()]
    assert rows == [("c1", 100.0, 85.0)]
