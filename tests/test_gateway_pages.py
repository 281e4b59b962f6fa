"""Card gateway pages with invented records in both envelopes."""

from __future__ import annotations

import datetime as dt
import json

from kestrel.sources import gateway_pages

DAY, NEXT = dt.date(2026, 1, 1), dt.date(2026, 1, 2)


def _pages(spark, *pages):
    return spark.createDataFrame([(d, b if isinstance(b, str) else json.dumps(b)) for d, b in pages], "report_date date, body string")


def test_aliases_envelopes_and_missing_values(spark):
    first = {"transactionId": "", "paymentTransactionId": 7, "createdDate": "2026-01-01 10:00:00", "paidPrice": 0, "price": "12.50",
             "currency": "TRY", "installment": 3, "threeDS": True, "iyzicoFee": "n/a"}
    rows = gateway_pages.page_transactions(
        _pages(spark, (DAY, {"transactions": [first, first]}), (NEXT, {"data": {"transactions": [{"type": "REFUND"}, None]}}), (NEXT, "no json"))
    ).orderBy("report_date").collect()
    assert len(rows) == 3 and len(rows[0]) == 31
    a, b = rows[0], rows[2]
    assert (a.transaction_id, a.transaction_date, a.amount, a.paid_price, a.price) == ("7", "2026-01-01 10:00:00", 12.5, 0.0, 12.5)
    assert (a.currency, a.transaction_currency, a.installment, a.three_ds, a.fee) == ("TRY", None, 3, "true", None)
    assert json.loads(a.raw_json) == first
    assert (b.transaction_id, b.transaction_status, b.transaction_type, b.transaction_date) == ("", "", "REFUND", "2026-01-02")


def test_loading_a_day_again_replaces_only_that_day(spark, tmp_path):
    table = str(tmp_path / "pages")
    one = {"transactions": [{"transactionId": "a"}]}
    gateway_pages.load_pages(spark, table, _pages(spark, (DAY, one), (NEXT, one)))
    gateway_pages.load_pages(spark, table, _pages(spark, (DAY, {"transactions": [{"transactionId": "b"}]})))
    got = gateway_pages.load_pages(spark, table, _pages(spark, (DAY, {"transactions": [{"transactionId": "b"}]})))
    assert sorted((r.report_date, r.transaction_id) for r in got.collect()) == [(DAY, "b"), (NEXT, "a")]
