"""Gateway payload loaders on hand-made replies."""

from __future__ import annotations

import datetime as dt
import json

from kestrel.sources import gateways


def _write(path, obj):
    path.write_text(obj if isinstance(obj, str) else json.dumps(obj))


def test_virtual_pos_result_as_text_bad_values_and_empty_reply(spark, tmp_path):
    # Made up for the test: two replies, one with the result as JSON text, and an empty one.
    rec = {"OID": "1", "TRX_DATE": "05.08.2025 12:44:53", "VALOR_DATE": "20250806", "TRANSACTION_AMOUNT": "149,90",
           "COMMISION": "n/a", "TRANSACTION_TYPE": "PAYMENT", "CARD_BANK_NAME": " Test Bank ", "TERMINAL_NAME": "", "IS_3D": True,
           "DESCRIPTION": "monthly plan"}
    _write(tmp_path / "a_20250805.json", {"result": json.dumps({"LIST": [rec]})})
    _write(tmp_path / "b_20250806.json", {"result": {"RESPONSE_DATA": [dict(rec, OID="2", TRX_DATE="bad", IS_3D="?")]}})
    _write(tmp_path / "c_20250807.json", {"result": None})
    rows = {r.transaction_id: r for r in gateways.read_virtual_pos_replies(spark, str(tmp_path / "*.json")).collect()}
    assert set(rows) == {"1", "2"}
    assert rows["1"].transaction_amount == 149.9 and rows["1"].commission_amount is None
    assert rows["1"].transaction_ts == dt.datetime(2025, 8, 5, 12, 44, 53)
    assert (rows["1"].card_bank_name, rows["1"].terminal_name, rows["1"].description) == ("Test Bank", None, "monthly plan")
    assert rows["1"].is_3d is True and rows["2"].is_3d is None
    assert rows["2"].transaction_ts is None and rows["2"].source_date == dt.date(2025, 8, 6)


def test_carrier_envelopes_aliases_and_fallbacks(spark, tmp_path):
    # Made up for the test: carrier pages under two envelope layouts.
    _write(tmp_path / "carrier_2025-08-05_p0.json",
           {"transactionList": [{"id": "a", "amount": 10.5, "transactionDate": "2025-08-04T10:00:00", "status": 3}]})
    _write(tmp_path / "carrier_2025-08-05_p1.json",
           {"data": {"items": [{"transactionId": "b", "price": "20", "currency": "usd", "status": "2"}]}})
    rows = {r.transaction_id: r for r in gateways.read_carrier_pages(spark, str(tmp_path / "*.json")).collect()}
    assert rows["a"].amount == 10.5 and rows["a"].currency == "TRY" and rows["a"].source_date == dt.date(2025, 8, 4)
    assert rows["b"].amount == 20.0 and rows["b"].currency == "USD" and rows["b"].status == 2
    assert rows["b"].source_date == dt.date(2025, 8, 5)


def test_settlement_amounts_and_day_first_dates(spark, tmp_path):
    # Made up for the test: one SOAP reply with a single settlement detail.
    xml = (
        '<soap:Envelope xmlns:soap="http://schemas.xmlsoap.org/soap/envelope/"><soap:Body><R>'
        "<DT_Mutabakat_Detay><PROVIZYON_NO>9</PROVIZYON_NO><ISLEM_TARIHI>16.07.2025 21:08:21</ISLEM_TARIHI>"
        "<PROVIZYON_TUTARI>1.234,56</PROVIZYON_TUTARI><KOMISYON_TUTARI>35,80</KOMISYON_TUTARI>"
        "<NET_TUTAR>1.198,76</NET_TUTAR></DT_Mutabakat_Detay></R></soap:Body></soap:Envelope>"
    )
    _write(tmp_path / "settlement_2025-07-16.xml", xml)
    (r,) = gateways.read_settlement_xml(spark, str(tmp_path / "*.xml")).collect()
    assert (r.transaction_id, r.gross_amount, r.commission_amount, r.net_amount) == ("9", 1234.56, 35.8, 1198.76)
    assert r.transaction_ts == dt.datetime(2025, 7, 16, 21, 8, 21) and r.source_date == dt.date(2025, 7, 16)
