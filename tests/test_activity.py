"""Consent and account-action loads and their rules on hand-made landing files."""

from __future__ import annotations

import datetime as dt
import json
import os
import time

import pytest

from kestrel.operators.tables import read_table
from kestrel.sources import activity


def _land(root, hour_path, name, text):
    folder = os.path.join(root, "success", hour_path)
    os.makedirs(folder, exist_ok=True)
    with open(os.path.join(folder, name), "w") as f:
        f.write(text)


def test_consent_load_drops_extra_fields_and_rules_fire(spark, tmp_path):
    root = str(tmp_path / "landing")
    # Made up for the test: consent records, one outside the platform domain,
    # one without an email, an array file and a corrupt file.
    good = {"userId": "u1", "fullName": "A B", "email": "a@example.test", "isEmailPermitted": True,
            "isSmsPermitted": False, "platform": "IOS", "status": "ACTIVE", "createdAt": "2026-01-10T08:00:00Z"}
    bad = dict(good, userId="u2", platform="SmartTV", email=None)
    _land(root, "2026/01/10/08", "a.json", json.dumps(good))
    _land(root, "2026/01/10/09", "b.json", json.dumps([bad]))
    _land(root, "2026/01/10/09", "c.json", '{"userId": ')
    table = str(tmp_path / "consent")
    activity.load_hours(spark, root, table, "consent")
    rows = read_table(spark, table)
    assert rows.columns == activity.CONSENT_COLUMNS
    assert rows.count() == 2
    assert read_table(spark, table + "_rejects").count() == 1
    v = sorted((r.user_id, r.field, r.rule, r.found) for r in activity.consent_quality_check(rows, "2026-01-10").collect())
    assert v == [("u2", "email", "required", None), ("u2", "platform", "known value", "SmartTV")]


def test_action_fields_kept_only_for_their_events(spark, tmp_path):
    root = str(tmp_path / "landing")
    uid = "0b2c6f7e-1111-4a2b-9c3d-123456789abc"
    # Made up for the test: JSON lines of account actions.
    lines = [
        {"userId": uid, "email": "x@example.test", "status": "SIGNUP", "createdAt": "2026-01-10T08:00:00Z",
         "verificationAt": "2026-01-10T08:00:00Z", "hasTvToken": True},
        {"userId": uid.upper(), "email": "x@example.test", "status": "VERIFY_EMAIL", "createdAt": "2026-01-10T08:05:00Z",
         "verificationAt": None, "hasTvToken": True},
        {"userId": uid, "email": None, "status": "LOGIN", "createdAt": "2026-01-10T08:06:00Z"},
    ]
    _land(root, "2026/01/10/08", "lines.json", "\n".join(json.dumps(x) for x in lines))
    table = str(tmp_path / "actions")
    activity.load_hours(spark, root, table, "action")
    rows = {r.status: r for r in read_table(spark, table).collect()}
    assert rows["SIGNUP"].verification_at is None and rows["SIGNUP"].has_tv_token is True
    assert rows["VERIFY_EMAIL"].has_tv_token is None
    v = sorted((r.field, r.rule) for r in activity.user_action_quality_check(read_table(spark, table)).collect())
    assert v == [
        ("email", "required"),
        ("status", "known value"),
        ("user_id", "lower-case UUID"),
        ("verification_at", "set on verification"),
    ]


@pytest.mark.parametrize("zone", ["UTC", "Europe/Istanbul", "America/New_York"])
def test_reloading_an_hour_replaces_it_in_every_zone(spark, tmp_path, monkeypatch, zone):
    monkeypatch.setenv("TZ", zone)
    time.tzset()
    try:
        root, table, hour = str(tmp_path / "landing"), str(tmp_path / "consent"), dt.datetime(2026, 1, 10, 8)
        # Made up for the test: two hours of consent records and a corrupt file.
        for h in ("08", "09"):
            _land(root, f"2026/01/10/{h}", "a.json", json.dumps({"userId": h, "createdAt": "2026-01-10T08:00:00Z"}))
        _land(root, "2026/01/10/08", "c.json", '{"userId": ')
        activity.load_hours(spark, root, table, "consent")
        for _ in range(2):
            activity.load_hours(spark, root, table, "consent", [hour])
        assert sorted(r.user_id for r in read_table(spark, table).collect()) == ["08", "09"]
        assert read_table(spark, table + "_rejects").count() == 1
    finally:
        monkeypatch.undo()
        time.tzset()
