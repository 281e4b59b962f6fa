"""App Store report loading: separators, blanks, fallback and bad numbers."""

from __future__ import annotations

import datetime as dt
import gzip
import os

import pytest

from kestrel.operators.tables import read_table
from kestrel.sources import store_reports

HEADER = "Event Date\tCustomer Price\tCustomer Currency\tDeveloper Proceeds\tMarketing Opt-In Duration\tUnits\tRefund\n"


def _report(root, day, body):
    os.makedirs(root, exist_ok=True)
    with gzip.open(os.path.join(root, f"{day}.tsv.gz"), "wt") as f:
        f.write(HEADER + body)


def test_load_with_fallback_and_separators(spark, tmp_path):
    root = str(tmp_path / "reports")
    # Made up for the test: two daily reports with a gap on 2026-01-12.
    _report(root, "2026-01-10", "2026-01-10\t1,234.50\tTRY\t864.15\t\t1\t\n")
    _report(root, "2026-01-11", "2026-01-11\t99.00\tUSD\t69.30\t \t-1\tYes\n")
    assert store_reports.latest_available_report(spark, root, "2026-01-12") == dt.date(2026, 1, 11)
    with pytest.raises(store_reports.ReportNotFound):
        store_reports.latest_available_report(spark, root, "2026-01-12", fallback=False)
    table = str(tmp_path / "table")
    store_reports.load_app_store_reports(spark, root, table, ["2026-01-10", "2026-01-12"])
    rows = sorted(read_table(spark, table).collect(), key=lambda r: r.source_report_date)
    assert [r.source_report_date for r in rows] == [dt.date(2026, 1, 10), dt.date(2026, 1, 11)]
    assert float(rows[0].customer_price) == 1234.5 and rows[0].marketing_opt_in_duration is None
    assert float(rows[1].units) == -1 and rows[1].refund == "Yes"
    # Reloading a date replaces it instead of adding to it.
    store_reports.load_app_store_reports(spark, root, table, ["2026-01-11"])
    assert read_table(spark, table).count() == 2


def test_malformed_number_fails(spark, tmp_path):
    root = str(tmp_path / "reports")
    _report(root, "2026-01-10", "2026-01-10\t12.3.4\tTRY\t1.00\t\t1\t\n")
    with pytest.raises(Exception):
        store_reports.read_app_store_reports(spark, f"{root}/*.tsv.gz").collect()


def _zip(path, members):
    import zipfile

    with zipfile.ZipFile(path, "w") as z:
        for name, text in members.items():
            z.writestr(name, text)


def test_play_archives_every_member_typed(spark, tmp_path):
    root = tmp_path / "play"
    root.mkdir()
    head = "Order Number,Order Charged Date,Order Charged Timestamp,Financial Status,Charged Amount,Currency of Sale\n"
    # Made up for the test: one archive with two CSV members and a note.
    _zip(root / "sales_202601.zip", {
        "a.csv": head + 'GPA.1,2026-01-02,1767312000,Charged,"1,049.00",TRY\n',
        "b.csv": head + "GPA.2,2026-01-20,2026-01-20 10:00:00,Refund,49.00,TRY\n",
        "notes.txt": "ignored",
    })
    rows = {r.order_number: r for r in store_reports.read_play_archives(spark, str(root / "*.zip")).collect()}
    assert set(rows) == {"GPA.1", "GPA.2"}
    assert float(rows["GPA.1"].charged_amount) == 1049.0
    assert rows["GPA.1"].order_charged_timestamp == dt.datetime(2026, 1, 2, 0, 0)
    assert rows["GPA.2"].source_csv == "b.csv" and rows["GPA.2"].source_zip == "sales_202601.zip"
    assert rows["GPA.2"].device_model is None


def test_play_archive_without_required_column_fails(spark, tmp_path):
    root = tmp_path / "play"
    root.mkdir()
    _zip(root / "bad.zip", {"a.csv": "Order Number,Charged Amount\nGPA.1,1.00\n"})
    with pytest.raises(Exception):
        store_reports.read_play_archives(spark, str(root / "*.zip")).collect()
