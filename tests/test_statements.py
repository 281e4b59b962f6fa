import datetime as dt
import os
import random

import pytest
from pyspark.sql import functions as F

from kestrel.plans.statements import current_transactions, export_statements, monthly_statement_export_job, read_statements
from kestrel.sources.tables import load

SCHEMA = "transaction_id string, payment_id string, report_date date, amount double, currency string, raw_json string, etl_loaded_at timestamp"
LOADED = dt.datetime(2025, 5, 1, 10, 0, 0, 123456, dt.timezone.utc)


def test_every_value_reads_back(spark, tmp_path):
    # Invented texts that CSV readers often lose.
    rng = random.Random(1)
    odd = [None, "", " ", '"', '""', "\\", '\\"', "a,b", "line\nbreak", "line\r\nbreak", "\r", "\t x ", "#note", "null", "NULL", "\\N", "ığüşöç 漢字 🙂", '{"a": "b\\"c"}', "''", '"quoted"', "x" * 9000]
    texts = odd + ["".join(rng.choice('a",\\\n\r\t \'') for _ in range(rng.randrange(8))) for _ in range(500)]
    rows = [(f"t{i}", t, dt.date(2025, 1 + i % 3, 5), rng.choice([None, 0.1 + 0.2, -1e-17, 1e300, 5.0]), texts[-1 - i], t, LOADED if i % 5 else None) for i, t in enumerate(texts)]
    txns = spark.createDataFrame(rows, SCHEMA)
    assert export_statements(txns, str(tmp_path / "s")) == ["2025-01-01", "2025-02-01", "2025-03-01"]
    found = read_statements(spark, str(tmp_path / "s"), txns.schema)
    assert {tuple(r) for r in found.drop("statement_month").collect()} == {tuple(r) for r in txns.collect()}
    assert found.filter(F.trunc("report_date", "month") != F.col("statement_month")).isEmpty()


def test_months_are_replaced_alone_and_must_have_rows(spark, tmp_path):
    row = lambda i, month, amount: (i, "p", dt.date(2025, month, 3), amount, "TRY", "{}", LOADED)
    folder = str(tmp_path / "s")
    export_statements(spark.createDataFrame([row("a", 1, 1.0), row("b", 2, 2.0)], SCHEMA), folder)
    files = lambda month: sorted(os.listdir(f"{folder}/statement_month=2025-{month:02d}-01"))
    before = files(1)
    txns = spark.createDataFrame([row("a", 1, 9.0), row("b", 2, 5.0), row("c", 2, 6.0)], SCHEMA)
    export_statements(txns, folder, ["2025-02-01"])
    assert files(1) == before
    assert {(r["transaction_id"], r["amount"]) for r in read_statements(spark, folder, txns.schema).collect()} == {("a", 1.0), ("b", 5.0), ("c", 6.0)}
    with pytest.raises(ValueError, match="2025-04-01"):
        export_statements(txns, str(tmp_path / "none"), ["2025-01-01", "2025-04-01"])
    assert not (tmp_path / "none").exists()


def test_statements_hold_each_current_transaction_once(spark, sf001):
    found = monthly_statement_export_job(spark, sf001)
    txns = load(spark, sf001, "card_txns")
    assert found.count() == found.select("transaction_id").distinct().count() == txns.select("transaction_id").distinct().count()
    want = current_transactions(txns)
    assert found.drop("statement_month").exceptAll(want).isEmpty() and want.exceptAll(found.drop("statement_month")).isEmpty()
