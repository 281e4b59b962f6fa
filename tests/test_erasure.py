import json

import pytest
from pyspark.sql import functions as F

from kestrel.operators.tables import read_table
from kestrel.plans.erasure import EMPTIED, deleted_users, erased, erasure_summary, personal_data_erasure_job
from kestrel.sources.tables import load

GONE, STAYS = "24363c34-dd80-498d-be6a-cdb8f794a331", "013753ef-1d25-4027-932d-9420c5cba663"  # made up
VALUES = "array<struct<key:string,value:struct<string_value:string,int_value:long>>>"


def test_events_and_records_that_name_a_deleted_user(spark):
    users = spark.createDataFrame([(GONE, "p-1"), ("other", "p-2")], "key string, pseudonym string")
    gid = lambda *ids: [("user_gid", (i, None)) for i in ids] + [("plan", (GONE, 1))]
    events = spark.createDataFrame(
        [(1, STAYS, "d", gid(STAYS)), (2, None, "d", gid(f" {GONE.upper()}")), (3, GONE, "d", None), (4, STAYS, "d", gid("", None, "OTHER", GONE)), (5, None, "d", None)],
        f"n int, user_id string, user_pseudo_id string, user_properties {VALUES}",
    )
    new = erased("app_events", events, users)
    found = {r["n"]: (r["user_id"], r["user_pseudo_id"], r["user_properties"] and [p["value"]["string_value"] for p in r["user_properties"]]) for r in new.collect()}
    assert found == {
        1: (STAYS, "d", [STAYS, GONE]), 2: (None, None, ["p-1", GONE]), 3: ("p-1", None, None), 4: (STAYS, None, ["", None, "p-2", "p-1", GONE]), 5: (None, "d", None),
    }
    assert erasure_summary("app_events", new, users).first()[1:] == (5, 3, 2)
    with pytest.raises(RuntimeError, match="app_events"):
        erasure_summary("app_events", events, users)
    record = lambda buyer: json.dumps({"paymentId": "1", "buyerId": buyer, "cardNumber": "12\"34", "paidPrice": "9.00"})
    txns = spark.createDataFrame([(1, record(GONE)), (2, record(STAYS)), (3, None), (4, "no json")], "n int, raw_json string")
    records = {r["n"]: r["raw_json"] for r in erased("card_txns", txns, users).collect()}
    assert json.loads(records.pop(1)) == {"paymentId": "1", "buyerId": "p-1", "cardNumber": "", "paidPrice": "9.00"}
    assert records == {2: record(STAYS), 3: None, 4: "no json"}


def test_all_tables(spark, odd, tmp_path):
    summary = {r["table_name"]: r for r in personal_data_erasure_job(spark, odd, str(tmp_path)).collect()}
    docs = load(spark, odd, "user_docs")
    gone = {r["key"] for r in deleted_users(docs).collect()}
    assert len(gone) > 5 and set(summary) == set(EMPTIED)
    pseudonyms = set()
    for table in EMPTIED:
        old, new = load(spark, odd, table), read_table(spark, f"{tmp_path}/{table}")
        assert new.schema == old.schema and new.count() == old.count() == summary[table]["rows"]
        text = F.lower(F.to_json(F.struct("*")))
        plain = [g for g in gone if len(g) == 36]
        named = lambda df: df.filter(F.exists(F.array(*map(F.lit, plain)), lambda g: F.contains(text, g) | F.contains(text, F.substring(F.replace(g, F.lit("-"), F.lit("")), 1, 20))))
        assert named(new).isEmpty()
        # Rows that name no deleted user are unchanged, repeats included.
        assert old.count() - named(old).count() >= old.count() - summary[table]["erased_rows"]
        kept = lambda df: df.select(text.alias("t"))
        assert kept(old).exceptAll(kept(new)).count() == summary[table]["erased_rows"]
        if "user_id" in new.columns:
            pseudonyms |= {r[0] for r in new.select("user_id").distinct().collect()} - {r[0] for r in old.select("user_id").distinct().collect()}
    assert summary["sub_log"]["erased_users"] > 0 and len(pseudonyms) <= len(gone)
