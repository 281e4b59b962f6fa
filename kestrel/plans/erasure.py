"""Erasing the personal data of deleted accounts from every table.

Rows stay, so that reports keep their sums. Each deleted user gets one random
pseudonym, the same in all tables, which takes the place of the user id wherever
it stands: in columns, in event properties and inside JSON texts. Other personal
fields of these rows are emptied. New versions of the tables are written beside
the old ones and read back to prove that nothing is left.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.tables import commit, output_table, read_table
from kestrel.session import checkpoint_dir, prepare
from kestrel.sources.tables import load

# Deleted users, of some 100 bytes each, that are sent to all executors at most.
BROADCAST_USERS = 500_000
# Columns that are emptied in the rows of deleted users. City and district stay, as reports count by them.
EMPTIED = {
    "user_docs": ["customerId", "email", "fullName", "birthDate", "address"],
    "sub_log": ["email", "card_number", "apple_original_transaction_id", "google_original_transaction_id"],
    "watch_log": ["user_pseudo_id"],
    "app_events": ["user_pseudo_id"],
    "ad_touches": [],
    "card_txns": [],
}
BUYER = r'("buyerId"\s*:\s*")([^"]*)(")'
# Fields of a gateway record, beside the buyer's id, that tell who paid.
PAYER = r'("(?:email|buyerName|buyerSurname|gsmNumber|identityNumber|cardHolderName|cardNumber|lastFourDigits|address|ip)"\s*:\s*")(?:[^"\\]|\\.)*(")'
LEFT = "left"


def id_key(user_id: Column) -> Column:
    """Ids are the same whatever their case and the space around them."""
    return F.nullif(F.lower(F.trim(user_id)), F.lit(""))


def deleted_users(docs: DataFrame) -> DataFrame:
    """``(key, pseudonym)`` of users whose latest document is DELETED; of documents
    of the same time one suffices. Pseudonyms are drawn at random and kept once."""
    last = F.max(F.struct("etl_date", "updatedAt", F.coalesce(F.col("status") == "DELETED", F.lit(False)).alias("deleted")))
    latest = docs.groupBy(id_key(F.col("userId")).alias("key")).agg(last.alias("last"))
    checkpoint_dir(docs.sparkSession)
    return latest.filter("key is not null and last.deleted").select("key", F.expr("uuid()").alias("pseudonym")).checkpoint()


def _event_ids() -> Column:
    """Ids that an event names as property ``user_gid``."""
    named = F.filter("user_properties", lambda p: p["key"] == "user_gid")
    return F.array_compact(F.array_distinct(F.transform(named, lambda p: id_key(p["value"]["string_value"]))))


def _ids(table: str, rows: DataFrame) -> list[Column]:
    """Every place where a row may name a user."""
    if table == "card_txns":
        return [F.regexp_extract("raw_json", BUYER, 2)]
    if table == "app_events":
        most = rows.agg(F.max(F.size(_event_ids()))).first()[0] or 0
        return [F.col("user_id"), *[F.get(_event_ids(), k) for k in range(most)]]
    return [F.col("userId" if table == "user_docs" else "user_id")]


def _looked_up(rows: DataFrame, ids: list[Column], names: DataFrame) -> DataFrame:
    """``rows`` with ``_key<i>`` and, if ``names(key, pseudonym)`` has it, ``_name<i>`` of each id."""
    small = names.limit(BROADCAST_USERS + 1).count() <= BROADCAST_USERS
    for i, user_id in enumerate(ids):
        # Rows without an id get keys of their own, which spreads them over the tasks.
        rows = rows.withColumn(f"_key{i}", F.coalesce(id_key(user_id), F.concat(F.lit("no id "), F.monotonically_increasing_id().cast("string"))))
        other = names.select(F.col("key").alias(f"_key{i}"), F.col("pseudonym").alias(f"_name{i}"))
        rows = rows.join(F.broadcast(other) if small else other, f"_key{i}", "left")
    return rows


def _replaced(table: str, n_ids: int) -> dict[str, Column]:
    """New values of the columns that hold ids or nested personal fields."""
    name = F.col("_name0")
    if table == "card_txns":
        with_name = F.regexp_replace("raw_json", F.lit(BUYER), F.concat(F.lit("$1"), name, F.lit("$3")))
        return {"raw_json": F.regexp_replace(with_name, PAYER, "$1$2")}
    if table == "app_events":
        new = lambda text: F.coalesce(*[F.when(id_key(text) == F.col(f"_key{i}"), F.col(f"_name{i}")) for i in range(n_ids)], text)
        value = lambda p: p["value"].withField("string_value", F.when(p["key"] == "user_gid", new(p["value"]["string_value"])).otherwise(p["value"]["string_value"]))
        return {"user_id": F.coalesce(name, "user_id"), "user_properties": F.transform("user_properties", lambda p: p.withField("value", value(p)))}
    if table != "user_docs":
        return {"user_id": name}
    # Profile ids begin with the user's id, so they get the beginning of the pseudonym.
    start = F.upper(F.substring(F.replace(name, F.lit("-"), F.lit("")), 1, 20))
    subscription = F.col("subscription")
    for field in ("cardNumber", "googleOriginalTransactionId", "appleOriginalTransactionId"):
        subscription = subscription.withField(field, F.lit(None).cast("string"))
    return {
        "userId": name, "subscription": subscription,
        "profiles": F.transform("profiles", lambda p: p.withField("id", F.concat(start, F.substring(p["id"], 21, 1000)))),
        "cardDetails": F.transform("cardDetails", lambda c: c.withField("lastFourDigits", F.lit(None).cast("string"))),
    }


def erased(table: str, rows: DataFrame, users: DataFrame) -> DataFrame:
    """All ``rows`` of ``table``; those that name one of the deleted ``users`` without their personal data."""
    ids = _ids(table, rows)
    new = _replaced(table, len(ids)) | {c: F.lit(None) for c in EMPTIED[table]}
    theirs = reduce(Column.__or__, [F.col(f"_name{i}").isNotNull() for i in range(len(ids))])
    return _looked_up(rows, ids, users).select(*[F.when(theirs, new[c]).otherwise(F.col(c)).alias(c) if c in new else c for c in rows.columns])


def erasure_summary(table: str, rows: DataFrame, users: DataFrame) -> DataFrame:
    """``(table_name, rows, erased_rows, erased_users)`` of a new version. Raises an
    error if it still names a deleted user or holds an emptied field of theirs."""
    names = users.select(F.col("pseudonym").alias("key"), "pseudonym").unionByName(users.select("key", F.lit(LEFT).alias("pseudonym")))
    ids = _ids(table, rows)
    found = F.array_distinct(F.array_compact(F.array(*[F.col(f"_name{i}") for i in range(len(ids))])))
    full = reduce(Column.__or__, [F.col(c).isNotNull() for c in EMPTIED[table]], F.lit(False))
    counts = _looked_up(rows, ids, names).groupBy(found.alias("who"), ((F.size(found) > 0) & full).alias("full")).count().checkpoint()
    if not counts.filter(F.array_contains("who", LEFT) | F.col("full")).isEmpty():
        raise RuntimeError(f"the new version of {table} still holds personal data of deleted users")
    users_found = counts.select(F.explode("who").alias("user")).agg(F.count_distinct("user").alias("erased_users"))
    total = lambda c: F.coalesce(F.sum(c), F.lit(0))
    return counts.agg(F.lit(table).alias("table_name"), total(F.col("count")).alias("rows"), total(F.when(F.size("who") > 0, F.col("count"))).alias("erased_rows")).crossJoin(users_found)


def personal_data_erasure_job(spark: SparkSession, tables_dir: str, out: str | None = None) -> DataFrame:
    """Write a new version of each table below ``out`` and summarise them."""
    root = output_table(prepare(spark), out, "erased")
    users = deleted_users(load(spark, tables_dir, "user_docs"))
    summaries = []
    for table in EMPTIED:
        commit(erased(table, load(spark, tables_dir, table), users), f"{root}/{table}")
        summaries.append(erasure_summary(table, read_table(spark, f"{root}/{table}"), users))
    return reduce(DataFrame.unionByName, summaries)
