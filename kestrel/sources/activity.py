"""Hourly consent and account-action feeds: loading and quality rules.

Both feeds land as JSON under ``<root>/success/YYYY/MM/DD/HH/`` like the
subscription feed (one object, an array or JSON lines per file) and are
scanned with the same quarantine. Consent records become the consent table
in snake case with only the target's columns; account actions keep their
event-specific fields only for the events that define them.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Iterable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import lit_date
from kestrel.sources.landing import load_landed_hours

CONSENT_RECORD = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("fullName", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("isEmailPermitted", T.BooleanType()),
        T.StructField("isSmsPermitted", T.BooleanType()),
        T.StructField("platform", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("createdAt", T.StringType()),
    ]
)
# Columns of the consent table, in order; record fields outside it are dropped.
CONSENT_COLUMNS = ["user_id", "full_name", "email", "is_email_permitted", "platform", "status", "created_at", "inserted_date"]

ACTION_RECORD = T.StructType(
    [
        T.StructField("userId", T.StringType()),
        T.StructField("email", T.StringType()),
        T.StructField("status", T.StringType()),
        T.StructField("createdAt", T.StringType()),
        T.StructField("verificationAt", T.StringType()),
        T.StructField("hasTvToken", T.BooleanType()),
    ]
)
ACTION_COLUMNS = ["user_id", "email", "status", "created_at", "verification_at", "has_tv_token", "inserted_date"]

CONSENT_PLATFORMS = ("UNKNOWN", "ANDROID", "WEB", "IOS")
ACTION_STATUSES = ("DELETE_ACCOUNT", "VERIFY_EMAIL", "SIGNUP")
LOWER_UUID_RX = r"^[0-9a-f]{8}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{4}-[0-9a-f]{12}\z"


def snake_case(name: str) -> str:
    out = []
    for ch in name:
        if ch.isupper():
            out.append("_" + ch.lower())
        else:
            out.append(ch)
    return "".join(out).lstrip("_")


def _inserted(folder_hour: Column) -> Column:
    return folder_hour + F.expr("interval 1 hour")


def normalize_consents(records: DataFrame) -> DataFrame:
    """Consent records to the consent table: snake-case names, only the
    target's columns, ISO times parsed, and the load hour stamped."""
    r = F.col("r")
    present = {snake_case(f.name): r[f.name] for f in CONSENT_RECORD.fields}
    present["created_at"] = F.try_to_timestamp(r["createdAt"])
    present["inserted_date"] = _inserted(F.col("folder_hour"))
    return records.select(*[present[c].alias(c) for c in CONSENT_COLUMNS])


def normalize_user_actions(records: DataFrame) -> DataFrame:
    """Account actions: the verification time only on VERIFY_EMAIL, the TV
    token flag only on SIGNUP."""
    r = F.col("r")
    status = r["status"]
    return records.select(
        r["userId"].alias("user_id"),
        r["email"].alias("email"),
        status.alias("status"),
        F.try_to_timestamp(r["createdAt"]).alias("created_at"),
        F.when(status == "VERIFY_EMAIL", F.try_to_timestamp(r["verificationAt"])).alias("verification_at"),
        F.when(status == "SIGNUP", r["hasTvToken"]).alias("has_tv_token"),
        _inserted(F.col("folder_hour")).alias("inserted_date"),
    )


def load_hours(
    spark: SparkSession, root: str, table_root: str, kind: str, hours: Iterable[dt.datetime] | None = None
) -> tuple[str, str]:
    """Load landing hours of ``kind`` (``consent`` or ``action``) into the
    table, replacing those hours; unreadable files go to ``<table>_rejects``.
    Returns both committed version folders."""
    schema, normalize = {"consent": (CONSENT_RECORD, normalize_consents), "action": (ACTION_RECORD, normalize_user_actions)}[kind]
    return load_landed_hours(spark, root, table_root, schema, normalize, hours)


def _violations(df: DataFrame, rules: list[tuple[str, str, Column]], day: str | None) -> DataFrame:
    """One row per record and broken rule ``(field, rule, fault)``, with the
    value found, for one load day or all of them."""
    d = df if day is None else df.filter(F.to_date("inserted_date") == lit_date(day))
    broken = F.array_compact(F.array(*[
        F.when(F.coalesce(fault, F.lit(False)), F.struct(F.lit(field).alias("field"), F.lit(rule).alias("rule"), F.col(field).cast("string").alias("found")))
        for field, rule, fault in rules
    ]))
    return d.select("user_id", F.to_date("inserted_date").alias("load_day"), F.explode(broken).alias("fault")).select("user_id", "load_day", "fault.*")


def _required(*fields: str) -> list[tuple[str, str, Column]]:
    return [(f, "required", F.col(f).isNull()) for f in fields]


def consent_quality_check(consents: DataFrame, day: str | None = None) -> DataFrame:
    """Consent records that lack a field or name an unknown platform."""
    rules = _required("status", "user_id", "full_name", "email", "is_email_permitted", "platform", "created_at", "inserted_date")
    return _violations(consents, [*rules, ("platform", "known value", ~F.col("platform").isin(*CONSENT_PLATFORMS))], day)


def user_action_quality_check(actions: DataFrame, day: str | None = None) -> DataFrame:
    """Account actions that lack a field, name an unknown action, carry a
    malformed user id, or report a verification without its time."""
    rules = [
        *_required("status", "user_id", "email", "created_at", "inserted_date"),
        ("status", "known value", ~F.col("status").isin(*ACTION_STATUSES)),
        ("user_id", "lower-case UUID", ~F.col("user_id").rlike(LOWER_UUID_RX)),
        ("verification_at", "set on verification", (F.col("status") == "VERIFY_EMAIL") & F.col("verification_at").isNull()),
    ]
    return _violations(actions, rules, day)
