"""Audience segments: never-watched payers, their weekly history, CRM attributes.

The never-watched segment feeds re-engagement messages: premium users who
pay the full price, allow email and have not watched anything in the months
they paid for. Its weekly history is a type-2 table keyed by user, so that
messages can follow users who start watching.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import iso_week_label, lit_date, utc_date
from kestrel.plans.content import payment_watch_dropoff
from kestrel.plans.health import current_subscription_state
from kestrel.plans.payments import payment_events
from kestrel.plans.subscribers import premium_users
from kestrel.plans.users import crm_payload_batches, latest_docs, parse_iso
from kestrel.session import checkpoint_dir, prepare
from kestrel.settings import DEFAULT
from kestrel.sources.tables import Tables

FULL_PRICE_MINOR = 14900

HISTORY_COLUMNS = [
    "user_id", "email_address", "is_email_permitted", "status", "effective_start_ts", "effective_end_ts",
    "is_current", "last_seen_snapshot_ts", "last_snapshot_week",
]


def _has_promotion():
    return F.exists(F.coalesce("applied_promotions", F.array()), lambda p: p["promotionId"].isNotNull())


def never_watched_payers(
    dropoff: DataFrame,
    premium: DataFrame,
    subs: DataFrame,
    docs: DataFrame,
    full_price_minor: int = FULL_PRICE_MINOR,
) -> DataFrame:
    """Premium users labelled never-watched whose latest ACTIVE row charges
    the full price and whose latest document allows email.

    The entry type comes from the first ACTIVE row: ``freetrial`` (no
    promotion and 7 or 8 days of validity), ``promo`` (a promotion with an
    id), ``paid`` (the full price) or ``other``. First and latest rows are
    aggregates per user, combined on the map side.
    """
    checkpoint_dir(subs.sparkSession)
    # All joins are by user, so Spark would run them in one stage, whose tasks
    # hold the sorted payments, watches and documents together.
    cands = (
        dropoff.filter(F.col("segment") == "never_watched").select("user_id")
        .join(premium.select("user_id"), "user_id", "left_semi")
        .distinct()
        .checkpoint()
    )
    trial = ~_has_promotion() & F.datediff(utc_date("valid_until"), utc_date("created_at")).isin(7, 8)
    # Reduced to what the ends need before the join, which would else sort the promotion lists of all rows.
    evt = F.struct("created_at", "amount", _has_promotion().alias("has_promotion"), trial.alias("is_free_trial"))
    active = subs.filter((F.col("status") == "ACTIVE") & F.col("user_id").isNotNull()).select("user_id", evt.alias("evt")).join(cands, "user_id", "left_semi")
    ends = active.groupBy("user_id").agg(F.min("evt").alias("first"), F.max("evt").alias("last"))
    entry = (
        F.when(F.col("first.is_free_trial"), "freetrial")
        .when(F.col("first.has_promotion"), "promo")
        .when(F.col("first.amount") == full_price_minor, "paid")
        .otherwise("other")
    )
    doc = latest_docs(docs).select(
        F.col("userId").alias("user_id"),
        F.trim("email").alias("email_address"),
        F.col("communicationConsent.isEmailPermitted").alias("is_email_permitted"),
    )
    return (
        ends.filter(F.col("last.amount") == full_price_minor)
        .join(doc, "user_id")
        .filter(F.col("is_email_permitted"))
        .select(
            "user_id", "email_address", "is_email_permitted", entry.alias("entry_type"),
            F.col("first.created_at").alias("entry_created_at"), F.col("first.amount").alias("entry_amount"),
            F.col("last.created_at").alias("latest_created_at"), F.col("last.amount").alias("latest_amount"),
        )
    )


def empty_history(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "user_id string, email_address string, is_email_permitted boolean, status string, "
        "effective_start_ts timestamp, effective_end_ts timestamp, is_current boolean, "
        "last_seen_snapshot_ts timestamp, last_snapshot_week string",
    )


def never_watched_history_step(
    history: DataFrame,
    snapshot: DataFrame,
    watch: DataFrame,
    premium: DataFrame,
    at: str,
    lookback_days: int = 30,
    grace_days: int = 3,
    open_end: str = DEFAULT.open_end,
) -> DataFrame:
    """One weekly run of the never-watched type-2 history at instant ``at``.

    Snapshot users whose current row has another status get it closed, and
    every snapshot user without a current never-watched row gets one opened.
    Users whose current row is never-watched but who left the snapshot, have
    watched within ``lookback_days + grace_days`` days and are still premium
    move to ``watched``. Every opened row is stamped with its ISO week.
    """
    ts = F.to_timestamp(F.lit(at))
    end = F.to_timestamp(F.lit(open_end))
    week = iso_week_label(F.to_date(ts))
    snap = snapshot.select("user_id", "email_address", "is_email_permitted").dropDuplicates(["user_id"])
    in_snap = snap.select("user_id", F.lit(True).alias("_in_snap"))
    since = F.date_sub(F.to_date(ts), lookback_days + grace_days)
    watchers = watch.filter(F.col("user_id").isNotNull() & (F.col("event_date") >= since) & (F.col("event_date") <= F.to_date(ts))).select("user_id").distinct()
    still = premium.select("user_id").distinct()
    moving = (
        history.filter(F.col("is_current") & (F.col("status") == "never_watched"))
        .select("user_id", "email_address", "is_email_permitted")
        .join(in_snap, "user_id", "left_anti")
        .join(watchers, "user_id", "left_semi")
        .join(still, "user_id", "left_semi")
    )
    closing = (
        history.filter(F.col("is_current") & (F.col("status") != "never_watched")).select("user_id")
        .join(in_snap, "user_id", "left_semi")
        .unionByName(moving.select("user_id"))
        .withColumn("_close", F.lit(True))
    )
    closed = history.join(closing, "user_id", "left").select(
        "user_id", "email_address", "is_email_permitted", "status", "effective_start_ts",
        F.when(F.col("is_current") & F.col("_close").isNotNull(), ts).otherwise(F.col("effective_end_ts")).alias("effective_end_ts"),
        (F.col("is_current") & F.col("_close").isNull()).alias("is_current"),
        "last_seen_snapshot_ts", "last_snapshot_week",
    )
    has_current_never = history.filter(F.col("is_current") & (F.col("status") == "never_watched")).select("user_id")
    opened_never = snap.join(has_current_never, "user_id", "left_anti").select(
        "user_id", "email_address", "is_email_permitted", F.lit("never_watched").alias("status"),
        ts.alias("effective_start_ts"), end.alias("effective_end_ts"), F.lit(True).alias("is_current"),
        ts.alias("last_seen_snapshot_ts"), week.alias("last_snapshot_week"),
    )
    opened_watched = moving.select(
        "user_id", "email_address", "is_email_permitted", F.lit("watched").alias("status"),
        ts.alias("effective_start_ts"), end.alias("effective_end_ts"), F.lit(True).alias("is_current"),
        ts.alias("last_seen_snapshot_ts"), week.alias("last_snapshot_week"),
    )
    return closed.unionByName(opened_never).unionByName(opened_watched).select(*HISTORY_COLUMNS)


def never_watched_snapshot(subs: DataFrame, fx: DataFrame, watch: DataFrame, docs: DataFrame, day: str) -> tuple[DataFrame, DataFrame, DataFrame]:
    """The never-watched payers, the premium users and the watch rows as
    known at the end of ``day``."""
    cutoff = F.to_timestamp(F.date_add(lit_date(day), 1))
    subs_then = subs.filter(F.col("inserted_date") < cutoff)
    watch_then = watch.filter(F.col("event_date") <= lit_date(day))
    docs_then = docs.filter(F.col("etl_date") < cutoff)
    checkpoint_dir(subs.sparkSession)
    # The snapshot and the step of the history both use the premium users.
    premium = premium_users(subs_then, day).select("user_id").checkpoint()
    dropoff = payment_watch_dropoff(payment_events(subs_then, fx, day), watch_then)
    return never_watched_payers(dropoff, premium, subs_then, docs_then), premium, watch_then


def never_watched_weekly_segments(
    subs: DataFrame, fx: DataFrame, watch: DataFrame, docs: DataFrame, run_days: Sequence[str]
) -> DataFrame:
    """Type-2 never-watched history after one run per day in ``run_days``.

    Each run sees the tables as they were at the end of its day. The history
    is checkpointed after every run to keep the plan short.
    """
    spark = subs.sparkSession
    checkpoint_dir(spark)
    history = empty_history(spark)
    for day in run_days:
        snap, premium, watch_then = never_watched_snapshot(subs, fx, watch, docs, day)
        at = f"{day} 23:00:00"
        # The step uses the snapshot three times; planned into one stage, its
        # sorts would hold their memory together.
        history = never_watched_history_step(history, snap.checkpoint(), watch_then, premium, at).checkpoint()
    return history


def crm_user_attributes(subs: DataFrame, docs: DataFrame, day: str, cutover: str = "2025-02-03") -> DataFrame:
    """CRM attributes of the users whose document was extracted on ``day``.

    ``subscription`` is true for ACTIVE or CANCELED, null without any status,
    else false, from the merged subscription state (falling back to the
    document). Cancel and churn dates are the user's latest CANCELED and
    EXPIRED log rows; the trial flag holds when ``day`` lies within the
    document's trial; the signup date is the latest agreement signature over
    all the user's documents; consent comes from the latest document.
    Times are ISO-8601 text in UTC with a ``Z``.
    """
    iso = "yyyy-MM-dd'T'HH:mm:ss.SSS'Z'"
    d = lit_date(day)
    loaded = latest_docs(docs.filter(utc_date("etl_date") == d))
    state = current_subscription_state(subs, docs, cutover).select("user_id", F.col("status").alias("state_status"))
    events = subs.filter(F.col("user_id").isNotNull() & F.col("status").isin("CANCELED", "EXPIRED")).groupBy("user_id").agg(
        F.max(F.when(F.col("status") == "CANCELED", F.col("created_at"))).alias("cancel_at"),
        F.max(F.when(F.col("status") == "EXPIRED", F.col("created_at"))).alias("churn_at"),
    )
    signed = docs.filter(F.col("userId").isNotNull()).groupBy(F.col("userId").alias("user_id")).agg(
        F.max(F.array_max(F.transform(F.coalesce("agreements", F.array()), lambda a: parse_iso(a["signedAt"])))).alias("signed_at")
    )
    j = (
        loaded.select(
            F.col("userId").alias("user_id"), F.trim("email").alias("email"),
            F.col("subscription.status").alias("doc_status"),
            F.to_date(parse_iso("freeTrialStartDate")).alias("trial_start"),
            F.to_date(parse_iso("freeTrialEndDate")).alias("trial_end"),
            F.col("communicationConsent.isEmailPermitted").alias("email_permitted"),
        )
        .join(state, "user_id", "left")
        .join(events, "user_id", "left")
        .join(signed, "user_id", "left")
    )
    status = F.coalesce("state_status", "doc_status")
    return j.select(
        F.col("user_id").alias("uuid"),
        "email",
        F.when(status.isin("ACTIVE", "CANCELED"), True).when(status.isNull(), None).otherwise(False).alias("subscription"),
        F.date_format("cancel_at", iso).alias("cancel_request_date"),
        F.coalesce((F.col("trial_start") <= d) & (d <= F.col("trial_end")), F.lit(False)).alias("free_trial"),
        F.date_format("churn_at", iso).alias("churn_date"),
        F.date_format("signed_at", iso).alias("signup_date"),
        "email_permitted",
    ).filter(F.col("uuid").isNotNull() | F.col("email").isNotNull())


CRM_ATTRIBUTE_FIELDS = ("subscription", "cancel_request_date", "free_trial", "churn_date", "signup_date", "email_permitted")


def crm_user_attribute_push(subs: DataFrame, docs: DataFrame, day: str, batch_size: int = 500) -> DataFrame:
    """The day's CRM attributes as upsert payloads of at most ``batch_size`` users."""
    return crm_payload_batches(crm_user_attributes(subs, docs, day), batch_size=batch_size, custom=CRM_ATTRIBUTE_FIELDS)


# ---------------------------------------------------------------- jobs


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, tables_dir)


def never_watched_payers_job(spark: SparkSession, tables_dir: str, day: str = "2026-01-31") -> DataFrame:
    t = _t(spark, tables_dir)
    snap, _premium, _watch = never_watched_snapshot(t.sub_log, t.fx_rates, t.watch_log, t.user_docs, day)
    return snap


def never_watched_weekly_segments_job(spark: SparkSession, tables_dir: str, start: str = "2025-12-29", end: str = "2026-01-31") -> DataFrame:
    """One run a week from ``start`` up to ``end``."""
    t = _t(spark, tables_dir)
    first, last = dt.date.fromisoformat(start), dt.date.fromisoformat(end)
    runs = [str(first + dt.timedelta(days)) for days in range(0, (last - first).days + 1, 7)]
    return never_watched_weekly_segments(t.sub_log, t.fx_rates, t.watch_log, t.user_docs, runs)


def crm_user_attribute_push_job(spark: SparkSession, tables_dir: str, day: str = "2026-01-15") -> DataFrame:
    t = _t(spark, tables_dir)
    return crm_user_attribute_push(t.sub_log, t.user_docs, day)


def segment_changes(history: DataFrame, start: str | None = None, end: str | None = None, load_date: str | None = None) -> DataFrame:
    """Current history rows to push downstream: those opened in the
    half-open interval ``[start, end)``, or those stamped on ``load_date``."""
    cur = history.filter(F.col("is_current"))
    if load_date is not None:
        return cur.filter(F.to_date("last_seen_snapshot_ts") == lit_date(load_date))
    if start is None or end is None:
        raise ValueError("give start and end, or load_date")
    return cur.filter((F.col("effective_start_ts") >= F.to_timestamp(F.lit(start))) & (F.col("effective_start_ts") < F.to_timestamp(F.lit(end))))


def segment_change_feed(history: DataFrame, docs: DataFrame, start: str, end: str) -> DataFrame:
    """Users whose current segment was opened in ``[start, end)``, to be sent on.

    Email consent is that of the user's latest document, so a withdrawal after
    the segment was opened counts; of two documents extracted at the same
    instant, the one without consent holds.
    """
    permitted = F.coalesce("communicationConsent.isEmailPermitted", F.lit(False))
    consent = docs.groupBy(F.col("userId").alias("user_id")).agg(
        F.max(F.struct("etl_date", (~permitted).alias("withheld")))["withheld"].alias("withheld")
    )
    return segment_changes(history, start, end).join(consent, "user_id", "left").select(
        "user_id", "email_address", "status",
        F.coalesce(~F.col("withheld"), "is_email_permitted", F.lit(False)).alias("is_email_permitted"),
        F.col("effective_start_ts").alias("changed_at"),
    )


def segment_change_feed_job(spark: SparkSession, tables_dir: str, start: str = "2026-01-26", end: str = "2026-02-02") -> DataFrame:
    """The changes of the weekly runs within ``[start, end)``."""
    history = never_watched_weekly_segments_job(spark, tables_dir)
    return segment_change_feed(history, _t(spark, tables_dir).user_docs, start, end)
