"""One signed payment ledger over every payment provider, and its KPIs.

Each provider reports in its own shape: the Play store by order and
financial status, the App Store by units and proceeds, the card gateway by
transaction with reversals, the carrier by billing status. Each feed is
deduplicated on its own key (the latest load wins), converted to the base
currency at the latest bulletin rate on or before its date, signed (refunds
negative) and given its net after the provider's commission. The union is
the ledger that finance KPIs read.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import lit_date, month_start, norm
from kestrel.operators.core import fx_convert, latest_per_key
from kestrel.plans.card_gateway import card_gateway_net_ledger

# Share of the charged amount the business keeps, per provider.
PLAY_NET_SHARE = 0.85
CARRIER_NET_SHARE = 0.85
# Carrier billing status of a completed charge, and the smallest real charge.
CARRIER_PAID_STATUS = 3
MIN_REAL_PAYMENT = 1.01

LEDGER_COLUMNS = [
    "provider", "transaction_id", "event_date", "kind", "currency", "gross_try", "net_try", "commission_try",
]


def _finish(df: DataFrame, provider: str) -> DataFrame:
    return df.select(
        F.lit(provider).alias("provider"),
        F.col("transaction_id").cast("string").alias("transaction_id"),
        "event_date",
        F.when(F.col("gross_try") < 0, "refund").otherwise("payment").alias("kind"),
        "currency",
        "gross_try",
        "net_try",
        (F.col("gross_try") - F.col("net_try")).alias("commission_try"),
    )


def play_ledger(play: DataFrame, fx: DataFrame) -> DataFrame:
    """Play orders: one row per (order, financial status), refunds negative,
    net at the store's share of the charged amount."""
    cur = latest_per_key(
        play, ["order_id", F.upper(F.trim("financial_status"))], [F.col("loaded_at").desc(), F.col("charged_amount").desc()]
    ).select(
        F.col("order_id").alias("transaction_id"),
        F.to_date("charged_at").alias("event_date"),
        norm("currency").alias("currency"),
        F.when(F.upper(F.trim("financial_status")) == "REFUND", -F.abs("charged_amount")).otherwise(F.abs("charged_amount")).alias("amt"),
    )
    conv = fx_convert(cur, fx, "currency", "event_date", how="inner")
    gross = F.col("amt") * F.col("rate")
    return _finish(conv.withColumn("gross_try", gross).withColumn("net_try", gross * PLAY_NET_SHARE), "play_store")


def store_ledger(store: DataFrame, fx: DataFrame) -> DataFrame:
    """App Store report rows: gross is price x units at the customer
    currency's rate; net is proceeds x |units| at the proceeds currency's
    rate, negated for refunds (negative units)."""
    cur = latest_per_key(store, ["transaction_id", "report_date"], [F.col("loaded_at").desc()]).select(
        "transaction_id",
        F.col("report_date").alias("event_date"),
        "units",
        "customer_price",
        "proceeds",
        norm("customer_currency").alias("currency"),
        norm("proceeds_currency").alias("proceeds_currency"),
    )
    g = fx_convert(cur, fx, "currency", "event_date", how="inner").withColumnRenamed("rate", "g_rate").drop("rate_date")
    n = fx_convert(g, fx, "proceeds_currency", "event_date", how="inner")
    sign = F.when(F.col("units") < 0, -1.0).otherwise(1.0)
    return _finish(
        n.withColumn("gross_try", F.col("customer_price") * F.col("units") * F.col("g_rate")).withColumn(
            "net_try", sign * F.col("proceeds") * F.abs("units") * F.col("rate")
        ),
        "app_store",
    )


def carrier_ledger(carrier: DataFrame) -> DataFrame:
    """Completed carrier charges in TRY (no currency means TRY) over the
    smallest real amount, net at the carrier's share."""
    cur = latest_per_key(carrier, ["transaction_id"], [F.col("loaded_at").desc()]).filter(
        (F.col("status") == CARRIER_PAID_STATUS)
        & (F.coalesce(norm("currency"), F.lit("TRY")) == "TRY")
        & (F.col("amount") > MIN_REAL_PAYMENT)
    )
    return _finish(
        cur.select(
            "transaction_id", F.col("source_date").alias("event_date"), F.lit("TRY").alias("currency"),
            F.col("amount").alias("gross_try"), (F.col("amount") * CARRIER_NET_SHARE).alias("net_try"),
        ),
        "carrier",
    )


def card_ledger(card_txns: DataFrame) -> DataFrame:
    """Card gateway rows in TRY: payouts, and reversals at the payment's payout ratio."""
    return _finish(card_gateway_net_ledger(card_txns).withColumn("currency", F.lit("TRY")), "card_gateway")


def provider_ledger(play: DataFrame, store: DataFrame, card_txns: DataFrame, carrier: DataFrame, fx: DataFrame) -> DataFrame:
    return (
        play_ledger(play, fx)
        .unionByName(store_ledger(store, fx))
        .unionByName(card_ledger(card_txns))
        .unionByName(carrier_ledger(carrier))
    )


def provider_kpis(ledger: DataFrame, start: str, end: str) -> DataFrame:
    """One row for the period ``[start, end]`` and one for the calendar
    month before ``start``: payments (over the smallest real amount), refunds,
    gross, commissions, net, mean net per payment and the providers seen."""
    s, e = lit_date(start), lit_date(end)
    prev_lo = F.add_months(month_start(s), -1)
    prev_hi = F.date_sub(month_start(s), 1)
    period = (
        F.when(F.col("event_date").between(s, e), "period")
        .when(F.col("event_date").between(prev_lo, prev_hi), "previous_month")
    )
    rows = ledger.withColumn("period", period).filter(F.col("period").isNotNull())
    pay = F.col("gross_try") > MIN_REAL_PAYMENT
    return rows.groupBy("period").agg(
        F.count(F.when(pay, 1)).alias("payments"),
        F.count(F.when(F.col("kind") == "refund", 1)).alias("refunds"),
        F.sum(F.when(F.col("kind") == "refund", F.col("gross_try")).otherwise(0.0)).alias("refunds_try"),
        F.sum("gross_try").alias("gross_try"),
        F.sum("commission_try").alias("commission_try"),
        F.sum("net_try").alias("net_try"),
        F.try_divide(F.sum(F.when(pay, F.col("net_try"))), F.count(F.when(pay, 1))).alias("avg_net_per_payment"),
        F.array_join(F.array_sort(F.collect_set("provider")), ",").alias("providers"),
    ).select(
        "period",
        F.when(F.col("period") == "period", s).otherwise(prev_lo).alias("from_date"),
        F.when(F.col("period") == "period", e).otherwise(prev_hi).alias("to_date"),
        "payments", "refunds", "refunds_try", "gross_try", "commission_try", "net_try", "avg_net_per_payment", "providers",
    )
