"""Card gateway ledger: typed load, net amounts, payment/reversal pairs and
serving a report date with fallback."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import lit_date, norm, wallclock_to_instant
from kestrel.operators.core import latest_per_key
from kestrel.operators.tables import output_table, replace_where
from kestrel.session import prepare
from kestrel.sources.tables import Tables

# Share of a card payment the merchant keeps when the gateway reports no payout.
DEFAULT_PAYOUT_RATIO = 0.97

LEDGER_COLUMNS = [
    "transaction_id", "payment_id", "report_date", "transaction_ts", "transaction_type", "amount",
    "merchant_payout_amount", "currency", "transaction_currency", "raw_json", "etl_loaded_at",
]


def current_transactions(txns: DataFrame) -> DataFrame:
    """One row per transaction: the latest export (``etl_loaded_at``)."""
    return latest_per_key(
        txns, ["transaction_id"], [F.col("etl_loaded_at").desc(), F.col("report_date").desc(), F.col("raw_json").asc()]
    )


def card_gateway_ledger(txns: DataFrame, start: str, end: str) -> DataFrame:
    """Typed ledger rows of the report dates ``[start, end]``."""
    rows = txns.filter(F.col("report_date").between(lit_date(start), lit_date(end)))
    cur = current_transactions(rows)
    ts = wallclock_to_instant(F.try_to_timestamp(F.col("transaction_date"), F.lit("yyyy-MM-dd HH:mm:ss")))
    return cur.select(
        "transaction_id",
        "payment_id",
        "report_date",
        ts.alias("transaction_ts"),
        "transaction_type",
        F.col("amount").cast("double").alias("amount"),
        F.col("merchant_payout_amount").cast("double").alias("merchant_payout_amount"),
        norm("currency").alias("currency"),
        F.coalesce(F.col("transaction_currency"), norm("currency")).alias("transaction_currency"),
        "raw_json",
        "etl_loaded_at",
    )


def card_gateway_net_ledger(txns: DataFrame) -> DataFrame:
    """Signed gross and net TRY amounts; reversals net at their payment's payout ratio."""
    cur = current_transactions(txns.filter(norm("currency") == "TRY")).withColumn("_type", norm("transaction_type"))
    pay = cur.filter(F.col("_type") == "PAYMENT")
    pay_net = F.coalesce(F.col("merchant_payout_amount"), F.col("amount") * DEFAULT_PAYOUT_RATIO)
    ratios = latest_per_key(
        pay.select("payment_id", "etl_loaded_at", "transaction_id", F.when(F.col("amount") != 0, pay_net / F.col("amount")).alias("ratio")),
        ["payment_id"],
        [F.col("etl_loaded_at").desc(), F.col("transaction_id").asc()],
    ).select("payment_id", "ratio")
    rev = cur.filter(F.col("_type").isin("REFUND", "CANCEL")).join(ratios, "payment_id", "left")
    rev_gross = -F.abs(F.col("amount"))
    out_rev = rev.select(
        "transaction_id", "payment_id", F.col("report_date").alias("event_date"), "transaction_type",
        rev_gross.alias("gross_try"), (rev_gross * F.coalesce("ratio", F.lit(DEFAULT_PAYOUT_RATIO))).alias("net_try"),
    )
    out_pay = pay.select(
        "transaction_id", "payment_id", F.col("report_date").alias("event_date"), "transaction_type",
        F.col("amount").alias("gross_try"), pay_net.alias("net_try"),
    )
    return out_pay.unionByName(out_rev)


def payment_cancel_pairs(txns: DataFrame, day: str | None = None) -> DataFrame:
    """All current rows of payments that also have a cancel or refund."""
    cur = current_transactions(txns).withColumn("_type", norm("transaction_type"))
    is_pay = F.col("_type") == "PAYMENT"
    if day is not None:
        is_pay = is_pay & (F.col("report_date") == lit_date(day))
    flags = cur.groupBy("payment_id").agg(
        F.max(is_pay).alias("_p"), F.max(F.col("_type").isin("REFUND", "CANCEL")).alias("_r")
    ).filter(F.col("_p") & F.col("_r"))
    kept = cur.join(flags.select("payment_id"), "payment_id", "left_semi")
    if day is not None:
        kept = kept.filter(~(F.col("_type") == "PAYMENT") | (F.col("report_date") == lit_date(day)))
    return kept.select("payment_id", "transaction_id", "transaction_type", "report_date", "amount", "etl_loaded_at")


class NoPartitionError(RuntimeError):
    """No report date qualifies for the request."""


def latest_partition_fallback(txns: DataFrame, day: str = "2026-01-18", fallback: bool = True, lookback: int = 7) -> DataFrame:
    """Rows of report date ``day``; else of the latest date in the lookback.

    Finding the date is one aggregate over the dates in range (a single
    value reaches the driver); the rows are then one pruned scan.
    """
    d = lit_date(day)
    lo = F.date_sub(d, lookback) if fallback else d
    served = txns.filter(F.col("report_date").between(lo, d)).agg(F.max("report_date")).first()[0]
    if served is None:
        raise NoPartitionError(f"no card gateway rows for report date {day}" + (f" or the {lookback} days before it" if fallback else ""))
    return txns.filter(F.col("report_date") == F.lit(served)).select(
        F.col("report_date").alias("served_date"), "transaction_id", "payment_id", "transaction_type", "amount", "etl_loaded_at"
    )


# ---------------------------------------------------------------- jobs


def _txns(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Tables(spark, tables_dir).card_txns


def card_gateway_ledger_load_job(
    spark: SparkSession, tables_dir: str, start: str = "2024-10-01", end: str = "2026-01-31", table: str | None = None
) -> DataFrame:
    """Replace the report dates ``[start, end]`` in the ledger table, also those that have no rows any more."""
    rows = card_gateway_ledger(_txns(spark, tables_dir), start, end)
    in_range = F.col("report_date").between(lit_date(start), lit_date(end))
    return replace_where(rows, output_table(spark, table, "card-ledger"), in_range)


def card_gateway_net_ledger_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return card_gateway_net_ledger(_txns(spark, tables_dir))


def payment_cancel_pairs_job(spark: SparkSession, tables_dir: str, day: str | None = None) -> DataFrame:
    return payment_cancel_pairs(_txns(spark, tables_dir), day)


def latest_partition_fallback_job(
    spark: SparkSession, tables_dir: str, day: str = "2026-01-18", fallback: bool = True, lookback: int = 7
) -> DataFrame:
    return latest_partition_fallback(_txns(spark, tables_dir), day, fallback, lookback)


_CURRENT_SQL = """
cur AS (SELECT * EXCLUDE (rn) FROM (
  SELECT *, row_number() OVER (PARTITION BY transaction_id ORDER BY etl_loaded_at DESC, report_date DESC, raw_json) AS rn
  FROM card_txns {where}) WHERE rn = 1)
"""

CARD_GATEWAY_LEDGER_LOAD_SQL = "WITH " + _CURRENT_SQL.format(where="WHERE report_date BETWEEN DATE '2024-10-01' AND DATE '2026-01-31'") + """
SELECT transaction_id, payment_id, report_date,
       (try_strptime(transaction_date, '%Y-%m-%d %H:%M:%S') - INTERVAL 3 HOUR) AT TIME ZONE 'UTC' AS transaction_ts,
       transaction_type, amount, merchant_payout_amount, upper(trim(currency)) AS currency,
       coalesce(transaction_currency, upper(trim(currency))) AS transaction_currency, raw_json, etl_loaded_at
FROM cur
"""

CARD_GATEWAY_NET_LEDGER_SQL = "WITH " + _CURRENT_SQL.format(where="WHERE upper(trim(currency)) = 'TRY'") + """,
pay AS (SELECT * FROM cur WHERE upper(trim(transaction_type)) = 'PAYMENT'),
ratio AS (SELECT payment_id, CASE WHEN amount <> 0 THEN coalesce(merchant_payout_amount, amount * 0.97) / amount END AS r FROM (
  SELECT *, row_number() OVER (PARTITION BY payment_id ORDER BY etl_loaded_at DESC, transaction_id) AS rn FROM pay) WHERE rn = 1)
SELECT transaction_id, payment_id, report_date AS event_date, transaction_type, amount AS gross_try,
       coalesce(merchant_payout_amount, amount * 0.97) AS net_try FROM pay
UNION ALL
SELECT c.transaction_id, c.payment_id, c.report_date, c.transaction_type, -abs(c.amount), -abs(c.amount) * coalesce(ratio.r, 0.97)
FROM cur c LEFT JOIN ratio USING (payment_id) WHERE upper(trim(c.transaction_type)) IN ('REFUND', 'CANCEL')
"""

PAYMENT_CANCEL_PAIRS_SQL = "WITH " + _CURRENT_SQL.format(where="") + """
SELECT payment_id, transaction_id, transaction_type, report_date, amount, etl_loaded_at FROM cur
WHERE payment_id IN (SELECT payment_id FROM cur GROUP BY 1
                     HAVING bool_or(upper(trim(transaction_type)) = 'PAYMENT')
                        AND bool_or(upper(trim(transaction_type)) IN ('REFUND', 'CANCEL')))
"""

LATEST_PARTITION_FALLBACK_SQL = """
SELECT report_date AS served_date, transaction_id, payment_id, transaction_type, amount, etl_loaded_at FROM card_txns
WHERE report_date = (SELECT max(report_date) FROM card_txns WHERE report_date BETWEEN DATE '2026-01-11' AND DATE '2026-01-18')
"""
