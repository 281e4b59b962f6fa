"""Payments in base currency: the input of every revenue and value report.

A subscription log row repeats the money and ``created_at`` of the payment
it changes, and the same change can be redelivered with a later
``inserted_date``. ``payment_events`` turns the log into one row per real
payment with gross and net amounts in the base currency.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import commission, norm, utc_date
from kestrel.operators.core import fx_convert, latest_per_key
from kestrel.session import prepare
from kestrel.settings import DEFAULT, Settings
from kestrel.sources.tables import Tables

PAYMENT_KEY = [
    "user_id",
    "payment_option",
    "currency",
    "created_at",
    "valid_date",
    "apple_id",
    "google_id",
    "amount_minor",
]

PAYMENT_EVENT_COLUMNS = PAYMENT_KEY[:5] + [
    "apple_id",
    "google_id",
    "amount_minor",
    "paid_date",
    "inserted_date",
    "gross_try",
    "net_try",
]


def payments_in_base_currency(subs: DataFrame, fx: DataFrame, s: Settings = DEFAULT) -> DataFrame:
    """Every log amount in base currency, one output row per log row.

    The rate is that of the latest bulletin on or before the UTC date of
    ``created_at``; it is null without such a bulletin or currency.
    """
    rows = subs.select(
        "user_id",
        "created_at",
        "inserted_date",
        "currency",
        (F.coalesce("amount", "amount_before_promotions") / 100.0).alias("amount_major"),
        utc_date("created_at").alias("_on"),
    )
    out = fx_convert(rows, fx, "currency", "_on", s.base_currency)
    return out.select(
        "user_id",
        "created_at",
        "inserted_date",
        "currency",
        "amount_major",
        "rate_date",
        "rate",
        (F.col("amount_major") * F.col("rate")).alias("amount_try"),
    )


def real_payment_rows(subs: DataFrame, end: str | None, s: Settings = DEFAULT, normalise_option: bool = True) -> DataFrame:
    """Log rows that are real payments up to ``end`` (UTC date of creation)."""
    opt = norm("payment_option") if normalise_option else F.col("payment_option")
    df = subs.withColumn("payment_option", opt).filter(
        F.col("user_id").isNotNull()
        & F.col("payment_option").isNotNull()
        & (F.col("payment_option") != F.lit(s.prepaid_option))
        & (F.coalesce("amount", "amount_before_promotions", F.lit(0)) > F.lit(s.real_payment_min_minor))
    )
    if end is not None:
        df = df.filter(utc_date("created_at") <= F.to_date(F.lit(end)))
    return df


def payment_events(
    subs: DataFrame,
    fx: DataFrame,
    end: str | None = "2025-09-30",
    s: Settings = DEFAULT,
    commissions=None,
) -> DataFrame:
    """Real payments with gross and net base-currency amounts.

    One row per payment key (user, option, currency, instant, valid date,
    both store ids, amount); among redeliveries the latest ``inserted_date``
    is kept, and with it the log ``status`` (ties: status alphabetically).
    Rows with no rate or no currency are dropped. Besides the reported
    columns the result carries ``status`` for reports that filter on it.
    """
    rates = commissions if commissions is not None else s.commissions
    rows = real_payment_rows(subs, end, s).select(
        "user_id",
        "payment_option",
        "currency",
        "created_at",
        utc_date("valid_until").alias("valid_date"),
        F.trim("apple_original_transaction_id").alias("apple_id"),
        F.trim("google_original_transaction_id").alias("google_id"),
        F.coalesce("amount", "amount_before_promotions").alias("amount_minor"),
        utc_date("created_at").alias("paid_date"),
        "inserted_date",
        "status",
        "valid_until",
    )
    latest = latest_per_key(
        rows, PAYMENT_KEY, [F.col("inserted_date").desc(), F.col("status").asc_nulls_last()]
    )
    converted = fx_convert(latest, fx, "currency", "paid_date", s.base_currency, how="inner")
    gross = (F.col("amount_minor") / 100.0) * F.col("rate")
    return converted.select(
        *PAYMENT_EVENT_COLUMNS[:-2],
        gross.alias("gross_try"),
        (gross * (F.lit(1.0) - commission("payment_option", rates))).alias("net_try"),
        "status",
        "valid_until",
    )


def payment_events_job(spark: SparkSession, tables_dir: str, end: str = "2025-09-30") -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    return payment_events(t.sub_log, t.fx_rates, end).select(*PAYMENT_EVENT_COLUMNS)


def payments_in_base_currency_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    return payments_in_base_currency(t.sub_log, t.fx_rates)


PAYMENTS_IN_BASE_CURRENCY_SQL = """
WITH rows AS (
  SELECT user_id, created_at, inserted_date, currency,
         coalesce(amount, amount_before_promotions) / 100.0 AS amount_major,
         upper(trim(currency)) AS cur,
         CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS on_date,
         row_number() OVER () AS rid
  FROM sub_log
), fx AS (
  SELECT DISTINCT upper(trim(currency_code)) AS cur, rate_date, forex_buying / unit AS rate FROM fx_rates
), cand AS (
  SELECT r.rid, fx.rate_date, fx.rate,
         row_number() OVER (PARTITION BY r.rid ORDER BY fx.rate_date DESC) AS rn
  FROM rows r JOIN fx ON fx.cur = r.cur AND fx.rate_date <= r.on_date
  WHERE r.cur <> 'TRY'
)
SELECT r.user_id, r.created_at, r.inserted_date, r.currency, r.amount_major,
       CASE WHEN r.cur = 'TRY' THEN NULL ELSE c.rate_date END AS rate_date,
       CASE WHEN r.cur = 'TRY' THEN 1.0 ELSE c.rate END AS rate,
       r.amount_major * CASE WHEN r.cur = 'TRY' THEN 1.0 ELSE c.rate END AS amount_try
FROM rows r LEFT JOIN cand c ON c.rid = r.rid AND c.rn = 1
"""

# Real payments, deduplicated and converted, written in the naive
# join-every-earlier-rate-and-rank shape. ``{end}`` is the cut-off date.
PAYMENT_EVENTS_SQL_TEMPLATE = """
WITH base AS (
  SELECT user_id, upper(trim(payment_option)) AS payment_option, currency, created_at,
         CAST(valid_until AT TIME ZONE 'UTC' AS DATE) AS valid_date,
         trim(apple_original_transaction_id) AS apple_id,
         trim(google_original_transaction_id) AS google_id,
         coalesce(amount, amount_before_promotions) AS amount_minor,
         CAST(created_at AT TIME ZONE 'UTC' AS DATE) AS paid_date,
         inserted_date, status, valid_until
  FROM sub_log
  WHERE user_id IS NOT NULL AND payment_option IS NOT NULL
    AND upper(trim(payment_option)) <> 'PREPAID'
    AND coalesce(amount, amount_before_promotions, 0) > 101
    AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) <= DATE '{end}'
), dedup AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (
      PARTITION BY user_id, payment_option, currency, created_at, valid_date, apple_id, google_id, amount_minor
      ORDER BY inserted_date DESC, status ASC NULLS LAST) AS rn
    FROM base) WHERE rn = 1
), fx AS (
  SELECT DISTINCT upper(trim(currency_code)) AS cur, rate_date, forex_buying / unit AS rate FROM fx_rates
), rated AS (
  SELECT d.*, CASE WHEN upper(trim(d.currency)) = 'TRY' THEN 1.0 ELSE f.rate END AS rate,
         row_number() OVER (
           PARTITION BY d.user_id, d.payment_option, d.currency, d.created_at, d.valid_date, d.apple_id, d.google_id, d.amount_minor
           ORDER BY f.rate_date DESC NULLS LAST) AS frn
  FROM dedup d LEFT JOIN fx f
    ON upper(trim(d.currency)) <> 'TRY' AND f.cur = upper(trim(d.currency)) AND f.rate_date <= d.paid_date
), payment_events AS (
  SELECT user_id, payment_option, currency, created_at, valid_date, apple_id, google_id, amount_minor,
         paid_date, inserted_date,
         amount_minor / 100.0 * rate AS gross_try,
         amount_minor / 100.0 * rate * (1.0 - CASE payment_option
            WHEN 'APP_STORE' THEN 0.30 WHEN 'PLAY_STORE' THEN 0.15 WHEN 'MOBILE_PAYMENT' THEN 0.15
            WHEN 'IYZICO' THEN 0.03 ELSE 0.0 END) AS net_try,
         status, valid_until
  FROM rated WHERE frn = 1 AND rate IS NOT NULL
)
"""


def payment_events_sql(end: str = "2025-09-30") -> str:
    """DuckDB SQL defining a ``payment_events`` CTE chain (append a SELECT)."""
    return PAYMENT_EVENTS_SQL_TEMPLATE.format(end=end)


PAYMENT_EVENTS_SQL = payment_events_sql() + """
SELECT user_id, payment_option, currency, created_at, valid_date, apple_id, google_id,
       amount_minor, paid_date, inserted_date, gross_try, net_try
FROM payment_events
"""
