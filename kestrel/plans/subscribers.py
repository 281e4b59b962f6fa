"""Subscriber state, daily KPI series, trials and load audits.

A user's state is the newest log row by ``inserted_date`` (then creation,
validity, status). Point-in-time states over many days use a sweep: rows are
first reduced to one winner per user and local load day (a map-side top-1),
so the per-user window that turns them into validity intervals holds at most
one row per calendar day, whatever the size of a hot account.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import lit_date, lit_ts, local_date, norm, utc_date
from kestrel.operators.core import latest_per_key, month_spine
from kestrel.operators.tables import output_table, replace_where
from kestrel.session import prepare
from kestrel.sources.tables import Tables

STATE_COLUMNS = ["user_id", "status", "created_at", "valid_until", "payment_option", "subscription_plan_id"]

# Latest state row first: newest load, then newest creation, then status A-Z;
# the remaining keys only make the choice among redelivered copies total.
def status_order():
    return [
        F.col("inserted_date").desc(), F.col("created_at").desc(), F.col("status").asc(),
        F.col("valid_until").desc_nulls_last(), F.col("payment_option").asc_nulls_last(),
        F.col("subscription_plan_id").asc_nulls_last(), F.col("free_trial_start_date").desc_nulls_last(),
        F.col("amount").desc_nulls_last(), F.col("email").asc_nulls_last(),
    ]


def kpi_state_order():
    return [F.col("inserted_date").desc(), F.col("created_at").desc(), F.col("valid_until").desc(), F.col("status").asc()]

# Daily subscription metrics by rownum.
KPI_METRICS = [
    (1, "paid_users"),
    (2, "paid_users_with_promotion"),
    (3, "new_active"),
    (4, "new_expired_or_on_hold"),
    (5, "in_grace"),
    (6, "trial_7d_started"),
    (7, "promotion_7d_started"),
    (8, "trial_7d_running"),
    (9, "promotion_7d_running"),
    (10, "active_created_last_7d"),
]


def current_user_status(subs: DataFrame, day: str = "2026-01-31", loaded_before: Column | None = None) -> DataFrame:
    """Newest log row per user with ``is_active`` and ``valid_on_day``."""
    rows = subs if loaded_before is None else subs.filter(F.col("inserted_date") < loaded_before)
    latest = latest_per_key(rows.filter(F.col("user_id").isNotNull()), ["user_id"], status_order())
    active = F.col("status") == "ACTIVE"
    return latest.select(
        *STATE_COLUMNS,
        active.alias("is_active"),
        F.coalesce(
            active & F.col("subscription_plan_id").isNotNull() & (utc_date("valid_until") >= lit_date(day)), F.lit(False)
        ).alias("valid_on_day"),
    )


def _end_of_utc_day(day: str) -> Column:
    return F.to_timestamp(F.date_add(lit_date(day), 1))


def premium_users(subs: DataFrame, day: str = "2025-09-30") -> DataFrame:
    """Users whose state at the end of ``day`` is ACTIVE or CANCELED with a plan."""
    st = current_user_status(subs, day, _end_of_utc_day(day))
    return st.filter(F.col("status").isin("ACTIVE", "CANCELED") & F.col("subscription_plan_id").isNotNull()).select(
        "user_id", "status", "payment_option", "valid_until"
    )


def prepaid_users(subs: DataFrame, day: str = "2025-09-30") -> DataFrame:
    """Current paid users on the prepaid option, by local creation date."""
    st = current_user_status(subs, day, _end_of_utc_day(day))
    return (
        st.filter(
            F.col("status").isin("ACTIVE", "CANCELED")
            & F.col("subscription_plan_id").isNotNull()
            & (norm("payment_option") == "PREPAID")
        )
        .groupBy(local_date("created_at").alias("created_date"))
        .agg(F.countDistinct("user_id").alias("users"))
    )


def trial_day_distribution(subs: DataFrame, as_of: str = "2025-10-01 00:00:00") -> DataFrame:
    """Users inside a free trial at ``as_of``, by zero-based trial day."""
    t = lit_ts(as_of)
    st = latest_per_key(subs.filter(F.col("inserted_date") <= t), ["user_id"], status_order())
    opt = norm("payment_option")
    keep = st.filter(
        (F.col("status") != "EXPIRED")
        & (opt.isNull() | (opt != "PREPAID"))
        & (F.col("free_trial_start_date") <= t)
        & (t < F.col("free_trial_end_date"))
    )
    return keep.groupBy(F.datediff(F.to_date(t), utc_date("free_trial_start_date")).cast("int").alias("trial_day")).agg(
        F.countDistinct("user_id").alias("users")
    )


def trial_conversion_monthly(subs: DataFrame, start: str = "2025-01-01", end: str = "2025-09-30") -> DataFrame:
    """Trials by start month, conversions to paying, and active TRY payers."""
    per_user = subs.groupBy("user_id").agg(
        F.min("free_trial_start_date").alias("trial_start"), F.min("free_trial_end_date").alias("trial_end")
    )
    trials = per_user.filter(F.col("trial_start").isNotNull()).withColumn("month", F.trunc(utc_date("trial_start"), "month"))
    paid = subs.filter(F.col("amount") > 0).select("user_id", F.col("created_at").alias("paid_at"))
    conv = (
        trials.join(paid, "user_id")
        .filter(F.col("paid_at") >= F.col("trial_end"))
        .select("user_id")
        .distinct()
        .withColumn("_conv", F.lit(True))
    )
    t = trials.join(conv, "user_id", "left").groupBy("month").agg(
        F.count(F.lit(1)).alias("trials"), F.count("_conv").alias("converted")
    )
    months = month_spine(subs, start, end)
    # Active TRY payers: each paying row is exploded to the months its
    # [created_at, valid_until] overlaps, clipped to the report months.
    try_rows = subs.filter((norm("currency") == "TRY") & (F.col("amount") > 0) & F.col("valid_until").isNotNull())
    lo = F.greatest(F.trunc(utc_date("created_at"), "month"), F.trunc(lit_date(start), "month"))
    hi = F.least(F.trunc(utc_date("valid_until"), "month"), F.trunc(lit_date(end), "month"))
    act = (
        try_rows.filter(lo <= hi)
        .select("user_id", F.explode(F.sequence(lo, hi, F.expr("interval 1 month"))).alias("month"))
        .groupBy("month")
        .agg(F.countDistinct("user_id").alias("active_try"))
    )
    out = F.broadcast(months).join(t, "month", "left").join(act, "month", "left")
    trials_c = F.coalesce("trials", F.lit(0)).cast("long")
    conv_c = F.coalesce("converted", F.lit(0)).cast("long")
    act_c = F.coalesce("active_try", F.lit(0)).cast("long")
    return out.select(
        "month",
        trials_c.alias("trials"),
        conv_c.alias("converted"),
        act_c.alias("active_try"),
        F.try_divide(100.0 * conv_c, trials_c.cast("double")).alias("conversion_pct"),
        F.try_divide(100.0 * trials_c, act_c.cast("double")).alias("trial_pct"),
        F.try_divide(100.0 * conv_c, act_c.cast("double")).alias("converted_pct"),
    )


def state_intervals(subs: DataFrame, start: str, end: str) -> DataFrame:
    """Each user's states as local-day intervals ``[lo, hi]`` inside
    ``[start, end]``.

    A row becomes the state at the end of the local day it was loaded and
    stays so until a newer row is loaded on a later day. The per-user window
    runs over at most one row per load day.
    """
    rows = subs.filter(F.col("user_id").isNotNull()).withColumn("load_day", local_date("inserted_date"))
    daily = latest_per_key(rows, ["user_id", "load_day"], kpi_state_order())
    w = Window.partitionBy("user_id").orderBy("load_day")
    iv = daily.withColumn("_next", F.lead("load_day").over(w))
    lo = F.greatest(F.col("load_day"), lit_date(start))
    hi = F.least(F.coalesce(F.date_sub(F.col("_next"), 1), lit_date(end)), lit_date(end))
    return iv.withColumn("lo", lo).withColumn("hi", hi).filter(F.col("lo") <= F.col("hi")).drop("_next")


# Metrics counted as stocks (a user counts on every day of an interval) and
# as points (a user counts on single days).
STOCK_METRICS = (1, 2, 5, 8, 10)


def kpi_series(subs: DataFrame, start: str, end: str) -> DataFrame:
    """The ten daily metrics for every local day of ``[start, end]``, long form.

    Each state interval turns into a few dated events: stock metrics add 1
    where their sub-interval starts and take it away the day after it ends,
    and are summed cumulatively over the days; point metrics (created that
    day, trial or promotion started that day, promotion running) add 1 on
    each of their days. A user has one state per day, so no user is
    counted twice. The work grows with state changes, not with users x days.
    """
    iv = state_intervals(subs, start, end)
    lo, hi = F.col("lo"), F.col("hi")
    st = F.col("status")
    created = local_date("created_at")
    paid = st.isin("ACTIVE", "CANCELED") & F.col("subscription_plan_id").isNotNull()
    promos = F.coalesce(F.col("applied_promotions"), F.array())
    has_promo = F.exists(promos, lambda p: p["promotionId"].isNotNull())
    ts, te = local_date("free_trial_start_date"), local_date("free_trial_end_date")
    trial7 = F.coalesce(F.datediff(te, ts) == 7, F.lit(False))
    promo7 = F.filter(
        promos,
        lambda p: p["applyDate"].isNotNull()
        & F.exists(F.coalesce(p["benefits"], F.array()), lambda b: b["freePremiumByDay"] == 7),
    )
    apply_days = F.transform(promo7, lambda p: local_date(p["applyDate"]))

    def stock(n: int, cond: Column, a: Column, b: Column) -> list[Column]:
        # GREATEST and LEAST skip nulls, so a missing bound must switch the interval off.
        x, y = F.greatest(lo, a), F.least(hi, b)
        on = F.coalesce(cond & a.isNotNull() & b.isNotNull() & (x <= y), F.lit(False))
        return [
            F.when(on, F.struct(F.lit(n).alias("rownum"), x.alias("day"), F.lit(1).alias("delta"))),
            F.when(on & (y < lit_date(end)), F.struct(F.lit(n).alias("rownum"), F.date_add(y, 1).alias("day"), F.lit(-1).alias("delta"))),
        ]

    def point(n: int, cond: Column, d: Column) -> Column:
        on = F.coalesce(cond, F.lit(False)) & d.between(lo, hi)
        return F.when(on, F.struct(F.lit(n).alias("rownum"), d.alias("day"), F.lit(1).alias("delta")))

    def points(n: int, days: Column) -> Column:
        inside = F.array_distinct(F.filter(days, lambda d: d.between(lo, hi)))
        return F.transform(inside, lambda d: F.struct(F.lit(n).alias("rownum"), d.alias("day"), F.lit(1).alias("delta")))

    running_days = F.flatten(F.transform(apply_days, lambda a: F.sequence(a, F.date_add(a, 7))))
    single = F.array(
        *stock(1, paid, lo, hi),
        *stock(2, paid & has_promo, lo, hi),
        point(3, st == "ACTIVE", created),
        point(4, st.isin("EXPIRED", "ON_HOLD"), created),
        *stock(5, st == "IN_GRACE", lo, local_date("grace_until")),
        point(6, trial7, ts),
        *stock(8, trial7, ts, te),
        *stock(10, st == "ACTIVE", created, F.date_add(created, 7)),
    )
    events = F.concat(
        F.array_compact(single),
        points(7, apply_days),
        points(9, F.coalesce(running_days, F.array().cast("array<date>"))),
    )
    per_day = (
        iv.select(F.explode(events).alias("e"))
        .groupBy(F.col("e.rownum").cast("long").alias("rownum"), F.col("e.day").alias("date"))
        .agg(F.sum("e.delta").alias("delta"))
    )
    spark = subs.sparkSession
    metrics = spark.createDataFrame(KPI_METRICS, "rownum long, metric string")
    days = spark.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias("date"))
    grid = days.crossJoin(F.broadcast(metrics))
    run = Window.partitionBy("rownum").orderBy("date").rowsBetween(Window.unboundedPreceding, 0)
    d = F.coalesce(F.col("delta"), F.lit(0))
    value = F.when(F.col("rownum").isin(*STOCK_METRICS), F.sum(d).over(run)).otherwise(d)
    return grid.join(per_day, ["date", "rownum"], "left").select(
        "date", "metric", "rownum", value.cast("long").alias("value")
    )


def daily_subscription_kpis(subs: DataFrame, day: str = "2025-09-30") -> DataFrame:
    return kpi_series(subs, day, day)


def kpi_period_comparison(
    series: DataFrame,
    as_of: str = "2025-10-01",
    rownum: int = 1,
    fixed_date: str = "2025-02-03",
) -> DataFrame:
    """Yesterday's value of one metric against reference dates and its maximum.

    The series is read once: a single aggregate picks the value on every
    reference date and the latest date of the maximum, then one row per
    comparison is unfolded from it.
    """
    a = lit_date(as_of)
    s = series.filter(F.col("rownum") == rownum)
    refs = [
        ("day", F.date_sub(a, 2)),
        ("week", F.date_sub(a, 7)),
        ("month_start", F.trunc(F.date_sub(a, 8), "month")),
        ("year_start", F.trunc(F.date_sub(a, 60), "year")),
        ("fixed", lit_date(fixed_date)),
    ]
    picked = s.agg(
        F.max(F.when(F.col("date") == F.date_sub(a, 1), F.col("value"))).alias("current_value"),
        *[F.max(F.when(F.col("date") == d, F.col("value"))).alias(f"v_{n}") for n, d in refs],
        F.max_by("date", F.struct("value", "date")).alias("d_max"),
        F.max("value").alias("v_max"),
    )
    rows = F.array(
        *[
            F.struct(F.lit(n).alias("comparison"), d.alias("reference_date"), F.col(f"v_{n}").alias("reference_value"))
            for n, d in refs
        ],
        F.struct(F.lit("max").alias("comparison"), F.col("d_max").alias("reference_date"), F.col("v_max").alias("reference_value")),
    )
    out = picked.select("current_value", F.explode(rows).alias("r")).select(
        "r.comparison", "r.reference_date", "current_value", "r.reference_value"
    )
    change = F.when(
        F.col("reference_value").isNull() | (F.col("reference_value") == 0), F.lit(None).cast("double")
    ).otherwise(
        F.round(
            (F.col("current_value") - F.col("reference_value")).cast("decimal(38,10)") / F.col("reference_value"), 4
        ).cast("double")
    )
    return out.select("comparison", "reference_date", "current_value", "reference_value", change.alias("change"))


def load_audit(subs: DataFrame) -> DataFrame:
    """Per UTC load date: rows, keys, duplicates, missing values, load span."""
    key = F.struct("user_id", "created_at", "status")
    req_null = (
        F.col("user_id").isNull()
        | F.col("status").isNull()
        | F.col("payment_option").isNull()
        | F.col("amount").isNull()
        | F.col("valid_until").isNull()
    )
    per_key = subs.groupBy(utc_date("inserted_date").alias("load_date"), key.alias("k")).agg(
        F.count(F.lit(1)).alias("n"),
        F.count(F.when(req_null, 1)).alias("nulls"),
        F.min("inserted_date").alias("first"),
        F.max("inserted_date").alias("last"),
    )
    return per_key.groupBy("load_date").agg(
        F.sum("n").alias("rows"),
        F.count(F.lit(1)).alias("distinct_keys"),
        F.count(F.when(F.col("n") > 1, 1)).alias("duplicate_keys"),
        (F.sum("n") - F.count(F.lit(1))).alias("excess_rows"),
        F.sum("nulls").alias("null_required"),
        F.min("first").alias("first_load"),
        F.max("last").alias("last_load"),
    )


# ---------------------------------------------------------------- jobs


def _subs(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return Tables(spark, tables_dir).sub_log


def current_user_status_job(spark: SparkSession, tables_dir: str, day: str = "2026-01-31") -> DataFrame:
    return current_user_status(_subs(spark, tables_dir), day)


def premium_users_job(spark: SparkSession, tables_dir: str, day: str = "2025-09-30") -> DataFrame:
    return premium_users(_subs(spark, tables_dir), day)


def prepaid_users_job(spark: SparkSession, tables_dir: str, day: str = "2025-09-30") -> DataFrame:
    return prepaid_users(_subs(spark, tables_dir), day)


def trial_day_distribution_job(spark: SparkSession, tables_dir: str, as_of: str = "2025-10-01 00:00:00") -> DataFrame:
    return trial_day_distribution(_subs(spark, tables_dir), as_of)


def trial_conversion_monthly_job(spark: SparkSession, tables_dir: str, start: str = "2025-01-01", end: str = "2025-09-30") -> DataFrame:
    return trial_conversion_monthly(_subs(spark, tables_dir), start, end)


def daily_subscription_kpis_job(
    spark: SparkSession, tables_dir: str, day: str = "2025-09-30", table: str | None = None
) -> DataFrame:
    """Put the day's metrics into the metrics table, in place of an earlier run's."""
    rows = daily_subscription_kpis(_subs(spark, tables_dir), day)
    return replace_where(rows, output_table(spark, table, "daily-metrics"), F.col("date") == lit_date(day))


def kpi_period_comparison_job(
    spark: SparkSession, tables_dir: str, as_of: str = "2025-10-01", rownum: int = 1, fixed_date: str = "2025-02-03"
) -> DataFrame:
    subs = _subs(spark, tables_dir)
    last = (dt.date.fromisoformat(as_of) - dt.timedelta(days=1)).isoformat()
    return kpi_period_comparison(kpi_series(subs, "2025-01-01", last), as_of, rownum, fixed_date)


def load_audit_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return load_audit(_subs(spark, tables_dir))


CURRENT_USER_STATUS_SQL = """
SELECT user_id, status, created_at, valid_until, payment_option, subscription_plan_id,
       status = 'ACTIVE' AS is_active,
       status = 'ACTIVE' AND subscription_plan_id IS NOT NULL
         AND coalesce(CAST(valid_until AT TIME ZONE 'UTC' AS DATE) >= DATE '2026-01-31', false) AS valid_on_day
FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY inserted_date DESC, created_at DESC, status, valid_until DESC NULLS LAST,
                 payment_option NULLS LAST, subscription_plan_id NULLS LAST, free_trial_start_date DESC NULLS LAST,
                 amount DESC NULLS LAST, email NULLS LAST) AS rn
      FROM sub_log WHERE user_id IS NOT NULL) WHERE rn = 1
"""

_STATE_AT_SQL = """
WITH st AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY inserted_date DESC, created_at DESC, status, valid_until DESC NULLS LAST,
                 payment_option NULLS LAST, subscription_plan_id NULLS LAST, free_trial_start_date DESC NULLS LAST,
                 amount DESC NULLS LAST, email NULLS LAST) AS rn
                 FROM sub_log WHERE user_id IS NOT NULL AND inserted_date < TIMESTAMPTZ '{next_day} 00:00:00+00')
  WHERE rn = 1)
"""

PREMIUM_USERS_SQL = _STATE_AT_SQL.format(next_day="2025-10-01") + """
SELECT user_id, status, payment_option, valid_until FROM st
WHERE status IN ('ACTIVE', 'CANCELED') AND subscription_plan_id IS NOT NULL
"""

PREPAID_USERS_SQL = _STATE_AT_SQL.format(next_day="2025-10-01") + """
SELECT CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS created_date, count(DISTINCT user_id) AS users
FROM st WHERE status IN ('ACTIVE', 'CANCELED') AND subscription_plan_id IS NOT NULL
  AND upper(trim(payment_option)) = 'PREPAID'
GROUP BY 1
"""

TRIAL_DAY_DISTRIBUTION_SQL = """
WITH st AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY inserted_date DESC, created_at DESC, status, valid_until DESC NULLS LAST,
                 payment_option NULLS LAST, subscription_plan_id NULLS LAST, free_trial_start_date DESC NULLS LAST,
                 amount DESC NULLS LAST, email NULLS LAST) AS rn
                 FROM sub_log WHERE user_id IS NOT NULL AND inserted_date <= TIMESTAMPTZ '2025-10-01 00:00:00+00')
  WHERE rn = 1)
SELECT CAST(date_diff('day', CAST(free_trial_start_date AT TIME ZONE 'UTC' AS DATE), DATE '2025-10-01') AS INTEGER) AS trial_day,
       count(DISTINCT user_id) AS users
FROM st
WHERE status <> 'EXPIRED' AND (payment_option IS NULL OR upper(trim(payment_option)) <> 'PREPAID')
  AND free_trial_start_date <= TIMESTAMPTZ '2025-10-01 00:00:00+00'
  AND TIMESTAMPTZ '2025-10-01 00:00:00+00' < free_trial_end_date
GROUP BY 1
"""

LOAD_AUDIT_SQL = """
WITH k AS (
  SELECT CAST(inserted_date AT TIME ZONE 'UTC' AS DATE) AS load_date, user_id, created_at, status, count(*) AS n,
         count(*) FILTER (WHERE user_id IS NULL OR status IS NULL OR payment_option IS NULL OR amount IS NULL
                                OR valid_until IS NULL) AS nulls,
         min(inserted_date) AS f, max(inserted_date) AS l
  FROM sub_log GROUP BY 1, 2, 3, 4)
SELECT load_date, sum(n)::BIGINT AS rows, count(*) AS distinct_keys, count(*) FILTER (WHERE n > 1) AS duplicate_keys,
       (sum(n) - count(*))::BIGINT AS excess_rows, sum(nulls)::BIGINT AS null_required, min(f) AS first_load, max(l) AS last_load
FROM k GROUP BY load_date
"""

# Ten metrics for one local day, each stated directly over the state rows.
DAILY_SUBSCRIPTION_KPIS_SQL = """
WITH st AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id
                   ORDER BY inserted_date DESC, created_at DESC, valid_until DESC NULLS LAST, status) AS rn
                 FROM sub_log WHERE user_id IS NOT NULL
                   AND CAST((inserted_date AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) <= DATE '2025-09-30')
  WHERE rn = 1),
l AS (
  SELECT *, CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS cd,
         CAST((grace_until AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS gd,
         CAST((free_trial_start_date AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS tsd,
         CAST((free_trial_end_date AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS ted,
         status IN ('ACTIVE', 'CANCELED') AND subscription_plan_id IS NOT NULL AS paid,
         list_transform(list_filter(coalesce(applied_promotions, []),
             lambda p: p.applyDate IS NOT NULL AND len(list_filter(coalesce(p.benefits, []), lambda b: b.freePremiumByDay = 7)) > 0),
             lambda p: CAST((p.applyDate AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE)) AS p7
  FROM st),
m AS (
  SELECT
    count(*) FILTER (WHERE paid) AS m1,
    count(*) FILTER (WHERE paid AND len(list_filter(coalesce(applied_promotions, []), lambda p: p.promotionId IS NOT NULL)) > 0) AS m2,
    count(*) FILTER (WHERE status = 'ACTIVE' AND cd = DATE '2025-09-30') AS m3,
    count(*) FILTER (WHERE status IN ('EXPIRED', 'ON_HOLD') AND cd = DATE '2025-09-30') AS m4,
    count(*) FILTER (WHERE status = 'IN_GRACE' AND gd >= DATE '2025-09-30') AS m5,
    count(*) FILTER (WHERE date_diff('day', tsd, ted) = 7 AND tsd = DATE '2025-09-30') AS m6,
    count(*) FILTER (WHERE len(list_filter(p7, lambda x: x = DATE '2025-09-30')) > 0) AS m7,
    count(*) FILTER (WHERE date_diff('day', tsd, ted) = 7 AND tsd <= DATE '2025-09-30' AND DATE '2025-09-30' <= ted) AS m8,
    count(*) FILTER (WHERE len(list_filter(p7, lambda x: x <= DATE '2025-09-30' AND DATE '2025-09-30' <= x + INTERVAL 7 DAY)) > 0) AS m9,
    count(*) FILTER (WHERE status = 'ACTIVE' AND cd BETWEEN DATE '2025-09-23' AND DATE '2025-09-30') AS m10
  FROM l)
SELECT DATE '2025-09-30' AS date, metric, rownum, value FROM m
UNPIVOT INCLUDE NULLS (value FOR k IN (m1, m2, m3, m4, m5, m6, m7, m8, m9, m10))
JOIN (VALUES ('m1', 'paid_users', 1), ('m2', 'paid_users_with_promotion', 2), ('m3', 'new_active', 3),
             ('m4', 'new_expired_or_on_hold', 4), ('m5', 'in_grace', 5), ('m6', 'trial_7d_started', 6),
             ('m7', 'promotion_7d_started', 7), ('m8', 'trial_7d_running', 8), ('m9', 'promotion_7d_running', 9),
             ('m10', 'active_created_last_7d', 10)) AS names(k2, metric, rownum) ON names.k2 = k
"""
