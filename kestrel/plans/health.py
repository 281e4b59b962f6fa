"""Subscriber health, growth and merged current state."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import lit_date, local_date, norm, utc_date
from kestrel.operators.core import explode_days, latest_per_key, month_spine, winning_spans
from kestrel.operators.sweep import count_covering
from kestrel.plans.users import latest_docs, parse_iso
from kestrel.session import prepare
from kestrel.sources.tables import Tables

HEALTH_STATUSES = ["ACTIVE", "CANCELED", "IN_GRACE", "ON_HOLD", "EXPIRED"]


def active_end(status: str = "status"):
    """End of access: hold or grace end for those states, each falling back
    to the other and then to ``valid_until``."""
    s = F.col(status)
    return (
        F.when(s == "ON_HOLD", F.coalesce("hold_until", "grace_until", "valid_until"))
        .when(s == "IN_GRACE", F.coalesce("grace_until", "hold_until", "valid_until"))
        .otherwise(F.col("valid_until"))
    )


def loss_date():
    s = F.col("status")
    return F.when(s.isin("IN_GRACE", "ON_HOLD"), F.col("valid_until")).when(
        s == "EXPIRED", F.greatest("valid_until", "grace_until", "hold_until")
    )


def subscription_health_daily(subs: DataFrame, start: str = "2025-01-01", end: str = "2025-09-30", as_of: str = "2025-09-30") -> DataFrame:
    """Zero-filled daily counts in local dates.

    Rows need a plan and an amount over 101, are not prepaid, and are valid
    at most two years past ``as_of`` (test accounts). Each row covers its
    local days from creation to its active end; per user and day the latest
    row (creation, then load) gives the status. Churn is counted on the
    local loss date of each user's furthest-valid row.
    """
    rows = subs.filter(
        F.col("user_id").isNotNull()
        & F.col("subscription_plan_id").isNotNull()
        & (F.col("amount") > 101)
        & (F.coalesce(norm("payment_option"), F.lit("")) != "PREPAID")
        & (utc_date("valid_until") <= F.add_months(lit_date(as_of), 24))
    ).withColumn("_end", active_end())
    order = [F.col("created_at").desc(), F.col("inserted_date").desc(), F.col("status").asc()]
    state = winning_spans(rows, "user_id", local_date("created_at"), local_date("_end"), start, end, order)
    first = rows.groupBy("user_id").agg(F.min(local_date("created_at")).alias("_first"))
    # Users with the same span, status and paid days are counted before the
    # span is spread over its days. Tenure is a difference of day numbers.
    paid_to = F.greatest(F.date_sub("lo", 1), F.least("hi", local_date("valid_until")))
    alike = state.join(first, "user_id").groupBy("lo", "hi", "status", paid_to.alias("paid_to")).agg(
        F.count(F.lit(1)).alias("n"), F.sum(F.unix_date("_first")).alias("first_days")
    )
    st, n = F.col("status"), F.col("n")
    paid = F.col("paid_to") >= F.col("day")
    per_day = explode_days(alike, F.col("lo"), F.col("hi")).groupBy("day").agg(
        *[F.sum(F.when(st == s, n)).alias(f"{s.lower()}_users") for s in HEALTH_STATUSES],
        F.sum(F.when(st.isin("ACTIVE", "CANCELED") & paid, n)).alias("paid_users"),
        F.sum(F.when((st == "IN_GRACE") | ((st != "EXPIRED") & ~paid), n)).alias("grace_users"),
        (F.sum(n * F.unix_date("day") - F.col("first_days")) / F.sum(n)).alias("mean_tenure_days"),
    )
    furthest = latest_per_key(rows, ["user_id"], [F.col("valid_until").desc(), F.col("inserted_date").desc(), F.col("status").asc()])
    churn = (
        furthest.select(local_date(loss_date()).alias("day"))
        .filter(F.col("day").between(lit_date(start), lit_date(end)))
        .groupBy("day")
        .agg(F.count(F.lit(1)).alias("churned_users"))
    )
    spine = subs.sparkSession.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias("day"))
    counts = [f"{s.lower()}_users" for s in HEALTH_STATUSES] + ["paid_users", "grace_users", "churned_users"]
    out = spine.join(per_day, "day", "left").join(churn, "day", "left")
    return out.select(
        "day", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in counts], "mean_tenure_days"
    )


def monthly_growth_engagement(subs: DataFrame, watch: DataFrame, docs: DataFrame, start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    """Monthly and running registrations, first payers, views, minutes and
    active viewers (at least 300 s in a day) split into trial and paid days.

    A viewer-day inside the user's trial counts as trial even when a payment
    also covers it.
    """
    months = month_spine(subs, start, end)
    regs = (
        latest_docs(docs)
        .select(F.trunc(F.to_date(parse_iso("createdAt")), "month").alias("month"))
        .groupBy("month")
        .agg(F.count(F.lit(1)).alias("registrations"))
    )
    paid_rows = subs.filter((F.col("amount") > 0) & F.col("user_id").isNotNull())
    first_pay = (
        paid_rows.groupBy("user_id")
        .agg(F.min(F.date_sub(utc_date("valid_until"), 30)).alias("fp"))
        .groupBy(F.trunc("fp", "month").alias("month"))
        .agg(F.count(F.lit(1)).alias("first_payers"))
    )
    w = watch.filter(F.col("user_id").isNotNull())
    usage = w.groupBy(F.trunc("event_date", "month").alias("month")).agg(
        F.countDistinct("user_id", "video_id", "ga_session_id").alias("views"),
        (F.sum("watch_time_second") / 60.0).alias("watch_minutes"),
    )
    vd = w.groupBy("user_id", "event_date").agg(F.sum("watch_time_second").alias("s")).filter(F.col("s") >= 300)
    trials = subs.filter(F.col("free_trial_start_date").isNotNull() & F.col("free_trial_end_date").isNotNull()).select(
        "user_id", local_date("free_trial_start_date").alias("ts"), local_date("free_trial_end_date").alias("te")
    )
    paid_iv = paid_rows.select("user_id", local_date("created_at").alias("ps"), local_date("valid_until").alias("pe"))
    spans = trials.select("user_id", F.lit("trial").alias("kind"), F.col("ts").alias("lo"), F.col("te").alias("hi")).unionByName(
        paid_iv.select("user_id", F.lit("paid").alias("kind"), F.col("ps").alias("lo"), F.col("pe").alias("hi"))
    )
    kinds = (
        count_covering(vd, spans, "user_id", "event_date", ["trial", "paid"])
        .withColumn("kind", F.when(F.col("trial") > 0, "trial").when(F.col("paid") > 0, "paid"))
        .filter(F.col("kind").isNotNull())
    )
    active = kinds.groupBy(F.trunc("event_date", "month").alias("month")).agg(
        F.count(F.when(F.col("kind") == "trial", 1)).alias("trial_viewer_days"),
        F.count(F.when(F.col("kind") == "paid", 1)).alias("paid_viewer_days"),
        F.countDistinct(F.when(F.col("kind") == "trial", F.col("user_id"))).alias("trial_viewers"),
        F.countDistinct(F.when(F.col("kind") == "paid", F.col("user_id"))).alias("paid_viewers"),
    )
    # Months with an event, however early, and those of the report.
    allm = regs.select("month").union(first_pay.select("month")).union(months.select("month")).distinct().filter(F.col("month") <= lit_date(end))
    run = allm.join(regs, "month", "left").join(first_pay, "month", "left")
    cw = Window.orderBy("month").rowsBetween(Window.unboundedPreceding, 0)
    run = run.select(
        "month",
        F.coalesce("registrations", F.lit(0)).alias("registrations"),
        F.coalesce("first_payers", F.lit(0)).alias("first_payers"),
    ).withColumn("cumulative_registrations", F.sum("registrations").over(cw)).withColumn(
        "cumulative_first_payers", F.sum("first_payers").over(cw)
    )
    out = months.join(run, "month", "left").join(usage, "month", "left").join(active, "month", "left")
    longs = ["registrations", "cumulative_registrations", "first_payers", "cumulative_first_payers", "views",
             "trial_viewer_days", "paid_viewer_days", "trial_viewers", "paid_viewers"]
    return out.select(
        "month", *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in longs],
        F.coalesce("watch_minutes", F.lit(0.0)).alias("watch_minutes"),
    )


def current_subscription_state(subs: DataFrame, docs: DataFrame, cutover: str = "2025-02-03") -> DataFrame:
    """Each user's latest log row merged with the user snapshot taken at the
    platform cutover. The snapshot wins only when it is strictly newer than
    the log row, or when the log has no row for the user; promotion fields
    always come from the log.
    """
    snap = latest_docs(docs.filter(F.col("etl_date") < F.to_timestamp(F.date_add(lit_date(cutover), 1)))).select(
        F.col("userId").alias("user_id"),
        F.col("subscription.status").alias("s_status"),
        F.col("subscription.paymentOption").alias("s_option"),
        parse_iso("subscription.validUntil").alias("s_valid"),
        parse_iso("updatedAt").alias("s_updated"),
    )
    log = latest_per_key(subs.filter(F.col("user_id").isNotNull()), ["user_id"], [F.col("inserted_date").desc(), F.col("created_at").desc(), F.col("status").asc()])
    first_promo = F.get(F.filter(F.coalesce("applied_promotions", F.array()), lambda p: p["promotionId"].isNotNull()), 0)
    log = log.select(
        "user_id", "status", "payment_option", "valid_until", "created_at", "subscription_plan_id",
        first_promo["promotionId"].alias("promotion_id"), first_promo["name"].alias("promotion_name"),
    )
    j = log.join(snap, "user_id", "full")
    snap_wins = F.col("status").isNull() | (F.col("s_updated").isNotNull() & (F.col("s_updated") > F.col("created_at")))

    def pick(a, b):
        return F.when(snap_wins, F.col(a)).otherwise(F.col(b))

    return j.select(
        "user_id",
        F.when(snap_wins, F.lit("snapshot")).otherwise(F.lit("log")).alias("source"),
        pick("s_status", "status").alias("status"),
        pick("s_option", "payment_option").alias("payment_option"),
        pick("s_valid", "valid_until").alias("valid_until"),
        "subscription_plan_id",
        "promotion_id",
        "promotion_name",
    )


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, tables_dir)


def subscription_health_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return subscription_health_daily(_t(spark, tables_dir).sub_log)


def monthly_growth_engagement_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return monthly_growth_engagement(t.sub_log, t.watch_log, t.user_docs)


def current_subscription_state_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return current_subscription_state(t.sub_log, t.user_docs)


def paid_active_rows(subs: DataFrame) -> DataFrame:
    """ACTIVE log rows with a positive amount: ``user_id``, ``paid_at`` and
    the normalised ``payment_option``."""
    return subs.filter(
        F.col("user_id").isNotNull() & (F.col("status") == "ACTIVE") & (F.col("amount") > 0)
    ).select(
        "user_id", F.col("created_at").alias("paid_at"),
        F.coalesce(F.nullif(norm("payment_option"), F.lit("")), F.lit("UNKNOWN")).alias("payment_option"),
    )


def first_payment_after(events: DataFrame, pays: DataFrame, keys: list[str]) -> DataFrame:
    """For each event (``user_id``, ``keys``, ``began``), the user's first
    payment strictly after ``began``, as struct ``first_payment`` (paid_at,
    payment_option), or null.

    No event is paired with all of its user's payments: payments of the
    event's own UTC day come from an equi join on (user, day); later days
    come from each user's first payment per day, carried backwards by a
    per-user window over days, whose size is bounded by the calendar.
    """
    ev = events.withColumn("day", utc_date("began"))
    p = pays.withColumn("day", utc_date("paid_at")).withColumn("pp", F.struct("paid_at", "payment_option"))
    same_day = (
        ev.join(p.select("user_id", "day", "paid_at", "pp"), ["user_id", "day"])
        .filter(F.col("paid_at") > F.col("began"))
        .groupBy("user_id", *keys, "began")
        .agg(F.min("pp").alias("same_day"))
    )
    daily_first = p.groupBy("user_id", "day").agg(F.min("pp").alias("pp"))
    # Payment days sort before events of the same day, so the rows after an
    # event hold only payments of later days.
    pp_type = daily_first.schema["pp"].dataType
    timeline = daily_first.select(
        "user_id", "day", F.lit(0).alias("kind"), *[F.lit(None).alias(k) for k in keys],
        F.lit(None).cast("timestamp").alias("began"), "pp",
    ).unionByName(
        ev.select("user_id", "day", F.lit(1).alias("kind"), *keys, "began", F.lit(None).cast(pp_type).alias("pp")),
        allowMissingColumns=False,
    )
    following = Window.partitionBy("user_id").orderBy("day", "kind").rowsBetween(1, Window.unboundedFollowing)
    later = (
        timeline.withColumn("later", F.first("pp", ignorenulls=True).over(following))
        .filter(F.col("kind") == 1)
        .select("user_id", *keys, "began", "later")
    )
    return (
        events.join(same_day, ["user_id", *keys, "began"], "left")
        .join(later, ["user_id", *keys, "began"], "left")
        .select("user_id", *keys, "began", F.coalesce("same_day", "later").alias("first_payment"))
    )


def payment_retry_outcomes(subs: DataFrame, start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    """Grace and hold episodes by payment option, and how many a later
    payment recovered.

    An episode is a distinct (user, status, creation) log row in IN_GRACE or
    ON_HOLD created in ``[start, end]`` (the latest load of a redelivered row); its deadline is the grace or hold end,
    falling back to the other and then to ``valid_until``. It is recovered by
    the user's first ACTIVE row with a positive amount created after the
    episode began, if that comes by the deadline.

    The first later payment is found without pairing every episode with
    every payment of its user: payments of the episode's own UTC day come
    from an equi join on (user, day); later days come from each user's first
    payment per day, carried backwards by a per-user window over days, whose
    size is bounded by the calendar.
    """
    s, e = lit_date(start), lit_date(end)
    ep = (
        subs.filter(
            F.col("user_id").isNotNull() & F.col("status").isin("IN_GRACE", "ON_HOLD") & utc_date("created_at").between(s, e)
        )
        .withColumn("deadline", active_end())
        .select(
            "user_id", "status", F.col("created_at").alias("began"), "deadline", "inserted_date",
            F.coalesce(F.nullif(norm("payment_option"), F.lit("")), F.lit("UNKNOWN")).alias("payment_option"),
        )
    )
    # Redeliveries of an episode: the latest load wins.
    ep = latest_per_key(
        ep, ["user_id", "status", "began"],
        [F.col("inserted_date").desc(), F.col("deadline").desc_nulls_last(), F.col("payment_option")],
    ).drop("inserted_date").withColumn("day", utc_date("began"))
    pay = paid_active_rows(subs)
    first = first_payment_after(ep.select("user_id", "status", "began"), pay, ["status"])
    res = (
        ep.join(first, ["user_id", "status", "began"], "left")
        .withColumn("recovered_at", F.col("first_payment.paid_at"))
        .withColumn("recovered", F.coalesce(F.col("recovered_at") <= F.col("deadline"), F.lit(False)))
    )
    days_to = F.when(F.col("recovered"), (F.unix_micros("recovered_at") - F.unix_micros("began")) / 86400e6)
    return res.groupBy("payment_option", "status").agg(
        F.count(F.lit(1)).alias("episodes"),
        F.count(F.when(F.col("recovered"), 1)).alias("recovered"),
        F.try_divide(F.count(F.when(F.col("recovered"), 1)).cast("double"), F.count(F.lit(1)).cast("double")).alias("recovery_rate"),
        F.avg(days_to).alias("avg_days_to_recover"),
    )


def payment_retry_outcomes_job(spark: SparkSession, tables_dir: str, start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    return payment_retry_outcomes(_t(spark, tables_dir).sub_log, start, end)


PAYMENT_RETRY_OUTCOMES_SQL = """
WITH ep AS (
  SELECT user_id, status, created_at AS began,
         CASE WHEN status = 'ON_HOLD' THEN coalesce(hold_until, grace_until, valid_until)
              ELSE coalesce(grace_until, hold_until, valid_until) END AS deadline,
         coalesce(nullif(upper(trim(payment_option)), ''), 'UNKNOWN') AS payment_option,
         row_number() OVER (PARTITION BY user_id, status, created_at
                            ORDER BY inserted_date DESC,
                                     CASE WHEN status = 'ON_HOLD' THEN coalesce(hold_until, grace_until, valid_until)
                                          ELSE coalesce(grace_until, hold_until, valid_until) END DESC NULLS LAST,
                                     coalesce(nullif(upper(trim(payment_option)), ''), 'UNKNOWN')) AS rn
  FROM sub_log
  WHERE user_id IS NOT NULL AND status IN ('IN_GRACE', 'ON_HOLD')
    AND CAST(created_at AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-12-31'
), e AS (
  SELECT *, (SELECT min(p.created_at) FROM sub_log p
             WHERE p.user_id = ep.user_id AND p.status = 'ACTIVE' AND p.amount > 0 AND p.created_at > ep.began) AS recovered_at
  FROM ep WHERE rn = 1
), r AS (
  SELECT *, coalesce(recovered_at <= deadline, false) AS recovered FROM e
)
SELECT payment_option, status, count(*) AS episodes, count(*) FILTER (WHERE recovered) AS recovered,
       count(*) FILTER (WHERE recovered) / count(*) AS recovery_rate,
       avg(CASE WHEN recovered THEN (epoch_us(recovered_at) - epoch_us(began)) / 86400e6 END) AS avg_days_to_recover
FROM r GROUP BY 1, 2
"""


SUBSCRIPTION_HEALTH_DAILY_SQL = """
WITH rows AS (
  SELECT *,
         CASE WHEN status = 'ON_HOLD' THEN coalesce(hold_until, grace_until, valid_until)
              WHEN status = 'IN_GRACE' THEN coalesce(grace_until, hold_until, valid_until)
              ELSE valid_until END AS end_at
  FROM sub_log
  WHERE user_id IS NOT NULL AND subscription_plan_id IS NOT NULL AND amount > 101
    AND coalesce(upper(trim(payment_option)), '') <> 'PREPAID'
    AND CAST(valid_until AT TIME ZONE 'UTC' AS DATE) <= DATE '2027-09-30'
), loc AS (
  SELECT *, CAST((created_at + INTERVAL 3 HOUR) AT TIME ZONE 'UTC' AS DATE) AS c_day,
         CAST((end_at + INTERVAL 3 HOUR) AT TIME ZONE 'UTC' AS DATE) AS e_day,
         CAST((valid_until + INTERVAL 3 HOUR) AT TIME ZONE 'UTC' AS DATE) AS v_day
  FROM rows
), days AS (
  SELECT l.*, CAST(d AS DATE) AS day
  FROM loc l, generate_series(greatest(l.c_day, DATE '2025-01-01'), least(l.e_day, DATE '2025-09-30'), INTERVAL 1 DAY) g(d)
  WHERE l.c_day IS NOT NULL AND l.e_day IS NOT NULL
), state AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id, day ORDER BY created_at DESC, inserted_date DESC, status) AS rn
                 FROM days) WHERE rn = 1
), first AS (
  SELECT user_id, min(c_day) AS first_day FROM loc GROUP BY 1
), per_day AS (
  SELECT day,
         count(*) FILTER (WHERE status = 'ACTIVE') AS active_users,
         count(*) FILTER (WHERE status = 'CANCELED') AS canceled_users,
         count(*) FILTER (WHERE status = 'IN_GRACE') AS in_grace_users,
         count(*) FILTER (WHERE status = 'ON_HOLD') AS on_hold_users,
         count(*) FILTER (WHERE status = 'EXPIRED') AS expired_users,
         count(*) FILTER (WHERE status IN ('ACTIVE', 'CANCELED') AND v_day >= day) AS paid_users,
         count(*) FILTER (WHERE status = 'IN_GRACE' OR (status <> 'EXPIRED' AND v_day < day)) AS grace_users,
         avg(day - first_day) AS mean_tenure_days
  FROM state JOIN first USING (user_id) GROUP BY 1
), furthest AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY valid_until DESC, inserted_date DESC, status) AS rn
                 FROM rows) WHERE rn = 1
), churn AS (
  SELECT CAST((CASE WHEN status IN ('IN_GRACE', 'ON_HOLD') THEN valid_until
                    WHEN status = 'EXPIRED' THEN greatest(valid_until, grace_until, hold_until) END
               + INTERVAL 3 HOUR) AT TIME ZONE 'UTC' AS DATE) AS day, count(*) AS churned_users
  FROM furthest GROUP BY 1
)
SELECT CAST(s.d AS DATE) AS day,
       coalesce(active_users, 0), coalesce(canceled_users, 0), coalesce(in_grace_users, 0), coalesce(on_hold_users, 0),
       coalesce(expired_users, 0), coalesce(paid_users, 0), coalesce(grace_users, 0), coalesce(churned_users, 0),
       mean_tenure_days
FROM generate_series(DATE '2025-01-01', DATE '2025-09-30', INTERVAL 1 DAY) s(d)
LEFT JOIN per_day p ON p.day = CAST(s.d AS DATE)
LEFT JOIN churn c ON c.day = CAST(s.d AS DATE)
"""


# Weeks between an expiry and the return payment, grouped for reporting.
WEEKS_AWAY_BUCKETS = ((0, 0, "0"), (1, 1, "1"), (2, 2, "2"), (3, 3, "3"), (4, 7, "4-7"), (8, 12, "8-12"))


def subscriber_reactivations(subs: DataFrame, start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    """Expiries of ``[start, end]`` and the paid returns that follow them.

    An expiry is a distinct (user, loss instant) of the EXPIRED log rows,
    the loss instant being the latest of validity, grace and hold ends, in
    ``[start, end]``. Its return is the user's first ACTIVE row with a
    positive amount created after that instant;
    full weeks between the two are grouped into buckets, by the payment
    option of the return. Expiries without a return form the
    ``not_reactivated`` row.
    """
    s, e = lit_date(start), lit_date(end)
    lost = F.greatest("valid_until", "grace_until", "hold_until")
    exp = (
        subs.filter(F.col("user_id").isNotNull() & (F.col("status") == "EXPIRED") & lost.isNotNull())
        .select("user_id", lost.alias("began"))
        .filter(utc_date("began").between(s, e))
        .distinct()
    )
    first = first_payment_after(exp, paid_active_rows(subs), [])
    weeks = F.floor((F.unix_micros("first_payment.paid_at") - F.unix_micros("began")) / (7 * 86400e6)).cast("long")
    bucket = None
    for lo, hi, label in WEEKS_AWAY_BUCKETS:
        cond = weeks.between(lo, hi)
        bucket = F.when(cond, F.lit(label)) if bucket is None else bucket.when(cond, F.lit(label))
    bucket = F.when(F.col("first_payment").isNull(), F.lit("not_reactivated")).otherwise(bucket.otherwise(F.lit("13+")))
    return first.groupBy(
        F.coalesce(F.col("first_payment.payment_option"), F.lit("NONE")).alias("payment_option"),
        bucket.alias("weeks_away"),
    ).agg(F.count(F.lit(1)).alias("expiries"), F.countDistinct("user_id").alias("users"))


def subscriber_reactivations_job(spark: SparkSession, tables_dir: str, start: str = "2025-01-01", end: str = "2025-12-31") -> DataFrame:
    return subscriber_reactivations(_t(spark, tables_dir).sub_log, start, end)
