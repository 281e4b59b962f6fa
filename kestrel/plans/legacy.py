"""The old platform's daily metrics, their merge with the current platform's
series, and point-in-time net paying users across the platform cutover.

The old platform kept daily counters in one wide table plus transaction,
free-access, grace and promotion tables. Its daily report unpivots the
counters into headline metrics and adds user counts whose interval covers
the last second of the local day. The merged report adds both platforms'
series by metric, except the paid total, which counts distinct users over
both platforms' paid-user lists.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import lit_date
from kestrel.plans.subscribers import kpi_series, prepaid_users
from kestrel.plans.users import latest_docs, parse_iso
from kestrel.settings import DEFAULT

# Old counter -> headline metric it adds to.
COUNTER_METRICS: Mapping[str, str] = {
    "new_subscriptions": "new_subscriptions",
    "reactivations": "new_subscriptions",
    "renewals": "renewals",
    "cancellations": "cancellations",
    "deletions": "cancellations",
    "expirations": "churn",
    "refunds": "refunds",
    "trials_started": "trials_started",
    "trial_conversions": "trial_conversions",
    "promotions_used": "promotions_used",
    "registrations": "registrations",
}
# Headline metrics of the old daily report, by rownum.
LEGACY_METRICS = (
    (1, "paid_users"), (2, "grace_users"), (3, "premium_7d_users"), (4, "premium_15d_users"),
    (5, "new_subscriptions"), (6, "renewals"), (7, "cancellations"), (8, "churn"), (9, "refunds"),
    (10, "trials_started"), (11, "trial_conversions"), (12, "promotions_used"), (13, "registrations"),
)
PAID_TOTAL_METRIC = "paid_users"
YEARLY = "Yearly"


def end_of_local_day(day: str, offset_hours: int = DEFAULT.local_offset_hours) -> Column:
    """The instant of 23:59:59 local time on ``day``."""
    return F.to_timestamp(F.lit(f"{day} 23:59:59")) - F.make_interval(hours=F.lit(offset_hours))


def _covers(start: str, end: str, at: Column) -> Column:
    return (F.to_date(start) <= F.to_date(at)) & (F.to_date(at) <= F.to_date(end))


def legacy_paid_users(transactions: DataFrame, access: DataFrame, promos: DataFrame, day: str) -> DataFrame:
    """Users covered at the end of ``day`` by a non-yearly transaction or an
    access grant, without holders of promotions discounting over 90%
    (codes like ``%_%D%`` are exempt). One row per user."""
    at = end_of_local_day(day)
    free_riders = promos.filter((F.col("discountRatio") > 0.9) & ~F.col("code").like("%_%D%")).select(
        F.col("userUUID").alias("user_id")
    ).distinct()
    tx = transactions.filter(
        _covers("CreatedAt", "ExpiresAt", at) & (F.coalesce(F.col("subscriptionType"), F.lit("Monthly")) != YEARLY)
    ).select(F.col("userUUID").alias("user_id"))
    acc = access.filter(_covers("CreatedAt", "ExpiresAt", at)).select(F.col("uuid").alias("user_id"))
    return (
        tx.unionByName(acc).filter(F.col("user_id").isNotNull())
        .join(free_riders, "user_id", "left_anti").distinct()
        .select(lit_date(day).alias("date"), "user_id")
    )


def legacy_daily_kpis(
    counters: DataFrame,
    transactions: DataFrame,
    access: DataFrame,
    grace: DataFrame,
    promos: DataFrame,
    day: str,
    counter_metrics: Mapping[str, str] = COUNTER_METRICS,
) -> DataFrame:
    """The old platform's headline metrics of ``day`` as (date, metric,
    rownum, value): counters unpivoted (absent counters skipped) and summed
    into their metric, plus paid, grace and 7- and 15-day premium users
    covering the last second of the local day."""
    spark = counters.sparkSession
    d = lit_date(day)
    names = [c for c in counters.columns if c in counter_metrics]
    stacked = counters.filter(F.col("date") == d).select(
        "date", F.explode(F.array(*[F.struct(F.lit(c).alias("counter"), F.col(c).cast("long").alias("value")) for c in names])).alias("kv")
    ).select("date", "kv.counter", "kv.value").filter(F.col("value").isNotNull())
    mapping = spark.createDataFrame(list(counter_metrics.items()), "counter string, metric string")
    from_counters = stacked.join(F.broadcast(mapping), "counter").groupBy("date", "metric").agg(F.sum("value").alias("value"))
    at = end_of_local_day(day)
    paid = legacy_paid_users(transactions, access, promos, day).agg(F.count(F.lit(1)).alias("value")).select(
        d.alias("date"), F.lit("paid_users").alias("metric"), "value"
    )
    in_grace = grace.filter(_covers("graceStart", "graceEnd", at)).agg(F.countDistinct("uuid").alias("value")).select(
        d.alias("date"), F.lit("grace_users").alias("metric"), "value"
    )

    def premium(days: int) -> DataFrame:
        cover = (F.to_date("appliedAt") <= F.to_date(at)) & (F.to_date(at) <= F.date_add(F.to_date("appliedAt"), days))
        return promos.filter((F.col("freePremiumDays") == days) & cover).agg(
            F.countDistinct("userUUID").alias("value")
        ).select(d.alias("date"), F.lit(f"premium_{days}d_users").alias("metric"), "value")

    parts = from_counters.unionByName(paid).unionByName(in_grace).unionByName(premium(7)).unionByName(premium(15))
    metrics = spark.createDataFrame(list(LEGACY_METRICS), "rownum long, metric string")
    return F.broadcast(metrics).join(parts, "metric", "left").select(
        d.alias("date"), "metric", "rownum", F.coalesce("value", F.lit(0)).cast("long").alias("value")
    )


def merge_metric_sources(
    a: DataFrame, b: DataFrame, users_a: DataFrame, users_b: DataFrame, paid_metric: str = PAID_TOTAL_METRIC
) -> DataFrame:
    """Both systems' series added by (date, metric); a side without the
    metric counts as 0. The paid total is the distinct count of users over
    both systems' paid-user lists of that date."""
    j = a.select("date", "metric", F.col("rownum").alias("ra"), F.col("value").alias("va")).join(
        b.select("date", "metric", F.col("rownum").alias("rb"), F.col("value").alias("vb")), ["date", "metric"], "full"
    )
    paid = (
        users_a.select("date", "user_id").unionByName(users_b.select("date", "user_id"))
        .groupBy("date").agg(F.countDistinct("user_id").alias("paid_total"))
        .withColumn("metric", F.lit(paid_metric))
    )
    m = j.join(paid, ["date", "metric"], "full")
    value = F.when(F.col("metric") == paid_metric, F.coalesce("paid_total", F.lit(0))).otherwise(
        F.coalesce("va", F.lit(0)) + F.coalesce("vb", F.lit(0))
    )
    return m.select("date", "metric", F.coalesce("ra", "rb").alias("rownum"), value.cast("long").alias("value"))


def reference_dates(as_of: str) -> list[tuple[str, str]]:
    """Yesterday and one day, one week, one month and one year before it."""
    import datetime as dt

    y = dt.date.fromisoformat(as_of) - dt.timedelta(days=1)

    def months_back(d: dt.date, n: int) -> dt.date:
        import calendar

        m = d.month - n
        yr = d.year + (m - 1) // 12
        m = (m - 1) % 12 + 1
        return d.replace(year=yr, month=m, day=min(d.day, calendar.monthrange(yr, m)[1]))

    return [
        ("yesterday", y.isoformat()), ("day_before", (y - dt.timedelta(days=1)).isoformat()),
        ("week_before", (y - dt.timedelta(days=7)).isoformat()), ("month_before", months_back(y, 1).isoformat()),
        ("year_before", months_back(y, 12).isoformat()),
    ]


def net_paying_users(subs: DataFrame, docs: DataFrame, as_of: str, cutover: str = "2025-02-03") -> DataFrame:
    """Net paying users = paid (1) - (with promotion (2) + new expired or on
    hold (4) + in grace (5) + 7-day trial running (8)) - prepaid, on five
    reference dates, each from the state known at the end of that date.

    Dates before the platform cutover count paid users over the log's paid
    users and the paid users of the user document snapshot of that date,
    since the log alone does not yet hold every subscriber then.
    """
    rows = []
    for label, day in reference_dates(as_of):
        k = kpi_series(subs, day, day).groupBy("date").agg(
            *[F.max(F.when(F.col("rownum") == n, F.col("value"))).alias(f"m{n}") for n in (1, 2, 4, 5, 8)]
        )
        pre = prepaid_users(subs, day).agg(F.coalesce(F.sum("users"), F.lit(0)).alias("prepaid"))
        part = k.crossJoin(pre).withColumn("label", F.lit(label)).withColumn("source", F.lit("log"))
        if day < cutover:
            at = F.to_timestamp(F.date_add(lit_date(day), 1))
            snap_users = latest_docs(docs.filter(F.col("etl_date") < at)).filter(
                F.col("subscription.status").isin("ACTIVE", "CANCELED")
                & (F.to_date(parse_iso("subscription.validUntil")) >= lit_date(day))
            ).select(F.col("userId").alias("user_id"))
            both = current_paid_user_list(subs, day).select("user_id").unionByName(snap_users)
            paid = both.agg(F.countDistinct("user_id").alias("snap_paid"))
            part = part.crossJoin(paid).withColumn("m1", F.col("snap_paid")).withColumn("source", F.lit("log+snapshot")).drop("snap_paid")
        rows.append(part)
    out = rows[0]
    for r in rows[1:]:
        out = out.unionByName(r)
    net = F.col("m1") - (F.col("m2") + F.col("m4") + F.col("m5") + F.col("m8")) - F.col("prepaid")
    return out.select(
        "label", "date", "source",
        F.col("m1").alias("paid_users"), F.col("m2").alias("paid_with_promotion"),
        F.col("m4").alias("new_expired_or_on_hold"), F.col("m5").alias("in_grace"), F.col("m8").alias("trial_running"),
        F.col("prepaid").cast("long").alias("prepaid_users"), net.cast("long").alias("net_paying_users"),
    )


def current_paid_user_list(subs: DataFrame, day: str) -> DataFrame:
    """The current platform's paid users at the end of ``day``: latest state
    ACTIVE or CANCELED with a plan and valid on the day."""
    from kestrel.plans.subscribers import current_user_status

    at = F.to_timestamp(F.date_add(lit_date(day), 1))
    st = current_user_status(subs, day, at)
    paid = (
        F.col("status").isin("ACTIVE", "CANCELED") & F.col("subscription_plan_id").isNotNull()
        & (F.to_date("valid_until") >= lit_date(day))
    )
    return st.filter(paid).select(lit_date(day).alias("date"), "user_id")
