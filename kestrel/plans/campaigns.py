"""Promotion campaigns: membership, conversions and daily campaign grids.

A campaign member is a user who applied one of the campaign's promotions.
Members come from the subscription log's applied promotions; users the log
does not know are matched through the promotions listed on their latest
user document, and that document's subscription overrides the member's
status and validity.

Daily counts of members (used, active, churned) are running sums over the
day spine of +1/-1 events at interval ends, so the work grows with members
and days separately, never with their product. Only viewers who watched on
a day need a per-day row: their dominant platform that day moves them from
the ``Unknown`` row to their platform's row.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import lit_date, norm, utc_date
from kestrel.operators.core import latest_per_key
from kestrel.operators.sweep import latest_state
from kestrel.plans.users import parse_iso
from kestrel.session import checkpoint_dir, prepare
from kestrel.settings import LIFECYCLE_STATUSES
from kestrel.sources.tables import Tables

PLATFORMS = ("iOS", "Android", "Web", "TV", "Unknown")
CHURNED_STATUSES = ("EXPIRED", "IN_GRACE", "ON_HOLD")
MEMBER_KEY = ["user_id", "campaign", "campaign_detail"]


def campaign_platform(device_category: Column, device_platform: Column) -> Column:
    """Viewing platform label: TV for smart TVs, else iOS, Android, Web or Unknown."""
    tv = F.lower(F.trim(device_category)) == "smart tv"
    up = F.upper(F.trim(device_platform))
    return (
        F.when(tv, "TV").when(up == "IOS", "iOS").when(up == "ANDROID", "Android").when(up == "WEB", "Web")
        .otherwise("Unknown")
    )


def campaign_map(promos: DataFrame) -> DataFrame:
    """Promotion id to (campaign, campaign_detail): the promotion's type and
    trimmed name. The promotion catalogue is a small fixed dimension keyed
    by promotion id, so it is broadcast wherever it is joined."""
    return promos.select(
        F.col("promotionId").alias("promotionId"),
        norm("type").alias("campaign"),
        F.trim("name").alias("campaign_detail"),
    )


def _log_applications(subs: DataFrame, promo_map: DataFrame, end: str) -> DataFrame:
    """One row per log row and mapped applied promotion, up to ``end``."""
    return (
        subs.filter(F.col("user_id").isNotNull() & (utc_date("created_at") <= lit_date(end)))
        .select(
            "user_id", "email", "created_at", "valid_until", "status", "amount", "amount_before_promotions",
            "payment_option", "inserted_date", F.explode("applied_promotions").alias("ap"),
        )
        .filter(F.col("ap.promotionId").isNotNull())
        .join(promo_map, F.col("ap.promotionId") == promo_map["promotionId"])
        .select(
            "user_id", "email", "created_at", "valid_until", "status", "amount", "amount_before_promotions",
            "payment_option", "inserted_date", "promotionId", F.col("ap.name").alias("promotion_name"),
            F.col("ap.applyDate").alias("apply_date"), "campaign", "campaign_detail",
        )
    )


def _snapshot(docs: DataFrame, end: str) -> DataFrame:
    """The latest user document per user (extract time, then update time,
    then the selected fields as tie-break), as a map-side-combined
    aggregate, keeping accounts created by ``end``."""
    latest = docs.filter(F.col("userId").isNotNull()).groupBy(F.col("userId").alias("user_id")).agg(
        F.max(
            F.struct(
                F.col("etl_date").alias("etl_date"),
                F.col("updatedAt").alias("updated_at"),
                F.col("subscription.validUntil").alias("valid_until"),
                F.col("subscription.status").alias("status"),
                F.col("createdAt").alias("created_at"),
                F.col("email").alias("email"),
                F.col("subscription.appliedPromotions").alias("promotions"),
            )
        ).alias("d")
    )
    return latest.select(
        "user_id",
        F.trim("d.email").alias("snap_email"),
        parse_iso("d.created_at").alias("snap_created_at"),
        parse_iso("d.valid_until").alias("snap_valid_until"),
        F.col("d.status").alias("snap_status"),
        F.col("d.promotions").alias("snap_promotions"),
    ).filter(F.col("snap_created_at").isNull() | (F.col("snap_created_at") <= F.to_timestamp(lit_date(end))))


def campaign_membership(
    subs: DataFrame, docs: DataFrame, promo_map: DataFrame, end: str = "2026-01-31"
) -> DataFrame:
    """Campaign members as of ``end``, one row per (user, campaign, detail).

    The latest application (apply date, then row creation, then load) wins.
    Users without any campaign application in the log are taken from the
    promotions on their latest document. The document's status and
    validity, when present, override the log's; the start is the apply
    date, else the row's creation date.

    The log's campaign applications and the snapshot meet in one full join
    on the user; each joined row then unfolds into either its log
    application or, for users the log does not know, the snapshot's
    campaign promotions. Each input is read once.
    """
    pm = promo_map.select("promotionId", "campaign", "campaign_detail")
    log = (
        subs.filter(F.col("user_id").isNotNull() & (utc_date("created_at") <= lit_date(end)))
        .select(
            "user_id", "email", "created_at", "valid_until", "status", "amount", "amount_before_promotions",
            "payment_option", "inserted_date", F.explode("applied_promotions").alias("ap"),
        )
        .join(pm.select("promotionId"), F.col("ap.promotionId") == F.col("promotionId"), "left_semi")
    )
    snap = _snapshot(docs, end)
    j = log.join(snap, "user_id", "full")
    def ap_fields(p: Column) -> list[Column]:
        return [p["promotionId"].alias("promotionId"), p["name"].alias("promotion_name"), p["applyDate"].alias("apply_date")]

    from_log = F.array(F.struct(
        *ap_fields(F.col("ap")), F.col("email").alias("email"), F.col("created_at").alias("created_at"),
        F.col("valid_until").alias("valid_until"), F.col("status").alias("status"), F.col("amount").alias("amount"),
        F.col("amount_before_promotions").alias("amount_before_promotions"), F.col("payment_option").alias("payment_option"),
        F.col("inserted_date").alias("inserted_date"), F.lit("log").alias("source"),
    ))
    from_snap = F.transform(
        F.filter(F.coalesce("snap_promotions", F.array()), lambda p: p["promotionId"].isNotNull()),
        lambda p: F.struct(
            *ap_fields(p), F.col("snap_email").alias("email"), F.col("snap_created_at").alias("created_at"),
            F.col("snap_valid_until").alias("valid_until"), F.col("snap_status").alias("status"),
            F.lit(None).cast("bigint").alias("amount"), F.lit(None).cast("bigint").alias("amount_before_promotions"),
            F.lit(None).cast("string").alias("payment_option"), F.lit(None).cast("timestamp").alias("inserted_date"),
            F.lit("snapshot").alias("source"),
        ),
    )
    rows = j.select(
        "user_id", "snap_email", "snap_valid_until", "snap_status",
        F.explode(F.when(F.col("ap").isNotNull(), from_log).otherwise(from_snap)).alias("a"),
    ).select("user_id", "snap_email", "snap_valid_until", "snap_status", "a.*")
    mapped = rows.join(pm, "promotionId")
    m = latest_per_key(
        mapped, MEMBER_KEY,
        [F.col("apply_date").desc_nulls_last(), F.col("created_at").desc_nulls_last(), F.col("inserted_date").desc_nulls_last(),
         F.col("valid_until").desc_nulls_last(), F.col("promotionId")],
    )
    return m.select(
        "user_id",
        "campaign",
        "campaign_detail",
        "promotionId",
        "promotion_name",
        "source",
        F.coalesce("snap_email", "email").alias("email"),
        "created_at",
        "apply_date",
        F.coalesce(utc_date("apply_date"), utc_date("created_at")).alias("campaign_start_date"),
        F.coalesce("snap_valid_until", "valid_until").alias("valid_until"),
        F.coalesce("snap_status", "status").alias("status"),
        "amount",
        "amount_before_promotions",
        "payment_option",
    )


def undiscounted_payments(subs: DataFrame) -> DataFrame:
    """Positive, non-prepaid log payments charged at the full list price."""
    opt = norm("payment_option")
    return subs.filter(
        F.col("user_id").isNotNull()
        & (F.col("amount") > 0)
        & opt.isNotNull()
        & (opt != "PREPAID")
        & F.col("amount_before_promotions").isNotNull()
        & (F.col("amount") == F.col("amount_before_promotions"))
    ).select("user_id", "created_at", "valid_until", "amount", "payment_option", "applied_promotions")


def campaign_conversions(members: DataFrame, subs: DataFrame) -> DataFrame:
    """Each member's first undiscounted payment after their current validity
    that does not carry the member's own promotion.

    Payments of the validity's last day are compared by the hour. For later days
    the first payment of each day and set of promotions is enough, so a member
    meets at most one row per day and set, however many payments the user has.
    """
    pay = F.struct("created_at", "valid_until", "amount", "payment_option")
    carried = F.array_sort(F.array_compact(F.array_distinct(F.coalesce("applied_promotions.promotionId", F.array().cast("array<string>")))))
    pays = undiscounted_payments(subs).select("user_id", utc_date("created_at").alias("day"), carried.alias("carried"), pay.alias("f"))
    firsts = pays.groupBy("user_id", "day", "carried").agg(F.min("f").alias("f"))
    m = members.select(*MEMBER_KEY, "promotionId", F.col("valid_until").alias("until"), utc_date("valid_until").alias("last_day"))
    same_day = m.join(pays.withColumnRenamed("day", "last_day"), ["user_id", "last_day"]).filter(F.col("f.created_at") > F.col("until"))
    later = m.join(firsts, "user_id").filter(F.col("day") > F.col("last_day"))
    own = F.coalesce(F.array_contains("carried", F.col("promotionId")), F.lit(False))
    candidates = [c.filter(~own).select(*MEMBER_KEY, "f") for c in (same_day, later)]
    first = candidates[0].unionByName(candidates[1]).groupBy(*MEMBER_KEY).agg(F.min("f").alias("f"))
    return first.select(
        *MEMBER_KEY,
        F.col("f.created_at").alias("conversion_created_at"),
        F.col("f.valid_until").alias("conversion_valid_until"),
        F.col("f.amount").alias("conversion_amount"),
        F.col("f.payment_option").alias("conversion_payment_option"),
    )


def _member_watch_days(members: DataFrame, watch: DataFrame, start: str, end: str, carry: tuple[str, ...] = ()) -> DataFrame:
    """Per member and watch day in the period (on or after the member's
    start): seconds, events, whether any second was measured, and the
    day's dominant platform (positive time first, then seconds, events and
    name). ``carry`` names member columns passed through."""
    w = watch.filter(
        F.col("user_id").isNotNull() & F.col("event_date").between(lit_date(start), lit_date(end))
    ).select(
        "user_id",
        F.col("event_date").alias("day"),
        campaign_platform(F.col("device_category"), F.col("device_platform")).alias("platform"),
        F.coalesce("watch_time_second", F.lit(0.0)).alias("sec"),
    )
    per_platform = (
        w.groupBy("user_id", "day", "platform")
        .agg(F.sum("sec").alias("sec"), F.count(F.lit(1)).alias("events"))
    )
    m = members.select(*MEMBER_KEY, "campaign_start_date", *[c for c in carry if c != "campaign_start_date"])
    joined = per_platform.join(m, "user_id").filter(F.col("day") >= F.col("campaign_start_date"))
    best = F.struct(
        (F.col("sec") <= 0).alias("no_time"), (-F.col("sec")).alias("neg_sec"),
        (-F.col("events")).alias("neg_events"), F.col("platform").alias("platform"),
    )
    return joined.groupBy(*MEMBER_KEY, "day", *carry).agg(
        F.sum("sec").alias("watch_time"),
        F.sum("events").alias("events"),
        F.min(best)["platform"].alias("platform"),
        F.max(F.col("sec") > 0).alias("measured"),
    )


MEMBER_MEASURES = ("d_used", "d_active", "d_churn", "new_subscribers", "conversions")


def campaign_daily(
    members: DataFrame,
    conversions: DataFrame,
    watch: DataFrame,
    start: str = "2025-11-01",
    end: str = "2026-01-31",
    campaign_list: DataFrame | None = None,
) -> DataFrame:
    """Day x campaign x platform grid of member and watch measures.

    A member's platform on a day is the dominant platform of their watching
    that day, or ``Unknown`` when they did not watch. Measures per cell:
    members so far (used), members starting that day (new), members inside
    ``[start, valid_until]`` with a lifecycle status (active), members past
    their validity in a lapsed status (churned, cumulative), first
    undiscounted payments (conversions), and viewers, seconds and events.
    Averages divide by measured viewers only. The per-day anchors sit on the
    ``Unknown`` row and are null on days the watch source has no rows; the
    period platform split is given on the last day only. ``campaign_list``
    (campaign, campaign_detail) fixes the grid's campaigns; by default they
    are the members' campaigns.

    Member counts come from one union of dated events (+1 at interval
    starts, -1 after interval ends, events before the period folded onto
    its first day), one aggregate and one running-sum window; watchers'
    rows move their share off the ``Unknown`` row through a window over the
    day's five platform rows.
    """
    spark = members.sparkSession
    p0, p1 = lit_date(start), lit_date(end)
    days = spark.range(1).select(F.explode(F.sequence(p0, p1)).alias("day"))
    source = campaign_list if campaign_list is not None else members
    camps = source.select("campaign", "campaign_detail").distinct()
    spine = camps.crossJoin(F.broadcast(days))
    plats = spark.createDataFrame([(p,) for p in PLATFORMS], "platform string")
    keys3 = ["campaign", "campaign_detail", "day"]

    m = members.select(
        *MEMBER_KEY,
        F.col("campaign_start_date").alias("s"),
        utc_date("valid_until").alias("v"),
        F.col("status").isin(*LIFECYCLE_STATUSES).alias("is_lifecycle"),
        F.col("status").isin(*CHURNED_STATUSES).alias("is_lapsed"),
    ).filter(F.col("s") <= p1)
    conv = conversions.select(*MEMBER_KEY, utc_date("conversion_created_at").alias("day")).filter(
        F.col("day").between(p0, p1)
    )

    def ev(day: Column, measure: str, delta: int = 1) -> Column:
        return F.struct(day.alias("day"), *[F.lit(delta if k == measure else 0).alias(k) for k in MEMBER_MEASURES])

    s_, v_ = F.col("s"), F.col("v")
    active = F.col("is_lifecycle") & (s_ <= v_) & (v_ >= p0)
    member_events = m.select(
        "campaign", "campaign_detail",
        F.explode(F.array_compact(F.array(
            ev(s_, "d_used"),
            F.when(active, ev(s_, "d_active")),
            F.when(active & (v_ < p1), ev(F.date_add(v_, 1), "d_active", -1)),
            F.when(F.col("is_lapsed") & (F.greatest(s_, v_) <= p1), ev(F.greatest(s_, v_), "d_churn")),
            F.when(s_.between(p0, p1), ev(s_, "new_subscribers")),
        ))).alias("e"),
    ).select("campaign", "campaign_detail", "e.*")
    conv_events = conv.select("campaign", "campaign_detail", ev(F.col("day"), "conversions").alias("e")).select(
        "campaign", "campaign_detail", "e.*"
    )
    events = (
        member_events.unionByName(conv_events)
        .withColumn("day", F.greatest("day", p0))
        .groupBy(*keys3)
        .agg(*[F.sum(k).alias(k) for k in MEMBER_MEASURES])
    )
    run = Window.partitionBy("campaign", "campaign_detail").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    totals = spine.join(events, keys3, "left").select(
        *keys3,
        F.sum(F.coalesce("d_used", F.lit(0))).over(run).alias("t_used"),
        F.sum(F.coalesce("d_active", F.lit(0))).over(run).alias("t_active"),
        F.sum(F.coalesce("d_churn", F.lit(0))).over(run).alias("t_churn"),
        F.coalesce("new_subscribers", F.lit(0)).alias("t_new"),
        F.coalesce("conversions", F.lit(0)).alias("t_conv"),
    )

    # Watchers: per member-day platform and what it moves off Unknown.
    member_cols = members.select(
        *MEMBER_KEY, "campaign_start_date",
        utc_date("valid_until").alias("v"),
        F.col("status").isin(*LIFECYCLE_STATUSES).alias("is_lifecycle"),
        F.col("status").isin(*CHURNED_STATUSES).alias("is_lapsed"),
    )
    mwd = _member_watch_days(member_cols, watch, start, end, ("campaign_start_date", "v", "is_lifecycle", "is_lapsed"))
    flagged = (
        mwd.join(conv.withColumn("_conv", F.lit(True)), MEMBER_KEY + ["day"], "left")
        .select(
            *keys3, "platform", "watch_time", "events", "measured",
            (F.col("campaign_start_date") == F.col("day")).alias("is_new"),
            (F.col("is_lifecycle") & (F.col("day") <= F.col("v"))).alias("is_active"),
            (F.col("is_lapsed") & (F.col("v") <= F.col("day"))).alias("is_churned"),
            F.coalesce("_conv", F.lit(False)).alias("is_conv"),
        )
    )
    by_plat = flagged.groupBy(*keys3, "platform").agg(
        F.count(F.lit(1)).alias("w_used"),
        F.count(F.when(F.col("is_new"), 1)).alias("w_new"),
        F.count(F.when(F.col("is_active"), 1)).alias("w_active"),
        F.count(F.when(F.col("is_churned"), 1)).alias("w_churn"),
        F.count(F.when(F.col("is_conv"), 1)).alias("w_conv"),
        F.sum("watch_time").alias("total_watch_time"),
        F.sum("events").alias("daily_watches"),
        F.count(F.when(F.col("measured"), 1)).alias("measured_watchers"),
    )
    period_plat = (
        mwd.groupBy(*MEMBER_KEY, "platform")
        .agg(F.sum("watch_time").alias("sec"), F.sum("events").alias("events"))
        .groupBy(*MEMBER_KEY)
        .agg(
            F.min(F.struct((F.col("sec") <= 0).alias("a"), (-F.col("sec")).alias("b"), (-F.col("events")).alias("c"),
                           F.col("platform").alias("platform")))["platform"].alias("platform")
        )
        .groupBy("campaign", "campaign_detail", "platform")
        .agg(F.count(F.lit(1)).alias("selected_period_platform_users"))
    )
    coverage = watch.filter(F.col("event_date").between(p0, p1)).groupBy(F.col("event_date").alias("day")).agg(
        F.count(F.lit(1)).alias("streaming_source_event_rows"),
        F.count("watch_time_second").alias("streaming_source_measured_rows"),
    )

    g = (
        spine.crossJoin(F.broadcast(plats))
        .join(totals, keys3, "left")
        .join(by_plat, keys3 + ["platform"], "left")
        .join(period_plat, ["campaign", "campaign_detail", "platform"], "left")
        .join(F.broadcast(coverage), "day", "left")
    )
    unknown = F.col("platform") == "Unknown"
    day_w = Window.partitionBy(*keys3)

    def day_sum(c: str, known_only: bool) -> Column:
        v = F.coalesce(F.col(c), F.lit(0))
        return F.sum(F.when(~unknown, v).otherwise(F.lit(0)) if known_only else v).over(day_w)

    def split(total: str, watched: str) -> Column:
        on_unknown = F.coalesce(F.col(total), F.lit(0)) - day_sum(watched, True)
        return F.when(unknown, on_unknown).otherwise(F.coalesce(F.col(watched), F.lit(0))).cast("long")

    watchers = F.coalesce("w_used", F.lit(0))
    day_watchers = day_sum("w_used", False)
    day_measured = F.sum(F.col("measured_watchers")).over(day_w)
    day_time = F.sum(F.coalesce("total_watch_time", F.lit(0.0))).over(day_w)
    anchor_on = unknown & F.col("streaming_source_event_rows").isNotNull()
    return g.select(
        "day", "campaign", "campaign_detail", "platform",
        split("t_used", "w_used").alias("total_used_users"),
        split("t_new", "w_new").alias("new_subscribers"),
        split("t_active", "w_active").alias("active_subscribers"),
        split("t_churn", "w_churn").alias("churn_users"),
        split("t_conv", "w_conv").alias("conversions"),
        watchers.cast("long").alias("unique_watchers"),
        F.coalesce("total_watch_time", F.lit(0.0)).alias("total_watch_time"),
        F.coalesce("daily_watches", F.lit(0)).cast("long").alias("daily_watches"),
        F.col("measured_watchers").cast("long").alias("measured_watchers"),
        F.try_divide("total_watch_time", F.nullif("measured_watchers", F.lit(0))).alias("avg_user_watch_time"),
        F.when(F.col("day") == p1, F.coalesce("selected_period_platform_users", F.lit(0))).cast("long")
        .alias("selected_period_platform_users"),
        F.when(anchor_on, day_watchers).cast("long").alias("daily_unique_watchers_anchor"),
        F.when(anchor_on, day_measured).cast("long").alias("daily_measured_watchers_anchor"),
        F.when(anchor_on, day_time).alias("daily_total_watch_time_anchor"),
        F.when(anchor_on, F.try_divide(day_time, F.nullif(day_measured, F.lit(0)))).alias("daily_avg_user_watch_time_anchor"),
        F.col("streaming_source_event_rows").isNotNull().alias("streaming_data_available"),
        F.coalesce("streaming_source_event_rows", F.lit(0)).cast("long").alias("streaming_source_event_rows"),
        F.coalesce("streaming_source_measured_rows", F.lit(0)).cast("long").alias("streaming_source_measured_rows"),
    )


def promotion_snapshot(
    subs: DataFrame, promos: DataFrame, watch: DataFrame, start: str = "2025-11-01", end: str = "2026-01-31"
) -> DataFrame:
    """Campaign measures at ``end`` by promotion name and platform.

    Each user counts once, under the promotion they applied last (apply
    date, then row creation). The platform is the user's dominant platform
    over the period's watching, else ``Unknown``. Cells with a single user
    are dropped, as they would identify the user.
    """
    apps = _log_applications(subs, campaign_map(promos), end)
    one = latest_per_key(
        apps, ["user_id"],
        [F.col("apply_date").desc_nulls_last(), F.col("created_at").desc(), F.col("inserted_date").desc(), F.col("promotionId")],
    ).withColumn("campaign_start_date", F.coalesce(utc_date("apply_date"), utc_date("created_at")))
    conv = campaign_conversions(one, subs).select("user_id", "conversion_created_at")
    mwd = _member_watch_days(one, watch, start, end)
    plat = (
        mwd.groupBy("user_id", "platform")
        .agg(F.sum("watch_time").alias("sec"), F.sum("events").alias("events"), F.max("measured").alias("measured"))
        .groupBy("user_id")
        .agg(
            F.min(F.struct((F.col("sec") <= 0).alias("a"), (-F.col("sec")).alias("b"), (-F.col("events")).alias("c"),
                           F.col("platform").alias("platform")))["platform"].alias("platform"),
            F.sum("sec").alias("watch_time"),
            F.sum("events").alias("watch_events"),
            F.max("measured").alias("measured"),
        )
    )
    e = lit_date(end)
    v = utc_date("valid_until")
    j = one.join(plat, "user_id", "left").join(conv, "user_id", "left")
    st = F.col("status")
    out = j.groupBy(
        F.col("campaign_detail").alias("promotion_name"), F.coalesce("platform", F.lit("Unknown")).alias("platform")
    ).agg(
        F.count(F.lit(1)).alias("used_users"),
        F.count(F.when(F.col("campaign_start_date").between(lit_date(start), e), 1)).alias("new_users"),
        F.count(F.when(st.isin(*LIFECYCLE_STATUSES) & (v >= e), 1)).alias("active_users"),
        F.count(F.when(st.isin(*CHURNED_STATUSES) & (v <= e), 1)).alias("churned_users"),
        F.count(F.when(utc_date("conversion_created_at") <= e, 1)).alias("converted_users"),
        F.count("watch_time").alias("watchers"),
        F.count(F.when(F.col("measured"), 1)).alias("measured_watchers"),
        F.coalesce(F.sum("watch_time"), F.lit(0.0)).alias("total_watch_time"),
    )
    return out.filter(F.col("used_users") > 1).withColumn(
        "avg_user_watch_time", F.try_divide("total_watch_time", F.nullif("measured_watchers", F.lit(0)))
    ).withColumn("as_of", e)


def campaign_daily_cumulative(
    subs: DataFrame, promos: DataFrame, watch: DataFrame, start: str = "2025-11-01", end: str = "2026-01-31"
) -> DataFrame:
    """The earlier campaign report, by day, campaign and platform.

    One campaign per user: their latest application. A member's platform on
    a day is the dominant platform of all their watching since joining, up
    to that day; it changes only on days they watch, so each member carries
    platform segments and counts are running sums of segment and interval
    ends. Churn is an EXPIRED log row of the member on its day; a conversion
    is the member's first positive payment after their validity.
    """
    spark = subs.sparkSession
    pm = campaign_map(promos)
    apps = _log_applications(subs, pm, end)
    one = latest_per_key(
        apps, ["user_id"],
        [F.col("apply_date").desc_nulls_last(), F.col("created_at").desc(), F.col("inserted_date").desc(), F.col("promotionId")],
    ).select(
        "user_id", "campaign", "campaign_detail",
        F.coalesce(utc_date("apply_date"), utc_date("created_at")).alias("s"),
        utc_date("valid_until").alias("v"),
    )
    p0, p1 = lit_date(start), lit_date(end)
    # Cumulative platform: running seconds and events per (user, platform)
    # over watch days since joining; the winner on each watch day holds until
    # the next one.
    w = watch.filter(F.col("user_id").isNotNull() & (F.col("event_date") <= p1)).select(
        "user_id", F.col("event_date").alias("day"),
        campaign_platform(F.col("device_category"), F.col("device_platform")).alias("platform"),
        F.coalesce("watch_time_second", F.lit(0.0)).alias("sec"),
    )
    daily = w.join(one.select("user_id", "s"), "user_id").filter(F.col("day") >= F.col("s")).groupBy(
        "user_id", "day", "platform"
    ).agg(F.sum("sec").alias("sec"), F.count(F.lit(1)).alias("events"))
    # Running totals of the five platforms per user, one row per watch day:
    # linear in watch days, whatever the platform history.
    aggs = []
    for p in PLATFORMS:
        aggs.append(F.sum(F.when(F.col("platform") == p, F.col("sec"))).alias(f"s_{p}"))
        aggs.append(F.sum(F.when(F.col("platform") == p, F.col("events"))).alias(f"e_{p}"))
    per_day = daily.groupBy("user_id", "day").agg(*aggs)
    run_w = Window.partitionBy("user_id").orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
    cands = F.array(*[
        F.struct(
            (-F.sum(F.coalesce(f"s_{p}", F.lit(0.0))).over(run_w)).alias("a"),
            (-F.sum(F.coalesce(f"e_{p}", F.lit(0))).over(run_w)).alias("b"),
            F.lit(p).alias("platform"),
        )
        for p in PLATFORMS
    ])
    winner = per_day.select(
        "user_id", "day", F.array_min(F.filter(cands, lambda c: c["b"] < 0))["platform"].alias("platform")
    )
    seg_w = Window.partitionBy("user_id").orderBy("day")
    changes = winner.withColumn("_prev", F.lag("platform").over(seg_w)).filter(
        F.col("_prev").isNull() | (F.col("_prev") != F.col("platform"))
    )
    segments = changes.withColumn("seg_end", F.date_sub(F.lead("day").over(seg_w), 1))
    m = one.filter(F.col("s") <= p1)
    # Segments: Unknown from joining to the first watch day, then each winner.
    first_watch = winner.groupBy("user_id").agg(F.min("day").alias("fw"))
    unknown_seg = m.join(first_watch, "user_id", "left").select(
        "user_id", F.col("s").alias("day"), F.lit("Unknown").alias("platform"),
        F.date_sub("fw", 1).alias("seg_end"),
    )
    segs = unknown_seg.unionByName(segments.select("user_id", "day", "platform", "seg_end")).join(
        m, "user_id"
    ).filter(F.col("seg_end").isNull() | (F.col("seg_end") >= F.col("day")))

    days = spark.range(1).select(F.explode(F.sequence(p0, p1)).alias("day"))
    plats = spark.createDataFrame([(p,) for p in PLATFORMS], "platform string")
    grid = m.select("campaign", "campaign_detail").distinct().crossJoin(F.broadcast(days)).crossJoin(F.broadcast(plats))
    keys = ["campaign", "campaign_detail", "platform"]

    def running(events: DataFrame, name: str) -> DataFrame:
        ev = (
            events.withColumn("day", F.greatest("day", p0))
            .filter(F.col("day") <= p1)
            .groupBy(*keys, "day").agg(F.sum("delta").alias("delta"))
        )
        rw = Window.partitionBy(*keys).orderBy("day").rowsBetween(Window.unboundedPreceding, 0)
        return grid.join(ev, keys + ["day"], "left").select(
            *keys, "day", F.sum(F.coalesce("delta", F.lit(0))).over(rw).cast("long").alias(name)
        )

    def seg_events(lo: Column, hi: Column) -> DataFrame:
        """+1 at the first day of [seg ∩ (lo, hi)], -1 the day after its end."""
        a = F.greatest("day", lo)
        b = F.when(hi.isNull(), F.col("seg_end")).when(F.col("seg_end").isNull(), hi).otherwise(F.least("seg_end", hi))
        x = segs.select(*keys, a.alias("a"), b.alias("b")).filter(F.col("b").isNull() | (F.col("a") <= F.col("b")))
        plus = x.select(*keys, F.col("a").alias("day"), F.lit(1).alias("delta"))
        minus = x.filter(F.col("b").isNotNull()).select(*keys, F.date_add("b", 1).alias("day"), F.lit(-1).alias("delta"))
        return plus.unionByName(minus)

    used = running(seg_events(F.col("s"), F.lit(None).cast("date")), "total_used_users")
    active = running(seg_events(F.col("s"), F.col("v")), "active_subscribers")

    def platform_on(df: DataFrame) -> DataFrame:
        """The member's platform on day ``d``: that of the latest segment, since
        segments follow each other without a gap from the day of joining."""
        return latest_state(df, segs.select("user_id", F.col("day").alias("d"), "platform"), "user_id", "d", "platform").filter(F.col("platform").isNotNull())

    new = platform_on(m.select("user_id", "campaign", "campaign_detail", F.col("s").alias("d")))
    churn_rows = subs.filter((F.col("status") == "EXPIRED") & F.col("user_id").isNotNull()).select(
        "user_id", utc_date("created_at").alias("d")
    ).distinct().join(m.select("user_id", "campaign", "campaign_detail", "s"), "user_id").filter(F.col("d") >= F.col("s"))
    churn = platform_on(churn_rows)
    later_pay = subs.filter((F.col("amount") > 0) & F.col("user_id").isNotNull()).select("user_id", "created_at").join(
        m.select("user_id", "campaign", "campaign_detail", "v"), "user_id"
    ).filter(utc_date("created_at") > F.col("v")).groupBy("user_id", "campaign", "campaign_detail").agg(
        F.min(utc_date("created_at")).alias("d")
    )
    conv = platform_on(later_pay)

    def per_day(df: DataFrame, name: str) -> DataFrame:
        return df.filter(F.col("d").between(p0, p1)).groupBy(*keys, F.col("d").alias("day")).agg(
            F.countDistinct("user_id").alias(name)
        )

    out = (
        used.join(active, keys + ["day"])
        .join(per_day(new, "new_subscribers"), keys + ["day"], "left")
        .join(per_day(churn, "churn_events"), keys + ["day"], "left")
        .join(per_day(conv, "conversions"), keys + ["day"], "left")
    )
    return out.select(
        "day", "campaign", "campaign_detail", "platform", "total_used_users", "active_subscribers",
        *[F.coalesce(c, F.lit(0)).cast("long").alias(c) for c in ("new_subscribers", "churn_events", "conversions")],
    )


def campaign_retention_curves(members: DataFrame, end: str, horizons: tuple[int, ...] = (30, 60, 90)) -> DataFrame:
    """Share of campaign members still entitled ``k`` days after their
    campaign start, by campaign and start month, for each horizon ``k``.

    Entitlement is the member's current validity (the log's latest renewal
    extends it). A member counts towards a horizon only once that horizon
    has passed by ``end``, so recent starts do not read as churn.
    """
    e = lit_date(end)
    m = members.filter(F.col("campaign_start_date").isNotNull()).select(
        "campaign", "campaign_detail", F.trunc("campaign_start_date", "month").alias("start_month"),
        "campaign_start_date", utc_date("valid_until").alias("v"),
    )
    aggs = [F.count(F.lit(1)).alias("members")]
    for k in horizons:
        due = F.date_add("campaign_start_date", k) <= e
        kept = due & F.coalesce(F.col("v") >= F.date_add("campaign_start_date", k), F.lit(False))
        aggs.append(F.count(F.when(due, 1)).alias(f"due_{k}d"))
        aggs.append(F.count(F.when(kept, 1)).alias(f"retained_{k}d"))
    out = m.groupBy("campaign", "campaign_detail", "start_month").agg(*aggs)
    for k in horizons:
        out = out.withColumn(
            f"retention_{k}d", F.try_divide(F.col(f"retained_{k}d").cast("double"), F.col(f"due_{k}d").cast("double"))
        )
    return out


# ---------------------------------------------------------------- jobs


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, tables_dir)


def members_of(t: Tables, end: str) -> DataFrame:
    return campaign_membership(t.sub_log, t.user_docs, campaign_map(t.promo_defs), end)


def campaign_membership_job(spark: SparkSession, tables_dir: str, end: str = "2026-01-31") -> DataFrame:
    return members_of(_t(spark, tables_dir), end)


def campaign_conversions_job(spark: SparkSession, tables_dir: str, end: str = "2026-01-31") -> DataFrame:
    t = _t(spark, tables_dir)
    return campaign_conversions(members_of(t, end), t.sub_log)


def campaign_daily_job(spark: SparkSession, tables_dir: str, start: str = "2025-11-01", end: str = "2026-01-31") -> DataFrame:
    t = _t(spark, tables_dir)
    pm = campaign_map(t.promo_defs)
    # Members feed four branches of the grid; they are written once to the
    # shared checkpoint folder instead of being recomputed by each branch.
    checkpoint_dir(spark)
    members = campaign_membership(t.sub_log, t.user_docs, pm, end).checkpoint()
    return campaign_daily(members, campaign_conversions(members, t.sub_log), t.watch_log, start, end, pm)


def campaign_daily_cumulative_job(
    spark: SparkSession, tables_dir: str, start: str = "2025-11-01", end: str = "2026-01-31"
) -> DataFrame:
    t = _t(spark, tables_dir)
    return campaign_daily_cumulative(t.sub_log, t.promo_defs, t.watch_log, start, end)


def promotion_snapshot_job(spark: SparkSession, tables_dir: str, start: str = "2025-11-01", end: str = "2026-01-31") -> DataFrame:
    t = _t(spark, tables_dir)
    return promotion_snapshot(t.sub_log, t.promo_defs, t.watch_log, start, end)


def campaign_retention_curves_job(spark: SparkSession, tables_dir: str, end: str = "2026-01-31") -> DataFrame:
    return campaign_retention_curves(members_of(_t(spark, tables_dir), end), end)
