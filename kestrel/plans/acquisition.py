"""Marketing: touch classification, last-touch attribution, unified ad spend,
acquisition cost and LTV/CAC reports."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import lit_date
from kestrel.operators.core import latest_per_key, merge_upsert
from kestrel.operators.tables import commit, output_table, read_table
from kestrel.plans.ltv import first_paid_cohorts
from kestrel.plans.payments import payment_events, payment_events_sql
from kestrel.session import prepare
from kestrel.sources.tables import Tables

# A medium is paid when one of these tokens stands alone between the ends of
# the text, '-' or '_' ...
PAID_MEDIUM_TOKENS = r"(^|[-_])(cpc|cpa|cpm|paid|conversion)($|[-_])"
# ... or when it names a social ad placement.
PAID_PLACEMENTS = (
    r"instagram_reels|instagram_stories|instagram_feed|"
    r"facebook_(mobile_|desktop_)?(reels|feed|stories)|facebook_right_column"
)
# Ad channel by the first pattern found in the joined touch text.
CHANNEL_PATTERNS = [
    ("google", r"google|adwords|gads|youtube"),
    ("meta", r"meta|facebook|instagram|fb|ig"),
    ("tiktok", r"tiktok|tik_tok"),
]
# Spend channel names normalised by the first match; others are dropped.
SPEND_CHANNEL_PATTERNS = [
    ("google", r"google|adwords|gads|youtube"),
    ("meta", r"meta|facebook|instagram|fb|ig|paid_social|social"),
    ("tiktok", r"tiktok|tik_tok"),
]
# Media preferred when two paid touches share a day.
PREFERRED_MEDIA = ["cpc", "cpa", "paid", "paid_social", "search_cpc"]
AD_CHANNELS = ["google", "meta", "tiktok"]

SPEND_KEY = ["day", "channel", "source_platform", "account_id", "campaign_id"]
SPEND_COLUMNS = [
    "day", "month", "channel", "source_platform", "account_id", "account_name",
    "campaign_id", "campaign_name", "currency", "spend_tl",
]


def _first_match(text, patterns):
    expr = None
    for name, rx in patterns:
        cond = text.rlike(rx)
        expr = F.when(cond, F.lit(name)) if expr is None else expr.when(cond, F.lit(name))
    return expr


def classify_touches(touches: DataFrame) -> DataFrame:
    """Paid flag and ad channel of every touch (repeats included)."""
    def clean(c):
        return F.lower(F.trim(F.col(c)))

    t = touches.select(
        "user_id",
        "touch_date",
        clean("source").alias("source"),
        clean("medium").alias("medium"),
        F.coalesce(clean("campaign"), F.lit("null")).alias("campaign"),
        clean("mapped_channel").alias("mapped_channel"),
    )
    med = F.coalesce(F.col("medium"), F.lit(""))
    text = F.concat_ws(
        " ", *[F.coalesce(F.col(c), F.lit("")) for c in ("mapped_channel", "source", "medium", "campaign")]
    )
    return t.select(
        "user_id",
        "touch_date",
        "source",
        "medium",
        "campaign",
        "mapped_channel",
        (med.rlike(PAID_MEDIUM_TOKENS) | med.rlike(PAID_PLACEMENTS)).alias("is_paid"),
        _first_match(text, CHANNEL_PATTERNS).alias("channel"),
    )


def last_touch_attribution(
    cohorts: DataFrame, touches: DataFrame, days: int = 30, keep_unmatched: bool = False, carry: tuple[str, ...] = ()
) -> DataFrame:
    """Latest paid ad touch 0..days before each payer's first payment.

    The join is an equi join on user with a residual day-range predicate;
    adaptive execution splits a user with very many touches. With
    ``keep_unmatched`` every payer is kept, with null touch columns when no
    touch qualifies; ``carry`` names cohort columns passed through.
    """
    ct = classify_touches(touches).filter(F.col("is_paid") & F.col("channel").isin(*AD_CHANNELS))
    c = cohorts.select("user_id", "first_paid_date", *carry)
    days_before = F.datediff(c["first_paid_date"], ct["touch_date"])
    cond = (c["user_id"] == ct["user_id"]) & days_before.between(0, days)
    cand = c.join(ct, cond, "left" if keep_unmatched else "inner").select(
        c["*"], *[ct[x] for x in ("channel", "touch_date", "source", "medium", "campaign")],
        days_before.cast("long").alias("days_before"),
    )
    order = [
        F.col("touch_date").desc_nulls_last(),
        F.when(F.col("medium").isin(*PREFERRED_MEDIA), 0).otherwise(1).asc(),
        F.col("channel").asc(),
        F.col("source").asc(),
        F.col("campaign").asc(),
    ]
    best = latest_per_key(cand, ["user_id"], order)
    return best.select(
        "user_id", "first_paid_date", "channel", "touch_date", "source", "medium", "campaign", "days_before", *carry
    )


def unified_spend(gads: DataFrame, meta: DataFrame, start: str | None = None, end: str | None = None) -> DataFrame:
    """Daily spend per channel, account, campaign and platform from both feeds.

    Search costs keep the latest restatement per day, campaign and ad group
    and are in millionths; social costs count only TRY accounts.
    """
    g = gads
    m = meta
    if start is not None:
        g = g.filter(F.col("segments_date") >= lit_date(start))
        m = m.filter(F.col("DateStart") >= lit_date(start))
    if end is not None:
        g = g.filter(F.col("segments_date") <= lit_date(end))
        m = m.filter(F.col("DateStart") <= lit_date(end))
    g = latest_per_key(
        g,
        ["segments_date", "campaign_id", "ad_group_id"],
        [F.col("loaded_at").desc(), F.col("metrics_cost_micros").desc_nulls_last()],
    )
    search = g.groupBy(
        F.col("segments_date").alias("day"),
        F.col("customer_id").cast("string").alias("account_id"),
        F.col("campaign_id").cast("string").alias("campaign_id"),
    ).agg((F.sum("metrics_cost_micros") / 1e6).alias("spend_tl")).select(
        "day",
        F.lit("google").alias("channel"),
        F.lit("google_ads").alias("source_platform"),
        "account_id",
        F.lit(None).cast("string").alias("account_name"),
        "campaign_id",
        F.lit(None).cast("string").alias("campaign_name"),
        F.lit("TRY").alias("currency"),
        "spend_tl",
    )
    social = (
        m.filter(F.upper(F.col("AccountCurrency")) == "TRY")
        .groupBy(
            F.col("DateStart").alias("day"),
            F.col("AdAccountId").cast("string").alias("account_id"),
            F.col("CampaignId").cast("string").alias("campaign_id"),
        )
        .agg(
            F.max("AdAccountName").alias("account_name"),
            F.max("CampaignName").alias("campaign_name"),
            F.sum(F.col("Spend").try_cast("double")).alias("spend_tl"),
        )
        .select(
            "day",
            F.lit("meta").alias("channel"),
            F.lit("meta_ads").alias("source_platform"),
            "account_id",
            "account_name",
            "campaign_id",
            "campaign_name",
            F.lit("TRY").alias("currency"),
            "spend_tl",
        )
    )
    return search.unionByName(social).withColumn("month", F.trunc("day", "month")).select(*SPEND_COLUMNS)


def empty_spend_table(spark: SparkSession) -> DataFrame:
    return spark.createDataFrame(
        [],
        "day date, month date, channel string, source_platform string, account_id string, account_name string, "
        "campaign_id string, campaign_name string, currency string, spend_tl double",
    )


def ad_spend_unified_merge(
    target: DataFrame | None,
    gads: DataFrame,
    meta: DataFrame,
    as_of: str = "2026-02-01",
    window_days: int = 35,
    backfill: tuple[str, str] | None = None,
) -> DataFrame:
    """The spend table after merging the restatement window (or a backfill
    range) into it: source keys replace target rows, new keys are added and
    all other target rows stay. A null key part equals ''."""
    import datetime as dt

    if backfill is not None:
        lo, hi = backfill
    else:
        a = dt.date.fromisoformat(as_of)
        lo, hi = (a - dt.timedelta(days=window_days)).isoformat(), (a - dt.timedelta(days=1)).isoformat()
    source = unified_spend(gads, meta, lo, hi)
    tgt = target if target is not None else empty_spend_table(gads.sparkSession)
    return merge_upsert(tgt.select(*SPEND_COLUMNS), source, SPEND_KEY, empty_equals_null=True)


def spend_by_month_channel(spend: DataFrame) -> DataFrame:
    ch = _first_match(F.lower(F.trim(F.col("channel"))), SPEND_CHANNEL_PATTERNS)
    return (
        spend.withColumn("channel", ch)
        .filter(F.col("channel").isNotNull())
        .groupBy("month", "channel")
        .agg(F.sum("spend_tl").alias("spend_try"))
    )


def cac_monthly(
    payments: DataFrame,
    touches: DataFrame,
    spend: DataFrame,
    start: str = "2025-01-01",
    end: str = "2025-09-30",
) -> DataFrame:
    """Acquisition cost per month and channel, plus mature-period totals."""
    import datetime as dt

    e = dt.date.fromisoformat(end)
    em = e.replace(day=1)

    def add_months(d, n):
        y, m = divmod(d.year * 12 + d.month - 1 + n, 12)
        return dt.date(y, m + 1, 1)

    m0 = min(dt.date.fromisoformat(start).replace(day=1), add_months(em, -9))
    cohorts = first_paid_cohorts(payments, end)
    # One attribution pass keeps every payer (channel null when unattributed);
    # one grouping-sets aggregate gives users per channel, all-channel users
    # and payers per month.
    best = last_touch_attribution(cohorts, touches, keep_unmatched=True, carry=("cohort_month", "ltv_3m"))
    agg = best.groupingSets([["cohort_month", "channel"], ["cohort_month"]], "cohort_month", "channel").agg(
        F.count(F.lit(1)).alias("n"),
        F.sum("ltv_3m").alias("ltv"),
        F.count("channel").alias("n_attr"),
        F.sum(F.when(F.col("channel").isNotNull(), F.col("ltv_3m"))).alias("ltv_attr"),
        F.grouping_id().alias("gid"),
    )
    per_month = Window.partitionBy("cohort_month")
    users = (
        agg.withColumn("payers", F.max(F.when(F.col("gid") == 1, F.col("n"))).over(per_month))
        .filter((F.col("gid") == 1) | F.col("channel").isNotNull())
        .select(
            F.col("cohort_month").alias("month"),
            F.when(F.col("gid") == 1, F.lit("all_channels")).otherwise(F.col("channel")).alias("channel"),
            F.when(F.col("gid") == 1, F.col("n_attr")).otherwise(F.col("n")).alias("users"),
            F.when(F.col("gid") == 1, F.col("ltv_attr")).otherwise(F.col("ltv")).alias("ltv_sum"),
            "payers",
        )
    )
    ch = _first_match(F.lower(F.trim(F.col("channel"))), SPEND_CHANNEL_PATTERNS)
    sp = (
        spend.withColumn("channel", ch)
        .filter(F.col("channel").isNotNull() & F.col("month").between(lit_date(m0.isoformat()), lit_date(em.isoformat())))
        .groupingSets([["month", "channel"], ["month"]], "month", "channel")
        .agg(F.sum("spend_tl").alias("spend_try"), F.grouping_id().alias("gid"))
        .select("month", F.when(F.col("gid") == 1, F.lit("all_channels")).otherwise(F.col("channel")).alias("channel"), "spend_try")
    )
    payers = users.select("month", "payers").distinct()
    mature = F.add_months(F.last_day("month"), 3) <= lit_date(end)
    monthly = (
        sp.join(users.drop("payers"), ["month", "channel"], "left")
        .join(payers, "month", "left")
        .withColumn("users", F.coalesce("users", F.lit(0)).cast("long"))
        .withColumn("is_mature", mature)
    )

    def finish(df):
        cac = F.when(F.col("users") > 0, F.col("spend_try") / F.col("users"))
        ltv = F.when(F.col("is_mature") & (F.col("users") > 0), F.col("ltv_sum") / F.col("users"))
        status = (
            F.when((F.col("spend_try") > 0) & (F.col("users") > 0), "ok")
            .when(F.col("spend_try") > 0, "spend_var_user_yok")
            .when(F.col("users") > 0, "spend_yok_user_var")
            .otherwise("spend_yok_user_yok")
        )
        return df.select(
            "scope",
            "month",
            "channel",
            "spend_try",
            "users",
            cac.alias("cac"),
            F.try_divide(F.col("users").cast("double"), F.col("payers").cast("double")).alias("coverage"),
            ltv.alias("ltv_3m"),
            F.try_divide(ltv, cac).alias("ratio"),
            status.alias("status"),
        )

    # Monthly rows and the mature-period totals per channel in one pass.
    mat = F.col("is_mature")
    both = monthly.groupingSets([["month", "channel"], ["channel"]], "month", "channel").agg(
        F.sum("spend_try").alias("spend_all"), F.sum(F.when(mat, F.col("spend_try"))).alias("spend_mature"),
        F.sum("users").alias("users_all"), F.sum(F.when(mat, F.col("users"))).alias("users_mature"),
        F.sum("ltv_sum").alias("ltv_all"), F.sum(F.when(mat, F.col("ltv_sum"))).alias("ltv_mature"),
        F.sum("payers").alias("payers_all"), F.sum(F.when(mat, F.col("payers"))).alias("payers_mature"),
        F.max(mat.cast("int")).alias("mature_any"), F.count(F.lit(1)).alias("rows"), F.grouping_id().alias("gid"),
    )
    period_row = F.col("gid") == 2  # grouped by channel only (month rolled up)

    def pick(name: str) -> Column:
        return F.when(period_row, F.col(f"{name}_mature")).otherwise(F.col(f"{name}_all"))

    unified = both.filter(~period_row | (F.col("mature_any") == 1)).select(
        F.when(period_row, F.lit("selected_period")).otherwise(F.lit("monthly")).alias("scope"),
        F.when(period_row, lit_date(em.isoformat())).otherwise(F.col("month")).alias("month"),
        "channel",
        pick("spend").alias("spend_try"),
        F.coalesce(pick("users"), F.lit(0)).cast("long").alias("users"),
        pick("ltv").alias("ltv_sum"),
        pick("payers").alias("payers"),
        F.when(period_row, F.lit(True)).otherwise(F.col("mature_any") == 1).alias("is_mature"),
    )
    return finish(unified)


def ltv_cac_monthly(payments: DataFrame, spend: DataFrame, end: str = "2025-09-30") -> DataFrame:
    """Blended CAC against 3-month value for mature cohorts of the last year."""
    e = lit_date(end)
    cohorts = first_paid_cohorts(payments, end).filter(
        F.col("is_mature") & (F.col("cohort_month") > F.add_months(F.trunc(e, "month"), -12))
    )
    per = cohorts.groupBy("cohort_month").agg(F.count(F.lit(1)).alias("new_payers"), F.avg("ltv_3m").alias("ltv_3m"))
    sp = spend.groupBy(F.col("month").alias("cohort_month")).agg(F.sum("spend_tl").alias("spend_try")).filter(
        F.col("spend_try") > 0
    )
    j = per.join(sp, "cohort_month")
    cac = F.when(F.col("new_payers") > 0, F.col("spend_try") / F.col("new_payers"))
    ratio = F.try_divide(F.col("ltv_3m"), cac)
    # At most twelve rows: the latest-month flag is a window over all of them.
    return j.select(
        "cohort_month",
        "new_payers",
        "spend_try",
        cac.alias("cac"),
        "ltv_3m",
        ratio.alias("ratio"),
        F.try_divide(cac, F.col("ltv_3m") / 3).alias("payback_months"),
        F.when(ratio < 1, "loss").when(ratio < 3, "borderline").when(ratio.isNotNull(), "profitable").alias("label"),
        (F.col("cohort_month") == F.max("cohort_month").over(Window.partitionBy())).alias("is_latest"),
    )


def channel_ltv_cac(payments: DataFrame, touches: DataFrame, spend: DataFrame, end: str = "2025-09-30", months: int = 6) -> DataFrame:
    """Per channel with spend: value and cost over the latest mature cohort months.

    Attribution is in left mode: payers without a paid ad touch count under
    ``other``. ``partial_backfill`` marks channels without spend in all months.
    """
    cohorts = first_paid_cohorts(payments, end).filter(F.col("is_mature"))
    recent = cohorts.select("cohort_month").distinct().withColumn(
        "_r", F.dense_rank().over(Window.orderBy(F.col("cohort_month").desc()))
    ).filter(F.col("_r") <= months).drop("_r")
    coh = cohorts.join(F.broadcast(recent), "cohort_month")
    att = last_touch_attribution(coh, touches).select("user_id", "channel")
    users = (
        coh.join(att, "user_id", "left")
        .withColumn("channel", F.coalesce("channel", F.lit("other")))
        .groupBy("channel")
        .agg(F.count(F.lit(1)).alias("users"), F.sum("ltv_3m").alias("ltv_sum"))
    )
    sp = spend_by_month_channel(spend).withColumnRenamed("month", "cohort_month").join(F.broadcast(recent), "cohort_month")
    spc = sp.groupBy("channel").agg(F.sum("spend_try").alias("spend_try"), F.countDistinct("cohort_month").alias("_m"))
    n_recent = recent.agg(F.count(F.lit(1)).alias("_n"))
    j = spc.join(users, "channel", "left").crossJoin(n_recent)
    u = F.coalesce("users", F.lit(0)).cast("long")
    cac = F.when(u > 0, F.col("spend_try") / u)
    ltv = F.when(u > 0, F.col("ltv_sum") / u)
    return j.select(
        "channel",
        "spend_try",
        u.alias("users"),
        cac.alias("cac"),
        ltv.alias("ltv_3m"),
        F.try_divide(ltv, cac).alias("ratio"),
        F.when(F.col("_m") < F.col("_n"), "partial_backfill").otherwise("complete").alias("coverage_status"),
    )


# ---------------------------------------------------------------- jobs


def touch_channel_classification_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return classify_touches(Tables(spark, tables_dir).ad_touches)


def last_touch_attribution_job(spark: SparkSession, tables_dir: str, end: str = "2025-09-30") -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    return last_touch_attribution(first_paid_cohorts(payment_events(t.sub_log, t.fx_rates, end), end), t.ad_touches)


def ad_spend_unified_merge_job(
    spark: SparkSession,
    tables_dir: str,
    as_of: str = "2026-02-01",
    window_days: int = 35,
    backfill: tuple[str, str] | None = None,
    table: str | None = None,
) -> DataFrame:
    """Merge the window, or the backfill range, into the spend table and return the table."""
    prepare(spark)
    t = Tables(spark, tables_dir)
    root = output_table(spark, table, "ad-spend")
    current = read_table(spark, root, empty_spend_table(spark).schema)
    commit(ad_spend_unified_merge(current, t.gads_costs, t.meta_costs, as_of, window_days, backfill), root)
    return read_table(spark, root)


def cac_monthly_job(spark: SparkSession, tables_dir: str, start: str = "2025-01-01", end: str = "2025-09-30") -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    return cac_monthly(payment_events(t.sub_log, t.fx_rates, end), t.ad_touches, unified_spend(t.gads_costs, t.meta_costs), start, end)


def ltv_cac_monthly_job(spark: SparkSession, tables_dir: str, end: str = "2025-09-30") -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    return ltv_cac_monthly(payment_events(t.sub_log, t.fx_rates, end), unified_spend(t.gads_costs, t.meta_costs), end)


def channel_ltv_cac_job(spark: SparkSession, tables_dir: str, end: str = "2025-09-30") -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    return channel_ltv_cac(payment_events(t.sub_log, t.fx_rates, end), t.ad_touches, unified_spend(t.gads_costs, t.meta_costs), end)


TOUCH_CHANNEL_CLASSIFICATION_SQL = """
WITH t AS (
  SELECT user_id, touch_date, lower(trim(source)) AS source, lower(trim(medium)) AS medium,
         coalesce(lower(trim(campaign)), 'null') AS campaign, lower(trim(mapped_channel)) AS mapped_channel
  FROM ad_touches)
SELECT user_id, touch_date, source, medium, campaign, mapped_channel,
       regexp_matches(coalesce(medium, ''), '(^|[-_])(cpc|cpa|cpm|paid|conversion)($|[-_])')
         OR regexp_matches(coalesce(medium, ''), 'instagram_reels|instagram_stories|instagram_feed|facebook_(mobile_|desktop_)?(reels|feed|stories)|facebook_right_column') AS is_paid,
       CASE WHEN regexp_matches(txt, 'google|adwords|gads|youtube') THEN 'google'
            WHEN regexp_matches(txt, 'meta|facebook|instagram|fb|ig') THEN 'meta'
            WHEN regexp_matches(txt, 'tiktok|tik_tok') THEN 'tiktok' END AS channel
FROM (SELECT *, concat_ws(' ', coalesce(mapped_channel, ''), coalesce(source, ''), coalesce(medium, ''), coalesce(campaign, '')) AS txt FROM t)
"""

LAST_TOUCH_ATTRIBUTION_SQL = payment_events_sql("2025-09-30") + """
, f AS (SELECT user_id, min(paid_date) AS fpd FROM payment_events GROUP BY user_id)
, t AS (""" + TOUCH_CHANNEL_CLASSIFICATION_SQL.replace("WITH t AS (", "WITH t0 AS (").replace("FROM t)", "FROM t0)") + """)
SELECT user_id, first_paid_date, channel, touch_date, source, medium, campaign, days_before FROM (
  SELECT f.user_id, f.fpd AS first_paid_date, t.channel, t.touch_date, t.source, t.medium, t.campaign,
         CAST(date_diff('day', t.touch_date, f.fpd) AS BIGINT) AS days_before,
         row_number() OVER (PARTITION BY f.user_id ORDER BY t.touch_date DESC,
             CASE WHEN t.medium IN ('cpc', 'cpa', 'paid', 'paid_social', 'search_cpc') THEN 0 ELSE 1 END,
             t.channel, t.source NULLS FIRST, t.campaign NULLS FIRST) AS rn
  FROM f JOIN t ON t.user_id = f.user_id
  WHERE t.is_paid AND t.channel IN ('google', 'meta', 'tiktok')
    AND date_diff('day', t.touch_date, f.fpd) BETWEEN 0 AND 30) WHERE rn = 1
"""

# Unified spend over a day range, as the merge's source rows.
UNIFIED_SPEND_SQL_TEMPLATE = """
WITH g AS (
  SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY segments_date, campaign_id, ad_group_id
                   ORDER BY loaded_at DESC, metrics_cost_micros DESC NULLS LAST) AS rn
                 FROM gads_costs WHERE segments_date BETWEEN DATE '{lo}' AND DATE '{hi}') WHERE rn = 1)
SELECT segments_date AS day, CAST(date_trunc('month', segments_date) AS DATE) AS month, 'google' AS channel,
       'google_ads' AS source_platform, CAST(customer_id AS VARCHAR) AS account_id, NULL::VARCHAR AS account_name,
       CAST(campaign_id AS VARCHAR) AS campaign_id, NULL::VARCHAR AS campaign_name, 'TRY' AS currency,
       sum(metrics_cost_micros) / 1e6 AS spend_tl
FROM g GROUP BY 1, 2, 5, 7
UNION ALL
SELECT DateStart, CAST(date_trunc('month', DateStart) AS DATE), 'meta', 'meta_ads', CAST(AdAccountId AS VARCHAR),
       max(AdAccountName), CAST(CampaignId AS VARCHAR), max(CampaignName), 'TRY', sum(TRY_CAST(Spend AS DOUBLE))
FROM meta_costs WHERE upper(AccountCurrency) = 'TRY' AND DateStart BETWEEN DATE '{lo}' AND DATE '{hi}'
GROUP BY 1, 2, 5, 7
"""

AD_SPEND_UNIFIED_MERGE_SQL = UNIFIED_SPEND_SQL_TEMPLATE.format(lo="2025-12-28", hi="2026-01-31")
