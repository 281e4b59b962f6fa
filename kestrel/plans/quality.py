"""Data-quality rules and load monitoring.

"First" rule sets report one row per record with the first rule it breaks
(a ``when`` chain); "all" rule sets report one row per broken rule (an array
of rule ids exploded). Each is a single scan of its input.
"""

from __future__ import annotations

import logging

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import is_empty, lit_date, local_wallclock
from kestrel.operators.tables import output_table, replace_where
from kestrel.plans.users import parse_iso
from kestrel.session import prepare
from kestrel.sources.tables import Tables

UUID_RX = r"^[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}\z"
PROFILE_ID_RX = r"^[A-Z0-9]{24}\z"
LOG = logging.getLogger(__name__)

# Core rules start applying to accounts created on this day (ISO text order).
RULES_FROM = "2025-01-25"


def _first_rule(rules: list[tuple[Column, str]]) -> Column:
    expr = None
    for cond, reason in rules:
        expr = F.when(cond, F.lit(reason)) if expr is None else expr.when(cond, F.lit(reason))
    return expr


def _load_day(docs: DataFrame, day: str) -> DataFrame:
    return docs.filter(F.to_date("etl_date") == lit_date(day))


def user_core_check(docs: DataFrame, day: str = "2026-01-15") -> DataFrame:
    """Documents of the load day breaking a core rule, with the first one."""
    d = _load_day(docs, day).filter(F.col("createdAt") >= F.lit(RULES_FROM)).distinct()
    birth = F.try_to_date(F.col("birthDate"), "dd/MM/yyyy")
    bad_profile = F.exists(
        F.col("profiles"),
        lambda p: p["id"].isNull() | ~(p["id"].rlike(PROFILE_ID_RX) | p["id"].rlike(UUID_RX)),
    )
    reason = _first_rule(
        [
            (F.col("userId").isNull(), "userId is NULL"),
            (~F.col("userId").rlike(UUID_RX), "userId invalid UUID"),
            (F.col("email").isNull(), "email is NULL"),
            (F.col("fullName").isNull(), "fullName is NULL"),
            (F.col("status").isNull(), "status is NULL"),
            (F.col("createdAt").isNull(), "createdAt is NULL"),
            (F.col("verificationStatus").isNull(), "verificationStatus is NULL"),
            (birth.isNotNull() & ((F.year(lit_date(day)) - F.year(birth)) < 18), "under 18"),
            (F.col("profiles").isNull() | (F.size("profiles") == 0), "profiles is NULL or empty"),
            (bad_profile, "invalid profile.id format"),
        ]
    )
    return d.select("userId", "email", "etl_date", reason.alias("error_reason")).filter(F.col("error_reason").isNotNull())


def user_date_check(docs: DataFrame, day: str = "2026-01-15") -> DataFrame:
    """Documents of the load day with inconsistent trial or creation dates."""
    d = _load_day(docs, day).distinct()
    s_txt, e_txt = F.col("freeTrialStartDate"), F.col("freeTrialEndDate")
    s_ts, e_ts = parse_iso(s_txt), parse_iso(e_txt)
    end_missing = e_txt.isNull() | (F.lower(F.trim(e_txt)) == "null")
    reason = _first_rule(
        [
            (s_txt.isNotNull() & end_missing, "trial end missing"),
            ((s_txt.isNotNull() & s_ts.isNull()) | (e_txt.isNotNull() & e_ts.isNull()), "trial date unparseable"),
            (F.to_date(e_ts) < F.to_date(s_ts), "trial end before start"),
            (F.datediff(F.to_date(e_ts), F.to_date(s_ts)) > 7, "trial longer than 7 days"),
            (parse_iso("createdAt") > parse_iso("updatedAt"), "created after updated"),
        ]
    )
    return d.select(
        "userId", "freeTrialStartDate", "freeTrialEndDate", "createdAt", "updatedAt", reason.alias("error_reason")
    ).filter(F.col("error_reason").isNotNull())


def subscription_rule_check(docs: DataFrame, day: str = "2026-01-15") -> DataFrame:
    """Every broken subscription and promotion rule of the day's latest documents."""
    from kestrel.plans.users import latest_docs

    d = latest_docs(_load_day(docs, day))
    s = F.col("subscription")
    ap = F.coalesce(s["appliedPromotions"], F.array())
    codes = F.coalesce(F.col("promotionCodes"), F.array())
    recent = F.col("createdAt") >= F.lit(RULES_FROM)
    opt = s["paymentOption"]
    nonempty_codes = F.filter(codes, lambda c: ~is_empty(c["promotionCode"]))
    rules = {
        1: recent & (opt == "IYZICO") & is_empty(s["cardNumber"]),
        2: recent & (opt == "PLAY_STORE") & is_empty(s["googleOriginalTransactionId"]),
        3: recent & (opt == "APP_STORE") & is_empty(s["appleOriginalTransactionId"]),
        4: recent & F.col("verificationStatus").eqNullSafe(F.lit(True)) & F.col("communicationConsent.isEmailPermitted").isNull(),
        5: recent
        & F.exists(nonempty_codes, lambda c: ~F.exists(ap, lambda a: a["code"].eqNullSafe(c["promotionCode"]))),
        6: recent
        & F.exists(ap, lambda a: a["promotionId"].isNotNull() & (is_empty(a["name"]) | is_empty(a["code"]) | is_empty(a["type"]))),
        7: F.exists(
            ap,
            lambda a: F.exists(
                F.coalesce(a["benefits"], F.array()),
                lambda b: b["isFreePremium"].eqNullSafe(F.lit(True))
                & ((b["freePremiumByDay"].isNull() & b["freePremiumByMonth"].isNull()) | b["usedPeriod"].isNull()),
            ),
        ),
        8: recent
        & (s["amount"] == 0)
        & (F.datediff(F.to_date(parse_iso(s["graceUntil"])), F.to_date(parse_iso("createdAt"))) > 10)
        & (F.size(nonempty_codes) == 0),
    }
    ids = F.array_compact(F.array(*[F.when(F.coalesce(c, F.lit(False)), F.lit(n)) for n, c in rules.items()]))
    return d.select("userId", "etl_date", F.explode(ids).alias("rule_id")).select("userId", F.col("rule_id").cast("int"), "etl_date")


def hourly_event_volume_check(events: DataFrame) -> DataFrame:
    """Local hours whose event count leaves the band of the same hour on the
    previous 14 days; hours without events score as 0.

    Each hour's count is sent forward to the same hour of the next 14 days
    (an explode of 14, no join), so baselines are one grouped aggregate over
    a table the size of the calendar.
    """
    hours = events.select(F.date_trunc("hour", local_wallclock(F.timestamp_micros("event_timestamp"))).alias("h"))
    return score_hourly_counts(hours.groupBy("h").agg(F.count(F.lit(1)).alias("event_count")))


def score_hourly_counts(counts: DataFrame) -> DataFrame:
    """Score every hour from the first to the last counted hour (``h``,
    ``event_count``), zero-filling hours without a row."""
    span = counts.agg(F.min("h").alias("lo"), F.max("h").alias("hi"))
    spine = span.select(F.explode(F.sequence("lo", "hi", F.expr("interval 1 hour"))).alias("h"))
    scored = spine.join(counts, "h", "left").withColumn("event_count", F.coalesce("event_count", F.lit(0)).cast("long"))
    fwd = counts.filter(F.col("event_count") > 0).select(
        F.explode(F.transform(F.sequence(F.lit(1), F.lit(14)), lambda k: F.col("h") + F.make_interval(days=k))).alias("h"),
        F.col("event_count").alias("c"),
    )
    base = fwd.groupBy("h").agg(F.min("c").alias("mn"), F.max("c").alias("mx"), F.count(F.lit(1)).alias("sample_days"))
    j = scored.join(base, "h", "left").withColumn("sample_days", F.coalesce("sample_days", F.lit(0)).cast("long"))
    low, high = F.col("mn") * 0.75, F.col("mx") * 1.25
    status = (
        F.when(F.col("sample_days") < 5, "NO_BASELINE")
        .when(F.col("event_count") < low, "LOW")
        .when(F.col("event_count") > high, "HIGH")
        .otherwise("OK")
    )
    return (
        j.withColumn("status", status)
        .filter(F.col("status") != "OK")
        .select(
            F.col("h").alias("hour_local"),
            "event_count",
            "sample_days",
            F.round(low).cast("long").alias("low_band"),
            F.round(high).cast("long").alias("high_band"),
            "status",
        )
    )


def missing_load_dates(gads: DataFrame, meta: DataFrame, start: str = "2024-10-01", end: str = "2026-01-31") -> DataFrame:
    """Days of ``[start, end]`` on which a cost source has no loaded row."""
    spark = gads.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias("day"))
    sources = spark.createDataFrame([("gads_costs",), ("meta_costs",)], "source string")
    loaded = (
        gads.select(F.lit("gads_costs").alias("source"), F.col("segments_date").alias("day"))
        .unionByName(meta.select(F.lit("meta_costs").alias("source"), F.col("DateStart").alias("day")))
        .distinct()
    )
    return sources.crossJoin(days).join(loaded, ["source", "day"], "left_anti")


def spend_reconciliation(raw_spend: DataFrame, target: DataFrame) -> DataFrame:
    """Per channel: raw cost keys against the unified spend table.

    ``raw_spend`` is the feeds grouped under the unified-spend rules; the
    key is (day, channel, account_id, campaign_id).
    """
    key = ["day", "channel", "account_id", "campaign_id"]
    raw = raw_spend.groupBy(*key).agg(F.sum("spend_tl").alias("raw_v"))
    tgt = target.groupBy(*key).agg(F.sum("spend_tl").alias("tgt_v"), F.count(F.lit(1)).alias("n"))
    j = raw.withColumn("_r", F.lit(True)).join(tgt.withColumn("_t", F.lit(True)), key, "full")
    in_raw, in_tgt = F.col("_r").isNotNull(), F.col("_t").isNotNull()
    mismatch = in_raw & in_tgt & (
        (F.col("raw_v").isNull() != F.col("tgt_v").isNull()) | (F.abs(F.col("raw_v") - F.col("tgt_v")) > 1e-6)
    )
    return j.groupBy("channel").agg(
        F.count(F.when(in_raw, 1)).alias("raw_keys"),
        F.count(F.when(in_tgt, 1)).alias("target_keys"),
        F.count(F.when(in_raw & ~in_tgt, 1)).alias("missing_keys"),
        F.count(F.when(in_tgt & ~in_raw, 1)).alias("extra_keys"),
        F.count(F.when(F.coalesce(mismatch, F.lit(False)), 1)).alias("value_mismatches"),
        F.min(F.when(in_raw, F.col("day"))).alias("min_day"),
        F.max(F.when(in_raw, F.col("day"))).alias("max_day"),
        F.count(F.when(F.col("n") > 1, 1)).alias("duplicate_groups"),
        F.coalesce(F.sum(F.when(F.col("n") > 1, F.col("n") - 1)), F.lit(0)).cast("long").alias("excess_rows"),
    )


# ---------------------------------------------------------------- jobs


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, tables_dir)


def record_violations(found: DataFrame, table: str, day: str) -> DataFrame:
    """Write a load day's violations to a quality table, in place of an
    earlier run's, and return that day's."""
    of_day = F.col("load_date") == lit_date(day)
    return replace_where(found.withColumn("load_date", lit_date(day)), table, of_day).filter(of_day).drop("load_date")


def user_core_check_job(
    spark: SparkSession, tables_dir: str, day: str = "2026-01-15", table: str | None = None, alert_rows: int = 20
) -> DataFrame:
    """The core check, recorded; a warning names the first ``alert_rows`` violations."""
    found = record_violations(user_core_check(_t(spark, tables_dir).user_docs, day), output_table(spark, table, "core-violations"), day)
    first = found.select("userId", "error_reason").orderBy("userId", "error_reason").limit(alert_rows).collect()
    if first:
        LOG.warning("User documents of %s break core rules: %s", day, "; ".join(f"{r.userId}: {r.error_reason}" for r in first))
    return found


def user_date_check_job(spark: SparkSession, tables_dir: str, day: str = "2026-01-15", table: str | None = None) -> DataFrame:
    found = user_date_check(_t(spark, tables_dir).user_docs, day)
    return record_violations(found, output_table(spark, table, "date-violations"), day)


def subscription_rule_check_job(spark: SparkSession, tables_dir: str, day: str = "2026-01-15", table: str | None = None) -> DataFrame:
    found = subscription_rule_check(_t(spark, tables_dir).user_docs, day)
    return record_violations(found, output_table(spark, table, "rule-violations"), day)


def hourly_event_volume_check_job(spark: SparkSession, tables_dir: str, table: str | None = None) -> DataFrame:
    """Each run checks all hours, so its alerts take the place of the table's."""
    alerts = hourly_event_volume_check(_t(spark, tables_dir).app_events)
    return replace_where(alerts, output_table(spark, table, "volume-alerts"), F.lit(True))


def missing_load_dates_job(spark: SparkSession, tables_dir: str, start: str = "2024-10-01", end: str = "2026-01-31") -> DataFrame:
    t = _t(spark, tables_dir)
    return missing_load_dates(t.gads_costs, t.meta_costs, start, end)


USER_CORE_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_docs
           WHERE CAST(etl_date AT TIME ZONE 'UTC' AS DATE) = DATE '2026-01-15' AND createdAt >= '2025-01-25'),
r AS (SELECT userId, email, etl_date,
  CASE WHEN userId IS NULL THEN 'userId is NULL'
       WHEN NOT regexp_full_match(userId, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}') THEN 'userId invalid UUID'
       WHEN email IS NULL THEN 'email is NULL'
       WHEN fullName IS NULL THEN 'fullName is NULL'
       WHEN status IS NULL THEN 'status is NULL'
       WHEN createdAt IS NULL THEN 'createdAt is NULL'
       WHEN verificationStatus IS NULL THEN 'verificationStatus is NULL'
       WHEN try_strptime(birthDate, '%d/%m/%Y') IS NOT NULL AND 2026 - year(try_strptime(birthDate, '%d/%m/%Y')) < 18 THEN 'under 18'
       WHEN profiles IS NULL OR len(profiles) = 0 THEN 'profiles is NULL or empty'
       WHEN len(list_filter(profiles, lambda p: p.id IS NULL OR NOT (regexp_full_match(p.id, '[A-Z0-9]{24}')
              OR regexp_full_match(p.id, '[0-9a-fA-F]{8}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{4}-[0-9a-fA-F]{12}')))) > 0
            THEN 'invalid profile.id format' END AS error_reason
  FROM d)
SELECT * FROM r WHERE error_reason IS NOT NULL
"""

USER_DATE_CHECK_SQL = """
WITH d AS (SELECT DISTINCT * FROM user_docs WHERE CAST(etl_date AT TIME ZONE 'UTC' AS DATE) = DATE '2026-01-15'),
p AS (SELECT *, TRY_CAST(freeTrialStartDate AS TIMESTAMPTZ) AS s, TRY_CAST(freeTrialEndDate AS TIMESTAMPTZ) AS e FROM d),
r AS (SELECT userId, freeTrialStartDate, freeTrialEndDate, createdAt, updatedAt,
  CASE WHEN freeTrialStartDate IS NOT NULL AND (freeTrialEndDate IS NULL OR lower(trim(freeTrialEndDate)) = 'null') THEN 'trial end missing'
       WHEN (freeTrialStartDate IS NOT NULL AND s IS NULL) OR (freeTrialEndDate IS NOT NULL AND e IS NULL) THEN 'trial date unparseable'
       WHEN CAST(e AT TIME ZONE 'UTC' AS DATE) < CAST(s AT TIME ZONE 'UTC' AS DATE) THEN 'trial end before start'
       WHEN date_diff('day', CAST(s AT TIME ZONE 'UTC' AS DATE), CAST(e AT TIME ZONE 'UTC' AS DATE)) > 7 THEN 'trial longer than 7 days'
       WHEN TRY_CAST(createdAt AS TIMESTAMPTZ) > TRY_CAST(updatedAt AS TIMESTAMPTZ) THEN 'created after updated' END AS error_reason
  FROM p)
SELECT * FROM r WHERE error_reason IS NOT NULL
"""

MISSING_LOAD_DATES_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2024-10-01', DATE '2026-02-01', INTERVAL 1 DAY) t(d))
SELECT 'gads_costs' AS source, day FROM days WHERE day NOT IN (SELECT segments_date FROM gads_costs)
UNION ALL
SELECT 'meta_costs', day FROM days WHERE day NOT IN (SELECT DateStart FROM meta_costs)
"""

HOURLY_EVENT_VOLUME_CHECK_SQL = """
WITH h AS (SELECT date_trunc('hour', make_timestamp(event_timestamp) + INTERVAL 3 HOUR) AS h, count(*) AS c FROM app_events GROUP BY 1),
spine AS (SELECT h FROM range((SELECT min(h) FROM h), (SELECT max(h) FROM h) + INTERVAL 1 HOUR, INTERVAL 1 HOUR) t(h)),
s AS (SELECT spine.h, coalesce(h.c, 0) AS c FROM spine LEFT JOIN h USING (h)),
b AS (SELECT s.h, s.c, min(p.c) AS mn, max(p.c) AS mx, count(p.c) AS sample_days
      FROM s LEFT JOIN h p ON p.h BETWEEN s.h - INTERVAL 14 DAY AND s.h - INTERVAL 1 DAY
                         AND hour(p.h) = hour(s.h) AND minute(p.h) = minute(s.h)
      GROUP BY 1, 2),
r AS (SELECT h AS hour_local, c AS event_count, sample_days,
             CAST(round(0.75 * mn) AS BIGINT) AS low_band, CAST(round(1.25 * mx) AS BIGINT) AS high_band,
             CASE WHEN sample_days < 5 THEN 'NO_BASELINE' WHEN c < 0.75 * mn THEN 'LOW' WHEN c > 1.25 * mx THEN 'HIGH' ELSE 'OK' END AS status
      FROM b)
SELECT * FROM r WHERE status <> 'OK'
"""


def file_count_reconciliation(spark: SparkSession, landing_root: str, target: DataFrame, day: str = "2025-06-15") -> DataFrame:
    """Landed JSON files per hour folder of ``day`` against rows loaded into
    the log for that hour (loads stamp the folder hour + 1 hour).

    Only file paths are listed: the binary-file source does not read
    contents when the content column is not selected.
    """
    import datetime as dt

    d = dt.date.fromisoformat(day)
    folder = f"{landing_root.rstrip('/')}/success/{d:%Y/%m/%d}"
    hours = spark.range(24).select(F.col("id").cast("int").alias("hour"))
    from kestrel.operators.tables import path_exists

    if path_exists(spark, folder):
        listed = (
            spark.read.format("binaryFile")
            .option("recursiveFileLookup", True)
            .load(folder)
            .select("path")
            .withColumn("hour", F.regexp_extract("path", r"/([0-9]{2})/[^/]+$", 1).cast("int"))
            .filter(F.col("path").endswith(".json"))
            .groupBy("hour")
            .agg(F.count(F.lit(1)).alias("json_files"))
        )
    else:
        listed = spark.createDataFrame([], "hour int, json_files bigint")
    base = F.to_timestamp(lit_date(day))
    t = target.filter(
        (F.col("inserted_date") >= base + F.expr("interval 1 hour")) & (F.col("inserted_date") < base + F.expr("interval 25 hours"))
    ).select(((F.unix_seconds("inserted_date") - F.unix_seconds(base)) / 3600).cast("int").alias("h1"))
    loaded = t.groupBy((F.col("h1") - 1).alias("hour")).agg(F.count(F.lit(1)).alias("loaded_rows"))
    per = (
        hours.join(listed, "hour", "left")
        .join(loaded, "hour", "left")
        .select(
            "hour",
            F.coalesce("json_files", F.lit(0)).cast("long").alias("json_files"),
            F.coalesce("loaded_rows", F.lit(0)).cast("long").alias("loaded_rows"),
        )
    )
    total = per.agg(F.sum("json_files").alias("json_files"), F.sum("loaded_rows").alias("loaded_rows")).select(
        F.lit(None).cast("int").alias("hour"), "json_files", "loaded_rows"
    )
    return (
        per.withColumn("scope", F.lit("hour"))
        .unionByName(total.withColumn("scope", F.lit("total")))
        .select(
            lit_date(day).alias("day"),
            "scope",
            "hour",
            F.col("json_files").cast("long").alias("json_files"),
            F.col("loaded_rows").cast("long").alias("loaded_rows"),
            (F.col("loaded_rows") - F.col("json_files")).cast("long").alias("difference"),
        )
    )
