"""Promotion usage and promotion-to-paid conversion."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import norm, utc_date
from kestrel.session import prepare
from kestrel.sources.tables import Tables


def promotion_elements(subs: DataFrame) -> DataFrame:
    """Applied promotion elements with an id (all-null elements are not promotions)."""
    return (
        subs.select("user_id", F.explode("applied_promotions").alias("p"))
        .select("user_id", F.col("p.promotionId").alias("promotion_id"), F.col("p.applyDate").alias("apply_date"))
        .filter(F.col("promotion_id").isNotNull() & F.col("user_id").isNotNull())
    )


def promo_to_paid_monthly(subs: DataFrame) -> DataFrame:
    """Promotion users by the UTC month of their first payment after trial end."""
    promos = promotion_elements(subs)
    users = promos.select("user_id").distinct()
    trial = subs.groupBy("user_id").agg(F.min("free_trial_end_date").alias("trial_end"))
    paid = (
        subs.filter(F.col("amount") > 0)
        .join(users, "user_id", "left_semi")
        .join(trial, "user_id", "left")
        .filter(F.col("trial_end").isNull() | (F.col("created_at") >= F.col("trial_end")))
        .groupBy("user_id")
        .agg(F.min("created_at").alias("first_paid"))
        .withColumn("first_paid_month", F.trunc(utc_date("first_paid"), "month"))
    )
    return (
        paid.join(promos, "user_id")
        .groupBy("first_paid_month")
        .agg(
            F.countDistinct("user_id").alias("users"),
            F.countDistinct(F.struct("user_id", "promotion_id", "apply_date")).alias("uses"),
            F.countDistinct("promotion_id").alias("promotions"),
        )
    )


def promotion_code_usage(subs: DataFrame, promos: DataFrame) -> DataFrame:
    """Per promotion: code counts, and by option the users who paid and stayed
    valid 30 days past their trial end."""
    members = promotion_elements(subs).select("user_id", "promotion_id").distinct()
    qualifying = subs.filter(
        (F.col("amount") > 101)
        & F.col("free_trial_end_date").isNotNull()
        & (F.col("valid_until") >= F.col("free_trial_end_date") + F.make_interval(days=F.lit(30)))
    ).select("user_id", norm("payment_option").alias("payment_option")).distinct()
    q = (
        members.join(qualifying, "user_id")
        .groupBy("promotion_id", "payment_option")
        .agg(F.countDistinct("user_id").alias("users"))
    )
    defs = promos.select(
        F.col("promotionId").alias("promotion_id"),
        F.col("name").alias("promotion_name"),
        F.col("codeCount").alias("code_count"),
        F.col("usageCount").alias("usage_count"),
    )
    with_q = defs.join(q, "promotion_id", "left")
    return with_q.select(
        "promotion_id",
        "promotion_name",
        "code_count",
        "usage_count",
        "payment_option",
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
    )


def promo_to_paid_monthly_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return promo_to_paid_monthly(Tables(spark, tables_dir).sub_log)


def promotion_code_usage_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    return promotion_code_usage(t.sub_log, t.promo_defs)


PROMO_TO_PAID_MONTHLY_SQL = """
WITH pr AS (SELECT user_id, p.promotionId AS pid, p.applyDate AS ad FROM (SELECT user_id, unnest(applied_promotions) AS p FROM sub_log)
            WHERE p.promotionId IS NOT NULL AND user_id IS NOT NULL),
te AS (SELECT user_id, min(free_trial_end_date) AS te FROM sub_log GROUP BY 1),
fp AS (SELECT s.user_id, min(s.created_at) AS fp FROM sub_log s LEFT JOIN te USING (user_id)
       WHERE s.amount > 0 AND s.user_id IN (SELECT user_id FROM pr) AND (te.te IS NULL OR s.created_at >= te.te) GROUP BY 1)
SELECT CAST(date_trunc('month', fp.fp AT TIME ZONE 'UTC') AS DATE) AS first_paid_month, count(DISTINCT fp.user_id) AS users,
       count(DISTINCT (pr.user_id, pr.pid, pr.ad)) AS uses, count(DISTINCT pr.pid) AS promotions
FROM fp JOIN pr USING (user_id) GROUP BY 1
"""

PROMOTION_CODE_USAGE_SQL = """
WITH m AS (SELECT DISTINCT user_id, p.promotionId AS pid FROM (SELECT user_id, unnest(applied_promotions) AS p FROM sub_log)
           WHERE p.promotionId IS NOT NULL AND user_id IS NOT NULL),
q AS (SELECT m.pid, upper(trim(s.payment_option)) AS opt, count(DISTINCT s.user_id) AS users
      FROM m JOIN sub_log s ON s.user_id = m.user_id
      WHERE s.amount > 101 AND s.free_trial_end_date IS NOT NULL AND s.valid_until >= s.free_trial_end_date + INTERVAL 30 DAY
      GROUP BY 1, 2)
SELECT d.promotionId AS promotion_id, d.name AS promotion_name, d.codeCount AS code_count, d.usageCount AS usage_count,
       q.opt AS payment_option, coalesce(q.users, 0) AS users
FROM promo_defs d LEFT JOIN q ON q.pid = d.promotionId
"""
