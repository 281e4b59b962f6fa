"""Reports that join what payers pay with what they watch."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.functions.columns import lit_date
from kestrel.plans.content import primary_genre, watcher_segments
from kestrel.plans.ltv import approx_median, first_paid_cohorts
from kestrel.plans.payments import payment_events, payment_events_sql
from kestrel.plans.revenue import winners_on_dates
from kestrel.session import prepare
from kestrel.sources.tables import Tables


def watcher_ltv(segments: DataFrame, cohorts: DataFrame, end: str = "2025-09-30") -> DataFrame:
    """Three-month value of Light and Heavy watchers among mature payers.

    Maturity is per user here: first payment + 3 months on or before ``end``.
    """
    mature = cohorts.filter(F.add_months("first_paid_date", 3) <= lit_date(end)).select("user_id", "ltv_3m")
    members = segments.filter(F.col("segment").isin("Light", "Heavy")).join(mature, "user_id")
    agg = members.groupBy("segment").agg(
        F.count(F.lit(1)).alias("users"),
        F.avg("ltv_3m").alias("mean_ltv"),
        approx_median("ltv_3m").alias("median_ltv"),
        F.sum("ltv_3m").alias("total_ltv"),
    )
    both = segments.sparkSession.createDataFrame([("Light",), ("Heavy",)], "segment string")
    return both.join(agg, "segment", "left").select(
        "segment", F.coalesce("users", F.lit(0)).cast("long").alias("users"), "mean_ltv", "median_ltv", "total_ltv"
    )


def heavy_watcher_payment_mix(payments: DataFrame, segments: DataFrame, day: str = "2025-09-30") -> DataFrame:
    """Heavy watchers among users paid on ``day``, by winning payment option."""
    dates = payments.sparkSession.range(1).select(lit_date(day).alias("snapshot_date"))
    win = winners_on_dates(payments, dates)
    heavy = segments.filter(F.col("segment") == "Heavy").select("user_id", "minutes_31d")
    j = win.join(heavy, "user_id")
    per = j.groupBy("payment_option").agg(
        F.count(F.lit(1)).alias("users"),
        F.sum("minutes_31d").alias("minutes"),
        F.sum("gross_try").alias("mrr_gross"),
        F.sum("net_try").alias("mrr_net"),
    )
    total = j.agg(F.count(F.lit(1)).alias("_all"))
    return per.crossJoin(total).select(
        "payment_option", "users", (F.col("users") / F.col("_all")).alias("share"), "minutes", "mrr_gross", "mrr_net"
    )


def first_content_ltv(payments: DataFrame, watch: DataFrame, videos: DataFrame) -> DataFrame:
    """All-time net value by the title and genre first watched after paying.

    Payments count once per (user, day, option, currency, amount). The first
    content is found from one earliest catalogue watch per user and day,
    joined to the payer's first payment date, so heavy accounts are reduced
    before the join.
    """
    p = payments.dropDuplicates(["user_id", "paid_date", "payment_option", "currency", "amount_minor"])
    payers = p.groupBy("user_id").agg(F.min("paid_date").alias("first_paid_date"), F.sum("net_try").alias("ltv"))
    cat = videos.select("video_id", "displayname", "genres")
    daily_first = (
        watch.filter(F.col("user_id").isNotNull())
        .join(cat.select("video_id"), "video_id", "left_semi")
        .groupBy("user_id", "event_date")
        .agg(F.min(F.struct("datetime_ist", "video_id")).alias("f"))
    )
    first = (
        daily_first.join(payers.select("user_id", "first_paid_date"), "user_id")
        .filter(F.col("event_date") >= F.col("first_paid_date"))
        .groupBy("user_id")
        .agg(F.min("f").alias("f"))
        .select("user_id", F.col("f.video_id").alias("video_id"))
        .join(cat, "video_id")
    )
    g = primary_genre(F.col("genres"))
    rows = payers.join(first, "user_id").select(
        "user_id",
        "ltv",
        F.col("displayname").alias("title"),
        F.when(F.col("genres").isNull() | (F.trim("genres") == "") | (g == ""), F.lit("Unknown")).otherwise(g).alias("genre"),
    )
    both = rows.select(
        "ltv",
        F.explode(
            F.array(
                F.struct(F.lit("title").alias("dimension"), F.col("title").alias("value")),
                F.struct(F.lit("genre").alias("dimension"), F.col("genre").alias("value")),
            )
        ).alias("d"),
    )
    return both.groupBy(F.col("d.dimension").alias("dimension"), F.col("d.value").alias("value")).agg(
        F.count(F.lit(1)).alias("users"), F.sum("ltv").alias("total_ltv"), F.avg("ltv").alias("mean_ltv")
    )


# ---------------------------------------------------------------- jobs


def watcher_ltv_job(spark: SparkSession, tables_dir: str, end: str = "2025-09-30") -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    seg = watcher_segments(t.watch_log, t.catalog_videos)
    return watcher_ltv(seg, first_paid_cohorts(payment_events(t.sub_log, t.fx_rates, end), end), end)


def heavy_watcher_payment_mix_job(spark: SparkSession, tables_dir: str, day: str = "2025-09-30") -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    seg = watcher_segments(t.watch_log, t.catalog_videos)
    return heavy_watcher_payment_mix(payment_events(t.sub_log, t.fx_rates, day), seg, day)


def first_content_ltv_job(spark: SparkSession, tables_dir: str, end: str = "2026-01-31") -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    return first_content_ltv(payment_events(t.sub_log, t.fx_rates, end), t.watch_log, t.catalog_videos)


FIRST_CONTENT_LTV_SQL = payment_events_sql("2026-01-31") + """
, p AS (SELECT DISTINCT ON (user_id, paid_date, payment_option, currency, amount_minor) * FROM payment_events),
payers AS (SELECT user_id, min(paid_date) AS fpd, sum(net_try) AS ltv FROM p GROUP BY 1),
fw AS (SELECT * FROM (
  SELECT y.user_id, c.displayname, c.genres,
         row_number() OVER (PARTITION BY y.user_id ORDER BY w.datetime_ist, w.video_id) AS rn
  FROM payers y JOIN watch_log w ON w.user_id = y.user_id AND w.event_date >= y.fpd
  JOIN catalog_videos c ON c.video_id = w.video_id) WHERE rn = 1),
r AS (SELECT y.user_id, y.ltv, fw.displayname AS title,
             CASE WHEN fw.genres IS NULL OR trim(fw.genres) = '' OR trim(string_split(fw.genres, ',')[1]) = '' THEN 'Unknown'
                  ELSE trim(string_split(fw.genres, ',')[1]) END AS genre
      FROM payers y JOIN fw USING (user_id))
SELECT 'title' AS dimension, title AS value, count(*) AS users, sum(ltv) AS total_ltv, avg(ltv) AS mean_ltv FROM r GROUP BY 2
UNION ALL
SELECT 'genre', genre, count(*), sum(ltv), avg(ltv) FROM r GROUP BY 2
"""
