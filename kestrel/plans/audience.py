"""Audience reports: how much of a video is watched, how many streams play at
once, and which titles share viewers.

Repeated log rows count once in all of them. Hot titles and busy days are
reduced on the map side or cut into slots, so no task holds a whole title's or
a whole day's rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from kestrel.plans.content import video_catalog
from kestrel.session import prepare
from kestrel.sources.tables import Tables


def content_completion_rates(watch: DataFrame, titles: DataFrame) -> DataFrame:
    """Mean share of a video's duration watched in a session, by title and season.

    A viewing is everything one user watched of one video in one session. Its
    share is held between 0 and 1, so watching a scene twice never exceeds the
    whole. Videos without a positive duration are left out; a video listed in
    several seasons counts in each.
    """
    durations = video_catalog(titles).filter(F.col("duration_sec") > 0).select("titleid", "season_info", "video_id", "duration_sec")
    names = titles.dropDuplicates(["titleid", "season_info"]).select(
        F.col("titleid").alias("_titleid"), F.col("season_info").alias("_season"), F.trim("displayname").alias("displayname")
    )
    viewings = (
        watch.dropna(subset=["user_id", "video_id", "ga_session_id"])
        .distinct()
        .groupBy("user_id", "video_id", "ga_session_id")
        .agg(F.sum("watch_millis").alias("millis"))
    )
    share = F.least(F.greatest(F.col("millis") / 1000.0 / F.col("duration_sec"), F.lit(0.0)), F.lit(1.0))
    rates = (
        viewings.join(durations, "video_id")
        .groupBy("titleid", "season_info")
        .agg(
            F.countDistinct("video_id").alias("videos"),
            F.countDistinct("user_id").alias("viewers"),
            F.count(F.lit(1)).alias("viewings"),
            F.avg(share).alias("completion_rate"),
        )
    )
    same = (F.col("titleid") == F.col("_titleid")) & F.col("season_info").eqNullSafe(F.col("_season"))
    return rates.join(names, same).select(
        "titleid", "season_info", "displayname", "videos", "viewers", "viewings", "completion_rate"
    )


def concurrent_stream_peaks(watch: DataFrame) -> DataFrame:
    """Per local day, the most streams playing at one instant and when that was first so.

    Each stream is cut at midnight into the days it touches and becomes a
    start and an end event. Events are summed per instant, then per minute;
    the running count over a day's minutes gives every minute its opening
    count, so the running count over instants needs only one minute's events.
    """
    length = F.make_dt_interval(secs=(F.col("watch_millis") / F.lit(1000).cast("decimal(4,0)")).cast("decimal(18,6)"))
    streams = (
        watch.filter(F.col("watch_millis") > 0)
        .distinct()
        .select(F.col("datetime_ist").alias("start"), (F.col("datetime_ist") + length).alias("end"))
    )
    last_instant = F.col("end") - F.expr("INTERVAL '0.000001' SECOND")
    daily = streams.withColumn("day", F.explode(F.sequence(F.to_date("start"), F.to_date(last_instant))))
    midnight = F.col("day").cast("timestamp_ntz")
    next_midnight = F.date_add("day", 1).cast("timestamp_ntz")
    one = F.lit(1).cast("long")
    opened = F.struct(F.greatest(F.col("start"), midnight).alias("at"), one.alias("change"), one.alias("streams"))
    closed = F.struct(F.col("end").alias("at"), (-one).alias("change"), F.lit(0).cast("long").alias("streams"))
    # A stream that plays on past midnight needs no end on this day.
    events = F.when(F.col("end") < next_midnight, F.array(opened, closed)).otherwise(F.array(opened))
    instants = (
        daily.select("day", F.inline(events))
        .groupBy("day", "at")
        .agg(F.sum("change").alias("change"), F.sum("streams").alias("streams"))
        .withColumn("minute", F.hour("at") * 60 + F.minute("at"))
    )
    before = Window.partitionBy("day").orderBy("minute").rowsBetween(Window.unboundedPreceding, -1)
    minutes = (
        instants.groupBy("day", "minute")
        .agg(F.sum("change").alias("change"))
        .select("day", "minute", F.coalesce(F.sum("change").over(before), F.lit(0)).alias("opening"))
    )
    so_far = Window.partitionBy("day", "minute").orderBy("at").rowsBetween(Window.unboundedPreceding, 0)
    playing = instants.join(minutes, ["day", "minute"]).withColumn("playing", F.col("opening") + F.sum("change").over(so_far))
    peak = F.min(F.struct((-F.col("playing")).alias("less"), F.col("at")))
    return (
        playing.groupBy("day")
        .agg(peak.alias("peak"), F.sum("streams").alias("streams"))
        .select("day", (-F.col("peak.less")).alias("peak_streams"), F.col("peak.at").alias("peak_at"), "streams")
    )


def also_watched_titles(watch: DataFrame, videos: DataFrame, k: int = 10) -> DataFrame:
    """For each title, the ``k`` titles whose audiences are most alike.

    Similarity is common viewers squared over the product of both audiences.
    Users with the same set of titles are counted together first, so pairs
    are made once for each distinct set; a set is bounded by the catalogue.
    """
    title_of = videos.select("video_id", F.col("displayname").alias("title"))
    seen = (
        watch.filter(F.col("user_id").isNotNull() & (F.col("watch_millis") > 0))
        .select("user_id", "video_id")
        .distinct()
        .join(title_of, "video_id")
    )
    sets = (
        seen.groupBy("user_id")
        .agg(F.sort_array(F.collect_set("title")).alias("titles"))
        .groupBy("titles")
        .agg(F.count(F.lit(1)).alias("users"))
    )
    audience = sets.select(F.explode("titles").alias("title"), "users").groupBy("title").agg(F.sum("users").alias("viewers"))
    common = (
        sets.select(F.explode("titles").alias("title"), "titles", "users")
        .select("title", F.explode("titles").alias("other_title"), "users")
        .filter(F.col("title") != F.col("other_title"))
        .groupBy("title", "other_title")
        .agg(F.sum("users").alias("common_viewers"))
    )
    others = audience.select(F.col("title").alias("other_title"), F.col("viewers").alias("other_viewers"))
    c = F.col("common_viewers").cast("double")
    best = Window.partitionBy("title").orderBy(F.col("similarity").desc(), F.col("other_title"))
    return (
        common.join(audience, "title")
        .join(others, "other_title")
        .withColumn("similarity", c * c / (F.col("viewers").cast("double") * F.col("other_viewers")))
        .withColumn("rank", F.row_number().over(best))
        .filter(F.col("rank") <= k)
        .select("title", "rank", "other_title", "viewers", "other_viewers", "common_viewers", "similarity")
    )


# ---------------------------------------------------------------- jobs


def content_completion_rates_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    return content_completion_rates(t.watch_log, t.title_docs)


def concurrent_stream_peaks_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    prepare(spark)
    return concurrent_stream_peaks(Tables(spark, tables_dir).watch_log)


def also_watched_titles_job(spark: SparkSession, tables_dir: str, k: int = 10) -> DataFrame:
    prepare(spark)
    t = Tables(spark, tables_dir)
    return also_watched_titles(t.watch_log, t.catalog_videos, k)
