"""Viewing and content: catalogue shaping, watch facts and content reports.

Watch facts are large and skewed (one episode can hold a tenth of all rows,
some accounts watch around the clock). Per-user questions are therefore
answered from pre-aggregates: first watches are a grouped ``min`` of a
struct (combined map-side), and range questions first reduce a user's rows
to one per day, which bounds any per-user window by the calendar.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import (
    blank_to_null,
    has_param,
    lit_date,
    local_date,
    local_wallclock,
    param,
    utc_date,
    wallclock_to_instant,
)
from kestrel.operators.core import global_row_number, latest_per_key, ntile_of_rank
from kestrel.operators.tables import output_table, replace_where
from kestrel.plans.payments import payment_events_sql
from kestrel.session import prepare
from kestrel.sources.tables import Tables

CONTENT_TYPES = {1: "Episode", 2: "Movie", 3: "Trailer"}

VIDEO_CONTENTS_SCHEMA = T.ArrayType(
    T.StructType(
        [
            T.StructField("videoContentId", T.StringType()),
            T.StructField("name", T.MapType(T.StringType(), T.StringType())),
            T.StructField("shortName", T.MapType(T.StringType(), T.StringType())),
            T.StructField("type", T.StringType()),
            T.StructField(
                "countryInfo",
                T.ArrayType(
                    T.StructType(
                        [
                            T.StructField("country", T.StringType()),
                            T.StructField("media", T.StructType([T.StructField("duration", T.LongType())])),
                        ]
                    )
                ),
            ),
        ]
    )
)

GENRES_SCHEMA = T.ArrayType(T.StructType([T.StructField("name", T.MapType(T.StringType(), T.StringType()))]))


def genre_list(genres: Column) -> Column:
    """Comma items trimmed, empties dropped, exact repeats removed, sorted, '-'-joined."""
    items = F.filter(F.transform(F.split(genres, ","), lambda g: F.trim(g)), lambda g: g != "")
    return F.array_join(F.array_sort(F.array_distinct(items)), "-")


def primary_genre(genres: Column) -> Column:
    return F.trim(F.get(F.split(genres, ","), 0))


def has_genres(genres: Column) -> Column:
    return genres.isNotNull() & (F.trim(genres) != "")


def episode_label(video_name: Column, contenttype_id: Column) -> Column:
    after_b = F.nullif(F.regexp_extract(video_name, r"B([0-9]+)", 1), F.lit(""))
    before_ep = F.nullif(F.regexp_extract(video_name, r"([0-9]+)\. Episode", 1), F.lit(""))
    last_digits = F.nullif(F.regexp_extract(video_name, r"([0-9]+)[^0-9]*$", 1), F.lit(""))
    return F.when(contenttype_id == 3, F.lit("Trailer")).otherwise(
        F.coalesce(after_b, before_ep, last_digits, F.lit("Trailer"))
    )


def type_label(contenttype_id: Column) -> Column:
    expr = None
    for k, v in CONTENT_TYPES.items():
        expr = F.when(contenttype_id == k, F.lit(v)) if expr is None else expr.when(contenttype_id == k, F.lit(v))
    return expr.otherwise(F.lit("Other"))


def content_attributes(videos: DataFrame) -> DataFrame:
    """One row per video with genre list, episode label, type label, original flag."""
    return (
        videos.withColumn("genre_list", genre_list(F.col("genres")))
        .filter(F.col("genres").isNotNull() & (F.col("genre_list") != ""))
        .select(
            "video_id",
            "displayname",
            "video_name",
            "genre_list",
            episode_label(F.col("video_name"), F.col("contenttype_id")).alias("episode_label"),
            type_label(F.col("contenttype_id")).alias("type_label"),
            "is_original",
            "season_info",
        )
    )


def video_catalog(titles: DataFrame) -> DataFrame:
    """Title documents exploded to one row per video of each title season."""
    docs = titles.dropDuplicates(["titleid", "season_info"]).withColumn(
        "vc", F.from_json("videocontents", VIDEO_CONTENTS_SCHEMA)
    )
    v = docs.select("titleid", "season_info", "displayname", F.posexplode("vc").alias("pos", "v"))
    first = latest_per_key(v.filter(F.col("v.videoContentId").isNotNull()), ["titleid", "season_info", "v.videoContentId"], [F.col("pos").asc()])
    dname = F.trim("displayname")
    playlist = F.when(F.col("season_info").isNull(), dname).otherwise(F.concat_ws(" ", dname, F.col("season_info")))
    out = first.select(
        "titleid",
        "season_info",
        F.col("v.videoContentId").alias("video_id"),
        blank_to_null(F.col("v.name").getItem("tr-tr")).alias("video_name"),
        F.col("v.type").alias("video_type"),
        F.coalesce(
            F.nullif(F.regexp_extract(F.col("v.shortName").getItem("tr-tr"), r"B([0-9]+)", 1), F.lit("")).cast("long"),
            F.lit(0).cast("long"),
        ).alias("episode"),
        (F.get(F.col("v.countryInfo"), 0)["media"]["duration"] / 1000.0).alias("duration_sec"),
        playlist.alias("playlist"),
    )
    return out.withColumn("season_duration_sec", F.sum("duration_sec").over(Window.partitionBy("playlist")))


def kids_titles(titles: DataFrame) -> DataFrame:
    """Titles flagged for children with their Turkish genre names joined."""
    flagged = titles.groupBy("titleid").agg(F.max(F.coalesce("is_for_kids", F.lit(False))).alias("_k")).filter("_k")
    first = latest_per_key(titles, ["titleid"], [F.col("season_info").asc_nulls_first(), F.col("displayname").asc()])
    names = F.array_distinct(
        F.filter(
            F.transform(F.from_json("genres", GENRES_SCHEMA), lambda g: g["name"].getItem("tr-tr")),
            lambda n: n.isNotNull(),
        )
    )
    return first.join(flagged.select("titleid"), "titleid", "left_semi").select(
        "titleid",
        F.trim("displayname").alias("displayname"),
        F.when(F.size(names) > 0, F.array_join(names, ", ")).alias("genre_names"),
    )


def watch_facts_from_events(events: DataFrame, videos: DataFrame) -> DataFrame:
    """App events to watch facts per user, video, local second and session.

    The catalogue is a dimension joined by video id; Spark broadcasts it
    when its measured size is under the broadcast threshold.
    """
    p = F.col("event_params")

    def sval(key):
        return F.nullif(param(p, key)["string_value"], F.lit(""))

    video = F.coalesce(sval("videoId"), sval("video_id"), sval("mediaId"))
    user = F.coalesce(F.col("user_id"), param("user_properties", "user_gid")["string_value"])
    ts = F.date_trunc("second", F.timestamp_micros("event_timestamp"))
    rows = events.filter(has_param(p, "engagement_time_msec")).select(
        user.alias("user_id"),
        "user_pseudo_id",
        video.alias("video_id"),
        local_wallclock(ts).alias("datetime_ist"),
        param(p, "ga_session_id")["int_value"].alias("ga_session_id"),
        F.when(param(p, "device_type")["string_value"] == "SmartTV", F.lit("smart tv"))
        .otherwise(F.col("device.category"))
        .alias("device_category"),
        F.col("platform").alias("device_platform"),
        F.col("geo.continent").alias("g_continent"),
        F.col("geo.country").alias("g_country"),
        F.col("geo.city").alias("g_city"),
        param(p, "engagement_time_msec")["int_value"].alias("msec"),
    ).filter(F.col("video_id").isNotNull())
    facts = rows.groupBy(
        "user_id", "user_pseudo_id", "video_id", "datetime_ist", "ga_session_id",
        "device_category", "device_platform", "g_continent", "g_country", "g_city",
    ).agg(F.sum("msec").alias("watch_millis"))
    cat = videos.select("video_id", "displayname", "video_name", "genres")
    return facts.join(cat, "video_id", "left").select(
        "user_id",
        "user_pseudo_id",
        F.to_date("datetime_ist").alias("event_date"),
        "datetime_ist",
        "video_id",
        "ga_session_id",
        "device_category",
        "device_platform",
        "g_continent",
        "g_country",
        "g_city",
        "watch_millis",
        (F.col("watch_millis") / 1000.0).alias("watch_time_second"),
        "displayname",
        "video_name",
        "genres",
    )


def _period(watch: DataFrame, start: str, end: str) -> DataFrame:
    return watch.filter(F.col("event_date").between(lit_date(start), lit_date(end)))


def _null_safe_views() -> Column:
    return F.countDistinct(F.struct("user_id", "video_id", "ga_session_id"))


def _strict_views() -> Column:
    return F.countDistinct("user_id", "video_id", "ga_session_id")


def content_daily_views(watch: DataFrame, videos: DataFrame, start: str, end: str) -> DataFrame:
    """Every catalogue video on every day of the period with viewers and views."""
    spark = watch.sparkSession
    days = spark.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias("day"))
    cat = videos.select("video_id", "displayname", "video_name")
    agg = (
        _period(watch, start, end)
        .join(cat.select("video_id"), "video_id", "left_semi")
        .groupBy(F.col("event_date").alias("day"), "video_id")
        .agg(F.countDistinct("user_id").alias("users"), _null_safe_views().alias("views"))
    )
    grid = cat.crossJoin(F.broadcast(days))
    return grid.join(agg, ["day", "video_id"], "left").select(
        "day",
        "video_id",
        "displayname",
        "video_name",
        F.coalesce("users", F.lit(0)).cast("long").alias("users"),
        F.coalesce("views", F.lit(0)).cast("long").alias("views"),
    )


def content_trends(watch: DataFrame, videos: DataFrame, start: str, end: str) -> DataFrame:
    """Daily viewers and views of watched videos, ranked by period views."""
    spark = watch.sparkSession
    w = _period(watch, start, end).join(videos.select("video_id"), "video_id", "left_semi")
    daily = w.groupBy(F.col("event_date").alias("day"), "video_id").agg(
        F.countDistinct("user_id").alias("users"), _null_safe_views().alias("views")
    )
    per = w.groupBy("video_id").agg(_null_safe_views().alias("period_views"))
    # One row per watched video: the dense rank runs over the catalogue size.
    per = per.withColumn("view_rank", F.dense_rank().over(Window.orderBy(F.col("period_views").desc())))
    days = spark.range(1).select(F.explode(F.sequence(lit_date(start), lit_date(end))).alias("day"))
    attrs = content_attributes(videos).select("video_id", "genre_list", "episode_label", "type_label")
    return (
        per.crossJoin(F.broadcast(days))
        .join(daily, ["day", "video_id"], "left")
        .join(videos.select("video_id", "displayname"), "video_id")
        .join(attrs, "video_id", "left")
        .select(
            "day",
            "video_id",
            "displayname",
            "genre_list",
            "episode_label",
            "type_label",
            F.coalesce("users", F.lit(0)).cast("long").alias("users"),
            F.coalesce("views", F.lit(0)).cast("long").alias("views"),
            "period_views",
            F.col("view_rank").cast("int").alias("view_rank"),
        )
    )


def top_content(watch: DataFrame, videos: DataFrame, contenttype_id: int, start: str, end: str, k: int = 10) -> DataFrame:
    """Top ``k`` videos of one content type by strict views (the limit is the report)."""
    cat = videos.filter(F.col("contenttype_id") == contenttype_id).select("video_id", "displayname", "video_name")
    agg = (
        _period(watch, start, end)
        .join(cat.select("video_id"), "video_id", "left_semi")
        .groupBy("video_id")
        .agg(_strict_views().alias("views"), F.countDistinct("user_id").alias("users"))
        .filter(F.col("views") > 0)
    )
    top = agg.orderBy(F.col("views").desc(), F.col("video_id").asc()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(F.col("views").desc(), F.col("video_id").asc())))
    return ranked.join(cat, "video_id").select(
        F.col("rank").cast("int").alias("rank"), "video_id", "displayname", "video_name", "views", "users"
    )


def episode_views(watch: DataFrame, videos: DataFrame, start: str, end: str) -> DataFrame:
    attrs = content_attributes(videos).select("video_id", "displayname", "season_info", "episode_label", "genre_list")
    return (
        _period(watch, start, end)
        .join(attrs, "video_id")
        .groupBy(F.col("event_date").alias("day"), "displayname", "season_info", "episode_label", "genre_list")
        .agg(F.countDistinct("user_id").alias("users"), _strict_views().alias("views"))
    )


def first_watches(watch: DataFrame) -> DataFrame:
    """Each user's earliest watch row by (datetime_ist, video_id).

    A grouped ``min`` of a struct combines on the map side, so a heavy
    account is reduced before the shuffle.
    """
    return (
        watch.filter(F.col("user_id").isNotNull())
        .groupBy("user_id")
        .agg(F.min(F.struct("datetime_ist", "video_id", "event_date")).alias("f"))
        .select("user_id", "f.datetime_ist", "f.video_id", "f.event_date")
    )


def first_watch_conversion(watch: DataFrame, videos: DataFrame, subs: DataFrame, start: str, end: str) -> DataFrame:
    """Day x title viewers, strict views, first-ever viewers and same-day subscribers."""
    cat = videos.select("video_id", F.col("displayname").alias("title"))
    rows = _period(watch.filter(F.col("user_id").isNotNull()), start, end).join(cat, "video_id")
    fw = first_watches(watch).join(cat, "video_id").select(
        "user_id", F.col("event_date").alias("_fd"), F.col("title").alias("_ft")
    )
    subbed = subs.filter(F.col("user_id").isNotNull()).select("user_id", local_date("created_at").alias("_sd")).distinct()
    per_viewer = rows.groupBy("event_date", "title", "user_id").agg(
        F.countDistinct("video_id", "ga_session_id").alias("_v")
    )
    j = (
        per_viewer.join(fw, "user_id", "left")
        .join(subbed, (per_viewer["user_id"] == subbed["user_id"]) & (per_viewer["event_date"] == subbed["_sd"]), "left")
        .select(
            per_viewer["event_date"],
            per_viewer["title"],
            per_viewer["user_id"],
            "_v",
            ((F.col("_fd") == per_viewer["event_date"]) & (F.col("_ft") == per_viewer["title"])).alias("_first"),
            F.col("_sd").isNotNull().alias("_sub"),
        )
    )
    return j.groupBy(F.col("event_date").alias("day"), "title").agg(
        F.count(F.lit(1)).alias("viewers"),
        F.sum("_v").cast("long").alias("views"),
        F.count(F.when(F.col("_first"), 1)).alias("first_viewers"),
        F.count(F.when(F.col("_sub"), 1)).alias("subscribed_viewers"),
    )


def last_watch_before_expiry(subs: DataFrame, watch: DataFrame, videos: DataFrame, start: str, end: str) -> DataFrame:
    """For each (user, expiry) the last watch at or before the expiry instant.

    Same-day candidates come from an equi join on (user, UTC day); earlier
    days come from one pre-aggregated best watch per user and day, carried
    forward by a per-user window whose size is bounded by the calendar.
    """
    exp = (
        subs.filter((F.col("status") == "EXPIRED") & utc_date("valid_until").between(lit_date(start), lit_date(end)))
        .select("user_id", F.col("valid_until").alias("expiry"))
        .filter(F.col("user_id").isNotNull())
        .distinct()
        .withColumn("day", utc_date("expiry"))
    )
    w = watch.filter(F.col("video_id").isNotNull() & F.col("user_id").isNotNull()).select(
        "user_id", wallclock_to_instant("datetime_ist").alias("instant"), "video_id", "datetime_ist"
    ).withColumn("day", utc_date("instant"))
    best = F.struct("instant", "video_id", "datetime_ist")
    same = (
        exp.join(w, ["user_id", "day"])
        .filter(F.col("instant") <= F.col("expiry"))
        .groupBy("user_id", "expiry")
        .agg(F.max(best).alias("same_day"))
    )
    daily = w.groupBy("user_id", "day").agg(F.max(best).alias("b"))
    union = exp.select("user_id", "day", "expiry", F.lit(None).cast(daily.schema["b"].dataType).alias("b"), F.lit(0).alias("kind")).unionByName(
        daily.select("user_id", "day", F.lit(None).cast("timestamp").alias("expiry"), "b", F.lit(1).alias("kind"))
    )
    ww = Window.partitionBy("user_id").orderBy("day", "kind").rowsBetween(Window.unboundedPreceding, 0)
    prev = union.withColumn("earlier", F.last("b", ignorenulls=True).over(ww)).filter(F.col("kind") == 0).select(
        "user_id", "expiry", "earlier"
    )
    res = exp.join(prev, ["user_id", "expiry"], "left").join(same, ["user_id", "expiry"], "left")
    pick = F.coalesce(F.col("same_day"), F.col("earlier"))
    return res.select(
        "user_id", "expiry", pick["datetime_ist"].alias("last_watch_ist"), pick["video_id"].alias("video_id")
    ).join(videos.select("video_id", "displayname"), "video_id", "left").select(
        "user_id", "expiry", "last_watch_ist", "video_id", "displayname"
    )


def valid_watches(watch: DataFrame, videos: DataFrame) -> DataFrame:
    """Watches with a user whose video has a non-empty genre text."""
    g = videos.filter(has_genres(F.col("genres"))).select("video_id", "genres")
    return watch.filter(F.col("user_id").isNotNull()).join(g, "video_id")


def first_valid_watch(watch: DataFrame, videos: DataFrame) -> DataFrame:
    return (
        valid_watches(watch, videos)
        .groupBy("user_id")
        .agg(F.min(F.struct("datetime_ist", "video_id", "event_date", "genres")).alias("f"))
        .select("user_id", F.col("f.event_date").alias("first_watch_date"), F.col("f.genres").alias("genres"))
    )


def genre_retention(watch: DataFrame, videos: DataFrame, start: str, end: str) -> DataFrame:
    """Share of a cohort's viewers who watch again on days 30..90 after their
    first valid watch, by the primary genre of that watch."""
    fv = first_valid_watch(watch, videos).filter(
        F.col("first_watch_date").between(F.date_sub(lit_date(start), 90), F.date_sub(lit_date(end), 90))
    )
    days = watch.filter(F.col("user_id").isNotNull()).select("user_id", "event_date").distinct()
    ret = (
        fv.join(days, "user_id")
        .filter(F.col("event_date").between(F.date_add("first_watch_date", 30), F.date_add("first_watch_date", 90)))
        .select("user_id")
        .distinct()
        .withColumn("_r", F.lit(1))
    )
    return (
        fv.join(ret, "user_id", "left")
        .groupBy(primary_genre(F.col("genres")).alias("primary_genre"))
        .agg(F.count(F.lit(1)).alias("cohort_users"), F.count("_r").alias("retained_users"))
        .withColumn("retention_rate", F.col("retained_users") / F.col("cohort_users"))
    )


def platform_of(device_category: Column, device_platform: Column) -> Column:
    tv = F.lower(F.regexp_replace(device_category, r"\s", "")) == "smarttv"
    up = F.upper(device_platform)
    return F.when(tv, "TV").when(up.isin("IOS", "ANDROID", "WEB"), up).otherwise("Unknown")


def dominant_platform_daily(watch: DataFrame) -> DataFrame:
    """Per user and day the platform with most seconds, then events, then name."""
    per = (
        watch.filter(F.col("user_id").isNotNull())
        .withColumn("platform", platform_of(F.col("device_category"), F.col("device_platform")))
        .groupBy("user_id", "event_date", "platform")
        .agg(F.sum("watch_time_second").alias("seconds"), F.count(F.lit(1)).alias("events"))
    )
    return latest_per_key(
        per, ["user_id", "event_date"], [F.col("seconds").desc(), F.col("events").desc(), F.col("platform").asc()]
    ).select("user_id", "event_date", "platform", "seconds", "events")


def watcher_segments(watch: DataFrame, videos: DataFrame) -> DataFrame:
    """Light, Middle and Heavy viewers by minutes in the first 31 days.

    Deciles are exact: every kept user gets a global row number by
    (minutes, user) without gathering them into one task, then NTILE's rule.
    """
    vw = valid_watches(watch, videos)
    fv = (
        vw.groupBy("user_id")
        .agg(F.min(F.struct("datetime_ist", "video_id", "event_date")).alias("f"))
        .select("user_id", F.col("f.event_date").alias("first_watch_date"))
    )
    per_day = (
        vw.join(fv, "user_id")
        .filter(F.col("event_date").between(F.col("first_watch_date"), F.date_add("first_watch_date", 30)))
        .groupBy("user_id", "first_watch_date", "event_date")
        .agg((F.sum("watch_time_second") / 60.0).alias("m"))
    )
    users = (
        per_day.groupBy("user_id", "first_watch_date")
        .agg(F.sum("m").alias("minutes_31d"), F.max("m").alias("_peak"))
        .filter((F.col("minutes_31d") >= 1.0) & (F.col("_peak") <= 1440.0))
        .drop("_peak")
    )
    ranked = global_row_number(users, [F.col("minutes_31d").asc(), F.col("user_id").asc()])
    n = users.agg(F.count(F.lit(1)).alias("_n"))
    dec = ranked.crossJoin(n).withColumn("decile", ntile_of_rank(F.col("rank"), F.col("_n"), 10))
    seg = F.when(F.col("decile") <= 3, "Light").when(F.col("decile") >= 8, "Heavy").otherwise("Middle")
    return dec.select("user_id", "first_watch_date", "minutes_31d", "decile", seg.alias("segment"))


def payment_watch_dropoff(payments: DataFrame, watch: DataFrame) -> DataFrame:
    """Label payers by how many of their latest paid months went unwatched."""
    pm = payments.select("user_id", F.trunc("paid_date", "month").alias("pm")).distinct()
    lw = watch.filter(F.col("user_id").isNotNull()).groupBy("user_id").agg(
        F.trunc(F.max("event_date"), "month").alias("last_watch_month")
    )
    j = pm.join(lw, "user_id", "left")
    watched = F.col("last_watch_month").isNotNull() & (F.col("last_watch_month") >= F.col("pm"))
    agg = j.groupBy("user_id", "last_watch_month").agg(
        F.count(F.lit(1)).alias("paid_months"),
        F.count(F.when(watched, 1)).alias("watched_months"),
        F.count(F.when(~watched, 1)).alias("unwatched_tail"),
    )
    seg = (
        F.when(F.col("watched_months") == 0, "never_watched")
        .when((F.col("watched_months") == 1) & (F.col("unwatched_tail") >= 1), "abandoned_after_one")
        .when(F.col("unwatched_tail") >= 4, "gap_4_plus")
        .when(F.col("unwatched_tail") == 3, "gap_3")
        .when(F.col("unwatched_tail") == 2, "gap_2")
        .otherwise("other")
    )
    return agg.select("user_id", "paid_months", "watched_months", "unwatched_tail", "last_watch_month", seg.alias("segment"))


# ---------------------------------------------------------------- jobs


def _t(spark: SparkSession, tables_dir: str) -> Tables:
    prepare(spark)
    return Tables(spark, tables_dir)


def content_attributes_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return content_attributes(_t(spark, tables_dir).catalog_videos).drop("season_info")


def video_catalog_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return video_catalog(_t(spark, tables_dir).title_docs)


def kids_titles_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return kids_titles(_t(spark, tables_dir).title_docs)


def watch_facts_from_events_job(
    spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None, table: str | None = None
) -> DataFrame:
    """Rebuild the event dates ``[start, end]`` of the watch table, which has
    one folder a date. Without ``start`` or ``end`` that side is open."""
    t = _t(spark, tables_dir)
    day = F.col("event_date")
    rebuilt = (day >= lit_date(start) if start else F.lit(True)) & (day <= lit_date(end) if end else F.lit(True))
    facts = watch_facts_from_events(t.app_events, t.catalog_videos).filter(rebuilt)
    return replace_where(facts, output_table(spark, table, "watch-facts"), rebuilt, ["event_date"])


def content_daily_views_job(spark: SparkSession, tables_dir: str, start: str = "2026-01-01", end: str = "2026-01-31") -> DataFrame:
    t = _t(spark, tables_dir)
    return content_daily_views(t.watch_log, t.catalog_videos, start, end)


def content_trends_job(spark: SparkSession, tables_dir: str, start: str = "2026-01-01", end: str = "2026-01-31") -> DataFrame:
    t = _t(spark, tables_dir)
    return content_trends(t.watch_log, t.catalog_videos, start, end)


def top_content_job(
    spark: SparkSession, tables_dir: str, contenttype_id: int = 1, start: str = "2026-01-01", end: str = "2026-01-31", k: int = 10
) -> DataFrame:
    t = _t(spark, tables_dir)
    return top_content(t.watch_log, t.catalog_videos, contenttype_id, start, end, k)


def episode_views_job(spark: SparkSession, tables_dir: str, start: str = "2026-01-01", end: str = "2026-01-31") -> DataFrame:
    t = _t(spark, tables_dir)
    return episode_views(t.watch_log, t.catalog_videos, start, end)


def first_watch_conversion_job(spark: SparkSession, tables_dir: str, start: str = "2026-01-01", end: str = "2026-01-31") -> DataFrame:
    t = _t(spark, tables_dir)
    return first_watch_conversion(t.watch_log, t.catalog_videos, t.sub_log, start, end)


def last_watch_before_expiry_job(spark: SparkSession, tables_dir: str, start: str = "2025-01-01", end: str = "2025-09-30") -> DataFrame:
    t = _t(spark, tables_dir)
    return last_watch_before_expiry(t.sub_log, t.watch_log, t.catalog_videos, start, end)


def genre_retention_job(spark: SparkSession, tables_dir: str, start: str = "2025-06-01", end: str = "2025-12-31") -> DataFrame:
    t = _t(spark, tables_dir)
    return genre_retention(t.watch_log, t.catalog_videos, start, end)


def dominant_platform_daily_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return dominant_platform_daily(_t(spark, tables_dir).watch_log)


def watcher_segments_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return watcher_segments(t.watch_log, t.catalog_videos)


def payment_watch_dropoff_job(spark: SparkSession, tables_dir: str, end: str = "2026-01-31") -> DataFrame:
    from kestrel.plans.payments import payment_events

    t = _t(spark, tables_dir)
    return payment_watch_dropoff(payment_events(t.sub_log, t.fx_rates, end), t.watch_log)


# ------------------------------------------------------ reference SQL
# DuckDB statements that state the reports' results directly over the tables.

_ATTRS_SQL = """
attrs AS (
  SELECT video_id, displayname, video_name, season_info, is_original,
         array_to_string(list_sort(list_distinct(list_filter(list_transform(string_split(genres, ','), lambda g: trim(g)), lambda g: g <> ''))), '-') AS genre_list,
         CASE WHEN contenttype_id = 3 THEN 'Trailer'
              ELSE coalesce(nullif(regexp_extract(video_name, 'B([0-9]+)', 1), ''),
                            nullif(regexp_extract(video_name, '([0-9]+)\\. Episode', 1), ''),
                            nullif(regexp_extract(video_name, '([0-9]+)[^0-9]*$', 1), ''), 'Trailer') END AS episode_label,
         CASE contenttype_id WHEN 1 THEN 'Episode' WHEN 2 THEN 'Movie' WHEN 3 THEN 'Trailer' ELSE 'Other' END AS type_label
  FROM catalog_videos WHERE genres IS NOT NULL)
"""

CONTENT_ATTRIBUTES_SQL = "WITH " + _ATTRS_SQL + """
SELECT video_id, displayname, video_name, genre_list, episode_label, type_label, is_original
FROM attrs WHERE genre_list <> ''
"""

CONTENT_DAILY_VIEWS_SQL = """
WITH days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-02-01', INTERVAL 1 DAY) t(d)),
w AS (SELECT DISTINCT event_date, user_id, video_id, ga_session_id FROM watch_log
      WHERE event_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
        AND video_id IN (SELECT video_id FROM catalog_videos)),
a AS (SELECT event_date, video_id, count(DISTINCT user_id) AS users, count(*) AS views FROM w GROUP BY 1, 2)
SELECT days.day, c.video_id, c.displayname, c.video_name, coalesce(a.users, 0) AS users, coalesce(a.views, 0) AS views
FROM catalog_videos c CROSS JOIN days LEFT JOIN a ON a.event_date = days.day AND a.video_id = c.video_id
"""

CONTENT_TRENDS_SQL = "WITH " + _ATTRS_SQL + """,
days AS (SELECT CAST(d AS DATE) AS day FROM range(DATE '2026-01-01', DATE '2026-02-01', INTERVAL 1 DAY) t(d)),
w AS (SELECT DISTINCT event_date, user_id, video_id, ga_session_id FROM watch_log
      WHERE event_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
        AND video_id IN (SELECT video_id FROM catalog_videos)),
a AS (SELECT event_date, video_id, count(DISTINCT user_id) AS users, count(*) AS views FROM w GROUP BY 1, 2),
per AS (SELECT video_id, count(*) AS period_views FROM (SELECT DISTINCT user_id, video_id, ga_session_id FROM w) GROUP BY 1),
ranked AS (SELECT *, CAST(dense_rank() OVER (ORDER BY period_views DESC) AS INTEGER) AS view_rank FROM per)
SELECT days.day, r.video_id, c.displayname, ca.genre_list, ca.episode_label, ca.type_label,
       coalesce(a.users, 0) AS users, coalesce(a.views, 0) AS views, r.period_views, r.view_rank
FROM ranked r CROSS JOIN days JOIN catalog_videos c ON c.video_id = r.video_id
LEFT JOIN (SELECT * FROM attrs WHERE genre_list <> '') ca ON ca.video_id = r.video_id
LEFT JOIN a ON a.event_date = days.day AND a.video_id = r.video_id
"""

TOP_CONTENT_SQL = """
WITH a AS (
  SELECT w.video_id, count(DISTINCT (w.user_id, w.video_id, w.ga_session_id))
           FILTER (WHERE w.user_id IS NOT NULL AND w.ga_session_id IS NOT NULL) AS views,
         count(DISTINCT w.user_id) AS users
  FROM watch_log w JOIN catalog_videos c ON c.video_id = w.video_id AND c.contenttype_id = 1
  WHERE w.event_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31' GROUP BY 1)
SELECT CAST(row_number() OVER (ORDER BY views DESC, a.video_id) AS INTEGER) AS rank, a.video_id, c.displayname, c.video_name, views, users
FROM a JOIN catalog_videos c USING (video_id) WHERE views > 0
ORDER BY views DESC, a.video_id LIMIT 10
"""

EPISODE_VIEWS_SQL = "WITH " + _ATTRS_SQL + """
SELECT w.event_date AS day, ca.displayname, ca.season_info, ca.episode_label, ca.genre_list,
       count(DISTINCT w.user_id) AS users,
       count(DISTINCT (w.user_id, w.video_id, w.ga_session_id))
         FILTER (WHERE w.user_id IS NOT NULL AND w.ga_session_id IS NOT NULL) AS views
FROM watch_log w JOIN (SELECT * FROM attrs WHERE genre_list <> '') ca ON ca.video_id = w.video_id
WHERE w.event_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'
GROUP BY 1, 2, 3, 4, 5
"""

FIRST_WATCH_CONVERSION_SQL = """
WITH fw AS (
  SELECT user_id, event_date AS fd, video_id AS fv FROM (
    SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY datetime_ist, video_id NULLS FIRST) AS rn
    FROM watch_log WHERE user_id IS NOT NULL) WHERE rn = 1),
r AS (
  SELECT w.event_date, c.displayname AS title, w.user_id, w.video_id, w.ga_session_id
  FROM watch_log w JOIN catalog_videos c ON c.video_id = w.video_id
  WHERE w.user_id IS NOT NULL AND w.event_date BETWEEN DATE '2026-01-01' AND DATE '2026-01-31'),
subbed AS (SELECT DISTINCT user_id, CAST((created_at AT TIME ZONE 'UTC') + INTERVAL 3 HOUR AS DATE) AS sd FROM sub_log)
SELECT r.event_date AS day, r.title, count(DISTINCT r.user_id) AS viewers,
       count(DISTINCT (r.user_id, r.video_id, r.ga_session_id)) FILTER (WHERE r.ga_session_id IS NOT NULL) AS views,
       count(DISTINCT r.user_id) FILTER (WHERE EXISTS (
           SELECT 1 FROM fw JOIN catalog_videos c2 ON c2.video_id = fw.fv
           WHERE fw.user_id = r.user_id AND fw.fd = r.event_date AND c2.displayname = r.title)) AS first_viewers,
       count(DISTINCT r.user_id) FILTER (WHERE EXISTS (
           SELECT 1 FROM subbed s WHERE s.user_id = r.user_id AND s.sd = r.event_date)) AS subscribed_viewers
FROM r GROUP BY 1, 2
"""

LAST_WATCH_BEFORE_EXPIRY_SQL = """
WITH e AS (SELECT DISTINCT user_id, valid_until AS expiry FROM sub_log
           WHERE status = 'EXPIRED' AND user_id IS NOT NULL
             AND CAST(valid_until AT TIME ZONE 'UTC' AS DATE) BETWEEN DATE '2025-01-01' AND DATE '2025-09-30'),
w AS (SELECT user_id, video_id, datetime_ist, (datetime_ist - INTERVAL 3 HOUR) AS inst FROM watch_log
      WHERE video_id IS NOT NULL AND user_id IS NOT NULL),
c AS (SELECT e.user_id, e.expiry, w.video_id, w.datetime_ist,
             row_number() OVER (PARTITION BY e.user_id, e.expiry ORDER BY w.inst DESC, w.video_id DESC) AS rn
      FROM e JOIN w ON w.user_id = e.user_id AND w.inst <= (e.expiry AT TIME ZONE 'UTC'))
SELECT e.user_id, e.expiry, c.datetime_ist AS last_watch_ist, c.video_id, v.displayname
FROM e LEFT JOIN c ON c.user_id = e.user_id AND c.expiry = e.expiry AND c.rn = 1
LEFT JOIN catalog_videos v ON v.video_id = c.video_id
"""

GENRE_RETENTION_SQL = """
WITH vw AS (SELECT w.*, c.genres FROM watch_log w JOIN catalog_videos c ON c.video_id = w.video_id
            WHERE w.user_id IS NOT NULL AND c.genres IS NOT NULL AND trim(c.genres) <> ''),
f AS (SELECT user_id, event_date AS fd, genres FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY datetime_ist, video_id) AS rn FROM vw) WHERE rn = 1),
coh AS (SELECT * FROM f WHERE fd BETWEEN DATE '2025-06-01' - INTERVAL 90 DAY AND DATE '2025-12-31' - INTERVAL 90 DAY)
SELECT trim(string_split(genres, ',')[1]) AS primary_genre, count(*) AS cohort_users,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM watch_log w WHERE w.user_id = coh.user_id
                                      AND w.event_date BETWEEN coh.fd + INTERVAL 30 DAY AND coh.fd + INTERVAL 90 DAY)) AS retained_users,
       count(*) FILTER (WHERE EXISTS (SELECT 1 FROM watch_log w WHERE w.user_id = coh.user_id
                                      AND w.event_date BETWEEN coh.fd + INTERVAL 30 DAY AND coh.fd + INTERVAL 90 DAY)) / count(*) AS retention_rate
FROM coh GROUP BY 1
"""

DOMINANT_PLATFORM_DAILY_SQL = """
WITH p AS (
  SELECT user_id, event_date,
         CASE WHEN lower(regexp_replace(device_category, '\\s', '', 'g')) = 'smarttv' THEN 'TV'
              WHEN upper(device_platform) IN ('IOS', 'ANDROID', 'WEB') THEN upper(device_platform) ELSE 'Unknown' END AS platform,
         sum(watch_time_second) AS seconds, count(*) AS events
  FROM watch_log WHERE user_id IS NOT NULL GROUP BY 1, 2, 3)
SELECT user_id, event_date, platform, seconds, events FROM (
  SELECT *, row_number() OVER (PARTITION BY user_id, event_date ORDER BY seconds DESC, events DESC, platform) AS rn FROM p)
WHERE rn = 1
"""

WATCHER_SEGMENTS_SQL = """
WITH vw AS (SELECT w.* FROM watch_log w JOIN catalog_videos c ON c.video_id = w.video_id
            WHERE w.user_id IS NOT NULL AND c.genres IS NOT NULL AND trim(c.genres) <> ''),
f AS (SELECT user_id, event_date AS fd FROM (
        SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY datetime_ist, video_id) AS rn FROM vw) WHERE rn = 1),
d AS (SELECT vw.user_id, f.fd, vw.event_date, sum(vw.watch_time_second) / 60.0 AS m
      FROM vw JOIN f USING (user_id) WHERE vw.event_date BETWEEN f.fd AND f.fd + INTERVAL 30 DAY GROUP BY 1, 2, 3),
u AS (SELECT user_id, fd, sum(m) AS minutes_31d FROM d GROUP BY 1, 2 HAVING sum(m) >= 1 AND max(m) <= 1440),
t AS (SELECT *, CAST(ntile(10) OVER (ORDER BY minutes_31d, user_id) AS INTEGER) AS decile FROM u)
SELECT user_id, fd AS first_watch_date, minutes_31d, decile,
       CASE WHEN decile <= 3 THEN 'Light' WHEN decile >= 8 THEN 'Heavy' ELSE 'Middle' END AS segment
FROM t
"""

WATCH_FACTS_FROM_EVENTS_SQL = """
WITH e AS (
  SELECT *,
    list_filter(event_params, lambda p: p.key = 'engagement_time_msec') AS eng,
    coalesce(nullif(list_filter(event_params, lambda p: p.key = 'videoId')[1].value.string_value, ''),
             nullif(list_filter(event_params, lambda p: p.key = 'video_id')[1].value.string_value, ''),
             nullif(list_filter(event_params, lambda p: p.key = 'mediaId')[1].value.string_value, '')) AS vid,
    coalesce(user_id, list_filter(user_properties, lambda p: p.key = 'user_gid')[1].value.string_value) AS uid,
    list_filter(event_params, lambda p: p.key = 'ga_session_id')[1].value.int_value AS sid,
    CASE WHEN list_filter(event_params, lambda p: p.key = 'device_type')[1].value.string_value = 'SmartTV'
         THEN 'smart tv' ELSE device.category END AS dcat,
    date_trunc('second', make_timestamp(event_timestamp)) + INTERVAL 3 HOUR AS ist
  FROM app_events),
f AS (
  SELECT uid AS user_id, user_pseudo_id, vid AS video_id, ist AS datetime_ist, sid AS ga_session_id, dcat AS device_category,
         platform AS device_platform, geo.continent AS g_continent, geo.country AS g_country, geo.city AS g_city,
         sum(eng[1].value.int_value) AS watch_millis
  FROM e WHERE len(eng) > 0 AND vid IS NOT NULL
  GROUP BY ALL)
SELECT f.user_id, f.user_pseudo_id, CAST(f.datetime_ist AS DATE) AS event_date, f.datetime_ist, f.video_id, f.ga_session_id,
       f.device_category, f.device_platform, f.g_continent, f.g_country, f.g_city, CAST(f.watch_millis AS BIGINT) AS watch_millis,
       f.watch_millis / 1000.0 AS watch_time_second, c.displayname, c.video_name, c.genres
FROM f LEFT JOIN catalog_videos c ON c.video_id = f.video_id
"""

PAYMENT_WATCH_DROPOFF_SQL_TAIL = """
, pm AS (SELECT DISTINCT user_id, CAST(date_trunc('month', paid_date) AS DATE) AS m FROM payment_events),
lw AS (SELECT user_id, CAST(date_trunc('month', max(event_date)) AS DATE) AS lwm FROM watch_log WHERE user_id IS NOT NULL GROUP BY 1),
a AS (SELECT pm.user_id, lw.lwm, count(*) AS paid_months,
             count(*) FILTER (WHERE lw.lwm >= pm.m) AS watched_months,
             count(*) FILTER (WHERE lw.lwm IS NULL OR lw.lwm < pm.m) AS unwatched_tail
      FROM pm LEFT JOIN lw USING (user_id) GROUP BY 1, 2)
SELECT user_id, paid_months, watched_months, unwatched_tail, lwm AS last_watch_month,
       CASE WHEN watched_months = 0 THEN 'never_watched'
            WHEN watched_months = 1 AND unwatched_tail >= 1 THEN 'abandoned_after_one'
            WHEN unwatched_tail >= 4 THEN 'gap_4_plus' WHEN unwatched_tail = 3 THEN 'gap_3'
            WHEN unwatched_tail = 2 THEN 'gap_2' ELSE 'other' END AS segment
FROM a
"""

PAYMENT_WATCH_DROPOFF_SQL = payment_events_sql("2026-01-31") + PAYMENT_WATCH_DROPOFF_SQL_TAIL


# Session length buckets in minutes: lower bounds, the last one open-ended.
SESSION_BUCKETS = (0, 1, 5, 15, 30, 60, 120)


def watch_session_lengths(watch: DataFrame, videos: DataFrame, approx_accuracy: int = 10000) -> DataFrame:
    """Distribution of watch time per session, by platform and content type.

    A session is (pseudo user, session id); its platform is the one with
    most seconds in it (then name). Each session's seconds are split by the
    content type of the videos watched. Per platform and type: sessions,
    total and mean minutes, exact counts per length bucket, and an
    approximate median from a mergeable sketch (no group is gathered into
    one task).
    """
    types = videos.select("video_id", type_label(F.col("contenttype_id")).alias("content_type"))
    w = (
        watch.filter(F.col("ga_session_id").isNotNull())
        .join(types, "video_id", "left")
        .select(
            "user_pseudo_id", "ga_session_id",
            F.coalesce("content_type", F.lit("Unknown")).alias("content_type"),
            platform_of(F.col("device_category"), F.col("device_platform")).alias("platform"),
            F.coalesce("watch_time_second", F.lit(0.0)).alias("sec"),
        )
    )
    per_platform = w.groupBy("user_pseudo_id", "ga_session_id", "platform").agg(F.sum("sec").alias("sec"))
    session_platform = per_platform.groupBy("user_pseudo_id", "ga_session_id").agg(
        F.min(F.struct((-F.col("sec")).alias("neg"), F.col("platform").alias("platform")))["platform"].alias("platform")
    )
    per_type = w.groupBy("user_pseudo_id", "ga_session_id", "content_type").agg((F.sum("sec") / 60.0).alias("minutes"))
    s = per_type.join(session_platform, ["user_pseudo_id", "ga_session_id"])
    bucket_aggs = []
    for i, lo in enumerate(SESSION_BUCKETS):
        hi = SESSION_BUCKETS[i + 1] if i + 1 < len(SESSION_BUCKETS) else None
        cond = F.col("minutes") >= lo if hi is None else (F.col("minutes") >= lo) & (F.col("minutes") < hi)
        name = f"sessions_{lo}m_plus" if hi is None else f"sessions_{lo}_{hi}m"
        bucket_aggs.append(F.count(F.when(cond, 1)).alias(name))
    return s.groupBy("platform", "content_type").agg(
        F.count(F.lit(1)).alias("sessions"),
        F.sum("minutes").alias("total_minutes"),
        F.avg("minutes").alias("mean_minutes"),
        F.percentile_approx("minutes", 0.5, approx_accuracy).alias("approx_median_minutes"),
        *bucket_aggs,
    )


def watch_session_lengths_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    t = _t(spark, tables_dir)
    return watch_session_lengths(t.watch_log, t.catalog_videos)
