"""Watch facts assembled from several feeds.

Viewing reaches the warehouse by several routes: raw app events of the
current day, daily and legacy watch-fact tables, and per-device feeds that
encode dates differently. These operators bring them to one watch-fact
shape (user, video, local instant, session, seconds, device) and enrich
them with catalogue columns. Every step is a projection, a union or a
join on the video id with a catalogue dimension.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from kestrel.functions.columns import lit_date, local_wallclock
from kestrel.plans.content import watch_facts_from_events

FACT_TYPES = {
    "user_id": "string", "user_pseudo_id": "string", "event_date": "date", "datetime_ist": "timestamp_ntz",
    "video_id": "string", "ga_session_id": "bigint", "watch_millis": "bigint", "watch_time_second": "double",
    "device_category": "string", "device_platform": "string", "g_continent": "string", "g_country": "string",
    "g_city": "string",
}
CATALOG_TYPES = {
    "displayname": "string", "video_name": "string", "season_info": "string", "contenttype_id": "bigint", "genres": "string",
}
FACT_COLUMNS = list(FACT_TYPES)
CATALOG_COLUMNS = list(CATALOG_TYPES)


def _facts(df: DataFrame, source: str) -> DataFrame:
    """Rows in the watch-fact shape; columns a feed lacks are typed nulls."""
    types = {**FACT_TYPES, **CATALOG_TYPES}
    cols = [(F.col(c) if c in df.columns else F.lit(None)).cast(t).alias(c) for c, t in types.items()]
    return df.select(*cols).withColumn("source", F.lit(source))


def enrich(facts: DataFrame, catalogs: Sequence[DataFrame]) -> DataFrame:
    """Fill catalogue columns by video id from ``catalogs`` in precedence
    order: values the fact rows already carry win, then the first catalogue
    that has a value, and so on."""
    out = facts
    for i, cat in enumerate(catalogs):
        have = [c for c in CATALOG_COLUMNS if c in cat.columns]
        c = cat.select(F.col("video_id").alias("_vid"), *[F.col(x).alias(f"_c{i}_{x}") for x in have]).dropDuplicates(["_vid"])
        out = out.join(c, out["video_id"] == c["_vid"], "left").drop("_vid")
        for x in have:
            out = out.withColumn(x, F.coalesce(F.col(x), F.col(f"_c{i}_{x}").cast(out.schema[x].dataType))).drop(f"_c{i}_{x}")
    return out


def watch_facts_unified(
    events: DataFrame,
    daily: DataFrame,
    legacy: DataFrame,
    catalogs: Sequence[DataFrame],
    today: str,
    legacy_until: str,
) -> DataFrame:
    """Today's watch facts from raw events, the daily table's days before
    today and the legacy table's days before ``legacy_until``, without rows
    lacking a video. Catalogue values carried by older tables win over the
    catalogues, which are tried in order."""
    t, cut = lit_date(today), lit_date(legacy_until)
    first_cat = catalogs[0] if catalogs else events.sparkSession.createDataFrame([], "video_id string")
    intraday = watch_facts_from_events(events, first_cat.select("video_id", *[c for c in ("displayname", "video_name", "genres") if c in first_cat.columns]))
    rows = (
        _facts(intraday.filter(F.col("event_date") == t), "events")
        .unionByName(_facts(daily.filter((F.col("event_date") >= cut) & (F.col("event_date") < t)), "daily"))
        .unionByName(_facts(legacy.filter(F.col("event_date") < cut), "legacy"))
        .filter(F.col("video_id").isNotNull())
    )
    return enrich(rows, catalogs)


def _web(web: DataFrame) -> DataFrame:
    """Web feed: ``yyyyMMdd`` day text and local ``yyyy-MM-dd HH:mm:ss[.SSSSSS]`` time text."""
    ts = F.try_to_timestamp(F.col("event_time")).cast("timestamp_ntz")
    return web.select(
        "user_id", "user_pseudo_id", F.to_date(F.col("event_day"), "yyyyMMdd").alias("event_date"), ts.alias("datetime_ist"),
        "video_id", "ga_session_id", "watch_millis", "watch_time_second", "device_category", "device_platform",
        "g_continent", "g_country", "g_city",
    )


def _tv(tv: DataFrame) -> DataFrame:
    """TV feed: already a date and a local wall clock."""
    return tv.select(*FACT_COLUMNS)


def _mobile(mobile: DataFrame) -> DataFrame:
    """Mobile feed: UTC epoch microseconds."""
    local = local_wallclock(F.timestamp_micros("event_timestamp"))
    return mobile.select(
        "user_id", "user_pseudo_id", F.to_date(local).alias("event_date"), local.alias("datetime_ist"),
        "video_id", "ga_session_id", "watch_millis", "watch_time_second", "device_category", "device_platform",
        "g_continent", "g_country", "g_city",
    )


def watch_facts_from_devices(
    web: DataFrame,
    tv: DataFrame,
    mobile: DataFrame,
    catalog: DataFrame,
    intraday: DataFrame | None = None,
    overrides: DataFrame | None = None,
) -> DataFrame:
    """Union the three device feeds (and today's intraday facts, if given)
    into watch facts with catalogue columns. ``overrides`` (video id,
    displayname) replaces the catalogue title of the videos it lists."""
    rows = _facts(_web(web), "web").unionByName(_facts(_tv(tv), "tv")).unionByName(_facts(_mobile(mobile), "mobile"))
    if intraday is not None:
        rows = rows.unionByName(_facts(intraday, "intraday"))
    cats = [catalog]
    if overrides is not None:
        cats = [overrides.select("video_id", F.trim("displayname").alias("displayname")), catalog]
    return enrich(rows, cats)


# ---------------------------------------------------------------- jobs


def watch_facts_unified_job(spark, tables_dir: str, today: str = "2026-01-31", legacy_until: str = "2025-12-01") -> DataFrame:
    from kestrel.session import prepare
    from kestrel.sources.tables import Tables

    prepare(spark)
    t = Tables(spark, tables_dir)
    return watch_facts_unified(t.app_events, t.watch_log, t.watch_log, [t.catalog_videos], today, legacy_until)


_FACT_SELECT = (
    "user_id, user_pseudo_id, event_date, datetime_ist, video_id, ga_session_id, watch_millis, watch_time_second, "
    "device_category, device_platform, g_continent, g_country, g_city"
)


def _watch_facts_unified_sql(today: str = "2026-01-31", legacy_until: str = "2025-12-01") -> str:
    from kestrel.plans.content import WATCH_FACTS_FROM_EVENTS_SQL

    return f"""
WITH ev AS ({WATCH_FACTS_FROM_EVENTS_SQL}),
f AS (
  SELECT {_FACT_SELECT}, displayname, video_name, NULL::VARCHAR AS season_info, NULL::BIGINT AS contenttype_id, genres,
         'events' AS source
  FROM ev WHERE event_date = DATE '{today}'
  UNION ALL
  SELECT {_FACT_SELECT}, NULL, NULL, NULL, NULL, NULL, 'daily'
  FROM watch_log WHERE event_date >= DATE '{legacy_until}' AND event_date < DATE '{today}'
  UNION ALL
  SELECT {_FACT_SELECT}, NULL, NULL, NULL, NULL, NULL, 'legacy'
  FROM watch_log WHERE event_date < DATE '{legacy_until}'
)
SELECT f.user_id, f.user_pseudo_id, f.event_date, f.datetime_ist, f.video_id, f.ga_session_id, f.watch_millis,
       f.watch_time_second, f.device_category, f.device_platform, f.g_continent, f.g_country, f.g_city,
       coalesce(f.displayname, c.displayname) AS displayname, coalesce(f.video_name, c.video_name) AS video_name,
       coalesce(f.season_info, c.season_info) AS season_info, coalesce(f.contenttype_id, c.contenttype_id) AS contenttype_id,
       coalesce(f.genres, c.genres) AS genres, f.source
FROM f LEFT JOIN catalog_videos c ON c.video_id = f.video_id
WHERE f.video_id IS NOT NULL
"""


WATCH_FACTS_UNIFIED_SQL = _watch_facts_unified_sql()
