"""Who stood behind an app event that names no user."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.carry import nearest_known
from kestrel.session import prepare
from kestrel.sources.tables import load

HOUR = 3_600_000_000  # microseconds, as event timestamps count


def own_user(user_id: str = "user_id", properties: str = "user_properties") -> Column:
    """The user that an event names itself: its id, else the first user property
    ``user_gid`` with a text. Empty texts name nobody."""
    named = F.filter(properties, lambda p: (p["key"] == "user_gid") & (p["value"]["string_value"] != ""))
    return F.coalesce(F.when(F.col(user_id) != "", F.col(user_id)), F.get(named, F.lit(0))["value"]["string_value"])


def anonymous_event_attribution(events: DataFrame, block: int = HOUR) -> DataFrame:
    """Each app event with the user it is credited to and where that came from.

    ``user_source`` is ``own`` if the event names its user; ``earlier`` if the
    latest event of the device that did so came before or at the same time;
    ``later`` if only one afterwards did; and ``none`` if nobody is known there.
    If events of one instant name several users, the lowest id counts. Credited
    events don't vouch for others. Events without a device id are only known by
    their own user. Repeated rows all stay.
    """
    named = events.select("user_pseudo_id", "event_timestamp", "event_name", "stream_id", own_user().alias("own"))
    near = nearest_known(named, "user_pseudo_id", "event_timestamp", "own", block)
    source = F.when(F.col("own").isNotNull(), "own").when(F.col("known_before").isNotNull(), "earlier").when(F.col("known_after").isNotNull(), "later").otherwise("none")
    return near.select(
        "user_pseudo_id", "event_timestamp", "event_name", "stream_id",
        F.coalesce("own", "known_before", "known_after").alias("resolved_user_id"), source.alias("user_source"),
    )


def anonymous_event_attribution_job(spark: SparkSession, tables_dir: str) -> DataFrame:
    return anonymous_event_attribution(load(prepare(spark), tables_dir, "app_events"))


ANONYMOUS_EVENT_ATTRIBUTION_SQL = """
with named as (
  select user_pseudo_id, event_timestamp, event_name, stream_id,
    coalesce(nullif(user_id, ''), list_filter(user_properties, lambda p: p.key = 'user_gid' and p.value.string_value <> '')[1].value.string_value) as own
  from app_events
), known as (
  select user_pseudo_id as device, event_timestamp as instant, min(own) as person
  from named where own is not null group by all
)
select n.user_pseudo_id, n.event_timestamp, n.event_name, n.stream_id,
  coalesce(n.own, b.person, a.person) as resolved_user_id,
  case when n.own is not null then 'own' when b.person is not null then 'earlier' when a.person is not null then 'later' else 'none' end as user_source
from named n
asof left join known b on n.user_pseudo_id = b.device and n.event_timestamp >= b.instant
asof left join known a on n.user_pseudo_id = a.device and n.event_timestamp < a.instant
"""
