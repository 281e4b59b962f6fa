"""URL filters with lists that change over time.

A page must be judged by the lists as they were when it was fetched. Dated
entries (a host joins or leaves a list) become validity intervals, and an as-of
join evaluates each capture against those active on its day. Verdicts are the
same for all captures of a host on a day, so the join works on distinct hosts and
days, and a host with a third of all captures costs no more than its days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.llm.common import if_small, settled


def host_of(url: Column) -> Column:
    """Lower-case host of a URL without user, port and final dot; null if there is none."""
    host = F.regexp_extract(F.lower(url), r"^\s*[a-z][a-z0-9+.-]*://(?:[^/?#@]*@)?([^/:?#\s]+)", 1)
    return F.nullif(F.regexp_replace(host, r"\.+$", ""), F.lit(""))


def validity_intervals(entries: DataFrame) -> DataFrame:
    """``(list, host, valid_from, valid_to)`` from ``entries(list, host, day,
    listed)``. An entry holds from its day until the day of the next one for the
    same list and host; ``valid_to`` is exclusive and null while it still holds.
    If a day has both, the host is listed. Entries without host or day are left out."""
    days = entries.filter("host is not null and day is not null").groupBy("list", F.regexp_replace(F.lower("host"), r"^\.+|\.+$", "").alias("host"), "day").agg(F.max("listed").alias("listed"))
    following = Window.partitionBy("list", "host").orderBy("day")
    return days.withColumn("valid_to", F.lead("day").over(following)).filter("listed").select("list", "host", F.col("day").alias("valid_from"), "valid_to")


def judged(captures: DataFrame, entries: DataFrame, url_col: str = "url", fetched_col: str = "fetched") -> DataFrame:
    """``captures`` with ``lists``, the sorted names of the lists that held the
    host or a parent domain of it on the day of the fetch, and ``blocked``. Input
    columns of these names are replaced. Days are UTC days, whatever the session's
    time zone.

    A capture without readable host or fetch time matches nothing, nor does a host
    longer than the 253 characters that names may have. Intervals are cut by month,
    so that a host with a long history meets few of them. Domains on no list, such as
    most top-level ones, are left out before the join.
    """
    month = lambda day: F.year(day) * 12 + F.month(day)
    rows = captures.select(F.struct("*").alias("_row"), host_of(F.col(f"`{url_col}`")).alias("_host"), F.date_from_unix_date(F.floor(F.unix_seconds(F.col(f"`{fetched_col}`")) / 86400).cast("int")).alias("_day"))
    visits = settled(rows.filter("length(_host) <= 253 and _day is not null").select("_host", "_day").distinct())
    labels = F.split("_host", r"\.")
    domains = F.transform(F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), "."))
    periods = settled(validity_intervals(entries))
    asked = visits.select("_host", "_day", F.explode(domains).alias("host"), month(F.col("_day")).alias("month"))
    asked = asked.join(if_small(periods.select("host").distinct()), "host", "left_semi")
    latest = visits.agg(F.max("_day").alias("latest"))
    spans = periods.crossJoin(F.broadcast(latest)).filter("valid_from <= latest")
    spans = spans.withColumn("month", F.explode(F.sequence(month(F.col("valid_from")), month(F.coalesce(F.least("valid_to", "latest"), F.col("latest"))))))
    active = asked.join(spans, ["host", "month"]).filter((F.col("_day") >= F.col("valid_from")) & (F.col("valid_to").isNull() | (F.col("_day") < F.col("valid_to"))))
    verdicts = settled(active.groupBy("_host", "_day").agg(F.sort_array(F.collect_set("list")).alias("_lists")))
    names = [F.col(f"_row.`{c}`").alias(c) for c in captures.columns if c not in ("lists", "blocked")]
    return rows.join(if_small(verdicts), ["_host", "_day"], "left").select(*names, F.coalesce("_lists", F.array().cast("array<string>")).alias("lists"), F.col("_lists").isNotNull().alias("blocked"))
