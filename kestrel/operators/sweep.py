"""Sweeps along a key's calendar instead of joins of its days with its intervals.

Interval starts and ends become dated changes. One pass over a key's days in
order then knows what holds on each, so a user with very many payments and very
many watch days costs their sum, not their product. Changes of one day are
summed before the shuffle, which bounds a key's rows by the calendar.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def count_covering(points: DataFrame, intervals: DataFrame, key: str, day: str, kinds: Sequence[str]) -> DataFrame:
    """``points`` with a column per kind: how many ``intervals(<key>, kind, lo, hi)``
    of that kind hold the point's ``day``, both ends included.

    Intervals without a start or end, or that end before they start, hold no
    day. Points without key or day are in none.
    """
    known = intervals.filter("lo <= hi")
    edge = lambda at, change: F.struct(at.alias("_day"), F.lit(change).alias("_change"))
    edges = known.select(key, "kind", F.explode(F.array(edge(F.col("lo"), 1), edge(F.date_add("hi", 1), -1))).alias("e"))
    changes = edges.groupBy(key, F.col("e._day").alias("_day")).agg(
        *[F.sum(F.when(F.col("kind") == k, F.col("e._change")).otherwise(0)).alias(k) for k in kinds]
    )
    rows = points.select(F.struct(*points.columns).alias("_point"), key, F.col(day).alias("_day")).unionByName(changes, allowMissingColumns=True)
    # A day's changes come before its points.
    so_far = Window.partitionBy(key).orderBy("_day", F.col("_point").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    counted = rows.select("_point", *[F.coalesce(F.sum(k).over(so_far), F.lit(0)).alias(k) for k in kinds])
    return counted.filter(F.col("_point").isNotNull()).select("_point.*", *kinds)


def latest_state(points: DataFrame, states: DataFrame, key: str, day: str, state: str) -> DataFrame:
    """``points`` with the ``state`` of the latest ``states(<key>, <day>, <state>)``
    at or before their day; null where none came before. A key has at most one
    state a day."""
    rows = points.select(F.struct(*points.columns).alias("_point"), key, F.col(day).alias("_day")).unionByName(
        states.select(key, F.col(day).alias("_day"), state), allowMissingColumns=True
    )
    so_far = Window.partitionBy(key).orderBy("_day", F.col("_point").isNotNull()).rowsBetween(Window.unboundedPreceding, 0)
    found = rows.select("_point", F.last(state, ignorenulls=True).over(so_far).alias(state))
    return found.filter(F.col("_point").isNotNull()).select("_point.*", state)
