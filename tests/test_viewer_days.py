"""Viewer bitmaps equal plain distinct counts, also after reloads of single days."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from kestrel.plans import viewer_days
from sql_comparison import assert_same


def test_all_periods_equal_distinct_counts(spark, sf001):
    assert_same(viewer_days.viewers_by_period_job(spark, sf001), sf001, viewer_days.VIEWERS_BY_PERIOD_SQL)


@pytest.fixture
def log(spark):
    def rows(*views):
        return spark.createDataFrame([(u, d and dt.date(2025, 1, d), ms) for u, d, ms in views], "user_id string, event_date date, watch_millis long")

    return rows


def counts(bitmaps, unit):
    return {r.period.day: r.viewers for r in viewer_days.viewers_by_period(bitmaps, [unit]).collect()}


def test_reload_of_one_day_keeps_the_others(spark, log, tmp_path):
    folder = str(tmp_path / "viewers")
    first = log(("a", 1, 5), ("a", 1, 5), ("b", 1, 5), ("b", 2, 5), ("c", 2, 0), (None, 2, 5), ("d", None, 5), ("e", 3, 5))
    assert counts(viewer_days.load_viewer_days(first, folder), "day") == {1: 2, 2: 1, 3: 1}
    files = {p: p.stat().st_mtime_ns for p in (tmp_path / "viewers/days/day=2025-01-01").iterdir()}

    # A late viewer arrives for day 2, and day 3 loses its only one.
    later = log(("z", 1, 5), ("b", 2, 5), ("new", 2, 5), ("a", 2, 5))
    for _ in range(2):
        found = viewer_days.load_viewer_days(later, folder, "2025-01-02", "2025-01-03")
        assert counts(found, "day") == {1: 2, 2: 3}
        assert counts(found, "month") == {1: 3}
    assert files == {p: p.stat().st_mtime_ns for p in (tmp_path / "viewers/days/day=2025-01-01").iterdir()}
    numbers = spark.read.parquet(f"{folder}/numbers")
    assert numbers.count() == numbers.select("number").distinct().count() == numbers.select("user_id").distinct().count() == 4


def test_users_beyond_one_bitmap(spark, tmp_path):
    many = spark.range(70_000).select(F.col("id").cast("string").alias("user_id"), F.date_add(F.lit("2025-01-01").cast("date"), (F.col("id") % 2).cast("int")).alias("event_date"), F.lit(1).alias("watch_millis"))
    found = viewer_days.load_viewer_days(many, str(tmp_path / "v"))
    assert counts(found, "month") == {1: 70_000} and counts(found, "day") == {1: 35_000, 2: 35_000}


def test_empty_log(log, tmp_path):
    assert viewer_days.viewers_by_period(viewer_days.load_viewer_days(log().limit(0), str(tmp_path / "v"))).count() == 0
