"""Jobs that maintain a table: a second run replaces its own range and nothing else."""

from __future__ import annotations

import logging
import shutil
from collections import Counter

import pytest
from pyspark.sql import functions as F

from kestrel.operators.tables import read_table
from kestrel.plans import acquisition, card_gateway, content, quality, subscribers, users


def _rows(df):
    return Counter(str(r) for r in df.collect())


@pytest.mark.parametrize(
    "job, column, first, second",
    [
        (card_gateway.card_gateway_ledger_load_job, "report_date", ("2025-01-01", "2025-02-28"), ("2025-02-01", "2025-02-28")),
        (content.watch_facts_from_events_job, "event_date", ("2025-12-01", "2025-12-20"), ("2025-12-10", "2025-12-20")),
    ],
)
def test_reloading_part_of_a_range_keeps_the_rest(spark, sf0001, tmp_path, job, column, first, second):
    table = str(tmp_path / "t")
    before = _rows(job(spark, sf0001, *first, table=table))
    assert before and _rows(job(spark, sf0001, *second, table=table)) == before
    # Without input for the second range, its dates end up empty and the others stay.
    empty = tmp_path / "in"
    for name in ("card_txns", "app_events"):
        spark.read.parquet(f"{sf0001}/{name}.parquet").limit(0).write.parquet(f"{empty}/{name}.parquet")
    shutil.copy(f"{sf0001}/catalog_videos.parquet", empty)
    left = job(spark, str(empty), *second, table=table)
    assert 0 < left.count() < sum(before.values()) and left.filter(F.col(column) >= second[0]).count() == 0


def test_days_of_metrics_and_extracts_add_up(spark, sf001, tmp_path):
    for job, days in ((subscribers.daily_subscription_kpis_job, ("2025-09-29", "2025-09-30")), (users.user_extract_daily_job, ("2026-01-14", "2026-01-15"))):
        table = str(tmp_path / job.__name__)
        one = _rows(job(spark, sf001, days[0], table=table))
        both = _rows(job(spark, sf001, days[1], table=table))
        assert one and both == one + _rows(job(spark, sf001, days[1]))
        assert _rows(job(spark, sf001, days[0], table=table)) == both


def test_spend_backfill_keeps_rows_outside_its_range(spark, sf0001, tmp_path):
    table = str(tmp_path / "spend")
    window = _rows(acquisition.ad_spend_unified_merge_job(spark, sf0001, table=table))
    older = ("2025-03-01", "2025-03-31")
    got = _rows(acquisition.ad_spend_unified_merge_job(spark, sf0001, backfill=older, table=table))
    assert window and got == window + _rows(acquisition.ad_spend_unified_merge_job(spark, sf0001, backfill=older))


def test_violations_are_recorded_by_day_and_reported(spark, sf001, tmp_path, caplog):
    table = str(tmp_path / "violations")
    docs = spark.read.parquet(f"{sf001}/user_docs.parquet")
    days = [str(r[0]) for r in docs.groupBy(F.to_date("etl_date").alias("d")).count().orderBy(F.desc("count"), "d").limit(2).collect()]
    with caplog.at_level(logging.WARNING, logger=quality.__name__):
        found = [quality.user_core_check_job(spark, sf001, d, table=table).count() for d in (*days, days[0])]
    assert found[0] == found[2] and read_table(spark, table).count() == found[0] + found[1] > 0
    assert len(caplog.records) == sum(1 for n in found if n)
    assert all(r.getMessage().count(";") < 20 for r in caplog.records)


def test_state_table_holds_one_row_a_user(spark, sf0001, tmp_path):
    table = str(tmp_path / "state")
    once = _rows(users.kids_profile_state_job(spark, sf0001, table=table))
    assert once and _rows(users.kids_profile_state_job(spark, sf0001, table=table)) == once
