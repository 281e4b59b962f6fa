"""Daily subscription KPIs by interval events against a day-by-day expansion."""

from __future__ import annotations

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from kestrel.functions.columns import lit_date, local_date
from kestrel.operators.core import explode_days, latest_per_key
from kestrel.plans import subscribers
from kestrel.sources.tables import Tables


def brute_force_series(subs, start, end):
    """Every user's state on every day, each metric tested day by day."""
    rows = subs.filter(F.col("user_id").isNotNull()).withColumn("load_day", local_date("inserted_date"))
    daily = latest_per_key(rows, ["user_id", "load_day"], subscribers.kpi_state_order())
    iv = daily.withColumn("_next", F.lead("load_day").over(Window.partitionBy("user_id").orderBy("load_day")))
    last = F.coalesce(F.date_sub(F.col("_next"), 1), lit_date(end))
    sd = explode_days(iv, F.greatest("load_day", lit_date(start)), F.least(last, lit_date(end)), "date")
    d, st = F.col("date"), F.col("status")
    created = local_date("created_at")
    paid = st.isin("ACTIVE", "CANCELED") & F.col("subscription_plan_id").isNotNull()
    promos = F.coalesce(F.col("applied_promotions"), F.array())
    ts, te = local_date("free_trial_start_date"), local_date("free_trial_end_date")
    trial7 = F.datediff(te, ts) == 7
    promo7 = F.filter(promos, lambda p: p["applyDate"].isNotNull()
                      & F.exists(F.coalesce(p["benefits"], F.array()), lambda b: b["freePremiumByDay"] == 7))
    conds = {
        1: paid,
        2: paid & F.exists(promos, lambda p: p["promotionId"].isNotNull()),
        3: (st == "ACTIVE") & (created == d),
        4: st.isin("EXPIRED", "ON_HOLD") & (created == d),
        5: (st == "IN_GRACE") & (local_date("grace_until") >= d),
        6: trial7 & (ts == d),
        7: F.exists(promo7, lambda p: local_date(p["applyDate"]) == d),
        8: trial7 & (ts <= d) & (d <= te),
        9: F.exists(promo7, lambda p: (local_date(p["applyDate"]) <= d) & (d <= F.date_add(local_date(p["applyDate"]), 7))),
        10: (st == "ACTIVE") & created.between(F.date_sub(d, 7), d),
    }
    agg = sd.groupBy("date").agg(*[F.count(F.when(c, F.col("user_id"))).alias(f"m{n}") for n, c in conds.items()])
    return {(r.date, n): r[f"m{n}"] for r in agg.collect() for n in conds}


@pytest.mark.parametrize("which", ["sf0.01", "odd"])
def test_series_matches_day_by_day(spark, which, sf001, odd):
    tables = sf001 if which == "sf0.01" else odd
    subs = Tables(spark, tables).sub_log
    start, end = "2024-12-01", "2025-12-31"
    got = {(r.date, r.rownum): r.value for r in subscribers.kpi_series(subs, start, end).collect()}
    want = brute_force_series(subs, start, end)
    assert len(got) == 396 * 10
    assert {k: v for k, v in got.items() if v} == {k: v for k, v in want.items() if v}
