import random

from pyspark.sql import functions as F

from kestrel.operators.carry import nearest_known
from kestrel.plans.identity import anonymous_event_attribution

EVENTS = (
    "user_pseudo_id string, event_timestamp long, event_name string, stream_id string, user_id string, "
    "user_properties array<struct<key:string,value:struct<string_value:string,int_value:long>>>"
)


def test_nearest_known_equals_a_search_of_every_row(spark):
    rng = random.Random(2)
    # One busy device holds half of the rows; instants repeat.
    rows = [(rng.choice(["busy", "busy", "busy", "a", "b", None]), rng.randrange(400) if rng.random() > 0.02 else None, rng.choice(["x", "y", "z", None, None, None, None])) for _ in range(1500)]
    rows += [("quiet", 5, None), ("quiet", 350, None)]
    found = nearest_known(spark.createDataFrame(rows, "device string, at long, who string"), "device", "at", "who", 30).collect()
    assert len(found) == len(rows)
    for r in found:
        known = [(t, w) for d, t, w in rows if w and t is not None and d is not None and d == r["device"]]
        before = [t for t, _ in known if r["at"] is not None and t <= r["at"]]
        after = [t for t, _ in known if r["at"] is not None and t > r["at"]]
        assert r["known_before"] == (min(w for t, w in known if t == max(before)) if before else None)
        assert r["known_after"] == (min(w for t, w in known if t == min(after)) if after else None)


def test_credit_by_source(spark):
    gid = lambda *values: [("other", ("no", None)), *(("user_gid", (v, None)) for v in values)]
    rows = [
        ("d1", 10, "open", "s", None, None), ("d1", 20, "login", "s", "u2", gid("u9")), ("d1", 20, "login", "s", None, gid(None, "", "u1")),
        ("d1", 20, "view", "s", "", []), ("d1", 9_000_000_000, "view", "s", None, gid("")), ("d2", 20, "view", "s", None, None), (None, 20, "view", "s", None, None), (None, 20, "view", "s", "u3", None),
    ]
    found = anonymous_event_attribution(spark.createDataFrame(rows, EVENTS))
    assert sorted(map(str, (tuple(r) for r in found.select("user_pseudo_id", "event_timestamp", "resolved_user_id", "user_source").collect()))) == sorted(map(str, [
        ("d1", 10, "u1", "later"), ("d1", 20, "u2", "own"), ("d1", 20, "u1", "own"), ("d1", 20, "u1", "earlier"),
        ("d1", 9_000_000_000, "u1", "earlier"), ("d2", 20, None, "none"), (None, 20, None, "none"), (None, 20, "u3", "own"),
    ]))


def test_a_busy_device_is_spread_over_tasks(spark):
    rows = spark.range(20_000).select(F.lit("busy").alias("device"), F.col("id").alias("at"), F.when(F.col("id") % 999 == 0, F.col("id").cast("string")).alias("who"))
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = nearest_known(rows.hint("rebalance"), "device", "at", "who", 500)
        sizes = [r["count"] for r in found.groupBy(F.spark_partition_id()).count().collect()]
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert max(sizes) < 10_000
