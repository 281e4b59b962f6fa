"""Schema conforming, materialisation modes, exports and date-shard scans."""

from __future__ import annotations

import datetime as dt
import json
import math

from pyspark.sql import types as T

from kestrel.operators import sinks
from kestrel.operators.tables import read_table
from kestrel.plans import segments
from kestrel.sources.tables import scan_date_shards


def test_conform_schema(spark):
    df = spark.createDataFrame([("1", "x", math.nan, "extra"), ("bad", "y", 2.5, "extra")], "a string, b string, c double, z string")
    schema = T.StructType([
        T.StructField("a", T.LongType()), T.StructField("c", T.DoubleType()), T.StructField("d", T.StringType()),
        T.StructField("loaded_at", T.TimestampType()),
    ])
    out = sinks.conform_schema(df, schema, "loaded_at")
    assert out.columns == ["a", "c", "d", "loaded_at"]
    rows = out.collect()
    assert [r.a for r in rows] == [1, None] and rows[0].c is None and rows[1].c == 2.5
    assert all(r.d is None and r.loaded_at is not None for r in rows)


def test_materialize_modes(spark, tmp_path):
    root = str(tmp_path / "t")
    one = spark.range(3).toDF("id")
    sinks.materialize(one, root, "create_if_absent", cluster_by=["id"])
    assert sinks.materialize(one, root, "create_if_absent") is None
    sinks.materialize(one, root, "append")
    assert read_table(spark, root).count() == 6
    sinks.materialize(spark.range(1).toDF("id"), root, "replace")
    assert read_table(spark, root).count() == 1
    sinks.snapshot_copy(spark, root, str(tmp_path / "copy"))
    assert read_table(spark, str(tmp_path / "copy")).count() == 1


def test_export_json_keeps_nulls(spark, tmp_path):
    df = spark.createDataFrame([("a", None)], "k string, v string")
    sinks.export_files(df, str(tmp_path / "out"), "json")
    text = "".join(p.read_text() for p in (tmp_path / "out").glob("part-*"))
    assert json.loads(text.strip()) == {"k": "a", "v": None}


def test_scan_date_shards_prunes(spark, tmp_path):
    df = spark.createDataFrame([(dt.date(2026, 1, d), d) for d in range(1, 6)], "event_date date, n int")
    df.write.partitionBy("event_date").parquet(str(tmp_path / "ev"))
    got = scan_date_shards(spark, str(tmp_path / "ev"), "2026-01-02", "2026-01-03")
    assert sorted(r.n for r in got.collect()) == [2, 3]
    assert "PartitionFilters: [isnotnull(event_date" in got._jdf.queryExecution().executedPlan().toString()


def test_segment_changes(spark):
    h = spark.createDataFrame(
        [("a", True, dt.datetime(2026, 1, 5, 23), dt.datetime(2026, 1, 5, 23)),
         ("b", True, dt.datetime(2026, 1, 12, 23), dt.datetime(2026, 1, 12, 23)),
         ("c", False, dt.datetime(2026, 1, 12, 23), dt.datetime(2026, 1, 12, 23))],
        "user_id string, is_current boolean, effective_start_ts timestamp, last_seen_snapshot_ts timestamp",
    )
    assert [r.user_id for r in segments.segment_changes(h, "2026-01-10", "2026-01-13").collect()] == ["b"]
    assert [r.user_id for r in segments.segment_changes(h, load_date="2026-01-05").collect()] == ["a"]
