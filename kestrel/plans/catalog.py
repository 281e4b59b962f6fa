"""Title catalogue history: flattened title seasons appended when their
content changes."""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.functions.columns import blank_to_null
from kestrel.operators.tables import commit, read_table
from kestrel.session import checkpoint_dir, prepare
from kestrel.sources.tables import Tables

FLAT_COLUMNS = ["titleid", "displayname", "seasons", "season_info", "publishyear", "genres", "is_for_kids", "videocontents"]


def flatten_titles(titles: DataFrame) -> DataFrame:
    """One row per title document: text trimmed, blank text null, video
    contents kept as JSON text, plus a digest of all columns in fixed order.

    The digest hashes the JSON of the row with nulls written out, so a null
    differs from every value and from an empty string.
    """
    cols = []
    for f in titles.schema.fields:
        if f.name not in FLAT_COLUMNS:
            continue
        c = F.col(f.name)
        if isinstance(f.dataType, T.StringType) and f.name != "videocontents":
            c = blank_to_null(c)
        elif isinstance(f.dataType, T.DoubleType | T.FloatType):
            c = c.cast("long")
        cols.append(c.alias(f.name))
    flat = titles.select(*cols).select(*FLAT_COLUMNS)
    digest = F.sha2(F.to_json(F.struct(*FLAT_COLUMNS), {"ignoreNullFields": "false"}), 256)
    return flat.withColumn("content_hash", digest)


def title_catalog_refresh(titles: DataFrame, history: DataFrame, run_at: str) -> DataFrame:
    """The history after appending rows whose (titleid, season_info, hash) is new."""
    flat = flatten_titles(titles).distinct()
    key = ["titleid", "season_info", "content_hash"]
    cond = None
    for k in key:
        part = flat[k].eqNullSafe(history[k])
        cond = part if cond is None else cond & part
    new = flat.join(history.select(*key), cond, "left_anti").withColumn("load_time", F.to_timestamp(F.lit(run_at)))
    return history.unionByName(new.select(*history.columns))


HISTORY_SCHEMA = T.StructType(
    [
        T.StructField("titleid", T.StringType()),
        T.StructField("displayname", T.StringType()),
        T.StructField("seasons", T.LongType()),
        T.StructField("season_info", T.StringType()),
        T.StructField("publishyear", T.LongType()),
        T.StructField("genres", T.StringType()),
        T.StructField("is_for_kids", T.BooleanType()),
        T.StructField("videocontents", T.StringType()),
        T.StructField("content_hash", T.StringType()),
        T.StructField("load_time", T.TimestampType()),
    ]
)


def refresh_history_table(spark: SparkSession, titles: DataFrame, history_root: str, run_at: str) -> str:
    """Append-only run against a versioned history table; a rerun with
    unchanged input commits an identical version."""
    hist = read_table(spark, history_root, HISTORY_SCHEMA)
    return commit(title_catalog_refresh(titles, hist, run_at), history_root)


def title_catalog_refresh_job(spark: SparkSession, tables_dir: str, history_root: str | None = None, run_at: str | None = None) -> DataFrame:
    prepare(spark)
    if history_root is None:
        history_root = os.path.join(checkpoint_dir(spark), "runs", f"title-history-{uuid.uuid4().hex[:12]}")
    if run_at is None:
        run_at = dt.datetime.now(dt.timezone.utc).strftime("%Y-%m-%d %H:%M:%S")
    refresh_history_table(spark, Tables(spark, tables_dir).title_docs, history_root, run_at)
    return read_table(spark, history_root, HISTORY_SCHEMA)
