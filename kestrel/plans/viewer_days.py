"""Exact viewer counts of any period from one small table of daily bitmaps.

Distinct viewers of a month can't be summed from those of its days, and counting
them again reads the whole watch log. So users get consecutive numbers, and each
day keeps the set of its viewers as bitmaps over those numbers: 4 KB for 32,768
users. The union of a period's bitmaps is exact, and reads no watch rows.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.core import global_row_number
from kestrel.operators.tables import output_table, path_exists
from kestrel.session import prepare
from kestrel.sources.tables import load

NUMBERS = "user_id string, number long"
BITMAPS = "bucket long, viewers binary, day date"


def _read(spark: SparkSession, path: str, schema: str) -> DataFrame:
    return spark.read.schema(schema).parquet(path) if path_exists(spark, path) else spark.createDataFrame([], schema)


def read_viewer_days(spark: SparkSession, folder: str) -> DataFrame:
    """``(day, bucket, viewers)``: a day's bitmaps, one for each range of user numbers."""
    return _read(spark, f"{folder}/days", BITMAPS).filter("viewers is not null").select("day", "bucket", "viewers")


def load_viewer_days(watch: DataFrame, folder: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Bring the days from ``start`` to ``end`` (by default all) up to date with the
    watch log and return all bitmaps.

    A viewer watched for more than an instant. New users are numbered after the
    known ones, whose numbers never change. Each day is replaced as a whole, so a
    repeated load changes nothing, late rows count after the next one, and
    a day that lost its viewers ends up empty. One load at a time may write.
    """
    spark = watch.sparkSession
    within = lambda day: F.coalesce(day >= F.lit(start).cast("date"), F.lit(start is None)) & F.coalesce(day <= F.lit(end).cast("date"), F.lit(end is None))
    seen = (
        watch.filter(F.col("user_id").isNotNull() & F.col("event_date").isNotNull() & (F.col("watch_millis") > 0) & within(F.col("event_date")))
        .select("user_id", F.col("event_date").alias("day")).distinct()
    )
    known = _read(spark, f"{folder}/numbers", NUMBERS)
    last = known.agg(F.max("number")).first()[0] or 0
    new = global_row_number(seen.select("user_id").distinct().join(known, "user_id", "left_anti"), [F.col("user_id")], "number")
    new.select("user_id", (F.col("number") + last).alias("number")).write.mode("append").parquet(f"{folder}/numbers")

    numbers = _read(spark, f"{folder}/numbers", NUMBERS)
    bitmaps = seen.join(numbers, "user_id").groupBy("day", F.bitmap_bucket_number("number").alias("bucket")).agg(
        F.bitmap_construct_agg(F.bitmap_bit_position("number")).alias("viewers")
    )
    # Days that are in the table but no longer in the log get a row without viewers; there are at most as many as days.
    old = read_viewer_days(spark, folder).filter(within(F.col("day"))).select("day").distinct()
    emptied = spark.createDataFrame([(r[0],) for r in old.join(seen.select("day").distinct(), "day", "left_anti").collect()], "day date")
    rows = bitmaps.unionByName(emptied, allowMissingColumns=True)
    rows.hint("rebalance", "day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("day").parquet(f"{folder}/days")
    return read_viewer_days(spark, folder)


def viewers_by_period(bitmaps: DataFrame, units: Sequence[str] = ("day", "week", "month", "quarter", "year")) -> DataFrame:
    """Distinct viewers of every calendar period, and on how many of its days they
    watched on average."""
    periods = F.explode(F.array(*[F.struct(F.lit(u).alias("unit"), F.date_trunc(u, "day").cast("date").alias("period")) for u in units]))
    return (
        bitmaps.select(periods.alias("p"), "bucket", "viewers")
        .groupBy("p", "bucket")
        .agg(F.bitmap_count(F.bitmap_or_agg("viewers")).alias("viewers"), F.sum(F.bitmap_count("viewers")).alias("viewer_days"))
        .groupBy("p")
        .agg(F.sum("viewers").alias("viewers"), F.sum("viewer_days").alias("viewer_days"))
        .select("p.unit", "p.period", "viewers", "viewer_days", (F.col("viewer_days") / F.col("viewers")).alias("days_per_viewer"))
    )


def viewers_by_period_job(spark: SparkSession, tables_dir: str, start: str | None = None, end: str | None = None, table: str | None = None) -> DataFrame:
    """Load the bitmaps of the given days and report all periods. ``table`` names
    the folder that keeps user numbers and bitmaps."""
    folder = output_table(prepare(spark), table, "viewer-days")
    return viewers_by_period(load_viewer_days(load(spark, tables_dir, "watch_log"), folder, start, end))


VIEWERS_BY_PERIOD_SQL = """
WITH seen AS (SELECT DISTINCT event_date, user_id FROM watch_log WHERE watch_millis > 0 AND user_id IS NOT NULL AND event_date IS NOT NULL),
p AS (SELECT unit, CAST(date_trunc(unit, event_date) AS DATE) AS period, user_id
      FROM seen, (VALUES ('day'), ('week'), ('month'), ('quarter'), ('year')) AS u(unit))
SELECT unit, period, count(DISTINCT user_id) AS viewers, count(*) AS viewer_days, count(*) / count(DISTINCT user_id) AS days_per_viewer
FROM p GROUP BY unit, period
"""
