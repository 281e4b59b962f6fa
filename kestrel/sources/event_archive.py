"""The archive of app events: daily files of varying columns in one table.

Files land below ``<landing>/day=<yyyyMMdd>/``. App versions differ in the
columns they send, so each file is fitted to the declared schema: missing columns
are null, unknown ones are dropped, and their order doesn't matter. The archive is
partitioned by day, and a load only replaces the folders of its own days.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.sinks import conform_schema
from kestrel.operators.tables import commit, output_table, path_exists
from kestrel.session import prepare

TEXT, WHOLE = T.StringType(), T.LongType()
VALUES = T.ArrayType(T.StructType().add("key", TEXT).add("value", T.StructType().add("string_value", TEXT).add("int_value", WHOLE)))
ARCHIVE = (
    T.StructType()
    .add("event_date", TEXT).add("event_timestamp", WHOLE).add("event_name", TEXT).add("user_id", TEXT).add("user_pseudo_id", TEXT)
    .add("stream_id", TEXT).add("platform", TEXT).add("device", T.StructType().add("category", TEXT))
    .add("geo", T.StructType().add("continent", TEXT).add("country", TEXT).add("city", TEXT))
    .add("event_params", VALUES).add("user_properties", VALUES)
)


def event_day(text: Column) -> Column:
    """The date written as eight digits; null for anything else."""
    return F.when(text.rlike("^[0-9]{8}$"), F.to_date(F.try_to_timestamp(text, F.lit("yyyyMMdd"))))


def landed_events(spark: SparkSession, landing: str) -> DataFrame:
    """All landed files in the declared schema, with the ``day`` of their folder as
    text. Filters on ``day`` keep other folders from being read."""
    schema = T.StructType([*ARCHIVE.fields, T.StructField("day", T.StringType())])
    return spark.read.schema(schema).parquet(landing)


def read_archive(spark: SparkSession, archive: str) -> DataFrame:
    """All archived events with their ``event_day``. A row without ``event_date``
    only marks a day that a later load found empty."""
    schema = T.StructType([*ARCHIVE.fields, T.StructField("event_day", T.DateType())])
    return spark.read.schema(schema).parquet(archive).filter("event_date is not null").select("event_day", *ARCHIVE.names)


def load_event_archive(spark: SparkSession, landing: str, archive: str, rejects: str, start: str | None = None, end: str | None = None) -> DataFrame:
    """Load the days from ``start`` to ``end`` (by default all that landed) and
    return the archive.

    Each day is replaced as a whole, so a repeated load changes nothing, and a day
    whose files are gone ends up empty. Other days aren't touched. Rows whose
    ``event_date`` is no date go to the table ``rejects``, which is replaced
    too. One load at a time may write to an archive.
    """
    landed = landed_events(spark, landing)
    between = lambda day: (F.lit(start is None) | (day >= F.lit(start).cast("date"))) & (F.lit(end is None) | (day <= F.lit(end).cast("date")))
    folder = event_day(F.col("day"))
    # Folders that name no day hold the rows without a readable date.
    rows = landed.filter(folder.isNull() | between(folder)).withColumn("event_day", event_day(F.col("event_date")))
    good = conform_schema(rows.filter(F.col("event_day").isNotNull() & between(F.col("event_day"))), T.StructType([*ARCHIVE.fields, T.StructField("event_day", T.DateType())]))
    if path_exists(spark, archive):
        old = read_archive(spark, archive).filter(between(F.col("event_day"))).select("event_day").distinct()
        emptied = old.join(good.select("event_day").distinct(), "event_day", "left_anti")
        # Read before the write below replaces those folders; there are at most as many as days.
        days = [(r[0],) for r in emptied.collect()]
        good = good.unionByName(spark.createDataFrame(days, "event_day date"), allowMissingColumns=True)
    good.hint("rebalance", "event_day").write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("event_day").parquet(archive)
    commit(rows.filter("event_day is null").drop("event_day", "day"), rejects)
    return read_archive(spark, archive)


def load_event_archive_job(spark: SparkSession, landing: str, start: str | None = None, end: str | None = None, archive: str | None = None) -> DataFrame:
    """``archive`` names the folder of the tables ``events`` and ``rejects``."""
    root = output_table(prepare(spark), archive, "event-archive")
    return load_event_archive(spark, landing, f"{root}/events", f"{root}/rejects", start, end)
