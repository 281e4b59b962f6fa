"""Attribution exports: gzipped CSV files whose header layout changes over time.

Each file is read line by line, in order within each split; its header is
the first line of the split that starts at the file's first byte. Header
names are cleaned (braces and brackets removed, ``||`` and spaces turned
into ``_``, lower case) and mapped to the touch table's columns through
aliases. Only the distinct cleaned headers reach the driver, to build one
parser per layout; all rows are parsed on the executors. The touch day is
taken from the file name.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Target column -> cleaned header names that carry it, in preference order.
TOUCH_ALIASES: Mapping[str, Sequence[str]] = {
    "user_id": ("user_id", "userid", "user"),
    "source": ("source", "source_name", "network_name", "network"),
    "medium": ("medium", "medium_name"),
    "campaign": ("campaign", "campaign_name"),
    "mapped_channel": ("mapped_channel", "channel", "channel_name"),
}
DAY_IN_NAME = r"_([0-9]{4}-[0-9]{2}-[0-9]{2})T"


def clean_header_name(name: str) -> str:
    import re

    n = re.sub(r"[{}\[\]]", "", name.strip())
    return n.replace("||", "_").replace(" ", "_").lower()


def _split_header(line: str) -> list[str]:
    import csv

    return next(csv.reader([line]))


def scan_attribution_csv(
    spark: SparkSession, paths: str | Sequence[str], aliases: Mapping[str, Sequence[str]] = TOUCH_ALIASES
) -> DataFrame:
    """Touch rows of every file under ``paths`` (globs allowed): the target
    columns trimmed with blanks as null, and ``touch_date`` from the file name.
    A file whose name carries no day gives null days; a layout without a
    target column gives nulls in it."""
    lines = (
        spark.read.text(paths)
        .select("value", F.col("_metadata.file_path").alias("file_path"), F.col("_metadata.file_block_start").alias("_block"))
        .withColumn("_pos", F.monotonically_increasing_id())
    )
    # The header is the first line of the split that starts the file.
    heads = lines.groupBy("file_path").agg(F.min(F.struct("_block", "_pos", "value")).alias("h")).select(
        "file_path", F.col("h._pos").alias("_head_pos"), F.col("h.value").alias("header")
    )
    data = lines.join(heads, "file_path").filter(F.col("_pos") != F.col("_head_pos")).filter(F.trim("value") != "")
    layouts = [r.header for r in heads.select("header").distinct().collect()]
    day = F.to_date(F.regexp_extract("file_path", DAY_IN_NAME, 1))
    parts = []
    for header in layouts:
        names = [clean_header_name(n) for n in _split_header(header)]
        fields = [f"c{i}" for i in range(len(names))]
        ddl = ", ".join(f"{f} string" for f in fields)
        parsed = data.filter(F.col("header") == header).select(
            "file_path", F.from_csv("value", ddl, {"mode": "PERMISSIVE"}).alias("r")
        )
        cols = []
        for target, options in aliases.items():
            src = next((fields[names.index(o)] for o in options if o in names), None)
            v = F.col(f"r.{src}") if src else F.lit(None).cast("string")
            t = F.trim(v)
            cols.append(F.when(t == "", None).otherwise(t).alias(target))
        parts.append(parsed.select(*cols, day.alias("touch_date"), "file_path"))
    if not parts:
        return spark.createDataFrame([], "user_id string, source string, medium string, campaign string, "
                                         "mapped_channel string, touch_date date, file_path string")
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return out
