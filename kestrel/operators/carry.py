"""The nearest known value before and after each row of a long history."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F


def nearest_known(df: DataFrame, key: str, at: str, value: str, block: int) -> DataFrame:
    """``df`` with ``known_before`` and ``known_after``: of the rows of the same
    ``key``, the ``value`` of the latest at or before this row's ``at`` that has
    one, and of the first one later.

    ``at`` is a whole number, such as microseconds. If rows of one instant have
    several values, the least one counts. Rows without ``key`` or ``at`` know nothing.

    A history is cut into blocks of ``block`` units. Rows are only sorted inside
    their block, so a key with a large share of all rows is spread over many tasks.
    What a block knows first and last is carried over it in a table of one row
    per key and block, whose length is bounded by the calendar.
    """
    rows = df.withColumn("_block", F.floor(F.col(at) / F.lit(block)))
    present = F.when(F.col(key).isNotNull() & F.col(at).isNotNull(), F.col(value))

    instants = rows.select(key, at, "_block", present.alias("_v")).groupBy(key, "_block", at).agg(F.min("_v").alias("_v"))
    known = F.when(F.col("_v").isNotNull(), F.struct(at, "_v"))
    blocks = instants.groupBy(key, "_block").agg(F.min(known)["_v"].alias("_first"), F.max(known)["_v"].alias("_last"))
    onwards = Window.partitionBy(key).orderBy("_block").rowsBetween(Window.unboundedPreceding, -1)
    backwards = Window.partitionBy(key).orderBy(F.col("_block").desc()).rowsBetween(Window.unboundedPreceding, -1)
    # A block without rows of its own needs no entry; one without key joins nothing.
    carried = blocks.filter(F.col(key).isNotNull() & F.col("_block").isNotNull()).select(
        F.col(key).alias("_key"), F.col("_block").alias("_of"),
        F.last("_last", ignorenulls=True).over(onwards).alias("_in"), F.last("_first", ignorenulls=True).over(backwards).alias("_out"),
    )

    inside = Window.partitionBy(key, "_block").orderBy(at)
    reverse = Window.partitionBy(key, "_block").orderBy(F.col(at).desc())
    settled = (
        rows.withColumn("_v", F.min(present).over(inside.rangeBetween(0, 0)))
        .withColumn("_before", F.last("_v", ignorenulls=True).over(inside.rangeBetween(Window.unboundedPreceding, 0)))
        .withColumn("_after", F.last("_v", ignorenulls=True).over(reverse.rangeBetween(Window.unboundedPreceding, -1)))
    )
    joined = settled.join(carried, (F.col(key) == F.col("_key")) & (F.col("_block") == F.col("_of")), "left")
    return joined.select(*df.columns, F.coalesce("_before", "_in").alias("known_before"), F.coalesce("_after", "_out").alias("known_after"))
