"""Relational building blocks the reports are composed of.

Each one is a short composition of DataFrame operators, chosen so that the
plan partitions on a data key (never a single task) and only broadcasts
sides whose size is bounded by the calendar or by parameters.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from kestrel.functions.columns import col, norm


def latest_per_key(
    df: DataFrame,
    keys: Sequence[str | Column],
    order: Sequence[Column],
    rank_col: str = "_rn",
) -> DataFrame:
    """Newest row per key: ``row_number() = 1`` over ``keys`` by ``order``.

    ``order`` should end in a total tie-break so the choice is deterministic.
    Spark plans this with a ``WindowGroupLimit`` that keeps one row per key
    on the map side before the shuffle on the key.
    """
    w = Window.partitionBy(*[col(k) for k in keys]).orderBy(*order)
    return df.withColumn(rank_col, F.row_number().over(w)).filter(F.col(rank_col) == 1).drop(rank_col)


def fx_intervals(fx: DataFrame) -> DataFrame:
    """Validity intervals ``[valid_from, valid_to)`` of each bulletin rate.

    A rate is valid from its bulletin day until the next bulletin of the same
    currency, and open-ended after the last one. Repeated bulletin rows are
    copies and count once. The table is bounded by currencies x calendar days.
    """
    w = Window.partitionBy("fx_currency").orderBy("valid_from")
    return (
        fx.select(
            norm("currency_code").alias("fx_currency"),
            F.col("rate_date").alias("valid_from"),
            (F.col("forex_buying") / F.col("unit")).alias("fx_rate"),
        )
        .dropDuplicates(["fx_currency", "valid_from"])
        .withColumn("valid_to", F.lead("valid_from").over(w))
    )


def fx_convert(
    df: DataFrame,
    fx: DataFrame,
    currency: str | Column,
    on_date: str | Column,
    base_currency: str = "TRY",
    how: str = "left",
) -> DataFrame:
    """Backward as-of conversion: adds ``rate`` and ``rate_date``.

    The rate is ``forex_buying / unit`` of the latest bulletin of the
    currency dated on or before ``on_date``, however old. The base currency
    has rate 1 and no bulletin. Rows with no earlier bulletin, or no
    currency, get a null rate (``how='left'``) or are dropped (``'inner'``).

    The rate table is bounded by currencies x days, so it is broadcast and
    each row matches at most one validity interval: one output row per input.
    """
    iv = F.broadcast(fx_intervals(fx))
    cur = norm(currency)
    d = col(on_date)
    cond = (
        (cur == iv["fx_currency"])
        & (cur != F.lit(base_currency))
        & (d >= iv["valid_from"])
        & (iv["valid_to"].isNull() | (d < iv["valid_to"]))
    )
    joined = df.join(iv, cond, "left")
    is_base = cur == F.lit(base_currency)
    out = joined.withColumn(
        "rate", F.when(is_base, F.lit(1.0)).otherwise(F.col("fx_rate"))
    ).withColumn("rate_date", F.when(is_base, F.lit(None).cast("date")).otherwise(F.col("valid_from")))
    out = out.drop("fx_currency", "valid_from", "valid_to", "fx_rate")
    if how == "inner":
        out = out.filter(F.col("rate").isNotNull())
    return out


def explode_days(df: DataFrame, start: Column, end: Column, day_col: str = "day") -> DataFrame:
    """One row per day of ``[start, end]``; empty when ``start > end``.

    Callers clip the interval to the report period first, so long-lived
    test accounts only contribute the days inside it.
    """
    return df.filter(start.isNotNull() & end.isNotNull() & (start <= end)).withColumn(
        day_col, F.explode(F.sequence(start, end))
    )


def winning_spans(
    df: DataFrame,
    key: str,
    first: Column,
    last: Column,
    period_start: str,
    period_end: str,
    order: Sequence[Column],
) -> DataFrame:
    """Spans ``[lo, hi]`` of days on which each row is its key's winner.

    Rows cover ``[first, last]``, clipped to the period; on each day the first
    covering row by ``order`` wins. ``order`` must put later starts first.
    While no row ends before an older one, a row wins until the next one
    starts, so a yearly plan is one row here, not 365. Only keys with a row
    that ends inside an older one are settled day by day. Rows of equal span
    are reduced first, which bounds the rows of a key by the calendar.
    """
    lo = F.greatest(first, F.to_date(F.lit(period_start)))
    hi = F.least(last, F.to_date(F.lit(period_end)))
    rows = df.filter(first.isNotNull() & last.isNotNull()).withColumn("lo", lo).withColumn("hi", hi).filter("lo <= hi")
    rows = latest_per_key(rows, [key, "lo", "hi"], order)
    newer = F.lag(F.struct("lo", "hi")).over(Window.partitionBy(key).orderBy(*order))
    rows = rows.withColumn("_newer", newer)
    inside = F.max(F.col("_newer.hi") < F.col("hi")).over(Window.partitionBy(key))
    days = F.transform(F.sequence("lo", "hi"), lambda d: F.struct(d.alias("lo"), d.alias("hi")))
    until_next = F.struct(F.col("lo"), F.least("hi", F.date_sub("_newer.lo", 1)).alias("hi"))
    spans = (
        rows.withColumn("_inside", inside)
        .withColumn("_span", F.explode(F.when(F.col("_inside"), days).otherwise(F.array(until_next))))
        .withColumn("lo", F.col("_span.lo"))
        .withColumn("hi", F.col("_span.hi"))
        .drop("_newer", "_inside", "_span")
        .filter("lo <= hi")
    )
    return latest_per_key(spans, [key, "lo"], order)


def month_spine(spark_df: DataFrame, start: str, end: str, name: str = "month") -> DataFrame:
    """Months from ``start``'s month to ``end``'s month, as month-start dates."""
    spark = spark_df.sparkSession
    return spark.range(1).select(
        F.explode(
            F.sequence(
                F.trunc(F.to_date(F.lit(start)), "month"),
                F.trunc(F.to_date(F.lit(end)), "month"),
                F.expr("interval 1 month"),
            )
        ).alias(name)
    )


def day_spine(spark_df: DataFrame, start: str | Column, end: str | Column, name: str = "day") -> DataFrame:
    spark = spark_df.sparkSession
    s = F.to_date(F.lit(start)) if isinstance(start, str) else start
    e = F.to_date(F.lit(end)) if isinstance(end, str) else end
    return spark.range(1).select(F.explode(F.sequence(s, e)).alias(name))


def global_row_number(df: DataFrame, order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Exact 1-based row number over the whole DataFrame, without one task.

    ``orderBy`` range-partitions on the full sort key (ties included, so a hot
    value is split by the later keys), each row takes its position inside
    its partition, and a tiny per-partition count table gives the offsets.
    The sorted, numbered rows are checkpointed so both passes see the same
    partitioning.
    """
    from kestrel.session import checkpoint_dir

    checkpoint_dir(df.sparkSession)
    numbered = (
        df.orderBy(*order)
        .withColumn("_pid", F.spark_partition_id())
        .withColumn("_mid", F.monotonically_increasing_id())
        .withColumn("_pos", F.col("_mid") - F.shiftleft(F.col("_pid").cast("long"), 33))
        .drop("_mid")
        .checkpoint()
    )
    counts = numbered.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n"))
    w = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.withColumn("_offset", F.coalesce(F.sum("_n").over(w), F.lit(0)))
    return (
        numbered.join(F.broadcast(offsets.select("_pid", "_offset")), "_pid")
        .withColumn(name, F.col("_offset") + F.col("_pos") + 1)
        .drop("_pid", "_pos", "_offset")
    )


def row_number_in_groups(df: DataFrame, keys: Sequence[str], order: Sequence[Column], name: str = "rank") -> DataFrame:
    """Exact 1-based row number inside each group of ``keys``, by ``order``.

    Rows are numbered over the whole table with the keys as first sort columns,
    so a group that holds a large share of all rows is numbered by many tasks.
    The group's least number then gives its offset. Null keys form groups too.
    ``order`` should be total; only equal rows may tie.
    """
    ranked = global_row_number(df, [*[F.col(k) for k in keys], *order], name)
    starts = ranked.groupBy(*[F.col(k).alias(f"_of_{i}") for i, k in enumerate(keys)]).agg(F.min(name).alias("_start"))
    same = [F.col(k).eqNullSafe(F.col(f"_of_{i}")) for i, k in enumerate(keys)]
    return ranked.join(starts, same).select(*df.columns, (F.col(name) - F.col("_start") + 1).alias(name))


def ntile_of_rank(rank: Column, n: Column, tiles: int) -> Column:
    """NTILE's tile for a 1-based rank among ``n`` rows.

    The first ``n mod tiles`` tiles hold one extra row.
    """
    q = F.floor(n / tiles)
    r = n % tiles
    big = r * (q + 1)
    return F.when(rank <= big, F.ceil(rank / (q + 1))).otherwise(r + F.ceil((rank - big) / q)).cast("int")


def merge_upsert(target: DataFrame, source: DataFrame, keys: Sequence[str], empty_equals_null: bool = False) -> DataFrame:
    """Rows of ``source`` replace target rows with the same key; new keys are
    added and other target rows stay. With ``empty_equals_null``, a null key
    part matches ``''``.
    """
    def k(c: str) -> Column:
        return F.coalesce(F.col(c).cast("string"), F.lit("")) if empty_equals_null else F.col(c)

    src_keys = source.select(*[k(c).alias(f"_k_{c}") for c in keys]).distinct()
    cond = None
    for c in keys:
        part = k(c).eqNullSafe(F.col(f"_k_{c}"))
        cond = part if cond is None else cond & part
    kept = target.join(src_keys, cond, "left_anti")
    return kept.unionByName(source.select(*target.columns))
