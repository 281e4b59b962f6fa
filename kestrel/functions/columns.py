"""Column expressions shared by the reports.

All of them are built-in Spark expressions, so they stay inside whole-stage
code generation. Dates of instants assume the session clock is UTC (see
``kestrel.session.prepare``); local dates add the fixed business offset.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column
from pyspark.sql import functions as F

from kestrel.settings import DEFAULT


def col(c: str | Column) -> Column:
    return F.col(c) if isinstance(c, str) else c


def norm(c: str | Column) -> Column:
    """Trimmed, upper-cased text (payment options, currencies, types)."""
    return F.upper(F.trim(col(c)))


def blank_to_null(c: str | Column) -> Column:
    """Trimmed text, null when empty."""
    t = F.trim(col(c))
    return F.when(t == "", F.lit(None)).otherwise(t)


def is_empty(c: str | Column) -> Column:
    """Null or the empty string."""
    return col(c).isNull() | (col(c) == "")


def utc_date(c: str | Column) -> Column:
    return F.to_date(col(c))


def local_ts(c: str | Column, offset_hours: int = DEFAULT.local_offset_hours) -> Column:
    """The instant shifted to the local wall clock (still typed as an instant)."""
    return col(c) + F.make_interval(hours=F.lit(offset_hours))


def local_date(c: str | Column, offset_hours: int = DEFAULT.local_offset_hours) -> Column:
    return F.to_date(local_ts(c, offset_hours))


def local_wallclock(c: str | Column, offset_hours: int = DEFAULT.local_offset_hours) -> Column:
    """Local wall clock as ``timestamp_ntz``."""
    return local_ts(c, offset_hours).cast("timestamp_ntz")


def wallclock_to_instant(c: str | Column, offset_hours: int = DEFAULT.local_offset_hours) -> Column:
    """A local wall-clock ``timestamp_ntz`` read as an instant."""
    return col(c).cast("timestamp") - F.make_interval(hours=F.lit(offset_hours))


def days_in_month(d: str | Column) -> Column:
    return F.dayofmonth(F.last_day(col(d)))


def month_start(d: str | Column) -> Column:
    return F.trunc(col(d), "month")


def lit_date(d: str) -> Column:
    return F.to_date(F.lit(d))


def lit_ts(t: str) -> Column:
    return F.to_timestamp(F.lit(t))


def commission(option: str | Column, rates: Mapping[str, float] = DEFAULT.commissions) -> Column:
    """Commission rate for a normalised payment option; unknown options pay 0."""
    expr = None
    for name, rate in rates.items():
        cond = col(option) == F.lit(name)
        expr = F.when(cond, F.lit(float(rate))) if expr is None else expr.when(cond, F.lit(float(rate)))
    return expr.otherwise(F.lit(0.0))


def param(params: str | Column, key: str) -> Column:
    """The first value struct of ``key`` in a key/value parameter array."""
    return F.get(F.filter(col(params), lambda p: p["key"] == F.lit(key)), 0)["value"]


def has_param(params: str | Column, key: str) -> Column:
    return F.exists(col(params), lambda p: p["key"] == F.lit(key))


def month_diff(a: str | Column, b: str | Column) -> Column:
    """Calendar month boundaries crossed from ``b`` to ``a``."""
    return (F.year(col(a)) - F.year(col(b))) * 12 + (F.month(col(a)) - F.month(col(b)))


def round_half_away(c: Column, scale: int = 0) -> Column:
    """Round half away from zero (Spark ``round`` does HALF_UP on magnitude)."""
    return F.round(c, scale)


def iso_week_label(d: str | Column) -> Column:
    """``YYYY-Www`` ISO year-week of a date."""
    return F.format_string("%d-W%02d", F.extract(F.lit("YEAROFWEEK"), col(d)), F.weekofyear(col(d)))
