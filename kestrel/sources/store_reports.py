"""Store sales reports: daily App Store subscriber reports and monthly Play
sales archives, loaded into typed tables.

App Store reports are gzipped tab-separated files, one per report date,
named ``<root>/<yyyy-MM-dd>.tsv.gz``. Header names become snake case; blank
values are null; money and unit columns drop their thousands separators and
are cast with ANSI semantics, so a malformed number fails the load instead
of turning into null. A requested date without a report may fall back to
the latest report of the previous days.
"""

from __future__ import annotations

import datetime as dt
import re
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from kestrel.operators.tables import path_exists, replace_range

DECIMAL_COLUMNS = ("customer_price", "developer_proceeds", "units")
DATE_COLUMNS = ("event_date", "purchase_date")
FALLBACK_DAYS = 7


class ReportNotFound(RuntimeError):
    """No report for the requested date or its fallback window."""


def snake(name: str) -> str:
    return re.sub(r"[\s\-]+", "_", name.strip()).lower()


def report_path(root: str, day: dt.date) -> str:
    return f"{root.rstrip('/')}/{day:%Y-%m-%d}.tsv.gz"


def latest_available_report(
    spark: SparkSession, root: str, day: str, fallback: bool = True, lookback: int = FALLBACK_DAYS
) -> dt.date:
    """The requested report date if its file exists, else (with fallback)
    the latest of the ``lookback`` days before it; a metadata check only."""
    d = dt.date.fromisoformat(day)
    for offset in range(lookback + 1 if fallback else 1):
        cand = d - dt.timedelta(days=offset)
        if path_exists(spark, report_path(root, cand)):
            return cand
    raise ReportNotFound(f"no App Store report for {day}" + (f" or the {lookback} days before" if fallback else ""))


def read_app_store_reports(spark: SparkSession, paths: str | Sequence[str], loaded_at: str | None = None) -> DataFrame:
    """Typed rows of the report files; ``source_report_date`` comes from the
    file name and ``export_loaded_at`` is the load time."""
    raw = (
        spark.read.option("header", True).option("sep", "\t").option("inferSchema", False)
        .csv(paths)
        .withColumn("_file", F.col("_metadata.file_path"))
    )
    renamed = raw.toDF(*[snake(c) if c != "_file" else c for c in raw.columns])
    cols = []
    for c in renamed.columns:
        if c == "_file":
            continue
        t = F.trim(F.col(c))
        v = F.when(t == "", None).otherwise(t)
        if c in DECIMAL_COLUMNS:
            v = F.regexp_replace(v, ",", "").cast("decimal(18,4)")
        elif c in DATE_COLUMNS:
            v = F.to_date(v)
        cols.append(v.alias(c))
    stamp = F.current_timestamp() if loaded_at is None else F.to_timestamp(F.lit(loaded_at))
    day = F.to_date(F.regexp_extract("_file", r"([0-9]{4}-[0-9]{2}-[0-9]{2})\.tsv\.gz$", 1))
    return renamed.select(day.alias("source_report_date"), *cols, stamp.alias("export_loaded_at"))


def load_app_store_reports(
    spark: SparkSession, root: str, table_root: str, days: Sequence[str] | None = None, fallback: bool = True
) -> str:
    """Load report dates into the table, replacing each loaded date.

    With ``days``, each requested date resolves to its report or, with
    ``fallback``, the latest earlier one. Without ``days``, every report
    under ``root`` is loaded. An empty batch is refused.
    """
    if days is None:
        paths: str | list[str] = f"{root.rstrip('/')}/*.tsv.gz"
    else:
        resolved = sorted({latest_available_report(spark, root, d, fallback) for d in days})
        paths = [report_path(root, d) for d in resolved]
    rows = read_app_store_reports(spark, paths)
    if rows.isEmpty():
        raise ReportNotFound("the report batch is empty")
    loaded = [r.source_report_date for r in rows.select("source_report_date").distinct().collect()]
    return replace_range(spark, table_root, rows, "source_report_date", loaded)


# ------------------------------------------------------------ Play archives

# Columns of the Play sales report, as printed in its header.
PLAY_HEADER = (
    "Order Number", "Order Charged Date", "Order Charged Timestamp", "Financial Status", "Device Model",
    "Product Title", "Product ID", "Product Type", "SKU ID", "Currency of Sale", "Item Price", "Taxes Collected",
    "Charged Amount", "City of Buyer", "State of Buyer", "Postal Code of Buyer", "Country of Buyer",
)
PLAY_REQUIRED = ("Order Charged Date", "Order Number", "Financial Status")
PLAY_DECIMALS = ("item_price", "taxes_collected", "charged_amount")


def _play_members(batches, header=PLAY_HEADER, required=PLAY_REQUIRED):
    """Every CSV member of each archive as rows of strings (runs in tasks);
    ``source_zip`` is the archive's file name."""
    import io
    import zipfile

    import pandas as pd

    names = [snake(h) for h in header]
    for batch in batches:
        for path, content in zip(batch["path"], batch["content"]):
            with zipfile.ZipFile(io.BytesIO(content)) as archive:
                members = [n for n in archive.namelist() if n.lower().endswith(".csv")]
                if not members:
                    raise ValueError(f"no CSV inside {path}")
                for member in members:
                    with archive.open(member) as f:
                        frame = pd.read_csv(f, dtype=str, keep_default_na=False)
                    missing = [c for c in required if c not in frame.columns]
                    if missing:
                        raise ValueError(f"{path}!{member} lacks {', '.join(missing)}")
                    out = pd.DataFrame({n: frame[h] if h in frame.columns else None for h, n in zip(header, names)})
                    out["source_zip"] = path.rsplit("/", 1)[-1]
                    out["source_csv"] = member
                    yield out


def read_play_archives(spark: SparkSession, paths: str | Sequence[str]) -> DataFrame:
    """Typed rows of every CSV inside the ZIP archives under ``paths``.

    Archives are read whole (one per task) and unpacked with Python's zip
    reader inside the task; typing happens in Spark afterwards. The charge
    instant is epoch seconds or date-time text; amounts drop thousands
    separators and are cast strictly.
    """
    names = [snake(h) for h in PLAY_HEADER]
    schema = ", ".join(f"{n} string" for n in names + ["source_zip", "source_csv"])
    raw = spark.read.format("binaryFile").load(paths).select("path", "content")
    rows = raw.mapInPandas(_play_members, schema)
    cols = []
    for n in names:
        t = F.trim(F.col(n))
        v = F.when(t == "", None).otherwise(t)
        if n in PLAY_DECIMALS:
            v = F.regexp_replace(v, ",", "").cast("decimal(18,4)")
        elif n == "order_charged_timestamp":
            v = F.when(v.rlike(r"^[0-9]+(\.0+)?$"), F.timestamp_seconds(v.cast("double").cast("long"))).otherwise(F.to_timestamp(v))
        elif n == "order_charged_date":
            v = F.to_date(v)
        cols.append(v.alias(n))
    return rows.select(*cols, "source_zip", "source_csv")
