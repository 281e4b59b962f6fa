"""Monthly card statements for finance, as CSV files that read back without loss.

An unquoted empty field is null and ``""`` is an empty text; quotes are doubled
and everything else stands as it is, line breaks inside quotes included.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.sinks import export_files, read_lossless_csv
from kestrel.operators.tables import output_table
from kestrel.session import prepare
from kestrel.sources.tables import load

# Rows of one file, which bounds what a single reader has to take.
FILE_ROWS = 1_000_000


def current_transactions(txns: DataFrame) -> DataFrame:
    """Per transaction the row loaded last; of equals, the greatest original record."""
    rest = [c for c in txns.columns if c not in ("transaction_id", "etl_loaded_at", "raw_json")]
    latest = txns.groupBy("transaction_id").agg(F.max(F.struct("etl_loaded_at", "raw_json", *rest)).alias("r"))
    return latest.select(*[F.col(c) if c == "transaction_id" else F.col(f"r.{c}").alias(c) for c in txns.columns])


def export_statements(txns: DataFrame, folder: str, months: Sequence[str] | None = None) -> list[str]:
    """Write a set of CSV files per calendar month of ``report_date`` and return the
    months. Files of a month written before are replaced; other months stay.

    ``months`` holds first days such as ``2025-01-01``; by default all months with
    rows are written. A month without rows is an error, and then nothing is written.
    """
    rows = current_transactions(txns).withColumn("statement_month", F.trunc("report_date", "month")).filter("statement_month is not null")
    present = {str(r[0]) for r in rows.select("statement_month").distinct().collect()}
    wanted = sorted(present if months is None else set(months))
    if missing := [m for m in wanted if m not in present]:
        raise ValueError(f"no card transactions in {', '.join(missing)}")
    if wanted:
        export_files(rows.filter(F.col("statement_month").isin([F.lit(m).cast("date") for m in wanted])), folder, "lossless_csv", ["statement_month"], FILE_ROWS)
    return wanted


def read_statements(spark: SparkSession, folder: str, schema: T.StructType) -> DataFrame:
    """All statements below ``folder`` with their ``statement_month``."""
    return read_lossless_csv(spark, folder, T.StructType([*schema.fields, T.StructField("statement_month", T.DateType())])).select("statement_month", *schema.names)


def monthly_statement_export_job(spark: SparkSession, tables_dir: str, months: Sequence[str] | None = None, folder: str | None = None) -> DataFrame:
    """Export the statements and return them as read back from their files."""
    txns = load(prepare(spark), tables_dir, "card_txns")
    folder = output_table(spark, folder, "card-statements")
    export_statements(txns, folder, months)
    return read_statements(spark, folder, txns.schema)
