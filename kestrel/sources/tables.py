"""Loading the warehouse tables.

Tables are Parquet folders or files named ``<tables_dir>/<name>.parquet``.
Parquet carries its own schema, so nothing is inferred. Column pruning and
filters written later in a plan reach the scan through Catalyst.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def table_path(tables_dir: str, name: str) -> str:
    return f"{tables_dir.rstrip('/')}/{name}.parquet"


def load(spark: SparkSession, tables_dir: str, name: str) -> DataFrame:
    return spark.read.parquet(table_path(tables_dir, name))


class Tables:
    """Lazy accessor: ``Tables(spark, d).sub_log`` reads ``d/sub_log.parquet``."""

    def __init__(self, spark: SparkSession, tables_dir: str):
        self.spark = spark
        self.dir = tables_dir

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return load(self.spark, self.dir, name)


def scan_date_shards(spark: SparkSession, root: str, start: str, end: str, column: str = "event_date") -> DataFrame:
    """Rows of a day-partitioned table (``<root>/<column>=yyyy-MM-dd/``) in
    ``[start, end]``. The filter is on the partition column, so only the
    folders of those days are listed and read."""
    from pyspark.sql import functions as F

    return spark.read.parquet(root).filter(F.col(column).between(F.to_date(F.lit(start)), F.to_date(F.lit(end))))
