"""Copying a query result from one table to another in bounded batches."""

from __future__ import annotations

from pyspark.sql import DataFrame

from kestrel.operators.tables import commit


def copy_table(rows: DataFrame, target_root: str, batch_rows: int = 500, partition_by: tuple[str, ...] = ()) -> str:
    """Write ``rows`` as the next version of the target table, at most
    ``batch_rows`` rows per output file, and commit it in one step.

    Each task writes its own files, so no batch passes through the driver;
    readers see either the previous version or the whole copy.
    """
    spark = rows.sparkSession
    previous = spark.conf.get("spark.sql.files.maxRecordsPerFile", "0")
    spark.conf.set("spark.sql.files.maxRecordsPerFile", str(batch_rows))
    try:
        return commit(rows, target_root, partition_by)
    finally:
        spark.conf.set("spark.sql.files.maxRecordsPerFile", previous)
