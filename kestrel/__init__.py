"""kestrel: subscription, revenue, marketing and viewing analytics on Spark.

Every report is a pure function from DataFrames to a DataFrame; reading and
writing tables happens only in ``kestrel.sources`` and the table-maintenance
operators. Each report also has a ``*_job(spark, tables_dir, ...)`` wrapper
that loads the Parquet tables it needs from ``tables_dir``.
"""

__all__ = ["settings"]
