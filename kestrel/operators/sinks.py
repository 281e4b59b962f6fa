"""Writing results: materialisation modes over versioned tables, file
exports, and conforming a frame to a target schema."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from kestrel.operators.tables import commit, current_version, read_table

MODES = ("replace", "create_if_absent", "append")


def conform_schema(df: DataFrame, schema: T.StructType, loaded_at_col: str | None = None) -> DataFrame:
    """``df`` shaped as ``schema``: missing columns added as typed nulls,
    extra columns dropped, columns in schema order, values cast leniently
    (a value that does not cast becomes null) and NaN turned into null.
    With ``loaded_at_col``, that column is stamped with the load time."""
    have = set(df.columns)
    cols = []
    for f in schema.fields:
        if f.name == loaded_at_col:
            cols.append(F.current_timestamp().cast(f.dataType).alias(f.name))
            continue
        c = F.col(f.name).try_cast(f.dataType) if f.name in have else F.lit(None).cast(f.dataType)
        if isinstance(f.dataType, (T.DoubleType, T.FloatType)):
            c = F.nanvl(c, F.lit(None).cast(f.dataType))
        cols.append(c.alias(f.name))
    return df.select(*cols)


def materialize(
    df: DataFrame,
    root: str,
    mode: str = "replace",
    partition_by: Sequence[str] = (),
    cluster_by: Sequence[str] = (),
) -> str | None:
    """Write ``df`` as a table version under ``root``.

    ``replace`` commits ``df`` as the new version; ``create_if_absent``
    writes only when the table has no version yet (returns None otherwise);
    ``append`` commits the current rows plus ``df``. Rows are sorted within
    each output file by ``cluster_by`` so readers can skip row groups.
    """
    if mode not in MODES:
        raise ValueError(f"mode must be one of {MODES}")
    spark = df.sparkSession
    if mode == "create_if_absent" and current_version(spark, root) is not None:
        return None
    rows = df
    if mode == "append":
        rows = read_table(spark, root, df.schema).unionByName(df)
    return commit(rows, root, partition_by, cluster_by)


def snapshot_copy(spark, source_root: str, target_root: str) -> str:
    """Commit the source table's current version as the target's next version."""
    return commit(read_table(spark, source_root), target_root)


# Both directions of a CSV form that tells null from an empty text: null is an
# unquoted empty field. The reader needs a name for it that no text has.
LOSSLESS = {
    "header": True, "escape": '"', "timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX",
    "ignoreLeadingWhiteSpace": False, "ignoreTrailingWhiteSpace": False, "encoding": "UTF-8",
}
NO_VALUE = "\ufffe no value \ufffe"


def export_files(df: DataFrame, path: str, fmt: str = "csv", partition_by: Sequence[str] = (), file_rows: int = 0) -> None:
    """Export ``df`` as one folder of part files written by the executors.

    ``csv`` has a header; ``json`` writes nulls as JSON null; ``lossless_csv`` can be
    read back by ``read_lossless_csv`` with every value equal. With
    ``partition_by``, each combination of values has its own folder, and only
    folders that get rows are replaced; else ``path`` must be new. A file
    holds at most ``file_rows`` rows, if given.
    """
    w = df.write.mode("overwrite" if partition_by else "errorifexists").option("maxRecordsPerFile", file_rows)
    if partition_by:
        w = w.option("partitionOverwriteMode", "dynamic").partitionBy(*partition_by)
    if fmt == "csv":
        w.option("header", True).csv(path)
    elif fmt == "json":
        w.option("ignoreNullFields", False).json(path)
    elif fmt == "lossless_csv":
        w.options(**LOSSLESS).option("nullValue", "").option("emptyValue", '""').csv(path)
    else:
        raise ValueError("fmt must be csv, json or lossless_csv")


def read_lossless_csv(spark: SparkSession, path: str, schema: T.StructType) -> DataFrame:
    """What ``export_files`` wrote as ``lossless_csv``."""
    return spark.read.schema(schema).options(**LOSSLESS).option("nullValue", NO_VALUE).option("emptyValue", "").option("multiLine", True).option("mode", "FAILFAST").csv(path)
