"""Table maintenance on plain Parquet: versioned snapshots and their updates.

Without a transactional table format, a table is a folder of immutable
versions plus a commit log: ``_commits/<version>`` marker files created only
after their version is fully written. Versions are named so that they sort
by commit time, and the current version is the greatest committed name.
Every update reads the current version and writes a complete new one into a
fresh folder, so readers always see a whole version, a crash mid-write
leaves an uncommitted folder that nobody reads, and no job overwrites a path
it is reading. Old versions are left for the operator's
retention policy; nothing is deleted here.
"""

from __future__ import annotations

import datetime as dt
import uuid
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from kestrel.operators.core import merge_upsert
from kestrel.session import checkpoint_dir

COMMITS = "_commits"


def _fs(spark: SparkSession, path: str):
    jvm = spark.sparkContext._jvm
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()), p


def path_exists(spark: SparkSession, path: str) -> bool:
    fs, p = _fs(spark, path)
    return bool(fs.exists(p))


def current_version(spark: SparkSession, root: str) -> str | None:
    """Folder of the current version, or None for a table never committed."""
    fs, p = _fs(spark, f"{root.rstrip('/')}/{COMMITS}")
    if not fs.exists(p):
        return None
    names = sorted(st.getPath().getName() for st in fs.listStatus(p))
    return f"{root.rstrip('/')}/{names[-1]}" if names else None


def read_table(spark: SparkSession, root: str, schema: StructType | None = None) -> DataFrame:
    """The current version; an empty frame of ``schema`` when there is none."""
    v = current_version(spark, root)
    if v is None:
        if schema is None:
            raise FileNotFoundError(f"table {root} has no version and no schema was given")
        return spark.createDataFrame([], schema)
    reader = spark.read.schema(schema) if schema is not None else spark.read
    return reader.parquet(v)


def commit(df: DataFrame, root: str, partition_by: Sequence[str] = (), sort_within: Sequence[str] = ()) -> str:
    """Write ``df`` as the table's next version and point readers at it."""
    spark = df.sparkSession
    name = "v=" + dt.datetime.now(dt.timezone.utc).strftime("%Y%m%dT%H%M%S%f") + "-" + uuid.uuid4().hex[:8]
    target = f"{root.rstrip('/')}/{name}"
    # Rows of one partition folder go to as few files as their size allows.
    out = df.hint("rebalance", *partition_by) if partition_by else df
    if sort_within:
        out = out.sortWithinPartitions(*sort_within)
    w = out.write.mode("errorifexists")
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(target)
    fs, marker = _fs(spark, f"{root.rstrip('/')}/{COMMITS}/{name}")
    fs.create(marker, False).close()
    return target


def replace_range(
    spark: SparkSession,
    root: str,
    rows: DataFrame,
    column: str,
    values: Sequence,
    schema: StructType | None = None,
    partition_by: Sequence[str] = (),
) -> str:
    """Idempotent reload: the given values of ``column`` are replaced by
    ``rows``; a value with no new rows ends up empty; others stay."""
    cur = read_table(spark, root, schema or rows.schema)
    kept = cur.filter(~F.col(column).isin(list(values)) | F.col(column).isNull())
    return commit(kept.unionByName(rows.select(*cur.columns)), root, partition_by)


def output_table(spark: SparkSession, table: str | None, name: str) -> str:
    """The table that a job writes: the one given, or a new one below the
    shared checkpoint folder."""
    return table or f"{checkpoint_dir(spark).rstrip('/')}/tables/{name}-{uuid.uuid4().hex}"


def replace_where(rows: DataFrame, root: str, condition: Column, partition_by: Sequence[str] = ()) -> DataFrame:
    """Replace the table's rows that meet ``condition`` by ``rows`` in one
    commit, and return the table. Rows for which it is null stay."""
    spark = rows.sparkSession
    kept = read_table(spark, root, rows.schema).filter(~F.coalesce(condition, F.lit(False)))
    commit(kept.unionByName(rows), root, partition_by)
    return read_table(spark, root, rows.schema).select(*rows.columns)


def upsert(
    spark: SparkSession, root: str, rows: DataFrame, keys: Sequence[str], empty_equals_null: bool = False
) -> str:
    """Merge ``rows`` into the table by key and commit the result."""
    cur = read_table(spark, root, rows.schema)
    return commit(merge_upsert(cur, rows, keys, empty_equals_null), root)


def append_new(spark: SparkSession, root: str, rows: DataFrame, keys: Sequence[str]) -> str:
    """Append only rows whose key is not yet in the table (null-safe)."""
    cur = read_table(spark, root, rows.schema)
    cond = None
    for k in keys:
        part = rows[k].eqNullSafe(cur[k])
        cond = part if cond is None else cond & part
    new = rows.join(cur.select(*keys), cond, "left_anti")
    return commit(cur.unionByName(new), root)
